"""A Merkle manifest of documents: one root digest, and a proof for each document.

The digests of a language's documents are the leaves of a tree, in order of their
ids; the roots of all languages are the leaves of one more tree.  An aligned block of
leaves is a row that holds each of its levels as one string of concatenated hex
digests, so parents are digests of fixed-width substrings and a leaf's siblings are
the substrings beside it.  The roots of the blocks are the leaves of the next tier,
until one block is left.  Proofs are read on the way back down, so no task ever holds
more than a block.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verity.session import fresh_folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 2  # nodes that share a parent
HEIGHT = 7  # levels that a block spans
BLOCK = FAN_OUT**HEIGHT
DIGEST = 64  # hex digits


def digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it and null as ``-``."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _nodes(level: Column, first: Column, count: Column) -> Column:
    return F.substring(level, (first * DIGEST + 1).cast("int"), (count * DIGEST).cast("int"))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (DIGEST * FAN_OUT)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(_nodes(level, i * FAN_OUT, F.lit(FAN_OUT)), 256)), "")


def _levels(bottom: Column, whole: Column) -> Column:
    """All levels of a block.  A block that is a whole tree ends with its root; others
    are as high as every block of their tier, which hashes a lone last node again."""

    def climb(levels: Column, _: Column) -> Column:
        last = F.element_at(levels, -1)
        done = whole & (F.length(last) <= DIGEST)
        return F.when(done, levels).otherwise(F.concat(levels, F.array(_parents(last))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(HEIGHT)), F.array(bottom), climb)


def _siblings(levels: Column, place: Column) -> Column:
    """What stands left and right of a leaf's ancestors in their runs, lowest level first."""

    def beside(level: Column, height: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(FAN_OUT), height))
        run = F.floor(node / FAN_OUT) * FAN_OUT
        right = _nodes(level, node + 1, run + FAN_OUT - node - 1)
        return F.struct(_nodes(level, run, node - run).alias("left"), right.alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def _table(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _placed(leaves: DataFrame, folder: str) -> DataFrame:
    """Leaves with their ``place`` in their tree and its number of leaves, ``n``.

    Ranges of the order are numbered side by side, each from the count of those before.
    """
    leaves = _table(leaves.withColumn("tie", F.monotonically_increasing_id()), f"{folder}/leaves")
    order = ["tree", "at", "node", "tie"]
    ranges = leaves.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    ranges = _table(ranges, f"{folder}/ranges")
    counts = ranges.groupBy("tree", "range").agg(F.count("*").alias("in_range"))
    tree = Window.partitionBy("tree")
    before = F.sum("in_range").over(tree.orderBy("range")) - F.col("in_range")
    starts = counts.select("tree", "range", before.alias("before"), F.sum("in_range").over(tree).alias("n"))
    nth = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order[1:]))
    return (
        ranges.withColumn("nth", nth)
        .join(starts, ["tree", "range"])
        .select("tree", "n", (F.col("before") + F.col("nth") - 1).alias("place"), "node", "row")
    )


def _grown(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """Blocks of all tiers over ``leaves`` (tree, at, node, row), the lowest first.

    Leaves stand in the order of ``at`` within their tree; ``row`` is carried along.
    """
    nodes = _table(_placed(leaves, folder), f"{folder}/placed")
    most = nodes.agg(F.max("n")).first()[0] or 0
    tiers = []
    while True:
        member = F.struct("place", "node", "row")
        blocks = (
            nodes.groupBy("tree", "n", F.floor(F.col("place") / BLOCK).alias("block"))
            .agg(F.array_sort(F.collect_list(member)).alias("members"))
            .withColumn("levels", _levels(F.array_join("members.node", ""), F.col("n") <= BLOCK))
            .withColumn("top", F.element_at("levels", -1))
        )
        tiers.append(_table(blocks, f"{folder}/tier-{len(tiers)}"))
        if most <= BLOCK:
            return tiers
        most = -(-most // BLOCK)
        above = F.ceil(F.col("n") / BLOCK).alias("n")
        nodes = tiers[-1].select("tree", above, F.col("block").alias("place"), F.col("top").alias("node"), F.lit(None).alias("row"))


def _proofs(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``row``, ``node`` and ``proof`` of all leaves, with the columns that ``above`` has for their tree.

    ``above`` (tree, proof, crown) goes on from the root of each tree.
    """
    above = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(tiers):
        member = F.explode("members").alias("member")
        leaves = blocks.join(above, ["tree", "block"]).select("tree", "levels", "proof", "crown", member)
        within = _siblings(F.col("levels"), F.col("member.place") % BLOCK)
        proof = F.concat(within, "proof").alias("proof")
        leaves = leaves.select("tree", "member.*", proof, "crown")
        above = leaves.select("tree", F.col("place").alias("block"), "proof", "crown")
    return leaves


def manifest(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot`` of the language, ``root`` and ``proof`` of every document.

    A proof lists, from the leaf up, the digests ``left`` and ``right`` of the node that
    leads to the root.  Columns named in ``keep`` are returned too; others may have any
    name.  Null values have a digest of their own, rows without a language are a tree of
    their own and come first, and repeated rows are leaves of their own.
    """
    folder = fresh_folder(documents.sparkSession, "merkle")
    # Never null, and in the order of the languages' bytes.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    row = F.struct("doc_id", *keep)
    leaf = digest(*(F.col(c) for c in FIELDS))
    leaves = documents.select(tree.alias("tree"), F.col("doc_id").alias("at"), leaf.alias("node"), row.alias("row"))
    languages = _grown(leaves, f"{folder}/languages")
    subroots = languages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("at"), F.col("top").alias("node"), F.col("tree").alias("row"))
    whole = _grown(subroots, f"{folder}/whole")
    end = F.slice(F.array(F.struct(F.lit("").alias("left"), F.lit("").alias("right"))), 1, 0)
    roots = _proofs(whole, whole[-1].select("tree", end.alias("proof"), F.col("top").alias("crown")))
    crown = F.struct(F.col("node").alias("subroot"), F.col("crown").alias("root")).alias("crown")
    proofs = _proofs(languages, roots.select(F.col("row").alias("tree"), "proof", crown))
    return proofs.select("row.*", F.col("node").alias("leaf"), "crown.*", "proof")


def audit(documents: DataFrame, received: Mapping[str, str]) -> DataFrame:
    """Whether documents, as received, still lead to the root of the originals.

    ``received`` names the columns that hold received values, by the name of the
    original column.  Adds ``proof_sha256``, of all siblings in a proof, and the
    ``folded_root`` that the received document leads to.
    """
    changed = reduce(or_, (~F.col(c).eqNullSafe(F.col(r)) for c, r in received.items()), F.lit(False))
    anew = digest(*(F.col(received.get(c, c)) for c in FIELDS))
    other = F.when(changed, anew)
    proofs = manifest(documents.withColumn("received_leaf", other), ("received_leaf",))
    siblings = F.array_join(F.transform("proof", lambda at: F.concat(at["left"], at["right"])), "")
    return (
        proofs.withColumn("proof_sha256", F.sha2(siblings, 256))
        .withColumn("folded_root", fold(F.coalesce("received_leaf", "leaf"), F.col("proof")))
        .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
    )
