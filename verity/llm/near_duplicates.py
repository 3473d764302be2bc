"""Texts that share most of their word shingles, found without comparing all pairs.

1. Equal texts form one class; only one text of each goes on.
2. Texts with a MinHash band in common meet in a bucket.  Their MinHash values are
   compared a few at a time, and a pair is dropped as soon as the posterior
   probability that its Jaccard similarity reaches the threshold is below a
   tolerance.
3. The pairs left connect candidates into groups.  Within each group the exact
   similarity of every pair that survives the same test is computed from the
   whole texts.

Large buckets and groups are split into blocks, and each pair of blocks is one
unit of work, so no task holds more than two blocks.  Tasks return counts and at
most one edge per text, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verity.operators.graphs import connected_components
from verity.llm.shingles import shingles
from verity.session import fresh_folder, prefer_small_batches

THRESHOLD = 0.8
TOLERANCE = 1e-6  # posterior probability below which a pair is dropped
HASHES = 100
BAND = 4  # hashes in a band: a pair at the threshold shares no band in 2 of a million cases
STEP = 20  # hashes compared before the next decision
BLOCK = 500  # texts

_random = np.random.default_rng(20)
_factors = _random.integers(0, 2**64, HASHES, np.uint64, endpoint=False) | np.uint64(1)
_offsets = _random.integers(0, 2**64, HASHES, np.uint64, endpoint=False)

SKETCH_TYPE = "struct<digest:binary,signature:binary,buckets:array<bigint>>"


def signature(shingled: np.ndarray) -> np.ndarray:
    """MinHash values; each is the least of one random function over all shingles."""
    least = np.full(HASHES, 2**32 - 1, np.uint64)
    for at in range(0, len(shingled), 2000):
        values = (shingled[None, at : at + 2000] * _factors[:, None] + _offsets[:, None]) >> np.uint64(32)
        least = np.minimum(least, values.min(axis=1))
    return least.astype(np.uint32)


def sketched(text: Column) -> Column:
    """Digest of the words, 16 bits of each MinHash value, and the buckets of the bands."""

    @F.arrow_udf(SKETCH_TYPE)
    def sketch(batch: pa.Array) -> pa.Array:
        digests, signatures, buckets = [], [], []
        for text in batch:
            text = text.as_py() or ""
            digests.append(xxhash.xxh3_128_digest(b" ".join(text.encode().split())))
            found = shingles(text)
            values = signature(found)
            signatures.append(values.astype(np.uint16).tobytes())
            bands = values.reshape(-1, BAND)
            keys = [xxhash.xxh3_64_intdigest(b.tobytes(), i) for i, b in enumerate(bands)] if len(found) else []
            buckets.append(np.array(keys, np.uint64).view(np.int64))
        kinds = [pa.binary(), pa.binary(), pa.list_(pa.int64())]
        columns = [pa.array(v, t) for v, t in zip([digests, signatures, buckets], kinds)]
        return pa.StructArray.from_arrays(columns, ["digest", "signature", "buckets"])

    return sketch(text)


@cache
def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest equal values among ``compared`` with which a pair stays.

    With a uniform prior, P(similarity >= t | m of n equal) is the chance of at
    most m successes in n + 1 draws of probability t.
    """
    n, chance = compared + 1, 0.0
    for m in range(compared + 1):
        chance += comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if chance >= tolerance:
            return m
    return compared


def possible_pairs(a: np.ndarray, b: np.ndarray, threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows i of ``a`` and j of ``b`` whose similarity may reach the threshold."""
    equal = np.zeros((len(a), len(b)), np.int16)
    for k in range(STEP):
        equal += a[:, None, k] == b[None, :, k]
    i, j = np.nonzero(equal >= least_matches(STEP, threshold, tolerance))
    equal = equal[i, j]
    for at in range(STEP, HASHES, STEP):
        equal = equal + (a[i, at : at + STEP] == b[j, at : at + STEP]).sum(axis=1)
        stay = equal >= least_matches(at + STEP, threshold, tolerance)
        i, j, equal = i[stay], j[stay], equal[stay]
    return i, j


def linked(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each id in the pairs (i, j) to the smallest id it is connected to."""
    least = np.arange(len(ids))
    order = np.argsort(ids, kind="stable")
    place = np.empty_like(order)
    place[order] = least
    i, j = place[i], place[j]
    while True:
        low = np.minimum(least[i], least[j])
        new = least.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = np.minimum(new, new[new])
        if (new == least).all():
            break
        least = new
    own = np.unique(np.concatenate([i, j]))
    return ids[order][own], ids[order][least[own]]


def in_blocks(members: DataFrame, group: str, block: int) -> DataFrame:
    """Units of work: ``unit`` holds one pair of blocks of a group of ``size``
    members, ``first`` tells on which side a row stands (null: a block with itself)."""
    blocks = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    rows = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    unit = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    first = F.when(F.col("own") != F.col("other"), F.col("own") < F.col("other"))
    return rows.select(unit.alias("unit"), first.alias("first"), *members.drop("size", group).columns)


def each_unit(work: Callable[[pa.Table], tuple[np.ndarray, ...] | None], names: tuple[str, ...]):
    """A function for mapInArrow that gives ``work`` each unit of a partition sorted by unit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def results(table: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
            found = [x for a, b in zip(bounds[:-1], bounds[1:]) if b - a > 1 and (x := work(table.slice(a, b - a)))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], list(names))

        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            units = held["unit"].to_numpy()
            bounds = np.r_[0, np.flatnonzero(units[1:] != units[:-1]) + 1]
            if len(bounds) > 1:
                yield from results(held, bounds)
                held = held.slice(bounds[-1])
        if held is not None:
            yield from results(held, np.array([0, len(held)]))

    return run


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    first = table["first"].to_pylist()
    if first[0] is None:
        every = np.arange(len(first))
        return every, every
    side = np.array(first)
    return np.flatnonzero(side), np.flatnonzero(~side)


def _pairs(table: pa.Table, signatures: np.ndarray, threshold: float, tolerance: float):
    a, b = _sides(table)
    i, j = possible_pairs(signatures[a], signatures[b], threshold, tolerance)
    i, j = a[i], b[j]
    if a is b:
        i, j = i[i < j], j[i < j]
    return i, j


def shared_counts(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact number of shingles that the sets of each pair (i, j) have in common."""
    if len(i) <= 4 * len(sets):
        return np.array([len(np.intersect1d(sets[x], sets[y], assume_unique=True)) for x, y in zip(i, j)], np.int64)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    often = times[column] > 1
    row, column = row[often], column[often]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [start, start + width])
        if hi > lo:
            has = np.zeros((len(sets), width), np.float32)
            has[row[lo:hi], column[lo:hi] - start] = 1
            common += has @ has.T
    return common[i, j].astype(np.int64)


def near_duplicates(documents: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per row of ``documents``, without their other columns:

    - ``doc_id``
    - ``text_id``: smallest id with the same words (white space aside)
    - ``class_id``: smallest id reachable through links or equal texts
    - ``n_links``: different texts whose similarity reaches ``threshold``

    Null texts count as empty.  Texts without words equal each other and link to
    nothing else.  Rows that share an id are one document: their texts fall in
    one class.  Rows without an id are left out.
    """
    spark = documents.sparkSession
    prefer_small_batches(spark)
    folder = fresh_folder(spark, "near-duplicates")
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketch = texts.select("doc_id", sketched(F.col("text")).alias("sketch")).select("doc_id", "sketch.*")
    sketch.write.parquet(f"{folder}/sketches")
    sketches = spark.read.schema(sketch.schema).parquet(f"{folder}/sketches")

    # Written first: Spark splits the copies of a frequent text over several tasks only
    # where neither side of a join is aggregated in the same stage.
    sketches.groupBy("digest").agg(F.min("doc_id").alias("text_id")).write.parquet(f"{folder}/classes")
    classes = spark.read.schema("digest binary, text_id long").parquet(f"{folder}/classes")
    texts_of = sketches.select("doc_id", "digest").join(classes, "digest")
    one_each = classes.withColumnRenamed("text_id", "doc_id")
    kept = sketches.join(one_each, ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id", "digest"])
    kept.select(F.col("doc_id").alias("id"), "signature", "buckets").write.parquet(f"{folder}/texts")
    distinct = spark.read.schema("id long, signature binary, buckets array<long>").parquet(f"{folder}/texts")

    in_buckets = distinct.select("id", F.explode("buckets").alias("bucket"))
    shared = in_buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    meeting = in_buckets.join(shared, "bucket").join(distinct.select("id", "signature"), "id")

    def compare(table: pa.Table):
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, HASHES)
        i, j = _pairs(table, signatures, threshold, tolerance)
        return linked(table["id"].to_numpy(), i, j) if len(i) else None

    def units(members: DataFrame, group: str) -> DataFrame:
        return in_blocks(members, group, BLOCK).repartition("unit").sortWithinPartitions("unit")

    candidates = units(meeting, "bucket").mapInArrow(each_unit(compare, ("a", "b")), "a long, b long")
    groups = connected_components(candidates).withColumnRenamed("node", "id")
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    grouped = groups.join(sizes, "component").join(
        texts.withColumnRenamed("doc_id", "id").dropDuplicates(["id", "text"]), "id"
    )

    def verify(table: pa.Table):
        sets = [shingles(t) for t in table["text"].to_pylist()]
        i, j = _pairs(table, np.stack([signature(s) for s in sets]).astype(np.uint16), threshold, tolerance)
        if not len(i):
            return None
        common = shared_counts(sets, i, j)
        n = np.array([len(s) for s in sets])
        near = (common > 0) & (common >= threshold * (n[i] + n[j] - common) - 1e-9)
        i, j = i[near], j[near]
        if not len(i):
            return None
        ids = table["id"].to_numpy()
        a, b = linked(ids, i, j)
        links = np.bincount(np.concatenate([i, j]), minlength=len(ids))
        own = np.flatnonzero(links)
        none = np.zeros(len(a), np.int64)
        return np.r_[a, ids[own]], np.r_[b, ids[own]], np.r_[none, links[own]]

    found = units(grouped, "component").mapInArrow(each_unit(verify, ("a", "b", "links")), "a long, b long, links long")
    found.write.parquet(f"{folder}/links")
    links = spark.read.schema("a long, b long, links long").parquet(f"{folder}/links")
    counts = links.groupBy("a").agg(F.sum("links").alias("n_links")).withColumnRenamed("a", "text_id")
    # An id with several texts ties their classes together.
    ties = texts_of.where("doc_id <> text_id").select(F.col("doc_id").alias("a"), F.col("text_id").alias("b"))
    several = texts_of.groupBy("doc_id").agg(F.count_distinct("text_id").alias("n")).where("n > 1").select(F.col("doc_id").alias("a"))
    reached = connected_components(links.select("a", "b").unionByName(ties.join(several, "a", "left_semi")))
    # Written first for the same reason as the classes.
    about = counts.join(reached.withColumnRenamed("node", "text_id"), "text_id", "full")
    about.write.parquet(f"{folder}/linked")
    known = spark.read.schema(about.schema).parquet(f"{folder}/linked")
    return texts_of.join(known, "text_id", "left").select(
        "doc_id",
        "text_id",
        F.coalesce("component", "text_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def near_duplicate_classes(spark, base_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
