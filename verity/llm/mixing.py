"""Mixing the documents of several sources to target sizes by Pareto order sampling.

A source that has to give k and a half times its size gives every document k
times; the rest is a sample without replacement.  Each document draws random odds
and divides them by its inclusion odds, and the lowest ranks are taken until the
source's target is filled.  So the size of the sample is fixed, yet likelier
documents come in more often.  The cut in each source is found from a histogram of the ranks
and a sort of the one bin it falls into, never by sorting a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verity.session import fresh_folder

WEIGHTS = (3, 1, 2)  # of the sources in code-point order, repeating
SHARE = 1.5  # size of the mix, as a multiple of all documents
MAX_COPIES = 2
BINS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def rank(document: Sequence[str], size: Column) -> Column:
    """Random odds over inclusion odds, mapped to 0..1; lower ranks are taken first.

    Inclusion odds grow with the logarithm of the document's size.  The random
    number is a hash of the document, so reruns agree and equal rows go together.
    """
    draw = (F.pmod(F.xxhash64(*document), F.lit(2**52)) + 0.5) / F.lit(2.0**52)
    odds = draw / (1 - draw) / F.log1p(size)
    return F.when(size > 0, odds / (1 + odds)).otherwise(1.0)


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MAX_COPIES
) -> DataFrame:
    """``target`` of each source in ``sizes`` (source, source_size), whose other columns stay.

    The mix is shared out by weight; a target stops at ``most`` times its source,
    and what is over is shared again by weight.  A source is full if the water
    level of the mix reaches its limit.  There is one row per source, so these
    windows over all of them are small.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), place)
    rising = Window.orderBy("level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total, below = F.sum("limit").over(rising), F.sum("weight").over(rising)
    filled = total + F.col("level") * (F.sum("weight").over(everything) - below)
    free = F.col("mix") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("mix", F.sum("source_size").over(everything) * float(share))
        .withColumn("full", filled <= F.col("mix"))
        .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(free * F.col("weight") / open_weight))
        .select(*sizes.columns, "target")
    )


def mixed(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MAX_COPIES
) -> DataFrame:
    """Documents with ``size`` in words, their source's ``source_size`` and ``target``,
    and the number of ``copies`` the mix takes.

    A null text has size 0; rows with a null source are a source of their own.
    Equal rows are taken alike.  Columns of the four names are replaced.
    """
    spark = documents.sparkSession
    folder = fresh_folder(spark, "mixing")

    def table(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    # A key that is never null, so that rows without a source join like others.
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sized = documents.withColumn("size", word_count(F.col("text")))
    place = rank(["doc_id", "source", "text"], F.col("size"))
    ranks = table(sized.select(key.alias("key"), "source", "size", place.alias("rank")), "ranks")

    sizes = ranks.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    missing = F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))
    targets = source_targets(sizes, weights, share, most).withColumn("whole", whole.cast("long"))
    targets = table(targets.withColumn("missing", missing), "targets")

    # The bin in which the missing words are reached, then the rank within it.
    in_bin = F.floor(F.col("rank") * BINS).alias("bin")
    bins = ranks.where("size > 0").groupBy("key", in_bin).agg(F.sum("size").alias("in_bin"))
    upwards = Window.partitionBy("key").orderBy("bin")
    reached = (
        bins.withColumn("before", F.sum("in_bin").over(upwards) - F.col("in_bin"))
        .join(targets.select("key", "missing"), "key")
        .where("missing > before and missing <= before + in_bin")
        .select("key", "bin", "before", "missing")
    )
    by_rank = Window.partitionBy("key").orderBy("rank")
    taken = F.col("before") + F.sum("size").over(by_rank)
    cuts = (
        ranks.where("size > 0")
        .select("key", in_bin, "rank", "size")
        .join(reached, ["key", "bin"])
        .groupBy("key", "bin", "rank", "before", "missing")
        .agg(F.sum("size").alias("size"))
        .withColumn("taken", taken)
        .groupBy("key")
        # The document that crosses the target comes in if that is nearer to it;
        # all ranks below the bin do.
        .agg(
            F.max(F.when(F.col("taken") - F.col("size") / 2 <= F.col("missing"), F.col("rank"))).alias("last"),
            (F.min("bin") / BINS - 1e-12).alias("below"),
        )
        .select("key", F.coalesce("last", "below").alias("cut"))
    )
    plan = targets.join(cuts, "key", "left").select(
        "key", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1.0)).alias("cut")
    )
    chosen = (F.col("size") > 0) & (F.col("rank") <= F.col("cut"))
    others = [c for c in documents.columns if c not in ("size", "source_size", "target", "copies")]
    return (
        sized.select(F.struct(*others).alias("row"), "size", key.alias("key"), place.alias("rank"))
        .join(table(plan, "plan"), "key")
        .select("row.*", "size", "source_size", "target", (F.col("whole") + chosen.cast("long")).alias("copies"))
    )


def source_mix(spark, base_dir: str) -> DataFrame:
    """For every document, how many of its words the mix of all sources takes."""
    mix = mixed(spark.read.parquet(f"{base_dir}/documents.parquet"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken)
