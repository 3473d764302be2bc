"""Graphs given as tables of edges: connected components, and influence that is passed on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verity.session import checkpoint_root, fresh_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes of ``edges`` (a, b).

    Alternates two steps until nothing changes: every larger neighbour of a node
    is attached to the smallest one, then every smaller neighbour is.  Both keep
    components intact, and the graph becomes a set of stars in a few rounds, also
    when one component holds most nodes.  Edges are aggregated, never gathered
    per node, and each round is checkpointed.  Loops and repeated edges are
    harmless; edges with a null end are ignored.
    """
    checkpoint_root(edges.sparkSession)
    known = edges.where("a is not null and b is not null")
    loops = known.where("a = b").select("a").distinct()
    stars = known.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (state := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = state
        ends = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ends.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        large = ends.join(least, "a").where("b > a and b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        others = large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = others.unionByName(least.select("a", F.col("low").alias("b"))).distinct().checkpoint()
    own = stars.select(F.col("b").alias("node")).unionByName(loops.select(F.col("a").alias("node"))).distinct()
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    alone = own.join(members, "node", "left_anti")
    return members.unionByName(alone.select("node", F.col("node").alias("component")))


def pass_on(shares: DataFrame, received: DataFrame) -> DataFrame:
    """``node`` and the ``part`` it gets when others hand on their ``share`` of what they ``received``.

    Both sides are shuffled, however small: a broadcast would send everything received
    through the driver, once in every round.
    """
    passing = received.withColumnRenamed("node", "source").hint("shuffle_hash")
    return shares.join(passing, "source").groupBy("node").agg(F.sum(F.col("share") * F.col("part")).alias("part"))


def influence(nodes: DataFrame, edges: DataFrame, passed_on: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``node`` and its ``influence``: an equal part, and what others pass on to it.

    ``nodes`` has each ``node`` once; ``edges`` (``source``, ``node``, ``weight``) each pair
    once.  A node passes ``passed_on`` of its influence to those it points to, by weight,
    or to all nodes if it points to none.  The influences add up to 1.

    What nodes without edges hand to everybody only scales the result.  So each node
    starts with 1, passes it on, those pass on what they received, and the sum of all
    that is scaled in the end.  Once no node receives more than ``tolerance``, all that
    is still to come is less than that share of every node's sum.
    """
    spark = nodes.sparkSession
    folder = fresh_folder(spark, "influence")
    total = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = edges.join(total, "source").select("source", "node", (F.col("weight") / F.col("total") * passed_on).alias("share"))
    shares.write.parquet(f"{folder}/shares")
    shares = spark.read.schema(shares.schema).parquet(f"{folder}/shares")
    received, rounds, most = shares.groupBy("node").agg(F.sum("share").alias("part")), 0, 1.0
    while most > tolerance:
        path = f"{folder}/parts/round={rounds}"
        received.write.parquet(path)
        written = spark.read.schema(received.schema).parquet(path)
        most = written.agg(F.max("part")).first()[0] or 0.0
        received = pass_on(shares, written)
        rounds += 1
    parts = spark.read.schema(received.schema).parquet(f"{folder}/parts").groupBy("node").agg(F.sum("part").alias("part"))
    sums = nodes.join(parts, "node", "left").select("node", (1 + F.coalesce("part", F.lit(0.0))).alias("sum"))
    whole = sums.agg(F.sum("sum")).first()[0]
    return sums.select("node", (F.col("sum") / F.lit(whole)).alias("influence"))
