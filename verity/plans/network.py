"""Jobs on how accounts of the feed relate: who posts together, and who is reposted by whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verity.functions.text import is_blank
from verity.operators.graphs import connected_components, influence
from verity.plans.streams import stream_account_alerts
from verity.session import fresh_folder
from verity.sources.tables import read_table

BUCKETS = 24  # per window


def same_text_links(statuses: DataFrame, window_seconds: int) -> DataFrame:
    """Links (``a``, ``b``, ``text_key``) that connect all accounts which posted one text within the window.

    Not every pair is named.  Posts of a text fall into buckets much shorter than
    the window, so all accounts of a bucket are linked to its lowest one, and its
    last post to the first of the next bucket, if that is near enough.
    """
    size = window_seconds * 1_000_000 // BUCKETS
    micros = F.unix_micros("created_at")
    posts = statuses.where(~is_blank("text")).select(
        F.sha2("text", 256).alias("text_key"), F.floor(micros / size).alias("bucket"), "account_id", micros.alias("at")
    )
    # Copies of a status change none of these.
    post = F.struct("at", "account_id")
    own = posts.groupBy("text_key", "bucket", "account_id").agg(F.min(post).alias("first"), F.max(post).alias("last"))
    buckets = own.groupBy("text_key", "bucket").agg(F.min("account_id").alias("b"), F.min("first").alias("first"), F.max("last").alias("last"))
    within = own.join(buckets.select("text_key", "bucket", "b"), ["text_key", "bucket"]).select(F.col("account_id").alias("a"), "b", "text_key")
    before = F.lag("last").over(Window.partitionBy("text_key").orderBy("bucket"))
    across = buckets.withColumn("before", before).where(F.col("first.at") - F.col("before.at") <= window_seconds * 1_000_000)
    across = across.select(F.col("first.account_id").alias("a"), F.col("before.account_id").alias("b"), "text_key")
    return within.unionByName(across).where("a <> b").distinct()


def coordinated_accounts(spark: SparkSession, base_dir: str, window_seconds: int = 86_400, min_texts: int = 2) -> DataFrame:
    """Groups of accounts connected by posting the same texts within the window of each other."""
    path = f"{fresh_folder(spark, 'coordinated_accounts')}/links"
    same_text_links(read_table(spark, base_dir, "status_stream"), window_seconds).write.parquet(path)
    links = spark.read.schema("a bigint, b bigint, text_key string").parquet(path)
    members = connected_components(links.select("a", "b")).checkpoint()
    texts = links.join(members, F.col("a") == F.col("node")).groupBy("component").agg(F.count_distinct("text_key").alias("texts"))
    groups = members.groupBy("component").agg(F.count("*").alias("accounts")).join(texts.where(F.col("texts") >= min_texts), "component")
    return members.join(groups, "component").select(
        F.col("node").alias("account_id"), F.col("component").alias("group_id"), "accounts", "texts"
    )


def with_groups(alerts: DataFrame, members: DataFrame) -> DataFrame:
    """One row per alerted account, with its coordinated group and how much of that is alerted too.

    ``alerts`` are those of ``stream_account_alerts``, ``members`` those of
    ``coordinated_accounts``.  Accounts outside all groups have no ``group_id``.
    """
    alerted = alerts.groupBy("account_id").agg(
        F.count("*").alias("alerts"), F.max("peak").alias("peak"), F.min("started_at").alias("first_at"), F.max("ended_at").alias("last_at")
    )
    grouped = alerted.join(members, "account_id", "left").checkpoint()
    of_group = grouped.where("group_id is not null").groupBy("group_id").agg(F.count("*").alias("alerted"))
    return grouped.join(of_group, "group_id", "left").select(
        "account_id",
        "alerts",
        "peak",
        "first_at",
        "last_at",
        "group_id",
        "accounts",
        "texts",
        "alerted",
        (F.col("alerted") / F.col("accounts")).alias("alerted_share"),
    )


def alerts_in_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerted accounts with their coordinated group: the larger its alerted share, the sooner to look at it."""
    return with_groups(stream_account_alerts(spark, base_dir), coordinated_accounts(spark, base_dir))


def account_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Influence of every account in the repost network, with its reposts and who made them."""
    feed = read_table(spark, base_dir, "status_stream")
    statuses = feed.select("status_id", "account_id", "reposted_id").dropDuplicates(["status_id"])
    authors = statuses.select(F.col("status_id").alias("reposted_id"), F.col("account_id").alias("node"))
    # Count each account's reposts of a status before looking up its author.
    reposts = statuses.where("reposted_id is not null").groupBy("reposted_id", F.col("account_id").alias("source")).agg(F.count("*").alias("n"))
    pairs = reposts.join(authors, "reposted_id").where("source <> node").groupBy("source", "node").agg(F.sum("n").alias("weight")).checkpoint()
    ranked = influence(feed.select(F.col("account_id").alias("node")).distinct(), pairs)
    received = pairs.groupBy("node").agg(F.sum("weight").alias("reposts"), F.count("*").alias("reposters"))
    return ranked.join(received, "node", "left").select(
        F.col("node").alias("account_id"), "influence", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("reposts", "reposters"))
    )
