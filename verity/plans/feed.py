"""Batch jobs over the status feed: keyword coverage, top accounts, flagged accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verity.functions.text import terms
from verity.functions.time import utc_day, utc_hour
from verity.operators.bursts import term_bursts
from verity.operators.cascades import repost_roots
from verity.operators.feed import dedup_statuses, in_languages, keyword_filter, names_keyword
from verity.operators.models import fit_variants, score
from verity.plans.articles import load_split_corpus
from verity.plans.sql_common import naive_bayes_prefix, score_docs_ctes, words_contain_sql
from verity.sources.tables import read_table


def _statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup_statuses(read_table(spark, base_dir, "status_stream"))


def _kept(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept statuses, each once: filtered before de-duplication (copies are
    identical), so only the kept few percent are shuffled."""
    return dedup_statuses(keyword_filter(read_table(spark, base_dir, "status_stream")))


def keyword_match_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statuses, keyword matches and kept statuses per exact language tag."""
    # Copies are identical: match first, so that no texts are shuffled to drop them.
    statuses = dedup_statuses(
        read_table(spark, base_dir, "status_stream").select(
            "status_id", "lang", names_keyword().alias("matched"), in_languages().alias("lang_ok")
        )
    )
    return statuses.groupBy("lang").agg(
        F.count(F.lit(1)).cast("bigint").alias("statuses"),
        F.sum(F.col("matched").cast("int")).cast("bigint").alias("matched"),
        F.sum((F.col("matched") & F.col("lang_ok")).cast("int")).cast("bigint").alias("kept"),
    )


def approx_distinct_accounts(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact statuses and estimated distinct accounts (HyperLogLog++) per language tag."""
    return _statuses(spark, base_dir).groupBy("lang").agg(
        F.count(F.lit(1)).cast("bigint").alias("statuses"),
        F.approx_count_distinct("account_id", rsd).cast("double").alias("accounts"),
    )


def _ranked(top: DataFrame, order) -> DataFrame:
    """Number the at most k rows of a top-k result from 1."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_matched_accounts(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Accounts contributing most statuses to the keyword-filtered feed.

    Counting is a partial aggregation, so an account holding a tenth of the
    feed is combined map-side; the ranking is a top-k, never a full sort.
    """
    kept = _kept(spark, base_dir)
    per_account = kept.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("matched"),
        F.max_by("account_handle", F.struct("created_at", "status_id")).alias("account_handle"),
    )
    order = [F.desc("matched"), F.asc("account_id")]
    top = per_account.orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "account_id", "account_handle", "matched")


def top_flagged_accounts(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Accounts whose keyword-matched statuses text-only naive Bayes flags most."""
    corpus = load_split_corpus(spark, base_dir, materialize=True)
    model = fit_variants(corpus, ["nb_simple"]).models["nb_simple"]
    kept = _kept(spark, base_dir)
    scored = score(model, kept, keep=("status_id", "account_id"))
    per_account = scored.groupBy("account_id").agg(
        F.sum(F.when(F.col("prediction") == 1.0, 1).otherwise(0)).cast("bigint").alias("flagged"),
        F.count(F.lit(1)).cast("bigint").alias("matched"),
    )
    order = [F.desc("flagged"), F.desc("matched"), F.asc("account_id")]
    top = per_account.orderBy(*order).limit(k)
    return _ranked(top, order).select(
        "rank", "account_id", "flagged", "matched", (F.col("flagged") / F.col("matched")).alias("flagged_share")
    )



def account_repost_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account among keyword-matched English statuses: how many it posted
    and what share are reposts, to tell sources from amplifiers."""
    kept = _kept(spark, base_dir)
    return kept.groupBy("account_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("matched"),
        F.sum(F.when(F.col("reposted_id").isNotNull(), 1).otherwise(0)).cast("bigint").alias("reposts"),
    ).withColumn("repost_share", F.col("reposts") / F.col("matched"))



def feed_flag_rate_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of posting (UTC), kept statuses and how many the text-only
    naive Bayes model flags, to spot bursts of suspect content."""
    corpus = load_split_corpus(spark, base_dir, materialize=True)
    model = fit_variants(corpus, ["nb_simple"]).models["nb_simple"]
    kept = _kept(spark, base_dir).withColumn("hour", utc_hour("created_at"))
    scored = score(model, kept, keep=("status_id", "hour"))
    return scored.groupBy("hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("matched"),
        F.sum(F.when(F.col("prediction") == 1.0, 1).otherwise(0)).cast("bigint").alias("flagged"),
    ).withColumn("flagged_share", F.col("flagged") / F.col("matched"))


def repost_cascades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per keyword-matched English status that is no repost itself: its text-only
    naive Bayes verdict, and how far it spread through reposts of any depth.

    Reposts are counted per root before the join, so a status that started a
    third of the feed is one row there.
    """
    corpus = load_split_corpus(spark, base_dir, materialize=True)
    model = fit_variants(corpus, ["nb_simple"]).models["nb_simple"]
    feed = read_table(spark, base_dir, "status_stream")
    links = dedup_statuses(feed.select("status_id", "reposted_id", "account_id", "created_at"))
    spread = repost_roots(links).groupBy("root").agg(
        F.count(F.lit(1)).alias("reposts"),
        F.count_distinct("account_id").alias("accounts"),
        F.max("steps").cast("int").alias("depth"),
        F.max("created_at").alias("last_repost_at"),
    )
    kept = _kept(spark, base_dir)
    parents = links.select(F.col("status_id").alias("reposted_id"))
    roots = kept.join(parents, "reposted_id", "left_anti")
    scored = score(model, roots, keep=("status_id", "account_id"))
    return scored.join(spread, F.col("status_id") == F.col("root"), "left").select(
        *scored.columns,
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("reposts", "accounts", "depth")),
        "last_repost_at",
    )


def feed_term_bursts(spark: SparkSession, base_dir: str, rise: float = 2.0) -> DataFrame:
    """Runs of days on which a term of English statuses was suddenly frequent."""
    english = dedup_statuses(read_table(spark, base_dir, "status_stream").where(in_languages()))
    found = english.select(utc_day("created_at").alias("date"), F.array_distinct(terms("text")).alias("terms"))
    # One row per day, so the driver can number them.
    days = sorted(tuple(r) for r in found.groupBy("date").count().collect())
    numbered = spark.createDataFrame([(date, i) for i, (date, _) in enumerate(days)], "date date, day int")
    counts = found.select("date", F.explode("terms").alias("term")).groupBy("term", "date").agg(F.count("*").alias("found"))
    bursts = term_bursts(counts.join(numbered, "date"), [n for _, n in days], rise)
    first, last = (numbered.select(F.col("day").alias(end), F.col("date").alias(f"{end}_day")) for end in ("first", "last"))
    return bursts.join(first, "first").join(last, "last").select("term", "first_day", "last_day", "statuses", "weight")


# Reference SQL (DuckDB) stating what each job returns; tests compare the jobs with it.

_STATUSES = "statuses AS (SELECT DISTINCT * FROM status_stream)"
_KEPT = f"kept AS (SELECT * FROM statuses WHERE lang = 'en' AND {words_contain_sql('text', 'worldnews')})"

KEYWORD_MATCH_COUNTS_SQL = f"""WITH {_STATUSES},
m AS (SELECT lang, {words_contain_sql('text', 'worldnews')} AS matched FROM statuses)
SELECT lang, count(*) AS statuses, count(*) FILTER (WHERE matched) AS matched,
  count(*) FILTER (WHERE matched AND lang = 'en') AS kept
FROM m GROUP BY lang"""

KEPT_STATUSES_SQL = f"""WITH {_STATUSES}, {_KEPT}
SELECT status_id, account_id, lang, text, created_at FROM kept"""

TOP_MATCHED_ACCOUNTS_SQL = f"""WITH {_STATUSES}, {_KEPT},
per AS (
  SELECT account_id, count(*) AS matched,
         first(account_handle ORDER BY created_at DESC, status_id DESC) AS account_handle
  FROM kept GROUP BY account_id
)
SELECT (row_number() OVER (ORDER BY matched DESC, account_id))::INTEGER AS rank, account_id, account_handle, matched
FROM per ORDER BY matched DESC, account_id LIMIT 10"""

# Kept statuses scored by text-only naive Bayes fitted on the corpus.
SCORED_STATUSES_SQL = (
    naive_bayes_prefix(("text",), False).rstrip("\n")
    + f",\n{_STATUSES},\n{_KEPT},\n"
    + ",\n".join(score_docs_ctes("kept", "status_id", "text"))
    + "\nSELECT k.status_id, k.account_id, v.prediction, v.p_positive FROM kept k JOIN doc_verdicts v ON v.doc_id = k.status_id"
)

TOP_FLAGGED_ACCOUNTS_SQL = f"""WITH scored AS ({SCORED_STATUSES_SQL}),
per AS (SELECT account_id, count(*) FILTER (WHERE prediction = 1.0) AS flagged, count(*) AS matched FROM scored GROUP BY account_id)
SELECT (row_number() OVER (ORDER BY flagged DESC, matched DESC, account_id))::INTEGER AS rank,
  account_id, flagged, matched, flagged / matched AS flagged_share
FROM per ORDER BY flagged DESC, matched DESC, account_id LIMIT 10"""

ACCOUNT_REPOST_SHARE_SQL = f"""WITH {_STATUSES}, {_KEPT}
SELECT account_id, count(*) AS matched, count(*) FILTER (WHERE reposted_id IS NOT NULL) AS reposts,
  count(*) FILTER (WHERE reposted_id IS NOT NULL) / count(*) AS repost_share
FROM kept GROUP BY account_id"""

FEED_FLAG_RATE_BY_HOUR_SQL = f"""WITH scored AS ({SCORED_STATUSES_SQL}),
hours AS (SELECT s.prediction, to_timestamp(floor(epoch_us(k.created_at) / 3600000000) * 3600) AS hour
          FROM scored s JOIN (SELECT DISTINCT status_id, created_at FROM status_stream) k USING (status_id))
SELECT hour, count(*) AS matched, count(*) FILTER (WHERE prediction = 1.0) AS flagged,
  count(*) FILTER (WHERE prediction = 1.0) / count(*) AS flagged_share
FROM hours GROUP BY hour"""

REPOST_CASCADES_SQL = f"""WITH RECURSIVE scored AS ({SCORED_STATUSES_SQL}),
feed AS (SELECT DISTINCT status_id, reposted_id, account_id, created_at FROM status_stream),
below AS (
  SELECT status_id AS root, status_id, account_id, created_at, 0 AS steps FROM feed
  WHERE reposted_id IS NULL OR reposted_id NOT IN (SELECT status_id FROM feed)
  UNION ALL
  SELECT b.root, f.status_id, f.account_id, f.created_at, b.steps + 1 FROM below b JOIN feed f ON f.reposted_id = b.status_id
)
SELECT s.status_id, s.account_id, s.prediction, s.p_positive, count(*) FILTER (WHERE steps > 0) AS reposts,
  count(DISTINCT b.account_id) FILTER (WHERE steps > 0) AS accounts, max(steps) AS depth,
  max(created_at) FILTER (WHERE steps > 0) AS last_repost_at
FROM scored s JOIN below b ON b.root = s.status_id GROUP BY ALL"""
