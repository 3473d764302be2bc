"""Corpus jobs: labelling, counts, previews, split, profiles and term statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verity.functions.text import is_blank, remove_stop_words, terms, tokenize
from verity.operators.corpus import labelled_corpus as union_and_label
from verity.operators.corpus import preview
from verity.operators.vocabulary import term_document_stats
from verity.plans.articles import load_corpus, load_measures, load_split_corpus
from verity.plans.sql_common import blank_sql, terms_sql, with_corpus, words_sql
from verity.session import fresh_folder
from verity.sources.tables import read_table


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def labelled_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real (0) and fake (1) articles in one table, one row per article id."""
    return load_corpus(spark, base_dir)


def distinct_subjects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct subject values, compared exactly; null is one value."""
    return load_corpus(spark, base_dir).select("subject").distinct()


def corpus_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles in the corpus, and how many come from each source."""
    return load_corpus(spark, base_dir).agg(
        F.count(F.lit(1)).cast("bigint").alias("articles"),
        _count_if(F.col("target") == 0).alias("real"),
        _count_if(F.col("target") == 1).alias("fake"),
    )


def corpus_preview(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The n articles with the smallest ids; only these are fetched with their texts."""
    first = preview(load_measures(spark, base_dir), n).select(F.col("id").alias("article_id"))
    real, fake = (read_table(spark, base_dir, name).join(F.broadcast(first), "article_id") for name in ("real_news", "fake_news"))
    return preview(union_and_label(real, fake), n)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training or held-out part of every article, by a hash of its id."""
    return load_split_corpus(spark, base_dir).select("id", "target", "is_train")


def subject_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real and fake articles per subject, with the fake share."""
    counts = load_corpus(spark, base_dir).groupBy("subject").agg(
        _count_if(F.col("target") == 0).alias("real"),
        _count_if(F.col("target") == 1).alias("fake"),
    )
    return counts.withColumn("fake_share", F.col("fake") / (F.col("real") + F.col("fake")))


def corpus_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation report per label: rows, missing or blank fields, subjects, reprints.

    A reprint is a row whose non-blank text also occurs in another row.  Texts
    are grouped by their SHA-256 digest with per-label counts, so a text held
    by a third of the corpus is combined map-side and no join is needed.
    """
    corpus = load_measures(
        spark,
        base_dir,
        subject=F.col("subject"),
        null_title=F.col("title").isNull(),
        null_date=F.col("date").isNull(),
        digest=F.when(~is_blank("text"), F.sha2("text", 256)),
    )
    profile = corpus.groupBy("target").agg(
        F.count(F.lit(1)).cast("bigint").alias("articles"),
        _count_if(F.col("null_title")).alias("null_title"),
        _count_if(F.col("digest").isNull()).alias("blank_text"),
        _count_if(F.col("subject").isNull()).alias("null_subject"),
        _count_if(F.col("null_date")).alias("null_date"),
        F.countDistinct("subject").cast("bigint").alias("subjects"),
    )
    by_text = (
        corpus.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.count(F.lit(1)).alias("n"),
            _count_if(F.col("target") == 0).alias("n0"),
            _count_if(F.col("target") == 1).alias("n1"),
        )
        .filter(F.col("n") >= 2)
        .agg(F.sum("n0").alias("r0"), F.sum("n1").alias("r1"))
    )
    reprinted = by_text.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("target"), F.coalesce("r0", F.lit(0)).alias("reprinted")),
                F.struct(F.lit(1).alias("target"), F.coalesce("r1", F.lit(0)).alias("reprinted")),
            )
        ).alias("r")
    ).select("r.target", F.col("r.reprinted").cast("bigint").alias("reprinted"))
    # Both sides hold at most two rows.
    return profile.join(F.broadcast(reprinted), "target", "left").select(
        "target", "articles", "null_title", "blank_text", "null_subject", "null_date", "subjects",
        F.coalesce("reprinted", F.lit(0).cast("bigint")).alias("reprinted"),
    )


def token_length_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Article length in tokens, before and after stop words, per label."""
    w = tokenize("text")
    sized = load_measures(spark, base_dir, word_count=F.size(w), tokens=F.size(remove_stop_words(w, case_sensitive=True)))
    return sized.groupBy("target").agg(
        F.count(F.lit(1)).cast("bigint").alias("articles"),
        F.avg("word_count").alias("mean_word_count"),
        F.avg("tokens").alias("mean_tokens"),
        F.max("tokens").cast("int").alias("max_tokens"),
        _count_if(F.col("tokens") == 0).alias("empty_articles"),
    )


def class_term_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label and term over training articles: occurrences (cf) and articles (df)."""
    train = load_split_corpus(spark, base_dir).filter(F.col("is_train"))
    stats = term_document_stats(train, "id", {"text": terms("text")}, group_cols=["target"])
    return stats.select("target", "term", "cf", "df")


def approx_distinct_terms(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct terms per label (HyperLogLog++), exact article counts.

    One pass: each article contributes its terms to the sketch and marks its
    first position (or a null for an empty article) for the article count.
    """
    corpus = load_corpus(spark, base_dir).select("target", F.posexplode_outer(terms("text")).alias("pos", "term"))
    return corpus.groupBy("target").agg(
        _count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("articles"),
        F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms"),
    )


def token_count_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of tokens per article, per label."""
    sized = load_measures(spark, base_dir, tokens=F.size(terms("text")))
    q = F.percentile_approx("tokens", [0.5, 0.9, 0.99], accuracy)
    return (
        sized.groupBy("target")
        .agg(F.count(F.lit(1)).cast("bigint").alias("articles"), q.alias("q"))
        .select(
            "target",
            "articles",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def approx_top_terms(
    spark: SparkSession, base_dir: str, k: int = 20, tracked: int = 10000, groups: int = 64
) -> DataFrame:
    """The k most frequent text terms with estimated counts, in bounded memory.

    Terms are split into ``groups`` disjoint hash groups, each summarised by a
    frequent-items sketch of at most ``tracked`` items; the sketches of a group
    merge in their own task, so no single task merges every partial.  A term
    in the global top k is in the top k of its group, so the global answer is
    the top k of the groups' candidates; each estimate is within the error of
    its group's sketch, which sees no more than the whole corpus.
    """
    exploded = load_corpus(spark, base_dir).select(F.explode(terms("text")).alias("term"))
    group = F.pmod(F.xxhash64("term"), F.lit(groups))
    per_group = exploded.groupBy(group.alias("g")).agg(F.expr(f"approx_top_k(term, {k}, {tracked})").alias("top"))
    candidates = per_group.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("bigint").alias("cf_estimate")
    )
    return candidates.orderBy(F.desc("cf_estimate"), F.asc("term")).limit(k)


def term_lift(spark: SparkSession, base_dir: str, k: int = 20, min_df: int = 2) -> DataFrame:
    """Terms most indicative of each label over training articles.

    log_odds = ln((cf_fake + 1) / (T_fake + V)) - ln((cf_real + 1) / (T_real + V)),
    where T is a label's total term count and V the number of distinct terms
    (add-one smoothing).  Terms must occur in at least ``min_df`` training
    articles.  The k highest (direction 'fake') and k lowest (direction
    'real') are returned, ranked from 1; ties go to the smaller term.
    """
    train = load_split_corpus(spark, base_dir).filter(F.col("is_train"))
    stats = term_document_stats(train, "id", {"text": terms("text")}, group_cols=["target"])
    per_term = stats.groupBy("term").agg(
        F.sum(F.when(F.col("target") == 0, F.col("cf")).otherwise(0)).cast("bigint").alias("real_count"),
        F.sum(F.when(F.col("target") == 1, F.col("cf")).otherwise(0)).cast("bigint").alias("fake_count"),
        F.sum("df").cast("bigint").alias("articles"),
    )
    folder = fresh_folder(spark, "term_lift")  # read three times below
    per_term.write.parquet(folder)
    per_term = spark.read.schema("term string, real_count bigint, fake_count bigint, articles bigint").parquet(folder)
    # Three scalars: the label totals and the number of distinct terms.
    totals = per_term.agg(
        F.sum("real_count").alias("t0"), F.sum("fake_count").alias("t1"), F.count(F.lit(1)).alias("v")
    ).first()
    t0, t1, v = int(totals["t0"] or 0), int(totals["t1"] or 0), int(totals["v"] or 0)
    lift = F.log((F.col("fake_count") + 1) / F.lit(t1 + v)) - F.log((F.col("real_count") + 1) / F.lit(t0 + v))
    scored = per_term.filter(F.col("articles") >= min_df).withColumn("log_odds", lift)
    parts = []
    for direction, order in (("fake", F.desc("log_odds")), ("real", F.asc("log_odds"))):
        top = scored.orderBy(order, F.asc("term")).limit(k)
        rank = F.row_number().over(Window.orderBy(order, F.asc("term"))).cast("int")
        parts.append(top.select(F.lit(direction).alias("direction"), rank.alias("rank"), "term", "real_count", "fake_count", "log_odds"))
    return parts[0].unionByName(parts[1])


def reprint_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-blank texts carried by two or more articles: how many, under which
    labels, and whether the labels conflict.  One row per shared text,
    identified by its SHA-256 digest and smallest article id."""
    digest = F.when(~is_blank("text"), F.sha2("text", 256))
    corpus = load_measures(spark, base_dir, text_digest=digest).filter(F.col("text_digest").isNotNull())
    groups = corpus.groupBy("text_digest").agg(
        F.count(F.lit(1)).cast("bigint").alias("articles"),
        _count_if(F.col("target") == 0).alias("real"),
        _count_if(F.col("target") == 1).alias("fake"),
        F.min("id").alias("first_id"),
    )
    return groups.filter(F.col("articles") >= 2).withColumn(
        "label_conflict", (F.col("real") > 0) & (F.col("fake") > 0)
    )


# Reference SQL (DuckDB, over views named after the tables) stating what each
# job returns; tests compare the jobs with it.

LABELLED_CORPUS_SQL = with_corpus() + "SELECT id, title, text, subject, date, target FROM corpus"

DISTINCT_SUBJECTS_SQL = with_corpus() + "SELECT DISTINCT subject FROM corpus"

CORPUS_COUNT_SQL = with_corpus() + """SELECT count(*) AS articles,
  count(*) FILTER (WHERE target = 0) AS real, count(*) FILTER (WHERE target = 1) AS fake FROM corpus"""

CORPUS_PREVIEW_SQL = with_corpus() + "SELECT id, title, text, subject, date, target FROM corpus ORDER BY id LIMIT 10"

TRAIN_TEST_SPLIT_SQL = with_corpus() + "SELECT id, target, is_train FROM split"

SUBJECT_LABEL_COUNTS_SQL = with_corpus() + """SELECT subject,
  count(*) FILTER (WHERE target = 0) AS real, count(*) FILTER (WHERE target = 1) AS fake,
  count(*) FILTER (WHERE target = 1) / count(*) AS fake_share
FROM corpus GROUP BY subject"""

CORPUS_PROFILE_SQL = with_corpus(
    "copies AS (SELECT *, count(*) OVER (PARTITION BY text) AS n FROM corpus)"
) + f"""SELECT target, count(*) AS articles,
  count(*) FILTER (WHERE title IS NULL) AS null_title,
  count(*) FILTER (WHERE {blank_sql('text')}) AS blank_text,
  count(*) FILTER (WHERE subject IS NULL) AS null_subject,
  count(*) FILTER (WHERE date IS NULL) AS null_date,
  count(DISTINCT subject) AS subjects,
  count(*) FILTER (WHERE NOT {blank_sql('text')} AND n >= 2) AS reprinted
FROM copies GROUP BY target"""

TOKEN_LENGTH_BY_LABEL_SQL = with_corpus(
    f"sized AS (SELECT target, len({words_sql('text')}) AS word_count, len({terms_sql('text')}) AS tokens FROM corpus)"
) + """SELECT target, count(*) AS articles, avg(word_count) AS mean_word_count, avg(tokens) AS mean_tokens,
  max(tokens)::INTEGER AS max_tokens, count(*) FILTER (WHERE tokens = 0) AS empty_articles
FROM sized GROUP BY target"""

CLASS_TERM_STATS_SQL = with_corpus(
    f"t AS (SELECT id, target, unnest({terms_sql('text')}) AS term FROM split WHERE is_train)"
) + "SELECT target, term, count(*) AS cf, count(DISTINCT id) AS df FROM t GROUP BY target, term"


TERM_LIFT_SQL = with_corpus(
    f"t AS (SELECT id, target, unnest({terms_sql('text')}) AS term FROM split WHERE is_train)",
    """per_term AS (SELECT term, count(*) FILTER (WHERE target = 0) AS real_count,
  count(*) FILTER (WHERE target = 1) AS fake_count, count(DISTINCT id) AS articles FROM t GROUP BY term)""",
    "totals AS (SELECT sum(real_count) AS t0, sum(fake_count) AS t1, count(*) AS v FROM per_term)",
    """scored AS (SELECT p.*, ln((fake_count + 1.0) / (t1 + v)) - ln((real_count + 1.0) / (t0 + v)) AS log_odds
  FROM per_term p, totals WHERE articles >= 2)""",
) + """SELECT * FROM (
  SELECT 'fake' AS direction, (row_number() OVER (ORDER BY log_odds DESC, term))::INTEGER AS rank,
         term, real_count, fake_count, log_odds FROM scored ORDER BY log_odds DESC, term LIMIT 20)
UNION ALL SELECT * FROM (
  SELECT 'real' AS direction, (row_number() OVER (ORDER BY log_odds ASC, term))::INTEGER AS rank,
         term, real_count, fake_count, log_odds FROM scored ORDER BY log_odds ASC, term LIMIT 20)"""

REPRINT_GROUPS_SQL = with_corpus() + f"""SELECT sha256(text) AS text_digest, count(*) AS articles,
  count(*) FILTER (WHERE target = 0) AS real, count(*) FILTER (WHERE target = 1) AS fake, min(id) AS first_id,
  count(*) FILTER (WHERE target = 0) > 0 AND count(*) FILTER (WHERE target = 1) > 0 AS label_conflict
FROM corpus WHERE NOT {blank_sql('text')} GROUP BY sha256(text) HAVING count(*) >= 2"""
