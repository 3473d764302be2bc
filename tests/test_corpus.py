"""Corpus building, the split, and the approximate reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from verity.functions.text import terms, tokenize
from verity.operators.corpus import labelled_corpus, with_split
from verity.plans import corpus as corpus_jobs
from verity.plans import feed as feed_jobs
from verity.plans.articles import load_corpus

SCHEMA = "article_id bigint, title string, text string, subject string, date string"


def test_corpus_keeps_one_row_per_id_and_reprints(spark):
    # Invented articles: id 1 repeated exactly, id 2 reprints id 1's text.
    real = spark.createDataFrame(
        [(1, "t", "same text", "s", "d"), (1, "t", "same text", "s", "d"), (2, "u", "same text", None, None)], SCHEMA
    )
    fake = spark.createDataFrame([(3, None, None, None, None)], SCHEMA)
    rows = sorted(labelled_corpus(real, fake).collect())
    assert [(r["id"], r["target"]) for r in rows] == [(1, 0), (2, 0), (3, 1)]


def test_split_depends_on_id_alone(spark, sf001):
    corpus = load_corpus(spark, sf001)
    a = with_split(corpus).select("id", "is_train")
    b = with_split(corpus.repartition(7).sortWithinPartitions(F.rand(3))).select("id", "is_train")
    assert a.exceptAll(b).count() == 0
    share = a.agg(F.avg(F.col("is_train").cast("double"))).first()[0]
    assert 0.6 < share < 0.8


def test_vocabulary_survives_repartitioning(spark, sf001):
    from verity.plans.features import fit_vocabulary

    train = with_split(load_corpus(spark, sf001)).filter("is_train")
    assert fit_vocabulary(train, "text", 50, 2) == fit_vocabulary(train.repartition(5), "text", 50, 2)


def test_approx_distinct_terms_within_five_percent(spark, sf001):
    got = {r["target"]: r for r in corpus_jobs.approx_distinct_terms(spark, sf001).collect()}
    exact = (
        load_corpus(spark, sf001)
        .select("target", F.explode(terms("text")).alias("t"))
        .groupBy("target")
        .agg(F.countDistinct("t").alias("n"))
        .collect()
    )
    articles = {r["target"]: r["count"] for r in load_corpus(spark, sf001).groupBy("target").count().collect()}
    for r in exact:
        assert abs(got[r["target"]]["distinct_terms"] - r["n"]) <= 0.05 * r["n"]
        assert got[r["target"]]["articles"] == articles[r["target"]]


def test_token_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r["target"]: r for r in corpus_jobs.token_count_quantiles(spark, sf001).collect()}
    sizes = load_corpus(spark, sf001).select("target", F.size(terms("text")).alias("n")).collect()
    for target in (0, 1):
        values = sorted(r["n"] for r in sizes if r["target"] == target)
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[target][col]
            assert v in values
            assert sum(1 for x in values if x < v) <= q * n + 0.01 * n
            assert sum(1 for x in values if x <= v) >= q * n - 0.01 * n
        assert got[target]["p50"] <= got[target]["p90"] <= got[target]["p99"]


def test_approx_top_terms_bounds(spark, sf001):
    got = {r["term"]: r["cf_estimate"] for r in corpus_jobs.approx_top_terms(spark, sf001).collect()}
    cf = {
        r["t"]: r["count"]
        for r in load_corpus(spark, sf001).select(F.explode(terms("text")).alias("t")).groupBy("t").count().collect()
    }
    total = sum(cf.values())
    kth = sorted(cf.values(), reverse=True)[19]
    assert len(got) == 20
    for term, est in got.items():
        assert abs(est - cf[term]) <= 0.001 * total
        assert cf[term] >= kth - 0.002 * total
    for term, c in cf.items():
        if c > kth + 0.002 * total:
            assert term in got


def test_approx_distinct_accounts_within_five_percent(spark, sf001):
    got = {r["lang"]: r for r in feed_jobs.approx_distinct_accounts(spark, sf001).collect()}
    statuses = spark.read.parquet(f"{sf001}/status_stream.parquet").dropDuplicates(["status_id"])
    for r in statuses.groupBy("lang").agg(F.countDistinct("account_id").alias("n"), F.count("*").alias("s")).collect():
        assert abs(got[r["lang"]]["accounts"] - r["n"]) <= 0.05 * r["n"]
        assert got[r["lang"]]["statuses"] == r["s"]


def test_keyword_matches_whole_tokens_only(spark):
    from verity.operators.feed import keyword_filter

    # Invented status texts.
    rows = [
        (1, "en", "#WorldNews today"),
        (2, "en", "WORLDNEWS!"),
        (3, "en", "worldnews_live"),
        (4, "en", "#worldnews2026"),
        (5, "en", "worldnewsdaily and world news"),
        (6, "EN", "worldnews"),
        (7, None, "worldnews"),
        (8, "en", None),
        (9, "en-GB", "(worldnews)"),
        (10, "en", "(worldnews)"),
    ]
    df = spark.createDataFrame(rows, "status_id bigint, lang string, text string")
    kept = sorted(r[0] for r in keyword_filter(df).select("status_id").collect())
    assert kept == [1, 2, 10]
    assert df.select(tokenize("text")).count() == len(rows)


def test_test_rows_never_affect_fitted_state(spark, sf001):
    """Rewriting every held-out article leaves vocabularies, weights, subjects
    and class counts unchanged, and changes only those articles' features."""
    from verity.operators.features import fit_features
    from verity.plans.features import featurized

    corpus = with_split(load_corpus(spark, sf001))
    # Made-up replacement text for the held-out rows.
    changed = corpus.withColumn(
        "text", F.when(F.col("is_train"), F.col("text")).otherwise(F.lit("budget budget zzzz"))
    ).withColumn("subject", F.when(F.col("is_train"), F.col("subject")).otherwise(F.lit("Elsewhere")))
    a = fit_features(corpus.filter("is_train"))
    b = fit_features(changed.filter("is_train"))
    assert a == b
    before = featurized(corpus, a).select("id", "is_train", F.col("text_tfidf").cast("string").alias("v"))
    after = featurized(changed, b).select("id", F.col("text_tfidf").cast("string").alias("w"))
    moved = before.join(after, "id").filter(F.col("v") != F.col("w"))
    assert moved.filter(F.col("is_train")).count() == 0


def test_sources_rewritten_in_place_give_new_results(spark, scratch):
    from verity.plans.articles import materialized_corpus
    from verity.sources.tables import ARTICLE_SCHEMA

    def write(text: str) -> None:
        for number, name in enumerate(("real_news", "fake_news")):
            row = spark.createDataFrame([(number, "t", text, "s", "d")], ARTICLE_SCHEMA)
            row.write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")

    for text in ("old", "new"):
        write(text)
        spark.catalog.refreshByPath(scratch)
        assert {r.text for r in materialized_corpus(spark, scratch).collect()} == {text}


def test_measures_are_taken_before_the_shuffle(spark, sf001):
    from verity.plans import corpus, text

    for job in (corpus.token_length_by_label, corpus.token_count_quantiles, text.token_counts):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        deduplicated = plan[plan.index("Aggregate [id") :].splitlines()[0]
        assert "text" not in deduplicated


def test_subjects_are_numbered_across_partitions(spark, sf001):
    from verity.plans.features import subject_index

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = subject_index(spark, sf001).orderBy("subject_idx").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.subject_idx for r in rows] == list(range(len(rows))) and len(rows) > 1
    assert rows == sorted(rows, key=lambda r: (-r.articles, r.subject))
