"""Physical plans keep the properties that matter on large clusters."""

from __future__ import annotations

from pyspark.sql import functions as F

from verity.functions.text import terms
from verity.operators.vocabulary import term_document_stats, top_terms
from verity.plans import corpus, feed, requests
from verity.plans.articles import load_corpus, load_split_corpus


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_aggregates_map_side_before_its_shuffle(spark, sf001):
    plan = _plan(load_corpus(spark, sf001))
    assert "partial_first" in plan
    assert plan.count("Exchange") == 1


def test_term_statistics_take_one_shuffle_and_read_only_text(spark, sf001):
    train = load_split_corpus(spark, sf001, materialize=True).filter("is_train")
    stats = term_document_stats(train, "id", {"text": terms("text")})
    plan = _plan(stats)
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan and "partial_sum" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "text" in scan and "title" not in scan and "subject" not in scan


def test_rankings_are_top_k(spark, sf001):
    stats = term_document_stats(load_corpus(spark, sf001), "id", {"text": terms("text")})
    assert "TakeOrderedAndProject" in _plan(top_terms(stats, 10, 2))
    assert "TakeOrderedAndProject" in _plan(feed.top_matched_accounts(spark, sf001))


def test_counts_prune_columns_at_the_scan(spark, sf001):
    plan = _plan(corpus.corpus_count(spark, sf001))
    for line in plan.splitlines():
        if "FileScan parquet" in line:
            assert "ReadSchema: struct<article_id:bigint>" in line


def test_keyword_filter_runs_before_status_dedup(spark, sf001):
    plan = _plan(feed.top_matched_accounts(spark, sf001))
    scan_side = plan[plan.index("partial_first"):]
    assert "arrays_overlap" in scan_side


def test_no_cross_joins(spark, sf001):
    for df in (
        corpus.corpus_profile(spark, sf001),
        corpus.reprint_groups(spark, sf001),
        requests.request_union(spark, sf001),
        feed.keyword_match_counts(spark, sf001),
    ):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_text_functions_stay_in_the_jvm(spark, sf001):
    df = load_corpus(spark, sf001).select(terms("text").alias("t"), F.size(terms("title")).alias("n"))
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The stop-word test is a hash-set lookup, not a scan of the list.
    assert "INSET" in df._jdf.queryExecution().optimizedPlan().toString()
