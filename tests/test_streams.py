"""Streams give the batch result, whatever the batch cuts, across a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from verity.operators import requests as req
from verity.operators.feed import dedup_statuses, keyword_filter, topic_records
from verity.operators.models import fit_variants, score
from verity.plans.articles import load_split_corpus
from verity.sources.tables import stream_table
from verity.streaming import feed, requests
from verity.streaming.sinks import start


def _land(table_file: str, landing: str, name: str, parts: int, first: int, last: int) -> None:
    """Copy slices ``first..last-1`` of ``parts`` equal row slices of a table
    into the landing folder as separate files, in file order."""
    table = pq.read_table(table_file)
    size = -(-table.num_rows // parts)
    for i in range(first, last):
        pq.write_table(table.slice(i * size, size), os.path.join(landing, f"{name}-{i:03d}.parquet"))


def _run_in_two_parts(spark, source_file, name, build, scratch, schema):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "checkpoint")
    _land(source_file, landing, name, 6, 0, 3)
    q = start(build(stream_table(spark, landing, name, max_files_per_trigger=1)), sink, checkpoint)
    q.awaitTermination()
    _land(source_file, landing, name, 6, 3, 6)
    q = start(build(stream_table(spark, landing, name, max_files_per_trigger=2)), sink, checkpoint)
    q.awaitTermination()
    return spark.read.schema(schema).parquet(sink)


def _same(a, b):
    def rows(df):
        return sorted((tuple(r) for r in df.select(*a.columns).collect()), key=repr)

    return rows(a) == rows(b)


def test_keyword_forward_resumes_without_loss_or_repeats(spark, odd, scratch):
    schema = "status_id bigint, topic string, key string, value string"
    got = _run_in_two_parts(
        spark, f"{odd}/status_stream.parquet", "status_stream", feed.forwarded_records, scratch, schema
    )
    batch = topic_records(keyword_filter(dedup_statuses(spark.read.parquet(f"{odd}/status_stream.parquet"))))
    assert got.count() == got.select("status_id").distinct().count()
    assert _same(got, batch)


def test_routed_request_stream_equals_batch(spark, odd, sf001, scratch):
    models = fit_variants(load_split_corpus(spark, sf001), req.ROUTED_VARIANTS).models
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "checkpoint")
    source = f"{odd}/score_requests.parquet"
    for first, last, per_trigger in ((0, 2, 1), (2, 5, 2)):
        _land(source, landing, "score_requests", 5, first, last)
        stream = stream_table(spark, landing, "score_requests", max_files_per_trigger=per_trigger)
        requests.start_routed(stream, models, sink, checkpoint).awaitTermination()
    schema = "request_id bigint, variant string, reject_reason string, prediction double, p_positive double"
    got = spark.read.schema(schema).parquet(sink).select("request_id", "variant", "reject_reason", "prediction", "p_positive")
    batch = req.score_routed(req.validate_and_route(req.dedup_requests(spark.read.parquet(source))), models)
    assert got.count() == got.select("request_id").distinct().count()
    assert _same(got, batch)


@pytest.mark.parametrize("parts", [1, 4])
def test_status_scores_do_not_depend_on_batch_cuts(spark, sf001, scratch, parts):
    model = fit_variants(load_split_corpus(spark, sf001), ["nb_simple"]).models["nb_simple"]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land(f"{sf001}/status_stream.parquet", landing, "status_stream", parts, 0, parts)
    sink = os.path.join(scratch, "sink")
    q = start(
        feed.scored_statuses(stream_table(spark, landing, "status_stream", max_files_per_trigger=1), model),
        sink,
        os.path.join(scratch, "checkpoint"),
    )
    q.awaitTermination()
    got = spark.read.parquet(sink)
    kept = keyword_filter(dedup_statuses(spark.read.parquet(f"{sf001}/status_stream.parquet")))
    batch = score(model, kept, keep=("status_id", "account_id"))
    assert _same(got.select(*batch.columns), batch)


def test_topic_sink_records_carry_only_topic_key_value(spark):
    # Made-up statuses.
    rows = spark.createDataFrame(
        [(1, 7, "en", "#WorldNews now"), (2, 8, "en", None)], "status_id bigint, account_id bigint, lang string, text string"
    )
    records = topic_records(keyword_filter(rows))
    assert feed.for_topic_sink(records, "kafka").columns == ["topic", "key", "value"]
    assert feed.for_topic_sink(records, "parquet").columns == ["status_id", "topic", "key", "value"]
    assert [tuple(r) for r in records.collect()] == [(1, "Tweets", None, "#WorldNews now")]


def test_resumed_stream_job_keeps_its_models(spark, sf001, scratch):
    from verity.plans import streams

    root = os.path.join(scratch, "job")
    first = streams.stream_score(spark, sf001, root=root).collect()
    saved = os.path.getmtime(os.path.join(root, "models", "NaiveBayes", "metadata"))
    again = streams.stream_score(spark, sf001, root=root).collect()
    assert os.path.getmtime(os.path.join(root, "models", "NaiveBayes", "metadata")) == saved
    assert sorted(first) == sorted(again)


def test_routed_requests_as_one_streaming_plan(spark, sf001, scratch):
    models = fit_variants(load_split_corpus(spark, sf001), req.ROUTED_VARIANTS).models
    schema = "request_id bigint, variant string, reject_reason string, prediction double, p_positive double"
    source = f"{sf001}/score_requests.parquet"
    got = _run_in_two_parts(
        spark, source, "score_requests", lambda s: requests.routed_requests(s, models), scratch, schema
    )
    batch = req.score_routed(req.validate_and_route(req.dedup_requests(spark.read.parquet(source))), models)
    assert got.count() == got.select("request_id").distinct().count()
    assert _same(got, batch)


def test_stream_jobs_read_tables_stored_as_folders(spark, odd, scratch):
    from verity.plans import streams

    base = os.path.join(scratch, "tables")
    for name in ("status_stream", "score_requests", "real_news", "fake_news"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    got = streams.stream_keyword_forward(spark, base)
    batch = topic_records(keyword_filter(dedup_statuses(spark.read.parquet(f"{odd}/status_stream.parquet"))))
    assert _same(got, batch)
    routed = streams.stream_score_requests(spark, base)
    assert routed.count() == spark.read.parquet(f"{odd}/score_requests.parquet").select("request_id").distinct().count()


def test_forgetting_old_ids_keeps_each_status_once(spark, odd):
    from verity.plans import streams

    assert _same(streams.stream_keyword_filter(spark, odd, dedup_delay="2 days"), streams.stream_keyword_filter(spark, odd))
