"""Stream jobs over the feed and request tables of a base folder.

Each job reads its table folder as a file stream with the declared schema,
processes everything that has arrived (``availableNow``), appends to a file
sink with a checkpoint, and returns the sink's contents.  Run again with the
same folders, a job resumes from its checkpoint: new files are processed once
and nothing already written is repeated.

Copies are told by their id, and every id is remembered, unless ``dedup_delay``
(such as ``"2 days"``) says how late a copy can arrive: older ids are then forgotten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from verity.concurrency import map_concurrently
from verity.operators.feed import keyword_filter
from verity.operators.models import fit_variants, variant
from verity.operators.requests import ROUTED_VARIANTS
from verity.plans.articles import load_split_corpus
from verity.plans.feed import KEPT_STATUSES_SQL, SCORED_STATUSES_SQL
from verity.plans.requests import SCORED_REQUESTS_SQL
from verity.session import fresh_folder, prefer_rocksdb_state
from verity.sources.models import load_model, model_exists, save_model
from verity.sources.tables import is_directory, stream_table
from verity.streaming import feed, flags, requests
from verity.streaming.sinks import deduplicated, start, start_per_batch


@dataclass(frozen=True)
class StreamFolders:
    """Where one stream job keeps its output, checkpoint and models."""

    root: str

    @property
    def sink(self) -> str:
        return f"{self.root}/out"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def models(self) -> str:
        return f"{self.root}/models"


def _folders(spark: SparkSession, name: str, root: str | None) -> StreamFolders:
    prefer_rocksdb_state(spark)
    return StreamFolders(root or fresh_folder(spark, name))


def _run(df: DataFrame, folders: StreamFolders, schema: str) -> DataFrame:
    query = start(df, folders.sink, folders.checkpoint)
    query.awaitTermination()
    return df.sparkSession.read.schema(schema).parquet(folders.sink)


def _fit_and_save(spark: SparkSession, base_dir: str, names, model_dir: str) -> dict:
    """Models for a stream, each loaded once before it starts.

    A stream resumed from its folder loads the models saved there, so it goes
    on scoring with the models it started with; a new stream fits them on the
    corpus and saves them first.
    """
    paths = {name: f"{model_dir}/{variant(name).folder}" for name in names}
    missing = [name for name in names if not model_exists(spark, paths[name])]
    if missing:
        corpus = load_split_corpus(spark, base_dir, materialize=True)
        trained = fit_variants(corpus, missing)
        map_concurrently(lambda name: save_model(trained.models[name], paths[name]), missing)
    return map_concurrently(lambda name: load_model(paths[name]), names)


FILTERED_SCHEMA = "status_id bigint, account_id bigint, lang string, text string, created_at timestamp"
RECORD_SCHEMA = "status_id bigint, topic string, key string, value string"


def stream_keyword_filter(spark: SparkSession, base_dir: str, root: str | None = None, dedup_delay: str | None = None) -> DataFrame:
    """English statuses naming the keyword, read from the feed as a stream."""
    folders = _folders(spark, "stream_keyword_filter", root)
    statuses = stream_table(spark, base_dir, "status_stream")
    return _run(feed.filtered_statuses(statuses, dedup_delay=dedup_delay), folders, FILTERED_SCHEMA)


def stream_keyword_forward(
    spark: SparkSession,
    base_dir: str,
    root: str | None = None,
    sink_format: str = "parquet",
    sink_options: dict | None = None,
    dedup_delay: str | None = None,
) -> DataFrame:
    """Kept statuses forwarded as topic records (null key, text as value).

    By default the records go to a Parquet file sink under ``root`` and are
    returned.  With ``sink_format="kafka"`` and the producer options (for
    example ``kafka.bootstrap.servers``) they go to the topic named in each
    record instead, progress still checkpointed under ``root``; nothing is
    returned then.
    """
    folders = _folders(spark, "stream_keyword_forward", root)
    statuses = stream_table(spark, base_dir, "status_stream")
    records = feed.forwarded_records(statuses, dedup_delay=dedup_delay)
    if sink_format == "parquet":
        return _run(records, folders, RECORD_SCHEMA)
    query = start(feed.for_topic_sink(records, sink_format), None, folders.checkpoint, sink_format, sink_options)
    query.awaitTermination()
    return None


def stream_topic_records(spark: SparkSession, base_dir: str, root: str | None = None, dedup_delay: str | None = None) -> DataFrame:
    """Every delivered status with text as a topic record, no filter."""
    folders = _folders(spark, "stream_topic_records", root)
    statuses = stream_table(spark, base_dir, "status_stream")
    return _run(feed.all_records(statuses, dedup_delay=dedup_delay), folders, RECORD_SCHEMA)


def stream_score_statuses(spark: SparkSession, base_dir: str, root: str | None = None, dedup_delay: str | None = None) -> DataFrame:
    """Kept statuses scored on arrival by text-only naive Bayes."""
    folders = _folders(spark, "stream_score_statuses", root)
    model = _fit_and_save(spark, base_dir, ["nb_simple"], folders.models)["nb_simple"]
    statuses = stream_table(spark, base_dir, "status_stream")
    return _run(
        feed.scored_statuses(statuses, model, dedup_delay),
        folders,
        "status_id bigint, account_id bigint, prediction double, p_positive double",
    )


def stream_score(spark: SparkSession, base_dir: str, root: str | None = None, dedup_delay: str | None = None) -> DataFrame:
    """Every arriving request scored by the saved text-only naive Bayes model."""
    folders = _folders(spark, "stream_score", root)
    model = _fit_and_save(spark, base_dir, ["nb_simple"], folders.models)["nb_simple"]
    reqs = stream_table(spark, base_dir, "score_requests")
    return _run(
        requests.scored_requests(reqs, model, dedup_delay).select("request_id", "prediction", "p_positive"),
        folders,
        "request_id bigint, prediction double, p_positive double",
    )


def stream_score_requests(spark: SparkSession, base_dir: str, root: str | None = None, dedup_delay: str | None = None) -> DataFrame:
    """Arriving requests validated, routed and scored; rejects carry a reason."""
    folders = _folders(spark, "stream_score_requests", root)
    models = _fit_and_save(spark, base_dir, ROUTED_VARIANTS, folders.models)
    reqs = stream_table(spark, base_dir, "score_requests")
    requests.start_routed(reqs, models, folders.sink, folders.checkpoint, dedup_delay).awaitTermination()
    schema = "request_id bigint, variant string, reject_reason string, prediction double, p_positive double"
    if not is_directory(spark, folders.sink):
        return spark.createDataFrame([], schema)  # nothing has arrived yet
    return spark.read.schema(schema).parquet(folders.sink).select(*[c.split()[0] for c in schema.split(", ")])


def _batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Rows written per micro-batch, with their ``batch_id``."""
    schema += ", batch_id bigint"
    if not is_directory(spark, folder):
        return spark.createDataFrame([], schema)  # nothing has arrived yet
    return spark.read.schema(schema).parquet(folder)


def stream_flag_rate_by_hour(spark: SparkSession, base_dir: str, root: str | None = None, dedup_delay: str | None = None) -> DataFrame:
    """The share of kept statuses flagged as fake per hour, as it stands so far.

    Each micro-batch writes the hours it changes, so an hour shows before it is
    over and is corrected when late statuses arrive.
    """
    folders = _folders(spark, "stream_flag_rate_by_hour", root)
    model = _fit_and_save(spark, base_dir, ["nb_simple"], folders.models)["nb_simple"]
    hours = flags.hourly_flags(stream_table(spark, base_dir, "status_stream"), model, dedup_delay)
    start_per_batch(hours, folders.sink, folders.checkpoint, output_mode="update").awaitTermination()
    schema = "hour timestamp, matched bigint, flagged bigint, late bigint, late_flagged bigint"
    return flags.current_hours(_batches(spark, folders.sink, schema))


def stream_account_alerts(
    spark: SparkSession, base_dir: str, root: str | None = None, min_flagged: int = 3, window_seconds: int = 3600
) -> DataFrame:
    """Alerts on accounts that post ``min_flagged`` flagged statuses within the window.

    Kept statuses that arrive too late to count go to the table ``late`` below ``root``.
    """
    folders = _folders(spark, "stream_account_alerts", root)
    model = _fit_and_save(spark, base_dir, ["nb_simple"], folders.models)["nb_simple"]
    statuses = stream_table(spark, base_dir, "status_stream")
    late = deduplicated(keyword_filter(statuses).where(flags.too_late()), "status_id")
    late = start(late, f"{folders.root}/late", f"{folders.root}/late-checkpoint")
    alerts = flags.account_alerts(statuses, model, min_flagged, window_seconds)
    start_per_batch(alerts, folders.sink, folders.checkpoint).awaitTermination()
    late.awaitTermination()
    return flags.current_alerts(_batches(spark, folders.sink, flags.ALERT_SCHEMA))


def stream_repost_verdicts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Reposts of kept statuses with the verdict of the status they repeat."""
    folders = _folders(spark, "stream_repost_verdicts", root)
    model = _fit_and_save(spark, base_dir, ["nb_simple"], folders.models)["nb_simple"]
    originals, reposts = (stream_table(spark, base_dir, "status_stream") for _ in range(2))
    schema = (
        "status_id bigint, account_id bigint, original_id bigint, original_account_id bigint,"
        " prediction double, p_positive double, delay_seconds bigint"
    )
    return _run(flags.repost_verdicts(originals, reposts, model), folders, schema)


# Reference SQL (DuckDB): the final sink contents equal these batch results.

STREAM_KEYWORD_FILTER_SQL = KEPT_STATUSES_SQL

STREAM_KEYWORD_FORWARD_SQL = f"""WITH k AS ({KEPT_STATUSES_SQL})
SELECT status_id, 'Tweets' AS topic, CAST(NULL AS VARCHAR) AS key, text AS value FROM k"""

STREAM_TOPIC_RECORDS_SQL = """SELECT DISTINCT status_id, 'Tweets' AS topic, CAST(NULL AS VARCHAR) AS key, text AS value
FROM status_stream WHERE text IS NOT NULL"""

STREAM_SCORE_SQL = SCORED_REQUESTS_SQL

STREAM_SCORE_STATUSES_SQL = SCORED_STATUSES_SQL

_FLAGGED_FEED = f"""scored AS ({SCORED_STATUSES_SQL}),
feed AS (SELECT DISTINCT * FROM status_stream),
judged AS (SELECT f.*, s.prediction, s.p_positive FROM scored s JOIN feed f ON f.status_id = s.status_id)"""

STREAM_FLAG_RATE_BY_HOUR_SQL = f"""WITH {_FLAGGED_FEED},
hours AS (
  SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS hour, prediction = 1.0 AS flag,
    received_at >= time_bucket(INTERVAL 1 HOUR, created_at) + INTERVAL 1 HOUR AS is_late FROM judged
)
SELECT hour, count(*) AS matched, count(*) FILTER (WHERE flag) AS flagged, count(*) FILTER (WHERE flag) / count(*) AS flagged_share,
  count(*) FILTER (WHERE is_late) AS late, avg(flag::INTEGER) FILTER (WHERE NOT is_late) AS first_share
FROM hours GROUP BY hour"""

STREAM_ACCOUNT_ALERTS_SQL = f"""WITH {_FLAGGED_FEED},
flags AS (SELECT account_id, created_at AS posted FROM judged WHERE prediction = 1.0 AND received_at - created_at <= INTERVAL 72 HOUR),
found AS (
  SELECT *, (SELECT count(*) FROM flags g WHERE g.account_id = f.account_id AND g.posted <= f.posted AND g.posted > f.posted - INTERVAL 1 HOUR) AS n FROM flags f
),
triggers AS (
  SELECT *, coalesce(posted - lag(posted) OVER (PARTITION BY account_id ORDER BY posted) > INTERVAL 1 HOUR, false)::INTEGER AS is_new FROM found WHERE n >= 3
),
numbered AS (SELECT *, sum(is_new) OVER (PARTITION BY account_id ORDER BY posted) AS alert FROM triggers)
SELECT account_id, min(posted) AS started_at, max(posted) AS ended_at, count(*) AS triggers, max(n) AS peak
FROM numbered GROUP BY account_id, alert"""

STREAM_REPOST_VERDICTS_SQL = f"""WITH {_FLAGGED_FEED}
SELECT r.status_id, r.account_id, o.status_id AS original_id, o.account_id AS original_account_id, o.prediction, o.p_positive,
  (epoch_us(r.created_at) - epoch_us(o.created_at)) // 1000000 AS delay_seconds
FROM feed r JOIN judged o ON o.status_id = r.reposted_id AND r.status_id <> o.status_id
WHERE r.created_at BETWEEN o.created_at AND o.created_at + INTERVAL 7 DAY
  AND r.received_at - r.created_at <= INTERVAL 72 HOUR AND o.received_at - o.created_at <= INTERVAL 72 HOUR"""
