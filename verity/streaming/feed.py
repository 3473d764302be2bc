"""Status feed streams: keyword filter, topic forwarder and status scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verity.operators.feed import KEYWORDS, LANGUAGES, TOPIC, keyword_filter, topic_records
from verity.operators.models import score
from verity.streaming.sinks import deduplicated


def kept_statuses(
    statuses: DataFrame, languages=LANGUAGES, keywords=KEYWORDS, dedup_delay: str | None = None
) -> DataFrame:
    """Statuses in the wanted languages naming a keyword, each status id once.

    Copies of a status are identical, so the filter runs first and the
    de-duplication state holds only kept statuses.
    """
    return deduplicated(keyword_filter(statuses, languages, keywords), "status_id", delay=dedup_delay)


def filtered_statuses(
    statuses: DataFrame, languages=LANGUAGES, keywords=KEYWORDS, dedup_delay: str | None = None
) -> DataFrame:
    return kept_statuses(statuses, languages, keywords, dedup_delay).select("status_id", "account_id", "lang", "text", "created_at")


def forwarded_records(
    statuses: DataFrame, topic: str = TOPIC, languages=LANGUAGES, keywords=KEYWORDS, dedup_delay: str | None = None
) -> DataFrame:
    """Topic records of the kept statuses: (status_id, topic, key, value)."""
    return topic_records(kept_statuses(statuses, languages, keywords, dedup_delay), topic)


def all_records(statuses: DataFrame, topic: str = TOPIC, dedup_delay: str | None = None) -> DataFrame:
    """A topic record for every delivered status with text, each status id once."""
    return topic_records(deduplicated(statuses, "status_id", delay=dedup_delay), topic)


def for_topic_sink(records: DataFrame, fmt: str) -> DataFrame:
    """A message-bus sink takes only topic, key and value; file sinks keep the id."""
    return records.select("topic", "key", "value") if fmt == "kafka" else records


def scored_statuses(statuses: DataFrame, model: PipelineModel, dedup_delay: str | None = None) -> DataFrame:
    """Kept statuses scored by a text model loaded before the stream starts."""
    kept = kept_statuses(statuses, dedup_delay=dedup_delay)
    return score(model, kept, keep=("status_id", "account_id")).select(
        "status_id", "account_id", F.col("prediction"), F.col("p_positive")
    )
