"""Request streams: score submissions as they arrive, routed or with one model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from verity.operators import requests as req
from verity.operators.models import score
from verity.streaming.sinks import deduplicated, start_per_batch


def scored_requests(requests: DataFrame, model: PipelineModel, dedup_delay: str | None = None) -> DataFrame:
    """Every request scored by one text model, each request id once."""
    rows = req.request_articles(deduplicated(requests, "request_id", delay=dedup_delay))
    return score(model, rows, keep=("request_id",))


def routed_requests(requests: DataFrame, models: dict[str, PipelineModel], dedup_delay: str | None = None) -> DataFrame:
    """Validated, routed and scored requests: one verdict or reject reason each.

    As one streaming plan, each branch of the routing keeps its own copy of
    the de-duplication state; ``start_routed`` avoids that.
    """
    checked = req.validate_and_route(deduplicated(requests, "request_id", delay=dedup_delay))
    return req.score_routed(checked, models)


def start_routed(
    requests: DataFrame,
    models: dict[str, PipelineModel],
    sink_path: str,
    checkpoint: str,
    dedup_delay: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate, route and score arriving requests batch by batch.

    De-duplication runs once in the stream; each micro-batch is then routed
    and every request scored once by its model, verdicts and rejects written
    together.
    """
    unique = deduplicated(requests, "request_id", delay=dedup_delay)
    return start_per_batch(
        unique,
        sink_path,
        checkpoint,
        lambda batch: req.score_routed(req.validate_and_route(batch), models),
        available_now=available_now,
    )
