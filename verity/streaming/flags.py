"""What the feed's flagged statuses add up to while they arrive: hourly shares,
alerts on accounts, and reposts of judged statuses.

A status older than ``late_after`` on arrival is too late for alerts and reposts.  As
others come in the order of ``received_at``, up to ``disorder``, a watermark that far
behind the newest ``created_at`` only passes statuses that are too late anyway, so
what lies behind it can be forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from verity.functions.time import utc_hour
from verity.operators.feed import keyword_filter
from verity.operators.models import score
from verity.streaming.feed import kept_statuses

LATE_AFTER = "72 hours"
DISORDER = "1 hour"
MICROS = 1_000_000
HOUR = 3600 * MICROS


def too_late(late_after: str = LATE_AFTER) -> Column:
    return F.col("received_at") > F.col("created_at") + F.expr(f"INTERVAL {late_after}")


def on_time(statuses: DataFrame, late_after: str = LATE_AFTER, disorder: str = DISORDER) -> DataFrame:
    """Statuses that are not too late, with a watermark on ``created_at``."""
    return statuses.where(~too_late(late_after)).withWatermark("created_at", f"{late_after} {disorder}")


# Hourly shares


def hourly_flags(statuses: DataFrame, model: PipelineModel, dedup_delay: str | None = None) -> DataFrame:
    """Kept and flagged statuses per hour of posting, and how many of each came after its end.

    However late a status comes, it counts for its hour: the state has a row per
    hour, which is never dropped.
    """
    scored = score(model, kept_statuses(statuses, dedup_delay=dedup_delay), keep=("created_at", "received_at"))
    hour, flagged = utc_hour("created_at"), F.col("prediction") == 1.0
    late = F.col("received_at") >= hour + F.expr("INTERVAL 1 HOUR")
    return scored.groupBy(hour.alias("hour")).agg(
        F.count("*").alias("matched"),
        F.count_if(flagged).alias("flagged"),
        F.count_if(late).alias("late"),
        F.count_if(late & flagged).alias("late_flagged"),
    )


def current_hours(written: DataFrame) -> DataFrame:
    """The newest figures of each hour from all that ``written`` holds, by ``batch_id``."""
    figures = F.struct("matched", "flagged", "late", "late_flagged")
    newest = written.groupBy("hour").agg(F.max_by(figures, "batch_id").alias("now")).select("hour", "now.*")
    in_time = F.nullif(F.col("matched") - F.col("late"), F.lit(0))
    return newest.select(
        "hour",
        "matched",
        "flagged",
        (F.col("flagged") / F.col("matched")).alias("flagged_share"),
        "late",
        ((F.col("flagged") - F.col("late_flagged")) / in_time).alias("first_share"),
    )


# Alerts on accounts

ALERT_SCHEMA = "account_id bigint, started bigint, ended bigint, triggers bigint, peak bigint, settled boolean"
ACCOUNT_STATE = "ids array<bigint>, times array<bigint>, open array<bigint>, settled_to bigint"


def alerts_of(times: np.ndarray, min_flagged: int, window: int, since: int, before: tuple[int, ...] = ()) -> list[tuple[int, ...]]:
    """Alerts as (started, ended, triggers, peak), from sorted times of flagged statuses.

    Triggers before ``since`` are not looked for; they are in ``before``, the alert that was open then.
    """
    found = np.searchsorted(times, times, "right") - np.searchsorted(times, times - window, "right")
    trigger = (found >= min_flagged) & (times >= since)
    times, found = times[trigger], found[trigger]
    cuts = np.flatnonzero(np.diff(times) > window) + 1
    alerts = [(int(t[0]), int(t[-1]), len(t), int(n.max())) for t, n in zip(np.split(times, cuts), np.split(found, cuts)) if len(t)]
    if before and alerts and alerts[0][0] - before[1] <= window:
        _, ended, triggers, peak = alerts.pop(0)
        before = (before[0], ended, before[2] + triggers, max(before[3], peak))
    return [tuple(before), *alerts] if before else alerts


def _watch(min_flagged: int, window: int):
    def watch(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ids, times, before, since = state.get if state.exists else ([], [], [], 0)
        rows = pd.concat([pd.DataFrame({"status_id": ids, "micros": times}, dtype="int64"), *arrived])
        rows = rows.drop_duplicates("status_id").sort_values("micros")
        ids, times = rows["status_id"].to_numpy(), rows["micros"].to_numpy()
        # Nothing older than the watermark will come, so triggers before it stay as they are.
        now = max(state.getCurrentWatermarkMs() * 1000, since)
        alerts = alerts_of(times, min_flagged, window, since, tuple(before))
        settled = [ended + window < now for _, ended, _, _ in alerts]
        going_on = [a for a in alerts_of(times[times < now], min_flagged, window, since, tuple(before)) if a[1] + window >= now]
        needed = times > now - window
        if needed.any() or going_on:
            state.update((ids[needed].tolist(), times[needed].tolist(), list(going_on[0]) if going_on else [], now))
            last = max([*times[needed][-1:], *(a[1] for a in going_on)])
            state.setTimeoutTimestamp(max(int(last + window) // 1000 + 2, state.getCurrentWatermarkMs() + 1))
        elif state.exists:
            state.remove()
        yield pd.DataFrame([(*key, *a, s) for a, s in zip(alerts, settled)], columns=["account_id", "started", "ended", "triggers", "peak", "settled"])

    return watch


def account_alerts(
    statuses: DataFrame,
    model: PipelineModel,
    min_flagged: int = 3,
    window_seconds: int = 3600,
    late_after: str = LATE_AFTER,
    disorder: str = DISORDER,
) -> DataFrame:
    """An account's alerts, each time that it has new flagged statuses or an alert ends for good.

    ``settled`` alerts never change again and are given once; others are replaced
    by what the account's next rows say.  An account's state holds what the
    watermark has not passed, which also tells repeated deliveries.
    """
    kept = on_time(keyword_filter(statuses), late_after, disorder)
    flagged = score(model, kept, keep=("status_id", "account_id", "created_at")).where("prediction = 1.0")
    return (
        flagged.select("account_id", "status_id", "created_at", F.unix_micros("created_at").alias("micros"))
        .groupBy("account_id")
        .applyInPandasWithState(_watch(min_flagged, window_seconds * MICROS), ALERT_SCHEMA, ACCOUNT_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )


def current_alerts(written: DataFrame) -> DataFrame:
    """Settled alerts, and those of each account's newest rows, from all that ``written`` holds."""
    newest = F.max("batch_id").over(Window.partitionBy("account_id"))
    return written.withColumn("newest", newest).where("settled or batch_id = newest").select(
        "account_id",
        F.timestamp_micros("started").alias("started_at"),
        F.timestamp_micros("ended").alias("ended_at"),
        "triggers",
        "peak",
    )


# Reposts of judged statuses

WITHIN = "7 days"
SPLITS = 8  # tasks that share the reposts of one status


def repost_verdicts(
    originals: DataFrame,
    reposts: DataFrame,
    model: PipelineModel,
    within: str = WITHIN,
    late_after: str = LATE_AFTER,
    disorder: str = DISORDER,
) -> DataFrame:
    """Each repost of a kept status with that status's verdict, whichever comes first.

    ``originals`` and ``reposts`` are two streams over the feed.  A viral status is
    joined in several tasks at once.  Copies are told by id and time, which the
    watermark lets go, like statuses that can no longer match.
    """
    key = ["status_id", "created_at"]
    kept = on_time(keyword_filter(originals), late_after, disorder).dropDuplicates(key)
    judged = score(model, kept, keep=("status_id", "account_id", "created_at")).select(
        F.col("status_id").alias("original_id"),
        F.col("account_id").alias("original_account_id"),
        F.col("created_at").alias("original_at"),
        "prediction",
        "p_positive",
        F.explode(F.array(*map(F.lit, range(SPLITS)))).alias("original_split"),
    )
    split = F.pmod(F.xxhash64("status_id"), F.lit(SPLITS)).cast("int").alias("split")
    known = reposts.where("reposted_id is not null and reposted_id <> status_id")
    again = on_time(known, late_after, disorder).dropDuplicates(key).select("status_id", "account_id", "reposted_id", "created_at", split)
    matches = again.join(
        judged,
        F.expr(
            "reposted_id = original_id and split = original_split and created_at >= original_at"
            f" and created_at <= original_at + INTERVAL {within}"
        ),
    )
    delay = F.floor((F.unix_micros("created_at") - F.unix_micros("original_at")) / MICROS).alias("delay_seconds")
    return matches.select("status_id", "account_id", "original_id", "original_account_id", "prediction", "p_positive", delay)
