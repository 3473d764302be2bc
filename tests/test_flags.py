"""Streams over flagged statuses: many small deliveries and restarts give what one reading of all gives."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from verity.sources.tables import STATUS_SCHEMA, stream_table
from verity.streaming import flags
from verity.streaming.sinks import start, start_per_batch

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def feed() -> list[tuple]:
    """Made-up statuses of two weeks in order of delivery, some repeated and some more than three days late."""
    rnd = random.Random(11)
    rows = []
    for i in range(900):
        created = START + dt.timedelta(seconds=rnd.choice([rnd.randint(0, 14 * 86400), rnd.randint(0, 200) * 1800 * 3]))
        delay = rnd.choice([0, 0, 60, 3600, rnd.randint(0, 72 * 3600), 72 * 3600, rnd.randint(72 * 3600 + 1, 90 * 3600)])
        text = rnd.choice(["worldnews flag", "worldnews flag", "worldnews", "other"])
        reposted = rnd.choice([None, i, rnd.randint(0, 900), rnd.randint(0, 20)])
        rows.append((i, rnd.choice([1, 1, 1, 2, 3]), "h", "en", text, reposted, created, created + dt.timedelta(seconds=delay)))
    rows += rnd.sample(rows, 100)
    return sorted(rows, key=lambda r: r[7])


@pytest.fixture(autouse=True)
def plain_verdicts(monkeypatch):
    """Statuses with the word flag are flagged."""

    def score(model, rows, keep):
        flagged = F.col("text").contains("flag").cast("double")
        return rows.select(*keep, flagged.alias("prediction"), flagged.alias("p_positive"))

    monkeypatch.setattr(flags, "score", score)


def _deliver(spark, feed, scratch, run, parts=9):
    """Call ``run`` on the feed after each delivery, as a job that is stopped and started again."""
    landing = os.path.join(scratch, "feed")
    for part in range(parts):
        rows = feed[part * len(feed) // parts : (part + 1) * len(feed) // parts]
        spark.createDataFrame(rows, STATUS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{landing}/status_stream.parquet")
        run(lambda: stream_table(spark, landing, "status_stream")).awaitTermination()


def _unique(feed):
    return {r[0]: r for r in feed}.values()


def _kept(r) -> bool:
    return "worldnews" in r[4]


def test_alerts(spark, feed, scratch):
    sink = f"{scratch}/sink"
    _deliver(spark, feed, scratch, lambda stream: start_per_batch(flags.account_alerts(stream(), None), sink, f"{scratch}/checkpoint"))
    written = spark.read.parquet(sink)
    got = [tuple(r) for r in flags.current_alerts(written).withColumns({c: F.unix_seconds(c) for c in ("started_at", "ended_at")}).collect()]

    times = defaultdict(list)
    for r in _unique(feed):
        if "flag" in r[4] and r[7] - r[6] <= 72 * HOUR:
            times[r[1]].append(r[6])
    want = []
    for account, posted in times.items():
        alerts = []
        for t in sorted(posted):
            n = sum(t - HOUR < u <= t for u in posted)
            if n < 3:
                continue
            if alerts and t - alerts[-1][2] <= HOUR:
                last = alerts[-1]
                alerts[-1] = (account, last[1], t, last[3] + 1, max(last[4], n))
            else:
                alerts.append((account, t, t, 1, n))
        want += [(a, int(s.timestamp()), int(e.timestamp()), n, p) for a, s, e, n, p in alerts]
    assert sorted(got) == sorted(want) and len(want) > 10
    assert written.where("settled").count() > 5  # accounts are forgotten on the way


def test_reposts(spark, feed, scratch):
    sink = f"{scratch}/sink"
    _deliver(spark, feed, scratch, lambda stream: start(flags.repost_verdicts(stream(), stream(), None), sink, f"{scratch}/checkpoint"))
    got = [tuple(r) for r in spark.read.parquet(sink).collect()]
    on_time = {r[0]: r for r in _unique(feed) if r[7] - r[6] <= 72 * HOUR}
    want = []
    for r in on_time.values():
        o = on_time.get(r[5])
        if o and o is not r and _kept(o) and dt.timedelta(0) <= r[6] - o[6] <= 7 * 24 * HOUR:
            verdict = float("flag" in o[4])
            want.append((r[0], r[1], o[0], o[1], verdict, verdict, int((r[6] - o[6]).total_seconds())))
    assert sorted(got) == sorted(want) and len(want) > 50


def test_hours(spark, feed, scratch):
    sink = f"{scratch}/sink"
    _deliver(
        spark, feed, scratch, lambda stream: start_per_batch(flags.hourly_flags(stream(), None), sink, f"{scratch}/checkpoint", output_mode="update"), 4
    )
    got = {r.hour: r[1:] for r in flags.current_hours(spark.read.parquet(sink)).withColumn("hour", F.unix_seconds("hour")).collect()}
    hours = defaultdict(list)
    for r in filter(_kept, _unique(feed)):
        hours[int(r[6].timestamp()) // 3600 * 3600].append(r)
    assert got.keys() == hours.keys()
    for hour, rows in hours.items():
        flagged = ["flag" in r[4] for r in rows]
        first = [f for f, r in zip(flagged, rows) if r[7].timestamp() < hour + 3600]
        want = (len(rows), sum(flagged), sum(flagged) / len(rows), len(rows) - len(first), sum(first) / len(first) if first else None)
        assert got[hour] == pytest.approx(want)


def test_late_statuses_have_a_table_of_their_own(spark, sf001, scratch, feed):
    from verity.plans import streams

    base = f"{scratch}/tables"
    for name in ("real_news", "fake_news"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    spark.createDataFrame(feed, STATUS_SCHEMA).write.parquet(f"{base}/status_stream.parquet")
    streams.stream_account_alerts(spark, base, root=f"{scratch}/job")
    late = [r.status_id for r in spark.read.parquet(f"{scratch}/job/late").collect()]
    assert sorted(late) == sorted(r[0] for r in _unique(feed) if _kept(r) and r[7] - r[6] > 72 * HOUR) != []
