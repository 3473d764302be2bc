"""De-duplicating streams and starting queries against exactly-once sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def deduplicated(stream: DataFrame, id_col: str, event_col: str = "received_at", delay: str | None = None) -> DataFrame:
    """Each id once, however far apart its copies arrive.

    By default every id seen is kept in the streaming state, so the result is
    exact whatever the arrival order; with large feeds use the RocksDB state
    store so that state spills to local disk.  When the feed guarantees that
    copies of an id arrive within ``delay`` of each other in event time
    (``received_at``), passing ``delay`` bounds the state instead.
    """
    if delay is None:
        return stream.dropDuplicates([id_col])
    return stream.withWatermark(event_col, delay).dropDuplicatesWithinWatermark([id_col])


def start(
    df: DataFrame,
    sink_path: str | None,
    checkpoint: str,
    fmt: str = "parquet",
    options: dict | None = None,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a sink with its progress checkpointed.

    File sinks commit each micro-batch through their own log, so a restart
    from the checkpoint neither loses nor repeats rows.  ``available_now``
    processes what has arrived and stops; otherwise the query keeps running.
    """
    writer = df.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink_path) if sink_path is not None else writer.start()


def _committed(spark, path: str) -> bool:
    """True when a Parquet write to ``path`` completed (its _SUCCESS marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def start_per_batch(
    df: DataFrame,
    sink_path: str,
    checkpoint: str,
    build: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    available_now: bool = True,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``build`` on each micro-batch and write its rows under ``sink_path``.

    Each batch goes to its own ``batch_id=<n>`` folder.  A batch replayed
    after a failure is skipped when its folder was committed and rewritten
    otherwise, so the sink ends up with every batch exactly once.  The batch is persisted while ``build`` reads it several
    times (for example once per model).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{sink_path}/batch_id={batch_id}"
        if _committed(batch.sparkSession, target):
            return  # a replay of a batch whose output was already committed
        batch.persist()
        try:
            # Replaces only what an earlier, uncommitted attempt at this same
            # batch left behind.
            build(batch).write.mode("overwrite").parquet(target)
        finally:
            batch.unpersist()

    writer = df.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
