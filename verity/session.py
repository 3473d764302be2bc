"""Session helpers: the shared working folder for checkpoints, models and outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Jobs write checkpoints, saved models and result tables below it so that
    they survive the loss of any executor.  The session must name one
    (``spark.checkpoint.dir``); reliable ``DataFrame.checkpoint`` also uses it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            f"{CHECKPOINT_CONF} is not set; set it to a folder that every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/verity/{purpose}-{uuid.uuid4().hex}"


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spilling to local disk, checkpointed
    to the shared folder) unless the session has chosen another store.

    Exact de-duplication keeps one entry per id ever seen, which the default
    in-memory store would hold in executor memory.  A query restarted from a
    checkpoint keeps the store it was started with.
    """
    if not spark.conf.get(STATE_STORE_CONF, ""):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)


BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def prefer_small_batches(spark: SparkSession) -> None:
    """Exchange whole texts with Python a few megabytes at a time, unless the
    session has chosen another size.

    Each task holds a batch several times, in the executor outside its heap and in
    the Python worker.  Spark's own limits suit short rows: 10,000 rows or 64 MB.
    """
    if BATCH_BYTES_CONF not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
