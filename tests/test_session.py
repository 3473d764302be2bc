"""Working folders come from the session's checkpoint setting."""

from __future__ import annotations

from verity.session import (
    BATCH_BYTES_CONF,
    ROCKSDB_STATE_STORE,
    STATE_STORE_CONF,
    checkpoint_root,
    fresh_folder,
    prefer_rocksdb_state,
    prefer_small_batches,
)


def test_fresh_folders_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert a != b and a.startswith(root + "/verity/job-") and b.startswith(root + "/verity/job-")


def test_state_store_choice_is_kept_when_set(spark):
    before = spark.conf.get(STATE_STORE_CONF, "")
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    try:
        spark.conf.set(STATE_STORE_CONF, in_memory)
        prefer_rocksdb_state(spark)
        assert spark.conf.get(STATE_STORE_CONF) == in_memory
        spark.conf.unset(STATE_STORE_CONF)
        prefer_rocksdb_state(spark)
        assert spark.conf.get(STATE_STORE_CONF) == ROCKSDB_STATE_STORE
    finally:
        spark.conf.set(STATE_STORE_CONF, before) if before else spark.conf.unset(STATE_STORE_CONF)


def test_batch_size_choice_is_kept_when_set(spark):
    before = spark.conf.getAll.get(BATCH_BYTES_CONF)
    try:
        spark.conf.set(BATCH_BYTES_CONF, "9m")
        prefer_small_batches(spark)
        assert spark.conf.get(BATCH_BYTES_CONF) == "9m"
    finally:
        spark.conf.set(BATCH_BYTES_CONF, before) if before else spark.conf.unset(BATCH_BYTES_CONF)
