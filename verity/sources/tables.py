"""Parquet tables of the workload, read by name from a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw article files: one for real articles (label 0), one for fake (label 1).
ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

# Scoring requests as the web form posts them, in order of arrival.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("news", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("model", T.StringType()),
    ]
)

# Status messages from the social feed, in order of delivery.
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("account_handle", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("reposted_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# What editors found when they looked at some of the scored requests.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("reviewed_at", T.TimestampType()),
        T.StructField("finding", T.StringType()),
    ]
)

# The fixed file of context articles, with the source file's header names.
SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("Title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("target", T.StringType()),
    ]
)

SCHEMAS = {
    "real_news": ARTICLE_SCHEMA,
    "fake_news": ARTICLE_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
    "status_stream": STATUS_SCHEMA,
    "request_reviews": REVIEW_SCHEMA,
    "sample_articles": SAMPLE_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; known tables are read with their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


# Files per micro-batch when a stream catches up on a backlog, so that no
# batch (and nothing a batch persists) grows with the backlog.
MAX_FILES_PER_TRIGGER = 1000


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    A table stored as a folder (``<name>.parquet/part-*.parquet``) is streamed
    from that folder: its files, then new files landing in it, in order of
    arrival.  A table stored as a single file is streamed from ``base_dir``
    with a file-name filter, so files landing beside it as
    ``<name>*.parquet`` follow it.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = table_path(base_dir, name)
    if is_directory(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(base_dir)
