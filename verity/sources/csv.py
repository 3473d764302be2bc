"""Article CSV files: headered, with double quote as both quote and escape.

Files are read with an explicit all-string schema (no type inference, which
would need an extra pass over the data) and with quoted fields allowed to span
lines.  Multi-line parsing makes a file unsplittable, so one task reads each
file; article dumps should therefore arrive as many files rather than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARTICLE_CSV_COLUMNS = ("article_id", "title", "text", "subject", "date")

ARTICLE_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ARTICLE_CSV_COLUMNS])

# An unquoted empty field means null and a quoted empty field ("") means the
# empty string.  The parser reports the former as its null marker and the
# latter as its empty marker; the null marker is set to a private-use
# character so that only unquoted empty fields compare equal to it.
NULL_MARKER = "\ue000"


def csv_options(multi_line: bool = True) -> dict[str, str]:
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "multiLine": "true" if multi_line else "false",
        "nullValue": NULL_MARKER,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    }


def read_article_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Rows of an article CSV file or folder, article_id cast to bigint."""
    raw = spark.read.schema(ARTICLE_CSV_SCHEMA).options(**csv_options(multi_line)).csv(path)
    return raw.withColumn("article_id", F.col("article_id").cast("bigint"))
