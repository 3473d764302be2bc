"""Article CSV files read back exactly what was written."""

from __future__ import annotations

from pyspark.sql import functions as F

from verity.plans.ingest import ingest_labelled_corpus
from verity.sources.csv import read_article_csv

# Invented rows exercising quoting: commas, quotes, curly quotes, tabs, line
# breaks (LF and CRLF), padding, Unicode, null versus empty.
ODD_ROWS = [
    (1, 'Say "no", twice', "line one\nline two", "Politics ", "March 4, 2025 "),
    (2, None, "", "", None),
    (3, "", None, None, ""),
    (4, "  padded  ", "\ttabbed\t", "WORLDDESK", "04-Mar-25"),
    (5, "“curly” — ünïcode 😀", 'ends with quote "', "us", "Mar 4, 2025"),
    (6, "crlf", "a\r\nb\rc", "news", "https://x.example/d"),
    (6, "crlf", "a\r\nb\rc", "news", "https://x.example/d"),
    (7, ",", '"', " ", " "),
]
SCHEMA = "article_id bigint, title string, text string, subject string, date string"


def _write(df, path):
    (
        df.select(F.col("article_id").cast("string").alias("article_id"), "title", "text", "subject", "date")
        .write.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path


def test_round_trip_is_exact(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA)
    back = read_article_csv(spark, _write(df, f"{scratch}/articles"))
    assert back.count() == len(ODD_ROWS)
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0


def test_round_trip_of_a_whole_table(spark, odd, scratch):
    table = spark.read.parquet(f"{odd}/fake_news.parquet")
    back = read_article_csv(spark, _write(table, f"{scratch}/fake"))
    assert table.exceptAll(back).count() == 0 and back.exceptAll(table).count() == 0


def test_ingest_labels_and_dedups(spark, scratch):
    real = spark.createDataFrame(ODD_ROWS, SCHEMA)
    fake = spark.createDataFrame([(100, "t", "x", "s", "d"), (100, "t", "x", "s", "d")], SCHEMA)
    corpus = ingest_labelled_corpus(
        spark, _write(real, f"{scratch}/real"), _write(fake, f"{scratch}/fake"), f"{scratch}/corpus"
    )
    got = {r["id"]: r for r in corpus.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7, 100]
    assert got[100]["target"] == 1 and got[6]["target"] == 0
    assert got[2]["title"] is None and got[2]["text"] == "" and got[3]["text"] is None
