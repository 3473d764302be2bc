"""Ingest: article CSV files to a labelled corpus table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verity.operators.corpus import labelled_corpus
from verity.sources.csv import read_article_csv

CORPUS_SCHEMA = "id bigint, title string, text string, subject string, date string, target int"


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a headered article CSV, exactly as written."""
    return read_article_csv(spark, path)


def ingest_labelled_corpus(spark: SparkSession, real_path: str, fake_path: str, table_path: str) -> DataFrame:
    """Read the real and fake CSV folders, label them 0 and 1, keep each article
    id once and write the corpus as a Parquet table at ``table_path``, which
    must not exist yet."""
    corpus = labelled_corpus(read_article_csv(spark, real_path), read_article_csv(spark, fake_path))
    corpus.write.mode("errorifexists").parquet(table_path)
    return spark.read.schema(CORPUS_SCHEMA).parquet(table_path)
