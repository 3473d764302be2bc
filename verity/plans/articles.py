"""Loading the labelled corpus from the article tables of a base folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from verity.operators.corpus import FAKE, REAL, label_articles, labelled_corpus, with_split
from verity.session import fresh_folder
from verity.sources.tables import read_table

CORPUS_TABLE_SCHEMA = "id bigint, title string, text string, subject string, date string, target int"


def load_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per article id: real articles labelled 0, fake ones 1."""
    return labelled_corpus(read_table(spark, base_dir, "real_news"), read_table(spark, base_dir, "fake_news"))


def load_measures(spark: SparkSession, base_dir: str, **measures: Column) -> DataFrame:
    """``id``, ``target`` and small values computed from each article, one row per id.

    Copies of an article are identical, so the values are computed before the
    de-duplication and its shuffle carries no texts.
    """
    rows = label_articles(read_table(spark, base_dir, "real_news"), REAL).unionByName(
        label_articles(read_table(spark, base_dir, "fake_news"), FAKE)
    )
    return rows.select("id", "target", *(c.alias(name) for name, c in measures.items())).dropDuplicates(["id"])


def materialized_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The de-duplicated corpus, written as a Parquet table of its own under the
    session's checkpoint folder and read back.

    That cuts the lineage (a lost executor costs a re-read, not a re-shuffle),
    saves repeating the de-duplication per pass, and lets each later pass read
    only the columns it needs.  Every call reads the sources anew.
    """
    path = f"{fresh_folder(spark, 'corpus')}/corpus"
    load_corpus(spark, base_dir).write.parquet(path)
    return spark.read.schema(CORPUS_TABLE_SCHEMA).parquet(path)


def load_split_corpus(spark: SparkSession, base_dir: str, materialize: bool = False) -> DataFrame:
    """The corpus with its ``is_train`` flag.

    Jobs that read the corpus several times (fit statistics, classifier fit,
    scoring) pass ``materialize=True`` to read it from ``materialized_corpus``.
    """
    corpus = materialized_corpus(spark, base_dir) if materialize else load_corpus(spark, base_dir)
    return with_split(corpus)
