"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, base_dir) and returns the documents it keeps, with
the columns of ``documents``; the last returns token ids.  ``run`` writes what a
stage returns and gives the next one that table to read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verity.llm import mixing, near_duplicates, piece_encoding, quality, secrets
from verity.session import fresh_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MODEL_FILE = "piece_bpe_32k.model"


def keep_content(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return quality.judge_documents(docs, labels).where("kept").select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    classes = near_duplicates.near_duplicates(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(classes, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with credentials masked."""
    return secrets.masked(docs).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    return mixing.mixed(docs).withColumn("copy", copies).select(*COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, end id last."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return piece_encoding.encode_documents(docs, model).select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_content),
    ("near duplicates", keep_one_of_each),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a table below the checkpoint folder."""
    folder = fresh_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
