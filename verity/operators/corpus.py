"""Building the labelled article corpus and its reproducible train/test split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REAL = 0
FAKE = 1

# Split rule: the first 8 hex digits of md5('<seed>:<id>') as an unsigned
# integer, modulo 100, below the training share.
SPLIT_SEED = "42"
TRAIN_PERCENT = 70


def label_articles(articles: DataFrame, target: int) -> DataFrame:
    """Rename a raw article table to corpus columns and add a constant label."""
    return articles.select(
        F.col("article_id").cast("bigint").alias("id"),
        "title",
        "text",
        "subject",
        "date",
        F.lit(target).cast("int").alias("target"),
    )


def labelled_corpus(real: DataFrame, fake: DataFrame) -> DataFrame:
    """Union real (0) and fake (1) articles, one row per article id.

    Repeated rows of an id are identical copies, so any copy is kept.  The two
    sources never share an id, so one de-duplication after the union suffices.
    It aggregates map-side first, so even an id whose copies made up a third
    of all rows would reach its reducer as one row per map task.
    """
    union = label_articles(real, REAL).unionByName(label_articles(fake, FAKE))
    return union.dropDuplicates(["id"])


def _split_hash(id_col: Column | str, seed: str) -> Column:
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def train_flag(id_col: Column | str = "id", seed: str = SPLIT_SEED, percent: int = TRAIN_PERCENT) -> Column:
    """True for training rows: a hash of the id alone, so it never depends on
    partitioning, row order or other rows."""
    return _split_hash(id_col, seed) % 100 < F.lit(percent)


def fold(id_col: Column | str = "id", folds: int = 3, seed: str = SPLIT_SEED) -> Column:
    """Fold of a row for cross-validation, from 0; independent of ``train_flag``."""
    return (F.floor(_split_hash(id_col, seed) / 100) % folds).cast("int")


def with_split(corpus: DataFrame, seed: str = SPLIT_SEED, percent: int = TRAIN_PERCENT) -> DataFrame:
    return corpus.withColumn("is_train", train_flag("id", seed, percent))


def preview(corpus: DataFrame, n: int = 10) -> DataFrame:
    """The n articles with the smallest ids (a top-n, not a full sort)."""
    return corpus.orderBy("id").limit(n)
