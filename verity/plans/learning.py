"""Keeping a model current as articles appear."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verity.concurrency import map_concurrently
from verity.operators.features import FeatureParams
from verity.operators.incremental import STATISTICS_SCHEMA, added, bayes_from, learnable
from verity.operators.models import score
from verity.plans.articles import load_corpus
from verity.plans.models import published
from verity.session import fresh_folder
from verity.sources.models import load_model, save_model
from verity.sources.tables import is_directory

MONTHS_SCHEMA = "month date, known bigint, arrived bigint, correct bigint, accuracy double, state string, has_model boolean"
UNDATED_SCHEMA = "id bigint, date string"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if is_directory(spark, path) else spark.createDataFrame([], schema)


def incremental_nb_training(
    spark: SparkSession, base_dir: str, root: str | None = None, params: FeatureParams = FeatureParams()
) -> DataFrame:
    """Text-only naive Bayes that scores each month's articles, then learns them.

    ``root`` keeps a model and its term counts per month, the table ``months`` of what
    has been learned, and articles without a readable date in ``undated``.  A month
    counts as learned once its row is in ``months``, so a run that stopped goes on from
    there when it is called with the same ``root``; articles that turn up later for a
    month already learned are left out.
    """
    root = root or fresh_folder(spark, "incremental_nb_training")
    run = f"{root}/runs/{uuid.uuid4().hex}"
    learned = _table(spark, f"{root}/months", MONTHS_SCHEMA).orderBy(F.desc("month")).first()

    corpus = load_corpus(spark, base_dir).withColumn("month", F.trunc(published(F.col("date")), "month"))
    corpus.select("id", "text", "target", "date", "month").write.partitionBy("month").parquet(f"{run}/articles")
    articles = spark.read.schema("id bigint, text string, target int, date string, month date").parquet(f"{run}/articles")
    undated = articles.where("month is null").select("id", "date")
    undated.join(_table(spark, f"{root}/undated", UNDATED_SCHEMA), "id", "left_anti").write.mode("append").parquet(f"{root}/undated")

    known = learned.known + learned.arrived if learned else 0
    model = load_model(f"{learned.state}/model") if learned and learned.has_model else None
    statistics = _table(spark, f"{learned.state}/statistics" if learned else f"{run}/none", STATISTICS_SCHEMA)
    new = articles.where("month is not null" if not learned else F.col("month") > F.lit(learned.month))
    for month, arrived in sorted(tuple(r) for r in new.groupBy("month").count().collect()):
        of_month, state = articles.where(F.col("month") == F.lit(month)), f"{run}/{month:%Y-%m}"

        def measure(model=model, of_month=of_month) -> int | None:
            if model is None:
                return None
            return score(model, of_month).agg(F.count_if(F.col("prediction") == F.col("target"))).first()[0]

        def learn(statistics=statistics, of_month=of_month, state=state):
            added(statistics, learnable(of_month, params)).write.parquet(f"{state}/statistics")
            statistics = spark.read.schema(STATISTICS_SCHEMA).parquet(f"{state}/statistics")
            model = bayes_from(statistics, params)
            if model is not None:
                save_model(model, f"{state}/model")
            return statistics, model

        done = map_concurrently(lambda step: step(), [measure, learn])
        correct, (statistics, model) = done[measure], done[learn]
        row = (month, known, arrived, correct, None if correct is None else correct / arrived, state, model is not None)
        spark.createDataFrame([row], MONTHS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/months")
        known += arrived
    return _table(spark, f"{root}/months", MONTHS_SCHEMA).select("month", "known", "arrived", "correct", "accuracy")
