"""Saved models: one folder per variant, overwritten on each save."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession


COMPLETE = "_COMPLETE"  # written last, so a half-saved model is never taken for a whole one


def _marker(spark: SparkSession, path: str):
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{COMPLETE}")
    return marker, marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def save_model(model: PipelineModel, path: str) -> str:
    """Write the whole pipeline (vocabularies, weights and classifier) to ``path``,
    replacing whatever an earlier save left there."""
    model.write().overwrite().save(path)
    marker, files = _marker(SparkSession.active(), path)
    files.create(marker, True).close()
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_exists(spark: SparkSession, path: str) -> bool:
    """True when a completely saved pipeline is present at ``path``."""
    marker, files = _marker(spark, path)
    return files.exists(marker)
