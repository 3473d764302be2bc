"""Naive Bayes that learns from new articles without seeing the old ones again.

Its vocabulary, weights and parameters all follow from term counts per label, which
add up.  So the counts are kept with the model, and new articles are added to them.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verity.operators.features import FeatureParams, article_statistics, assembler, feature_stages, features_from
from verity.operators.models import classifier, variant

VARIANT = variant("nb_simple")
STATISTICS_SCHEMA = "target int, field string, term string, cf bigint, df bigint"


def learnable(articles: DataFrame, params: FeatureParams = FeatureParams()) -> DataFrame:
    """Term counts of ``articles`` per label."""
    return article_statistics(articles, params, VARIANT.fields, group_cols=["target"])


def added(statistics: DataFrame, more: DataFrame) -> DataFrame:
    """Statistics of the articles behind either table."""
    return statistics.unionByName(more).groupBy("target", "field", "term").agg(F.sum("cf").alias("cf"), F.sum("df").alias("df"))


def bayes_from(statistics: DataFrame, params: FeatureParams = FeatureParams()) -> PipelineModel | None:
    """The text-only naive Bayes model of all articles behind ``statistics``.

    None if they lack a label or any vocabulary term.  The classifier is fitted on
    one row per label: the mean of its articles' features, weighted by their number.
    """
    totals = statistics.groupBy("field", "term").agg(F.sum("cf").alias("cf"), F.sum("df").alias("df"))
    fitted = features_from(totals, params, VARIANT.fields)
    vocabulary = fitted.vocabularies["text"]
    if not vocabulary.terms or not all(fitted.class_rows.get(label) for label in (0, 1)):
        return None
    known = statistics.where((F.col("field") == "text") & F.col("term").isin(vocabulary.terms))
    counts = {(r.target, r.term): r.cf for r in known.collect()}
    rows = [
        (label, float(n), Vectors.dense([counts.get((label, t), 0) * w / n for t, w in zip(vocabulary.terms, vocabulary.idf)]))
        for label, n in fitted.class_rows.items()
    ]
    means = statistics.sparkSession.createDataFrame(rows, ["target", "articles", "features"])
    model = classifier(VARIANT, fitted).setWeightCol("articles").fit(means)
    return PipelineModel(stages=[*feature_stages(fitted, VARIANT.fields), assembler(VARIANT.fields, False), model])
