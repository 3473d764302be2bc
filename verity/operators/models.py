"""The six classifier variants: naive Bayes or random forest over text, title
and subject features, each saved as one pipeline from raw strings to a verdict.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verity.concurrency import map_concurrently
from verity.operators.corpus import FAKE, REAL
from verity.operators.features import (
    TEXT_FIELDS,
    FeatureParams,
    FittedFeatures,
    assembler,
    feature_stages,
    fit_features,
    tfidf_stages,
)


@dataclass(frozen=True)
class Variant:
    name: str
    family: str  # "nb" or "rf"
    fields: tuple[str, ...]
    with_subject: bool
    folder: str  # folder name of the saved model

    def feature_count(self, fitted: FittedFeatures) -> int:
        width = sum(len(fitted.vocabularies[f].terms) for f in self.fields)
        return width + (1 if self.with_subject else 0)


VARIANTS: dict[str, Variant] = {
    v.name: v
    for v in (
        Variant("rf_simple", "rf", ("text",), False, "RandomForest"),
        Variant("nb_simple", "nb", ("text",), False, "NaiveBayes"),
        Variant("rf_with_title", "rf", ("title", "text"), False, "RandomForestTT"),
        Variant("nb_with_title", "nb", ("title", "text"), False, "NaiveBayesTT"),
        Variant("rf_with_subject", "rf", ("title", "text"), True, "RandomForestSTT"),
        Variant("nb_with_subject", "nb", ("title", "text"), True, "NaiveBayesSTT"),
    )
}

# Forest settings: 20 trees of depth at most 7, Gini impurity, 32 bins (raised
# to cover every subject category), square-root feature sampling, full-size
# bootstrap samples, fixed seed.
FOREST_TREES = 20
FOREST_DEPTH = 7
FOREST_BINS = 32
FOREST_SEED = 207336481

# Forest training rows per partition.  Bootstrap samples are drawn per
# partition, so the partitioning of the training rows is fixed by the data
# (count, id hash, id order) to make a refit on the same rows reproducible on
# any cluster.
FOREST_ROWS_PER_PARTITION = 50_000


def variant(name: str) -> Variant:
    try:
        return VARIANTS[name]
    except KeyError:
        raise ValueError(f"unknown model variant {name!r}; known: {sorted(VARIANTS)}") from None


def classifier(v: Variant, fitted: FittedFeatures, seed: int = FOREST_SEED):
    if v.family == "nb":
        return NaiveBayes(
            featuresCol="features", labelCol="target", modelType="multinomial", smoothing=1.0
        )
    # The subject slot is categorical with K + 1 values (the unseen bucket).
    bins = max(FOREST_BINS, len(fitted.subjects) + 1) if v.with_subject else FOREST_BINS
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="target",
        numTrees=FOREST_TREES,
        maxDepth=FOREST_DEPTH,
        maxBins=bins,
        impurity="gini",
        featureSubsetStrategy="auto",
        subsamplingRate=1.0,
        bootstrap=True,
        minInstancesPerNode=1,
        minInfoGain=0.0,
        seed=seed,
    )


def feature_table(corpus: DataFrame, fitted: FittedFeatures, with_subject: bool = True) -> DataFrame:
    """Every corpus row with the TF-IDF vector of each fitted field and,
    optionally, the subject index."""
    fields = [f for f in TEXT_FIELDS if f in fitted.vocabularies]
    featurizer = PipelineModel(stages=feature_stages(fitted, fields, with_subject=with_subject))
    keep = [c for c in ("id", "target", "subject", "is_train") if c in corpus.columns]
    vectors = [f"{f}_tfidf" for f in fields] + (["subject_idx"] if with_subject else [])
    return featurizer.transform(corpus).select(*keep, *vectors)


def label_means(statistics: DataFrame, fitted: FittedFeatures) -> DataFrame:
    """The mean features of each label's articles, with their number in ``articles``.

    Naive Bayes only uses the sums of features per label, so it learns the same from
    these two rows, weighted by ``articles``, as from the ``feature_table`` of all
    articles.  ``statistics`` are their ``article_statistics`` with ``cf_fake``, the
    occurrences in fake articles.
    """
    used = [(F.col("field") == f) & F.col("term").isin(v.terms) for f, v in fitted.vocabularies.items()]
    if fitted.subjects:
        used.append(F.col("field") == "subject")
    known = statistics.where(reduce(Column.__or__, used)).select("field", "term", "cf", "cf_fake").collect()
    counts = {
        REAL: {(r["field"], r["term"]): r["cf"] - r["cf_fake"] for r in known},
        FAKE: {(r["field"], r["term"]): r["cf_fake"] for r in known},
    }
    rows = []
    for label, of_label in counts.items():
        n = fitted.class_rows[label]
        terms = {f: [of_label[f, t] / n for t in v.terms] for f, v in fitted.vocabularies.items()}
        subjects = [of_label["subject", s] for s in fitted.subjects]
        # Articles without a subject have the index after the last one.
        indices = sum(i * k for i, k in enumerate([*subjects, n - sum(subjects)]))
        rows.append({"target": label, "articles": float(n), "subject_idx": indices / n, **terms})
    # Spark plans a small Arrow table as local rows, which need no Python workers.
    means = statistics.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
    means = means.withColumns({f"{f}_ct_vectorized": array_to_vector(f) for f in fitted.vocabularies})
    return PipelineModel(stages=[tfidf_stages(f, v)[-1] for f, v in fitted.vocabularies.items()]).transform(means)


def fit_on_features(
    v: Variant, fitted: FittedFeatures, train_features: DataFrame, weight: str | None = None
) -> PipelineModel:
    """Fit one variant's classifier on a prepared feature table and wrap it in
    a pipeline that starts from raw ``title``, ``text`` and ``subject``."""
    fitted.require_both_classes()
    assemble = assembler(v.fields, v.with_subject)
    rows = assemble.transform(train_features)
    if v.family == "rf":
        parts = max(1, math.ceil(fitted.train_rows / FOREST_ROWS_PER_PARTITION))
        rows = rows.repartition(parts, "id").sortWithinPartitions("id")
    estimator = classifier(v, fitted)
    model = (estimator.setWeightCol(weight) if weight else estimator).fit(rows)
    stages = feature_stages(fitted, v.fields, v.with_subject) + [assemble, model]
    return PipelineModel(stages=stages)


@dataclass
class TrainedModels:
    fitted: FittedFeatures
    models: dict[str, PipelineModel]


def fit_variants(
    corpus: DataFrame,
    names: Iterable[str],
    params: FeatureParams = FeatureParams(),
    statistics: DataFrame | None = None,
) -> TrainedModels:
    """Fit the named variants on the training rows of a split corpus.

    Features are fitted on training rows only.  The training feature table is
    computed once and persisted (memory, spilling to disk) for every
    classifier fit, then released.

    ``statistics`` are the ``article_statistics`` of the training rows with ``cf_fake``,
    where the caller has them already, persisted.  Naive Bayes follows from them
    without reading any article.
    """
    chosen = [variant(n) for n in names]
    names = [v.name for v in chosen]
    # Fit only what the chosen variants use: a text-only model does not need
    # a title vocabulary to exist.
    fields = tuple(f for f in TEXT_FIELDS if any(f in v.fields for v in chosen))
    with_subject = any(v.with_subject for v in chosen)
    train = corpus.filter(F.col("is_train"))
    fitted = fit_features(train, params, fields, with_subject, statistics)
    fitted.require_both_classes()
    if statistics is not None and all(v.family == "nb" for v in chosen):
        means = label_means(statistics, fitted)
        return TrainedModels(fitted, map_concurrently(lambda n: fit_on_features(VARIANTS[n], fitted, means, "articles"), names))
    features = feature_table(train, fitted, with_subject).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = map_concurrently(lambda n: fit_on_features(VARIANTS[n], fitted, features), names)
    finally:
        features.unpersist()
    return TrainedModels(fitted, models)


def p_positive(probability: str = "probability") -> Column:
    return vector_to_array(F.col(probability))[1]


def score(model: PipelineModel, rows: DataFrame, keep: Iterable[str] = ("id", "target")) -> DataFrame:
    """Apply a saved pipeline; one verdict per input row, independent of other rows."""
    keep = list(keep)
    return model.transform(rows).select(
        *keep,
        F.col("prediction").cast("double").alias("prediction"),
        p_positive().alias("p_positive"),
    )
