"""Fitted text features: vocabularies, IDF weights and the subject index.

All fitted state comes from one aggregation over the training rows: term
statistics of the text and title fields, article counts per subject and per
label.  The result is small (bounded by the vocabulary sizes and the number of
subjects) and is turned into stock Spark ML stages, so a saved model goes from
raw strings to a prediction and scoring never fits anything.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Transformer
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verity.functions.stopwords import ENGLISH_STOP_WORDS
from verity.functions.text import TOKEN_PATTERN, field_terms_sql
from verity.operators.vocabulary import require_terms, term_document_stats, top_terms

TEXT_FIELDS = ("title", "text")


@dataclass(frozen=True)
class FeatureParams:
    """How vocabularies are chosen: the most frequent terms in at least
    ``min_df`` training articles, at most ``*_vocab_size`` per field.

    Terms are the matches of ``token_pattern`` in the lower-cased field, without
    ``stop_words``; ``clean`` removes links and punctuation first.  A saved model
    carries these rules, so it always takes raw strings.
    """

    text_vocab_size: int = 3
    title_vocab_size: int = 3
    min_df: int = 2
    stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS
    token_pattern: str = TOKEN_PATTERN
    clean: bool = False

    def terms_sql(self, name: str) -> str:
        return field_terms_sql(name, self.stop_words, self.token_pattern, self.clean)

    def vocab_size(self, name: str) -> int:
        return self.text_vocab_size if name == "text" else self.title_vocab_size


@dataclass
class Vocabulary:
    terms: list[str]
    cf: list[int]
    df: list[int]
    idf: list[float]


@dataclass
class FittedFeatures:
    """Everything fitted on training rows that features depend on."""

    vocabularies: dict[str, Vocabulary]
    subjects: list[str]
    subject_articles: list[int]
    train_rows: int
    class_rows: dict[int, int] = field(default_factory=dict)
    params: FeatureParams = FeatureParams()

    def require_both_classes(self) -> None:
        missing = [k for k in (0, 1) if self.class_rows.get(k, 0) == 0]
        if missing:
            raise ValueError(f"training rows hold no article with label {missing}; both labels are needed")


def idf(train_rows: int, doc_freq: int) -> float:
    """Inverse document frequency, smoothed: ln((N + 1) / (df + 1))."""
    return math.log((train_rows + 1) / (doc_freq + 1))


def _array_or_empty(value):
    return F.when(value.isNotNull(), F.array(value)).otherwise(F.array().cast("array<string>"))


def fit_features(
    train: DataFrame,
    params: FeatureParams = FeatureParams(),
    fields=TEXT_FIELDS,
    with_subject: bool = True,
    statistics: DataFrame | None = None,
) -> FittedFeatures:
    """Fit vocabularies, IDF weights, class counts and, ``with_subject``, the subject index.

    ``train`` holds the training rows with raw ``title``, ``text``, ``subject``
    and ``target`` columns.  One aggregation computes all statistics; it is
    kept for the few small reads that follow and released afterwards.  Distinct
    subjects are only counted and read where a model uses them: free text can
    have any number of them.

    ``statistics`` are the ``article_statistics`` of ``train``, where the caller has
    them already (persisted, as they are read several times); no article is read then.
    """
    if statistics is None:
        stats = article_statistics(train, params, fields, with_subject).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fitted = features_from(stats, params, fields)
        finally:
            stats.unpersist()
    else:
        fitted = features_from(statistics if with_subject else statistics.filter("field <> 'subject'"), params, fields)
    for name in fields:
        require_terms(fitted.vocabularies[name].terms, name, params.min_df)
    return fitted


def article_statistics(
    articles: DataFrame,
    params: FeatureParams,
    fields=TEXT_FIELDS,
    with_subject: bool = False,
    group_cols: Sequence[str] = (),
    parts: dict[str, Column] | None = None,
) -> DataFrame:
    """All that features are fitted from: ``cf`` and ``df`` per ``field`` and ``term``,
    where labels and subjects count as fields with one term each.  ``parts`` are those
    of ``term_document_stats``.

    Statistics of different articles add up to those of all.
    """
    token_columns = {name: F.expr(params.terms_sql(name)) for name in fields}
    if with_subject:
        token_columns["subject"] = _array_or_empty(F.col("subject"))
    token_columns["label"] = F.array(F.col("target").cast("string"))
    return term_document_stats(articles, "id", token_columns, group_cols, parts)


def features_from(stats: DataFrame, params: FeatureParams = FeatureParams(), fields=TEXT_FIELDS) -> FittedFeatures:
    """Features as the statistics give them; a vocabulary may be empty."""
    # One action reads everything fitted: the top terms of each field, all
    # subjects and both label counts (each part bounded in size).
    parts = [stats.filter(F.col("field").isin("label", "subject")).select("field", "term", "cf", "df")]
    for name in fields:
        parts.append(
            top_terms(stats.filter(F.col("field") == name), params.vocab_size(name), params.min_df)
            .select("field", "term", "cf", "df")
        )
    by_field: dict[str, list] = {}
    for r in reduce(DataFrame.unionByName, parts).collect():
        by_field.setdefault(r["field"], []).append(r)
    class_rows = {int(r["term"]): int(r["df"]) for r in by_field.get("label", [])}
    n_train = sum(class_rows.values())
    vocabularies = {}
    for name in fields:
        ranked = sorted(by_field.get(name, []), key=lambda r: (-r["cf"], r["term"].encode("utf-8")))
        vocabularies[name] = Vocabulary(
            terms=[r["term"] for r in ranked],
            cf=[int(r["cf"]) for r in ranked],
            df=[int(r["df"]) for r in ranked],
            idf=[idf(n_train, int(r["df"])) for r in ranked],
        )
    subject_rows = sorted(by_field.get("subject", []), key=lambda r: (-r["df"], r["term"].encode("utf-8")))
    return FittedFeatures(
        vocabularies=vocabularies,
        subjects=[r["term"] for r in subject_rows],
        subject_articles=[int(r["df"]) for r in subject_rows],
        train_rows=n_train,
        class_rows=class_rows,
        params=params,
    )


def terms_stage(fields, params: FeatureParams = FeatureParams()) -> SQLTransformer:
    """Stage adding ``<field>_sw_removed``: tokens minus stop words, null as empty."""
    cols = ", ".join(f"{params.terms_sql(name)} AS `{name}_sw_removed`" for name in fields)
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def tfidf_stages(name: str, vocab: Vocabulary) -> list[Transformer]:
    """Counts of vocabulary terms, scaled by IDF (no normalisation).

    Both stages record the vector size in the column metadata, which the
    assembler needs on streams, where it cannot look at a first row.
    """
    return [
        CountVectorizerModel.from_vocabulary(
            vocab.terms, inputCol=f"{name}_sw_removed", outputCol=f"{name}_ct_vectorized"
        ),
        ElementwiseProduct(
            scalingVec=Vectors.dense(vocab.idf), inputCol=f"{name}_ct_vectorized", outputCol=f"{name}_tfidf"
        ),
    ]


def subject_stage(fitted: FittedFeatures) -> StringIndexerModel:
    """Subject index, most frequent first; null or unseen subjects take index K."""
    return StringIndexerModel.from_labels(
        fitted.subjects, inputCol="subject", outputCol="subject_idx", handleInvalid="keep"
    )


def feature_stages(fitted: FittedFeatures, fields=TEXT_FIELDS, with_subject: bool = False) -> list[Transformer]:
    stages: list[Transformer] = [terms_stage(fields, fitted.params)]
    for name in fields:
        stages.extend(tfidf_stages(name, fitted.vocabularies[name]))
    if with_subject:
        stages.append(subject_stage(fitted))
    return stages


def assembler(fields, with_subject: bool) -> VectorAssembler:
    """Title slots first, then text slots, then the subject index."""
    inputs = [f"{name}_tfidf" for name in fields] + (["subject_idx"] if with_subject else [])
    return VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error")


def as_array(col: str):
    """A vector column as ``array<double>`` for reports and comparisons."""
    return vector_to_array(F.col(col)).alias(col)
