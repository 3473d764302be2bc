"""Choosing a model by cross-validation on training articles."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verity.concurrency import map_concurrently
from verity.operators.corpus import FAKE, fold
from verity.operators.features import TEXT_FIELDS, FeatureParams, article_statistics, fit_features
from verity.operators.models import classifier, feature_table, fit_variants, label_means, score, variant
from verity.plans.articles import load_split_corpus
from verity.plans.sql_common import CORPUS_CTE, NAIVE_BAYES_CTES, SPLIT_CTE, feature_ctes, naive_bayes_prefix
from verity.session import fresh_folder
from verity.sources.models import save_model

Candidate = tuple[str, int]  # variant, vocabulary size of each text field


def fold_statistics(train: DataFrame, folds: int, fields=TEXT_FIELDS, with_subject: bool = True) -> DataFrame:
    """Term counts of each ``fold`` (``cf_0``, ``df_0``, ``cf_fake_0``, ...), from one pass over the articles."""
    in_fold = {str(k): F.col("fold") == k for k in range(folds)}
    fake = {f"fake_{k}": condition & (F.col("target") == FAKE) for k, condition in in_fold.items()}
    counts = article_statistics(train, FeatureParams(), fields, with_subject, parts=in_fold | fake)
    return counts.select("field", "term", *(f"{c}_{k}" for c in ("cf", "df", "cf_fake") for k in in_fold))


def statistics_of(by_fold: DataFrame, folds: Iterable[int]) -> DataFrame:
    """``article_statistics`` of the articles in some folds, with ``cf_fake``."""
    folds = list(folds)
    counts = [sum((F.col(f"{c}_{k}") for k in folds), F.lit(0)).cast("bigint").alias(c) for c in ("cf", "df", "cf_fake")]
    return by_fold.select("field", "term", *counts).where("cf > 0")


def _right_in_fold(
    train: DataFrame, number: int, candidates: Sequence[Candidate], known: DataFrame
) -> dict[Candidate, int]:
    """Rows of one fold that each candidate, fitted on the other folds, predicts right.

    Features are fitted once, for the largest vocabulary: a smaller one is its
    beginning.  They and all candidates follow from ``known``, the statistics of the
    other folds.  All candidates score the fold in one pass over it.
    """
    largest = max(size for _, size in candidates)
    others = train.where(F.col("fold") != number)
    fitted = fit_features(others, FeatureParams(text_vocab_size=largest, title_vocab_size=largest), statistics=known)
    fitted.require_both_classes()
    rows = label_means(known, fitted)

    def fit(candidate: Candidate) -> PipelineModel:
        name, size = candidate
        v, own = variant(name), f"{name}_{size}"
        width = {f: min(size, len(fitted.vocabularies[f].terms)) for f in v.fields}
        slices = [VectorSlicer(inputCol=f"{f}_tfidf", outputCol=f"{own}_{f}", indices=list(range(width[f]))) for f in v.fields]
        inputs = [s.getOutputCol() for s in slices] + (["subject_idx"] if v.with_subject else [])
        features = PipelineModel(stages=[*slices, VectorAssembler(inputCols=inputs, outputCol=f"{own}_features")])
        bayes = classifier(v, fitted).setWeightCol("articles").setFeaturesCol(f"{own}_features").setPredictionCol(own)
        model = bayes.setRawPredictionCol("").setProbabilityCol("").fit(features.transform(rows))
        return PipelineModel(stages=[features, model])

    models = map_concurrently(fit, candidates)
    scored = feature_table(train.where(F.col("fold") == number), fitted)
    for name, size in candidates:
        scored = models[name, size].transform(scored).select(*scored.columns, f"{name}_{size}")
    right = [F.count_if(F.col(f"{name}_{size}") == F.col("target")) for name, size in candidates]
    return dict(zip(candidates, scored.agg(*right).first()))


def select_nb_model(
    spark: SparkSession,
    base_dir: str,
    variants: Sequence[str] = ("nb_simple", "nb_with_title", "nb_with_subject"),
    sizes: Sequence[int] = (3, 10, 100, 1000),
    folds: int = 3,
    model_dir: str | None = None,
) -> DataFrame:
    """Cross-validated accuracy of every naive Bayes variant and vocabulary size.

    The one with most training rows right is ``chosen`` (ties: the smaller
    vocabulary, then the earlier variant), fitted again on all training rows, saved
    to ``model_dir`` (a new folder under the checkpoint root when not given) and
    measured on held-out articles, which no choice depends on.
    """
    corpus = load_split_corpus(spark, base_dir, materialize=True)
    train = corpus.where("is_train").withColumn("fold", fold("id", folds))
    candidates = [(name, size) for name in variants for size in sizes]
    statistics = fold_statistics(train, folds).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        by_fold = []
        for number in range(folds):
            known = statistics_of(statistics, (k for k in range(folds) if k != number))
            by_fold.append(_right_in_fold(train, number, candidates, known))
        right = {c: sum(found[c] for found in by_fold) for c in candidates}
        best = min(candidates, key=lambda c: (-right[c], c[1], variants.index(c[0])))
        name, size = best
        params = FeatureParams(text_vocab_size=size, title_vocab_size=size)
        trained = fit_variants(corpus, [name], params, statistics_of(statistics, range(folds)))
    finally:
        statistics.unpersist()
    model = trained.models[name]
    save_model(model, model_dir or f"{fresh_folder(spark, 'select_nb_model')}/{variant(name).folder}")
    held_out = score(model, corpus.where("not is_train"))
    accuracy = held_out.agg(F.avg((F.col("prediction") == F.col("target")).cast("double"))).first()[0]
    rows = [
        (*c, right[c], right[c] / trained.fitted.train_rows, c == best, accuracy if c == best else None) for c in candidates
    ]
    schema = "variant string, vocab_size int, correct bigint, cv_accuracy double, chosen boolean, test_accuracy double"
    return spark.createDataFrame(rows, schema)


def lowest_threshold(scores: DataFrame, max_false_alarms: float) -> float | None:
    """The lowest ``p`` that at most a share of ``max_false_alarms`` of the real articles
    (``target`` 0) reach or exceed; None if there is none.

    ``p`` is rounded to 6 decimals, so at most 1,000,001 values are put in order,
    however many articles there are.
    """
    values = scores.groupBy("p").agg(F.count_if(F.col("target") == 0).alias("real"))
    reached = F.sum("real").over(Window.orderBy(F.desc("p")))
    everyone = F.sum("real").over(Window.partitionBy())
    alarms = values.select("p", reached.alias("reached"), everyone.alias("everyone"))
    return alarms.where(F.col("reached") / F.col("everyone") <= max_false_alarms).agg(F.min("p")).first()[0]


def choose_flag_threshold(
    spark: SparkSession, base_dir: str, max_false_alarms: float = 0.05, folds: int = 3, out_dir: str | None = None
) -> DataFrame:
    """Held-out articles flagged once text-only naive Bayes is sure enough.

    The threshold comes from training articles alone, each scored by a model fitted
    on the other folds; without a possible threshold nothing is flagged.  ``out_dir``
    (a new folder under the checkpoint root when not given) gets the saved model, the
    verdicts, the table ``threshold`` and the table ``shares``: how many real and fake
    held-out articles there are and which share of them is flagged.
    """
    out_dir = out_dir or fresh_folder(spark, "choose_flag_threshold")
    corpus = load_split_corpus(spark, base_dir, materialize=True)
    train = corpus.where("is_train").withColumn("fold", fold("id", folds))
    rounded = F.round("p_positive", 6)
    statistics = fold_statistics(train, folds, ("text",), with_subject=False).persist(StorageLevel.MEMORY_AND_DISK)

    def fold_scores(number: int) -> DataFrame:
        others = train.withColumn("is_train", F.col("fold") != number)
        known = statistics_of(statistics, (k for k in range(folds) if k != number))
        model = fit_variants(others, ["nb_simple"], statistics=known).models["nb_simple"]
        return score(model, others.where("not is_train")).select("target", rounded.alias("p"))

    try:
        by_fold = map_concurrently(fold_scores, range(folds))
        trained = fit_variants(corpus, ["nb_simple"], statistics=statistics_of(statistics, range(folds)))
    finally:
        statistics.unpersist()
    threshold = lowest_threshold(reduce(DataFrame.unionByName, by_fold.values()), max_false_alarms)

    model = trained.models["nb_simple"]
    save_model(model, f"{out_dir}/{variant('nb_simple').folder}")
    chosen = spark.createDataFrame([(threshold, max_false_alarms)], "threshold double, max_false_alarms double")
    chosen.coalesce(1).write.parquet(f"{out_dir}/threshold")
    flagged = F.coalesce(rounded >= F.lit(threshold).cast("double"), F.lit(False))
    scored = score(model, corpus.where("not is_train")).select("id", "target", "p_positive", flagged.alias("flagged"))
    scored.write.parquet(f"{out_dir}/verdicts")
    schema = "id bigint, target int, p_positive double, flagged boolean"
    verdicts = spark.read.schema(schema).parquet(f"{out_dir}/verdicts")
    shares = verdicts.groupBy("target").agg(F.count("*").alias("articles"), F.avg(F.col("flagged").cast("int")).alias("flagged"))
    shares.coalesce(1).write.parquet(f"{out_dir}/shares")
    return verdicts


def _fold_scores_sql(number: int) -> str:
    """Training articles of one fold, scored by naive Bayes of the others."""
    features, _ = feature_ctes(("text",), False, {"text": 3})
    folds = f"""split AS (
  SELECT * REPLACE (('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT // 100 % 3 <> {number} AS is_train)
  FROM parts WHERE is_train
),
n_train AS (SELECT count(*) AS n FROM split WHERE is_train)"""
    parts = SPLIT_CTE.split(",\nn_train")[0].replace("split AS", "parts AS")
    ctes = ",\n".join([CORPUS_CTE, parts, folds, *features, *NAIVE_BAYES_CTES])
    return f"(WITH {ctes} SELECT target, round(p_positive, 6) AS p FROM verdicts WHERE NOT is_train)"


CHOOSE_FLAG_THRESHOLD_SQL = f"""WITH scores AS ({" UNION ALL ".join(_fold_scores_sql(k) for k in range(3))}),
threshold AS (
  SELECT min(p) AS p FROM (
    SELECT p, sum(count(*) FILTER (WHERE target = 0)) OVER (ORDER BY p DESC) AS reached FROM scores GROUP BY p
  ) WHERE reached / (SELECT count(*) FROM scores WHERE target = 0) <= 0.05
),
final AS ({naive_bayes_prefix(("text",), False)} SELECT * FROM verdicts WHERE NOT is_train)
SELECT f.id, f.target, f.p_positive, coalesce(round(f.p_positive, 6) >= t.p, false) AS flagged FROM final f, threshold t"""
