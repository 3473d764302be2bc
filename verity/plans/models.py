"""Model jobs: fit a variant on training articles and score held-out ones."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verity.concurrency import map_concurrently
from verity.operators.corpus import FAKE
from verity.operators.features import FeatureParams, article_statistics, feature_stages
from verity.operators.features import assembler as assembler_with
from verity.operators.models import fit_variants, p_positive, score, variant
from verity.plans.articles import load_split_corpus, materialized_corpus
from verity.plans.sql_common import SPLIT_CTE, naive_bayes_prefix, strip_punct_sql, strip_urls_sql
from verity.session import fresh_folder
from verity.sources.models import load_model, save_model
from verity.sources.verdicts import verdict_json as verdict_to_json


def held_out_scores(
    spark: SparkSession, base_dir: str, name: str, params: FeatureParams = FeatureParams()
) -> DataFrame:
    """Fit variant ``name`` on training rows; one verdict per held-out article.

    Columns: id, target, prediction, p_positive (probability of fake).
    """
    corpus = load_split_corpus(spark, base_dir, materialize=True)
    model = fit_variants(corpus, [name], params).models[name]
    return score(model, corpus.filter(~F.col("is_train")))


def nb_simple(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial naive Bayes on the text TF-IDF vector."""
    return held_out_scores(spark, base_dir, "nb_simple")


def nb_with_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial naive Bayes on title then text TF-IDF slots."""
    return held_out_scores(spark, base_dir, "nb_with_title")


def nb_with_subject(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes on title, text and the subject index, read as a count."""
    return held_out_scores(spark, base_dir, "nb_with_subject")


def rf_simple(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest on the text TF-IDF vector."""
    return held_out_scores(spark, base_dir, "rf_simple")


def rf_with_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest on title then text TF-IDF slots."""
    return held_out_scores(spark, base_dir, "rf_with_title")


def rf_with_subject(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest on title, text and the subject as a category."""
    return held_out_scores(spark, base_dir, "rf_with_subject")


def _evaluate(scored: DataFrame, variant_name: str) -> DataFrame:
    correct = F.sum(F.when(F.col("prediction") == F.col("target").cast("double"), 1).otherwise(0))
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        correct.cast("bigint").alias("correct"),
        F.sum(F.when(F.col("prediction") == 1.0, 1).otherwise(0)).cast("bigint").alias("flagged"),
    ).select(
        F.lit(variant_name).alias("variant"),
        "test_rows",
        "correct",
        (F.col("correct") / F.col("test_rows")).alias("accuracy"),
        "flagged",
    )


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of text-only naive Bayes."""
    return _evaluate(nb_simple(spark, base_dir), "nb_simple").drop("flagged")


ALL_VARIANTS = ("rf_simple", "nb_simple", "rf_with_title", "nb_with_title", "rf_with_subject", "nb_with_subject")


def _held_out_all(corpus: DataFrame, params: FeatureParams = FeatureParams()):
    """Fit all six variants on one split and one feature table; score test rows.

    Test rows are featurized once and persisted; each variant then only runs
    its assembler and classifier over them.
    """
    from pyspark import StorageLevel

    from verity.operators.models import feature_table

    trained = fit_variants(corpus, ALL_VARIANTS, params)
    test = feature_table(corpus.filter(~F.col("is_train")), trained.fitted).persist(StorageLevel.MEMORY_AND_DISK)
    scored = {}
    for name, model in trained.models.items():
        head = PipelineModel(stages=model.stages[-2:])  # assembler and classifier
        scored[name] = head.transform(test).select(
            "id", "target", F.col("prediction").cast("double").alias("prediction"), p_positive().alias("p_positive")
        )
    return trained, test, scored


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of all six variants on one split."""
    corpus = load_split_corpus(spark, base_dir, materialize=True)
    _, test, scored = _held_out_all(corpus)
    results = map_concurrently(lambda name: _evaluate(scored[name], name).collect()[0], ALL_VARIANTS)
    rows = [results[name] for name in ALL_VARIANTS]
    test.unpersist()
    return spark.createDataFrame(rows, "variant string, test_rows bigint, correct bigint, accuracy double, flagged bigint")


def train_all_variants(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Featurize, split once, fit all six variants, evaluate, save each model
    and a metrics table under ``out_dir`` (a new folder under the checkpoint
    root when not given).  Returns the metrics table as written."""
    out_dir = out_dir or fresh_folder(spark, "train_all_variants")
    corpus = load_split_corpus(spark, base_dir, materialize=True)
    trained, test, scored = _held_out_all(corpus)
    train_rows = trained.fitted.train_rows

    def save_and_evaluate(name: str):
        v = variant(name)
        save_model(trained.models[name], f"{out_dir}/{v.folder}")
        r = _evaluate(scored[name], name).collect()[0]
        return (name, v.feature_count(trained.fitted), train_rows, r["test_rows"], r["correct"], r["accuracy"])

    results = map_concurrently(save_and_evaluate, ALL_VARIANTS)
    metrics = [results[name] for name in ALL_VARIANTS]
    test.unpersist()
    schema = "variant string, feature_count int, train_rows bigint, test_rows bigint, correct bigint, accuracy double"
    spark.createDataFrame(metrics, schema).coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/metrics")
    return spark.read.schema(schema).parquet(f"{out_dir}/metrics")


def batch_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text-only naive Bayes verdicts for every corpus article, training rows included."""
    corpus = load_split_corpus(spark, base_dir, materialize=True)
    model = fit_variants(corpus, ["nb_simple"]).models["nb_simple"]
    return score(model, corpus, keep=("id", "is_train", "target"))


def nb_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted text-only naive Bayes: log priors, per-slot feature sums and log likelihoods."""
    from pyspark.ml.stat import Summarizer

    from verity.operators.models import feature_table

    corpus = load_split_corpus(spark, base_dir, materialize=True)
    trained = fit_variants(corpus, ["nb_simple"])
    model = trained.models["nb_simple"]
    nb = model.stages[-1]
    vocab = trained.fitted.vocabularies["text"]
    train = PipelineModel(stages=model.stages[-2:-1]).transform(
        feature_table(corpus.filter(F.col("is_train")), trained.fitted, with_subject=False)
    )
    sums = {
        int(r["target"]): r["s"].toArray().tolist()
        for r in train.groupBy("target").agg(Summarizer.sum(F.col("features")).alias("s")).collect()
    }
    pi = nb.pi.toArray().tolist()
    theta = nb.theta.toArray().tolist()
    rows = [
        (k, slot, term, trained.fitted.class_rows[k], float(pi[k]), float(sums[k][slot]), float(theta[k][slot]))
        for k in (0, 1)
        for slot, term in enumerate(vocab.terms)
    ]
    schema = "label int, slot int, term string, training_docs bigint, log_prior double, feature_sum double, theta double"
    return spark.createDataFrame(rows, schema)


def verdict_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each held-out article's text-only naive Bayes verdict as JSON."""
    return nb_simple(spark, base_dir).select("id", verdict_to_json().alias("verdict"))


def nb_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out (target, predicted) counts of text-only naive Bayes; always four rows."""
    scored = nb_simple(spark, base_dir)
    cells = [(t, p) for t in (0, 1) for p in (0, 1)]
    counts = scored.agg(
        *[
            F.sum(F.when((F.col("target") == t) & (F.col("prediction") == float(p)), 1).otherwise(0))
            .cast("bigint")
            .alias(f"c{t}{p}")
            for t, p in cells
        ]
    )
    stacked = ", ".join(f"{t}, {p}, c{t}{p}" for t, p in cells)
    return counts.select(F.expr(f"stack(4, {stacked}) AS (target, predicted, articles)")).select(
        F.col("target").cast("int"), F.col("predicted").cast("int"), F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles")
    )


def nb_accuracy_by_subject(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of text-only naive Bayes per subject."""
    corpus = load_split_corpus(spark, base_dir, materialize=True)
    model = fit_variants(corpus, ["nb_simple"]).models["nb_simple"]
    scored = score(model, corpus.filter(~F.col("is_train")), keep=("id", "target", "subject"))
    correct = F.sum(F.when(F.col("prediction") == F.col("target").cast("double"), 1).otherwise(0)).cast("bigint")
    return scored.groupBy("subject").agg(
        F.count(F.lit(1)).cast("bigint").alias("test_rows"), correct.alias("correct")
    ).withColumn("accuracy", F.col("correct") / F.col("test_rows"))


def vocabulary_sweep(spark: SparkSession, base_dir: str, sizes=(3, 10, 100, 1000)) -> DataFrame:
    """Held-out accuracy of text-only naive Bayes as the text vocabulary grows.

    Term statistics and the feature table are computed once, for the largest
    size; a smaller vocabulary is a prefix of the larger one in the same
    ranking and IDF depends only on each term's df, so each size slices the
    leading vector slots.
    """
    from pyspark import StorageLevel
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import VectorSlicer

    from verity.operators.features import assembler as make_assembler
    from verity.operators.features import fit_features

    corpus = load_split_corpus(spark, base_dir, materialize=True)
    params = FeatureParams(text_vocab_size=max(sizes))
    fitted = fit_features(corpus.filter(F.col("is_train")), params, ("text",), with_subject=False)
    fitted.require_both_classes()
    featurizer = PipelineModel(stages=feature_stages(fitted, ("text",)) + [make_assembler(("text",), False)])
    table = featurizer.transform(corpus).select("id", "target", "is_train", F.col("features").alias("all_features"))
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    width = len(fitted.vocabularies["text"].terms)
    rows = []
    for size in sizes:
        kept = min(size, width)
        sliced = VectorSlicer(inputCol="all_features", outputCol="features", indices=list(range(kept))).transform(table)
        nb = NaiveBayes(featuresCol="features", labelCol="target", modelType="multinomial", smoothing=1.0)
        model = nb.fit(sliced.filter(F.col("is_train")))
        r = _evaluate(model.transform(sliced.filter(~F.col("is_train"))), "nb_simple").collect()[0]
        rows.append((size, kept, r["correct"], r["accuracy"]))
    table.unpersist()
    return spark.createDataFrame(rows, "vocab_size int, terms int, correct bigint, accuracy double")


def model_roundtrip(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save nb_with_subject (twice, the second replacing the first), load it and
    check that held-out verdicts of the loaded model equal the in-memory ones."""
    model_dir = model_dir or f"{fresh_folder(spark, 'model_roundtrip')}/NaiveBayesSTT"
    corpus = load_split_corpus(spark, base_dir, materialize=True)
    model = fit_variants(corpus, ["nb_with_subject"]).models["nb_with_subject"]
    save_model(model, model_dir)
    save_model(model, model_dir)
    loaded = load_model(model_dir)
    test = corpus.filter(~F.col("is_train"))
    before = score(model, test, keep=test.columns).withColumnsRenamed({"prediction": "p0", "p_positive": "q0"})
    after = score(loaded, before, keep=("id", "target", "p0", "q0"))
    same = (F.col("prediction") == F.col("p0")) & (F.col("p_positive") == F.col("q0"))
    return after.select(
        "id", "target", "prediction", "p_positive", F.coalesce(same, F.lit(False)).alias("same_as_saved")
    )


def score_corpus_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save nb_with_title, load it, score every corpus article and write
    the verdict table; scoring fits nothing."""
    out_dir = out_dir or fresh_folder(spark, "score_corpus_batch")
    corpus = load_split_corpus(spark, base_dir, materialize=True)
    model = fit_variants(corpus, ["nb_with_title"]).models["nb_with_title"]
    save_model(model, f"{out_dir}/NaiveBayesTT")
    loaded = load_model(f"{out_dir}/NaiveBayesTT")
    score(loaded, corpus.drop("is_train")).write.mode("errorifexists").parquet(f"{out_dir}/verdicts")
    return spark.read.schema("id bigint, target int, prediction double, p_positive double").parquet(f"{out_dir}/verdicts")



def assembler_for(v, output_col: str):
    """The variant's assembler, writing to ``output_col``."""
    return assembler_with(v.fields, v.with_subject).setOutputCol(output_col)


def model_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each pair of the six variants gives a held-out article the
    same verdict, to judge which features change verdicts.

    All six heads (assembler and classifier) run over one persisted test
    feature table with their own output columns, so the predictions line up
    row by row without joins, and one aggregation counts all 15 pairs.
    """
    from itertools import combinations

    corpus = load_split_corpus(spark, base_dir, materialize=True)
    trained, test, _ = _held_out_all(corpus)
    rows = test
    for i, name in enumerate(ALL_VARIANTS):
        v = variant(name)
        clf = trained.models[name].stages[-1]
        head_assembler = assembler_for(v, f"_features_{i}")
        head = clf.copy(
            {
                clf.featuresCol: f"_features_{i}",
                clf.predictionCol: f"_prediction_{i}",
                clf.rawPredictionCol: f"_raw_{i}",
                clf.probabilityCol: f"_probability_{i}",
            }
        )
        rows = head.transform(head_assembler.transform(rows))
    pairs = list(combinations(range(len(ALL_VARIANTS)), 2))
    counts = rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        *[
            F.sum(F.when(F.col(f"_prediction_{a}") == F.col(f"_prediction_{b}"), 1).otherwise(0))
            .cast("bigint")
            .alias(f"agree_{a}_{b}")
            for a, b in pairs
        ],
    ).first()
    test.unpersist()
    result = [
        (ALL_VARIANTS[a], ALL_VARIANTS[b], counts["test_rows"], counts[f"agree_{a}_{b}"],
         counts[f"agree_{a}_{b}"] / counts["test_rows"] if counts["test_rows"] else None)
        for a, b in pairs
    ]
    return spark.createDataFrame(
        result, "variant_a string, variant_b string, test_rows bigint, agreements bigint, agreement double"
    )



def calibration_by_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out articles of text-only naive Bayes bucketed by predicted
    probability of fake (tenths; 1.0 joins the top bucket), with the mean
    prediction and the observed fake share per bucket: well-calibrated
    probabilities have the two close."""
    scored = nb_simple(spark, base_dir)
    bucket = F.least(F.floor(F.col("p_positive") * 10), F.lit(9)).cast("int")
    return scored.groupBy(bucket.alias("decile")).agg(
        F.count(F.lit(1)).cast("bigint").alias("articles"),
        F.avg("p_positive").alias("mean_p_positive"),
        F.sum(F.when(F.col("target") == 1, 1).otherwise(0)).cast("bigint").alias("fake"),
    ).withColumn("fake_share", F.col("fake") / F.col("articles"))


def train_on_cleaned_text(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Title-and-text naive Bayes trained on articles without links and punctuation,
    beside the verdict of the model trained on raw ones.

    The model is saved below ``out_dir`` with its cleaning; ``out_dir``/verdicts and
    ``out_dir``/accuracy hold the held-out verdicts and accuracy of both.
    """
    name = "nb_with_title"
    out_dir = out_dir or fresh_folder(spark, "train_on_cleaned_text")
    corpus = load_split_corpus(spark, base_dir, materialize=True)

    def fitted(params: FeatureParams) -> PipelineModel:
        in_fake = {"fake": F.col("target") == FAKE}
        counts = article_statistics(corpus.filter("is_train"), params, variant(name).fields, parts=in_fake)
        counts = counts.drop("df_fake").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return fit_variants(corpus, [name], params, counts).models[name]
        finally:
            counts.unpersist()

    raw, cleaned = fitted(FeatureParams()), fitted(FeatureParams(clean=True))
    save_model(cleaned, f"{out_dir}/{variant(name).folder}")
    test = corpus.filter(~F.col("is_train"))
    with_raw = score(raw, test, keep=test.columns).drop("p_positive").withColumnRenamed("prediction", "raw_prediction")
    scored = score(cleaned, with_raw, keep=("id", "target", "raw_prediction"))
    scored.select("id", "target", "prediction", "p_positive", "raw_prediction").write.parquet(f"{out_dir}/verdicts")
    schema = "id bigint, target int, prediction double, p_positive double, raw_prediction double"
    both = spark.read.schema(schema).parquet(f"{out_dir}/verdicts")
    of_raw = both.select("target", F.col("raw_prediction").alias("prediction"))
    _evaluate(both, "cleaned").unionByName(_evaluate(of_raw, "raw")).write.parquet(f"{out_dir}/accuracy")
    return both


MONTHS = "january february march april may june july august september october november december".split()


def published(text: Column) -> Column:
    """Date written like 'March 4, 2025' or '04-Mar-25' (20yy), else null."""
    long = r"^\s*([A-Za-z]+) (\d{1,2}), (\d{4})\s*$"
    short = r"^\s*(\d{1,2})-([A-Za-z]+)-(\d{2})\s*$"
    numbers = F.create_map(*(F.lit(x) for i, m in enumerate(MONTHS, 1) for x in (m, i)))
    short_numbers = F.create_map(*(F.lit(x) for i, m in enumerate(MONTHS, 1) for x in (m[:3], i)))

    def date(year: Column, month: Column, day: Column) -> Column:
        number = F.coalesce(F.try_element_at(short_numbers, F.lower(month)), F.try_element_at(numbers, F.lower(month)))
        return F.concat(year, F.lit("-"), number.cast("string"), F.lit("-"), day).try_cast("date")

    def part(pattern: str, group: int) -> Column:
        return F.regexp_extract(text, pattern, group)

    return F.coalesce(
        date(part(long, 3), part(long, 1), part(long, 2)),
        date(F.concat(F.lit("20"), part(short, 3)), part(short, 2), part(short, 1)),
    )


def temporal_backtest(spark: SparkSession, base_dir: str, out_dir: str | None = None, train_percent: int = 70) -> DataFrame:
    """Text-only naive Bayes trained on older articles, scored on the newer ones.

    Training articles are those dated up to the first day by which at least
    ``train_percent`` of dated articles had appeared.  Articles without a readable
    date are written to ``out_dir``/undated, the accuracy on newer articles to
    ``out_dir``/accuracy.
    """
    out_dir = out_dir or fresh_folder(spark, "temporal_backtest")
    corpus = materialized_corpus(spark, base_dir).withColumn("published", published(F.col("date")))
    corpus.filter(F.col("published").isNull()).select("id", "date").write.parquet(f"{out_dir}/undated")
    dated = corpus.filter(F.col("published").isNotNull())
    # One row per day, so one task can add them up.
    days = dated.groupBy("published").agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.orderBy("published"))
    total = F.sum("n").over(Window.partitionBy())
    cut = days.select("published", (so_far * 100 >= total * train_percent).alias("reached")).filter("reached").agg(F.min("published")).first()[0]
    split = dated.withColumn("is_train", F.col("published") <= F.lit(cut))
    model = fit_variants(split, ["nb_simple"]).models["nb_simple"]
    scored = score(model, split.filter(~F.col("is_train")), keep=("id", "published", "target"))
    _evaluate(scored, "nb_simple").write.parquet(f"{out_dir}/accuracy")
    return scored


# Reference SQL (DuckDB) stating what each naive Bayes job returns from the
# closed-form formulas; tests compare the jobs with it.  Forest jobs have no
# exact result and are checked by their laws instead.

_NB_TEXT = naive_bayes_prefix(("text",), False)
_NB_TITLE = naive_bayes_prefix(("title", "text"), False)
_NB_SUBJECT = naive_bayes_prefix(("title", "text"), True)

NB_SIMPLE_SQL = _NB_TEXT + "SELECT id, target, prediction, p_positive FROM verdicts WHERE NOT is_train"

NB_WITH_TITLE_SQL = _NB_TITLE + "SELECT id, target, prediction, p_positive FROM verdicts WHERE NOT is_train"

NB_WITH_SUBJECT_SQL = _NB_SUBJECT + "SELECT id, target, prediction, p_positive FROM verdicts WHERE NOT is_train"

ACCURACY_SQL = _NB_TEXT + """SELECT 'nb_simple' AS variant, count(*) AS test_rows,
  count(*) FILTER (WHERE prediction = target) AS correct,
  count(*) FILTER (WHERE prediction = target) / count(*) AS accuracy
FROM verdicts WHERE NOT is_train"""

BATCH_SCORE_SQL = _NB_TEXT + "SELECT id, is_train, target, prediction, p_positive FROM verdicts"

NB_PARAMETERS_SQL = _NB_TEXT + """SELECT t.k::INTEGER AS label, t.slot::INTEGER AS slot, v.term, p.nk AS training_docs,
  p.prior AS log_prior, t.s AS feature_sum, t.theta
FROM theta t JOIN prior p ON p.k = t.k JOIN text_vocab v ON v.slot = t.slot"""

NB_CONFUSION_MATRIX_SQL = _NB_TEXT + """SELECT a.k::INTEGER AS target, b.k::INTEGER AS predicted,
  (SELECT count(*) FROM verdicts v WHERE NOT v.is_train AND v.target = a.k AND v.prediction = b.k) AS articles
FROM classes a CROSS JOIN classes b"""

NB_ACCURACY_BY_SUBJECT_SQL = _NB_TEXT + """SELECT subject, count(*) AS test_rows,
  count(*) FILTER (WHERE prediction = target) AS correct,
  count(*) FILTER (WHERE prediction = target) / count(*) AS accuracy
FROM verdicts WHERE NOT is_train GROUP BY subject"""


MODEL_ROUNDTRIP_SQL = _NB_SUBJECT + """SELECT id, target, prediction, p_positive, true AS same_as_saved
FROM verdicts WHERE NOT is_train"""

SCORE_CORPUS_BATCH_SQL = _NB_TITLE + "SELECT id, target, prediction, p_positive FROM verdicts"

_DATED_SPLIT = """dated AS (
  SELECT *, try_strptime(trim(date), ['%B %d, %Y', '%b %d, %Y', '%d-%b-%y', '%d-%B-%y'])::DATE AS published FROM corpus
),
days AS (
  SELECT published, sum(count(*)) OVER (ORDER BY published) / sum(count(*)) OVER () AS share
  FROM dated WHERE published IS NOT NULL GROUP BY published
),
split AS (
  SELECT *, published <= (SELECT min(published) FROM days WHERE share >= 0.7) AS is_train
  FROM dated WHERE published IS NOT NULL
),
n_train AS (SELECT count(*) AS n FROM split WHERE is_train)"""

TEMPORAL_BACKTEST_SQL = _NB_TEXT.replace(SPLIT_CTE, _DATED_SPLIT) + """SELECT v.id, s.published, v.target, v.prediction, v.p_positive
FROM verdicts v JOIN split s ON s.id = v.id WHERE NOT v.is_train"""

_CLEANED = ", ".join(f"{strip_punct_sql(strip_urls_sql(name))} AS {name}" for name in ("title", "text"))

TRAIN_ON_CLEANED_TEXT_SQL = (
    "WITH cleaned AS ("
    + _NB_TITLE.replace(SPLIT_CTE, SPLIT_CTE.replace("SELECT *,", f"SELECT * REPLACE ({_CLEANED}),"))
    + f"""SELECT * FROM verdicts WHERE NOT is_train),
raw AS ({NB_WITH_TITLE_SQL})
SELECT c.id, c.target, c.prediction, c.p_positive, r.prediction AS raw_prediction FROM cleaned c JOIN raw r ON r.id = c.id"""
)

CALIBRATION_BY_DECILE_SQL = _NB_TEXT + """SELECT least(floor(p_positive * 10), 9)::INTEGER AS decile, count(*) AS articles,
  avg(p_positive) AS mean_p_positive, count(*) FILTER (WHERE target = 1) AS fake,
  count(*) FILTER (WHERE target = 1) / count(*) AS fake_share
FROM verdicts WHERE NOT is_train GROUP BY 1"""
