"""Feature jobs: vocabularies, IDF weights, subject index, TF-IDF and assembled vectors.

Fitted state always comes from training rows; vectors are then computed for
every corpus row by the same stock stages a saved model carries.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verity.functions.text import terms
from verity.operators.corpus import train_flag
from verity.operators.features import (
    TEXT_FIELDS,
    FeatureParams,
    FittedFeatures,
    as_array,
    assembler,
    feature_stages,
    fit_features,
)
from verity.operators.vocabulary import rank_terms, require_terms, term_document_stats
from verity.plans.articles import load_measures, load_split_corpus
from verity.plans.sql_common import SUBJECT_CTES, vector_sql, vocab_ctes, with_corpus
from verity.session import fresh_folder

VOCABULARY_SCHEMA = T.StructType(
    [
        T.StructField("slot", T.IntegerType()),
        T.StructField("term", T.StringType()),
        T.StructField("cf", T.LongType()),
        T.StructField("df", T.LongType()),
    ]
)


def fit_vocabulary(train: DataFrame, field: str, vocab_size: int, min_df: int) -> list[tuple]:
    """(slot, term, cf, df) of one field's vocabulary; at most vocab_size rows.

    Raises when no term reaches ``min_df`` instead of returning nothing.
    """
    stats = term_document_stats(train, "id", {field: terms(field)})
    rows = rank_terms(stats, vocab_size, min_df).collect()
    require_terms(rows, field, min_df)
    return [(int(r["slot"]), r["term"], int(r["cf"]), int(r["df"])) for r in rows]


def _vocabulary_job(spark: SparkSession, base_dir: str, field: str, vocab_size: int, min_df: int = 2) -> DataFrame:
    train = load_split_corpus(spark, base_dir).filter(F.col("is_train"))
    return spark.createDataFrame(fit_vocabulary(train, field, vocab_size, min_df), VOCABULARY_SCHEMA)


def vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text vocabulary: 3 most frequent training terms found in 2 or more articles."""
    return _vocabulary_job(spark, base_dir, "text", 3)


def vocabulary_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title vocabulary, chosen the same way from training headlines."""
    return _vocabulary_job(spark, base_dir, "title", 3)


def vocabulary_large(spark: SparkSession, base_dir: str) -> DataFrame:
    """A realistic text vocabulary of up to 1000 terms, same ranking rule."""
    return _vocabulary_job(spark, base_dir, "text", 1000)


def fitted_features(spark: SparkSession, base_dir: str, params: FeatureParams = FeatureParams()):
    corpus = load_split_corpus(spark, base_dir, materialize=True)
    fitted = fit_features(corpus.filter(F.col("is_train")), params)
    return corpus, fitted


def idf_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """IDF of every vocabulary term of text and title, over training articles."""
    _, fitted = fitted_features(spark, base_dir)
    rows = [
        (name, slot, term, df, w)
        for name in ("text", "title")
        for slot, (term, df, w) in enumerate(
            zip(fitted.vocabularies[name].terms, fitted.vocabularies[name].df, fitted.vocabularies[name].idf)
        )
    ]
    return spark.createDataFrame(rows, "field string, slot int, term string, df bigint, idf double")


def subject_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subjects of training articles numbered by frequency, most frequent first.

    The sorted subjects are numbered within each partition, after those of the
    partitions before it, so no task or driver holds them all.
    """
    articles = load_measures(spark, base_dir, subject=F.col("subject")).filter(train_flag() & F.col("subject").isNotNull())
    order = (F.desc("articles"), F.asc("subject"))
    counts = articles.groupBy("subject").agg(F.count("*").alias("articles")).orderBy(*order)
    folder = fresh_folder(spark, "subject_index")
    counts.withColumn("part", F.spark_partition_id()).write.parquet(folder)
    counts = spark.read.schema("subject string, articles bigint, part int").parquet(folder)
    sizes = counts.groupBy("part").agg(F.count("*").alias("n"))  # one row per partition
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    return counts.join(F.broadcast(before), "part").select("subject", place.cast("double").alias("subject_idx"), "articles")


def featurized(corpus: DataFrame, fitted: FittedFeatures, with_subject: bool = True) -> DataFrame:
    """Every corpus row through the fitted feature stages."""
    return PipelineModel(stages=feature_stages(fitted, TEXT_FIELDS, with_subject)).transform(corpus)


def term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the text vocabulary terms in every article."""
    corpus, fitted = fitted_features(spark, base_dir)
    return featurized(corpus, fitted, False).select("id", as_array("text_ct_vectorized"))


def tfidf_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF vector of every article's text."""
    corpus, fitted = fitted_features(spark, base_dir)
    return featurized(corpus, fitted, False).select("id", as_array("text_tfidf"))


def tfidf_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and TF-IDF vector of every article's title."""
    corpus, fitted = fitted_features(spark, base_dir)
    return featurized(corpus, fitted, False).select("id", as_array("title_ct_vectorized"), as_array("title_tfidf"))


def featurize_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table shared by all six models."""
    corpus, fitted = fitted_features(spark, base_dir)
    return featurized(corpus, fitted, False).select(
        "id", "target", "subject", "is_train", as_array("text_tfidf"), as_array("title_tfidf")
    )


def _assembled(spark: SparkSession, base_dir: str, fields, with_subject: bool, extra=()) -> DataFrame:
    corpus, fitted = fitted_features(spark, base_dir)
    rows = assembler(fields, with_subject).transform(featurized(corpus, fitted, with_subject))
    return rows.select("id", "target", *extra, as_array("features"))


def assemble_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text-only feature vector of every article."""
    return _assembled(spark, base_dir, ("text",), False)


def assemble_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title slots then text slots for every article."""
    return _assembled(spark, base_dir, ("title", "text"), False)


def assemble_subject(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title slots, text slots and the subject index for every article."""
    return _assembled(spark, base_dir, ("title", "text"), True, extra=("subject",))


# Reference SQL (DuckDB) stating what each job returns; tests compare the jobs with it.

VOCABULARY_SQL = with_corpus(*vocab_ctes("text", 3)) + "SELECT slot::INTEGER AS slot, term, cf, df FROM text_vocab"

VOCABULARY_TITLE_SQL = with_corpus(*vocab_ctes("title", 3)) + "SELECT slot::INTEGER AS slot, term, cf, df FROM title_vocab"

VOCABULARY_LARGE_SQL = with_corpus(*vocab_ctes("text", 1000)) + "SELECT slot::INTEGER AS slot, term, cf, df FROM text_vocab"

_BOTH_VOCABS = vocab_ctes("text", 3) + vocab_ctes("title", 3)

IDF_WEIGHTS_SQL = with_corpus(*_BOTH_VOCABS) + """SELECT 'text' AS field, slot::INTEGER AS slot, term, df, idf FROM text_vocab
UNION ALL SELECT 'title' AS field, slot::INTEGER AS slot, term, df, idf FROM title_vocab"""

SUBJECT_INDEX_SQL = with_corpus(*SUBJECT_CTES) + "SELECT subject, subject_idx, articles FROM subject_idx"

TERM_FREQUENCY_SQL = with_corpus(*_BOTH_VOCABS) + f"SELECT d.id, {vector_sql('text', 'tf')} AS text_ct_vectorized FROM split d"

TFIDF_TEXT_SQL = with_corpus(*_BOTH_VOCABS) + f"SELECT d.id, {vector_sql('text')} AS text_tfidf FROM split d"

TFIDF_TITLE_SQL = with_corpus(*_BOTH_VOCABS) + f"""SELECT d.id, {vector_sql('title', 'tf')} AS title_ct_vectorized,
  {vector_sql('title')} AS title_tfidf FROM split d"""

FEATURIZE_ARTICLES_SQL = with_corpus(*_BOTH_VOCABS) + f"""SELECT d.id, d.target, d.subject, d.is_train,
  {vector_sql('text')} AS text_tfidf, {vector_sql('title')} AS title_tfidf FROM split d"""

ASSEMBLE_TEXT_SQL = with_corpus(*_BOTH_VOCABS) + f"SELECT d.id, d.target, {vector_sql('text')} AS features FROM split d"

ASSEMBLE_TITLE_SQL = with_corpus(*_BOTH_VOCABS) + f"""SELECT d.id, d.target,
  list_concat({vector_sql('title')}, {vector_sql('text')}) AS features FROM split d"""

ASSEMBLE_SUBJECT_SQL = with_corpus(*(_BOTH_VOCABS + SUBJECT_CTES)) + f"""SELECT d.id, d.target, d.subject,
  list_concat({vector_sql('title')}, {vector_sql('text')}, [sx.x]) AS features
FROM split d JOIN subject_x sx ON sx.id = d.id"""
