"""Per-article text jobs: cleaning, tokenizing, stop words and token counts.

Each is a projection over the corpus: no shuffle beyond the corpus
de-duplication, and every expression is a built-in that runs in generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verity.functions.text import clean_text as clean
from verity.functions.text import remove_stop_words as drop_stop_words
from verity.functions.text import strip_punctuation as no_punct
from verity.functions.text import strip_urls as no_urls
from verity.functions.text import terms
from verity.functions.text import tokenize as words
from verity.plans.articles import load_corpus, load_measures
from verity.plans.sql_common import (
    drop_stop_words_sql,
    strip_punct_sql,
    strip_urls_sql,
    terms_sql,
    with_corpus,
    words_sql,
)


def tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case word tokens of each article's text."""
    return load_corpus(spark, base_dir).select("id", words("text").alias("text_words"))


def remove_stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text tokens without English stop words, order and repeats kept."""
    return load_corpus(spark, base_dir).select("id", drop_stop_words(words("text")).alias("text_sw_removed"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens per article before (word_count) and after (tokens) stop-word removal."""
    w = words("text")
    counts = load_measures(
        spark, base_dir, word_count=F.size(w).cast("int"), tokens=F.size(drop_stop_words(w, case_sensitive=True)).cast("int")
    )
    return counts.drop("target")


def preprocess(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens, stop-word-free tokens and their count for title and text, each field on its own."""
    corpus = load_corpus(spark, base_dir)
    cols = []
    for name in ("title", "text"):
        w = words(name)
        sw = drop_stop_words(w, case_sensitive=True)
        cols += [w.alias(f"{name}_words"), sw.alias(f"{name}_sw_removed"), F.size(sw).cast("int").alias(f"{name}_tokens")]
    return corpus.select("id", "target", *cols)


def strip_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text without lower-case http(s) links."""
    return load_corpus(spark, base_dir).select("id", no_urls("text").alias("text_no_urls"))


def strip_punctuation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text without ASCII punctuation."""
    return load_corpus(spark, base_dir).select("id", no_punct("text").alias("text_no_punct"))


def clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus with a cleaned copy of the text appended."""
    return load_corpus(spark, base_dir).select(
        "id", "title", "text", "subject", "target", clean("text").alias("text_cleaned")
    )


def clean_then_tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms of the cleaned text next to the term count of the raw text."""
    corpus = load_corpus(spark, base_dir)
    cleaned = terms(clean("text"))
    return corpus.select(
        "id",
        cleaned.alias("cleaned_tokens"),
        F.size(terms("text")).cast("int").alias("raw_tokens"),
        F.size(cleaned).cast("int").alias("cleaned_count"),
    )


# Reference SQL (DuckDB) stating what each job returns; tests compare the jobs with it.

TOKENIZE_SQL = with_corpus() + f"SELECT id, {words_sql('text')} AS text_words FROM corpus"

REMOVE_STOP_WORDS_SQL = with_corpus() + f"SELECT id, {terms_sql('text')} AS text_sw_removed FROM corpus"

TOKEN_COUNTS_SQL = with_corpus() + f"""SELECT id, len({words_sql('text')})::INTEGER AS word_count,
  len({terms_sql('text')})::INTEGER AS tokens FROM corpus"""

PREPROCESS_SQL = with_corpus() + f"""SELECT id, target,
  {words_sql('title')} AS title_words, {terms_sql('title')} AS title_sw_removed,
  len({terms_sql('title')})::INTEGER AS title_tokens,
  {words_sql('text')} AS text_words, {terms_sql('text')} AS text_sw_removed,
  len({terms_sql('text')})::INTEGER AS text_tokens
FROM corpus"""

STRIP_URLS_SQL = with_corpus() + f"SELECT id, {strip_urls_sql('text')} AS text_no_urls FROM corpus"

STRIP_PUNCTUATION_SQL = with_corpus() + f"SELECT id, {strip_punct_sql('text')} AS text_no_punct FROM corpus"

CLEAN_TEXT_SQL = with_corpus() + f"""SELECT id, title, text, subject, target,
  {strip_punct_sql(strip_urls_sql('text'))} AS text_cleaned FROM corpus"""

CLEAN_THEN_TOKENIZE_SQL = with_corpus(
    f"c AS (SELECT id, text, {drop_stop_words_sql(words_sql(strip_punct_sql(strip_urls_sql('text'))))} AS cleaned FROM corpus)"
) + f"""SELECT id, cleaned AS cleaned_tokens, len({terms_sql('text')})::INTEGER AS raw_tokens,
  len(cleaned)::INTEGER AS cleaned_count FROM c"""
