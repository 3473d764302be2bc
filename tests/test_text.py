"""Text functions: tokens, stop words, link and punctuation cleaning."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from verity.functions import (
    ENGLISH_STOP_WORDS,
    clean_text,
    is_blank,
    remove_stop_words,
    strip_punctuation,
    strip_urls,
    terms,
    tokenize,
)
from verity.functions.text import FORM_TRIM_CHARS, field_terms_sql

# Made-up snippets: (input, tokens, tokens after stop words, cleaned).
EDGE_CASES = [
    ("U.S. tax, tax and TAX!", ["u", "s", "tax", "tax", "and", "tax"], ["u", "tax", "tax", "tax"], "US tax tax and TAX"),
    ("Don't stop_me 42", ["don", "t", "stop_me", "42"], ["stop_me", "42"], "Dont stopme 42"),
    ("café über", ["caf", "ber"], ["caf", "ber"], "café über"),
    (
        "see https://a.example/x?y=1 now.",
        ["see", "https", "a", "example", "x", "y", "1", "now"],
        ["see", "https", "example", "x", "y", "1"],
        "see now",
    ),
    (
        "HTTP://A.example pic.example/z",
        ["http", "a", "example", "pic", "example", "z"],
        ["http", "example", "pic", "example", "z"],
        "HTTPAexample picexamplez",
    ),
    ("“quoted” a-b $5", ["quoted", "a", "b", "5"], ["quoted", "b", "5"], "“quoted” ab 5"),
    ("the and of", ["the", "and", "of"], [], "the and of"),
    ("", [], [], ""),
    (None, [], [], ""),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(i, t) for i, (t, *_rest) in enumerate(EDGE_CASES)]
    return spark.createDataFrame(rows, "i int, text string")


def _by_index(df, col):
    return {r["i"]: r[col] for r in df.collect()}


def test_tokenize_edge_cases(edge):
    got = _by_index(edge.select("i", tokenize("text").alias("w")), "w")
    for i, (_, words, _, _) in enumerate(EDGE_CASES):
        assert got[i] == words


def test_remove_stop_words_edge_cases(edge):
    got = _by_index(edge.select("i", remove_stop_words(tokenize("text")).alias("w")), "w")
    for i, (_, _, kept, _) in enumerate(EDGE_CASES):
        assert got[i] == kept


def test_clean_text_edge_cases(edge):
    got = _by_index(edge.select("i", clean_text("text").alias("c")), "c")
    for i, (_, _, _, cleaned) in enumerate(EDGE_CASES):
        assert got[i] == cleaned


def test_full_unicode_lowercasing(spark):
    # The dotted capital I lower-cases to 'i' plus a combining dot, which splits
    # the token; the Kelvin sign lower-cases to an ASCII 'k'.
    df = spark.createDataFrame([("İstanbul Kelvin",)], "text string")
    assert df.select(tokenize("text")).first()[0] == ["i", "stanbul", "kelvin"]


def test_stop_word_list_is_sparks_default():
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_stop_words_ignore_case(spark):
    df = spark.createDataFrame([(["The", "CAT", "And", "dog"],)], "w array<string>")
    assert df.select(remove_stop_words("w")).first()[0] == ["CAT", "dog"]


def test_column_and_sql_forms_agree_with_stock_stages(spark, sf001):
    """The tokenizer and stop-word filter equal RegexTokenizer and
    StopWordsRemover on every corpus text, and the SQL text of saved models
    equals the column functions."""
    from verity.plans.articles import load_corpus

    corpus = load_corpus(spark, sf001).select("id", F.coalesce("text", F.lit("")).alias("text"))
    stock = RegexTokenizer(inputCol="text", outputCol="w", pattern="\\W").transform(corpus)
    stock = StopWordsRemover(inputCol="w", outputCol="sw").transform(stock)
    ours = stock.select(
        "id", "w", "sw", tokenize("text").alias("w2"), terms("text").alias("sw2"), F.expr(field_terms_sql("text")).alias("sw3")
    )
    bad = ours.filter((F.col("w") != F.col("w2")) | (F.col("sw") != F.col("sw2")) | (F.col("sw2") != F.col("sw3")))
    assert bad.count() == 0


def test_strip_urls_rules(spark):
    cases = [
        ("a http://x.example/1\tb", "a b"),
        ("https://x.example", ""),
        ("keep HTTPS://X.example", "keep HTTPS://X.example"),
        ("no break https://x.example tail", "no break "),
        ("two https://a.example  spaces", "two  spaces"),
        ("bare http:// alone", "bare http:// alone"),
    ]
    df = spark.createDataFrame(cases, "text string, want string")
    for r in df.select(strip_urls("text").alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_strip_punctuation_is_idempotent_and_ascii_only(spark):
    df = spark.createDataFrame([("a-b_c!\"#$%&'()*+,./:;<=>?@[\\]^`{|}~ “x” — é 😀\t",)], "text string")
    once = df.select(strip_punctuation("text").alias("t"))
    assert once.first()["t"] == "abc “x” — é 😀\t"
    assert once.select(strip_punctuation("t")).first()[0] == once.first()["t"]


def test_is_blank(spark):
    df = spark.createDataFrame([(None,), ("",), (" \t\n\r\x0b\x0c",), (" x ",), ("\x00",)], "s string")
    got = [r[0] for r in df.select(is_blank("s")).collect()]
    assert got == [True, True, True, False, False]
    got_form = [r[0] for r in df.select(is_blank("s", FORM_TRIM_CHARS)).collect()]
    assert got_form == [True, True, True, False, True]
