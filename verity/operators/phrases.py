"""Two-word phrases: neighbouring tokens that occur together more often than chance.

A pair of tokens is judged by the likelihood ratio of its two-by-two table (first
token or not, second token or not), which stays reliable for rare pairs.
"""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verity.functions.stopwords import ENGLISH_STOP_WORDS
from verity.functions.text import tokenize, tokenize_sql
from verity.operators.vocabulary import term_document_stats

FIRST = "slice(tokens, 1, greatest(size(tokens) - 1, 0))"
SECOND = "slice(tokens, 2, size(tokens))"
PAIRS = f"zip_with({FIRST}, {SECOND}, (a, b) -> concat(a, ' ', b))"


def _cell(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def likelihood_ratio(both: Column, first: Column, second: Column, total: Column) -> Column:
    """G of the table of a pair, from the pairs with both tokens, with its first
    token, with its second token, and of all."""
    rest_first, rest_second = total - first, total - second
    return 2 * (
        _cell(both, first * second / total)
        + _cell(first - both, first * rest_second / total)
        + _cell(second - both, rest_first * second / total)
        + _cell(total - first - second + both, rest_first * rest_second / total)
    )


def top_phrases(
    articles: DataFrame, size: int, min_df: int = 2, stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS
) -> DataFrame:
    """The ``size`` pairs of tokens in ``text`` with the highest likelihood ratio ``g``.

    Overlapping pairs count.  Only pairs without stop words, in at least ``min_df``
    articles and more frequent than expected qualify; ties go by code point.
    Columns: term ('a b'), cf (occurrences), df (articles), g, rounded to 6
    decimals.  Articles without any such pair give no rows.

    Tokens and pairs are counted in one aggregation, written to the checkpoint
    folder because it is read four times; rare pairs are not kept.
    """
    tokens = articles.select("id", tokenize("text").alias("tokens"))
    first_tokens, second_tokens = F.expr(FIRST), F.expr(SECOND)
    # Pairs with a stop word only count towards their tokens, so they are not shuffled.
    clean = F.zip_with(
        first_tokens,
        second_tokens,
        lambda a, b: F.when(~a.isin(*stop_words) & ~b.isin(*stop_words), F.concat_ws(" ", a, b)),
    )
    columns = {"first": first_tokens, "second": second_tokens, "pair": F.array_compact(clean)}
    counts = term_document_stats(tokens, "id", columns)
    counts = counts.where((F.col("field") != "pair") | (F.col("df") >= min_df)).checkpoint()

    def pairs_with(field: str) -> DataFrame:
        known = counts.where(F.col("field") == field)
        return known.select(F.col("term").alias(field), F.col("cf").cast("double").alias(f"n_{field}"))

    total = F.lit(float(counts.where("field = 'first'").agg(F.sum("cf")).first()[0] or 0))
    both, first, second = F.col("cf").cast("double"), F.col("n_first"), F.col("n_second")
    words = F.split("term", " ")
    return (
        counts.where("field = 'pair'")
        .select("term", "cf", "df", words[0].alias("first"), words[1].alias("second"))
        .join(pairs_with("first"), "first")
        .join(pairs_with("second"), "second")
        .where(both * total > first * second)
        .select("term", "cf", "df", F.round(likelihood_ratio(both, first, second, total), 6).alias("g"))
        .orderBy(F.desc("g"), "term")
        .limit(size)
    )


def phrases_stage() -> SQLTransformer:
    """Stage adding ``phrase_sw_removed``: all neighbouring pairs of tokens in ``text``."""
    tokens = f"SELECT *, {tokenize_sql('`text`')} AS tokens FROM __THIS__"
    return SQLTransformer(statement=f"SELECT * EXCEPT (tokens), {PAIRS} AS phrase_sw_removed FROM ({tokens})")
