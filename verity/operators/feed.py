"""Status feed operators: keyword and language filter, topic records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verity.functions.text import tokenize

# What the forwarder keeps by default: English statuses naming the keyword.
LANGUAGES = ("en",)
KEYWORDS = ("worldnews",)

# Topic the forwarder writes to.
TOPIC = "Tweets"


def names_keyword(keywords: Sequence[str] = KEYWORDS, text: str = "text") -> Column:
    """True when a whole token of the text (lower-cased) is one of the keywords;
    null text never matches."""
    wanted = F.array(*[F.lit(k.lower()) for k in keywords])
    return F.coalesce(F.col(text).isNotNull() & F.arrays_overlap(tokenize(text), wanted), F.lit(False))


def in_languages(languages: Sequence[str] = LANGUAGES, lang: str = "lang") -> Column:
    """Exact language-tag match: 'EN', 'en-GB' and null do not match 'en'."""
    return F.coalesce(F.col(lang).isin(*languages), F.lit(False))


def keyword_filter(statuses: DataFrame, languages=LANGUAGES, keywords=KEYWORDS) -> DataFrame:
    return statuses.filter(in_languages(languages) & names_keyword(keywords))


def topic_records(statuses: DataFrame, topic: str = TOPIC) -> DataFrame:
    """(status_id, topic, key, value): a null key and the status text unchanged."""
    return statuses.filter(F.col("text").isNotNull()).select(
        "status_id",
        F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        F.col("text").alias("value"),
    )


def dedup_statuses(statuses: DataFrame) -> DataFrame:
    """Each status id once; repeated deliveries are identical copies.

    Because copies are identical, any row filter may run before this step
    with the same result, which keeps the shuffle (or stream state) to the
    rows that pass.
    """
    return statuses.dropDuplicates(["status_id"])
