"""Language of a text by rank-order n-gram profiles.

A profile lists the most frequent n-grams of letters, most frequent first.  A
text belongs to the language whose profile its own is closest to: the distance
adds up how far each of its n-grams is out of place there, and the profile
length for one that the language lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 300  # n-grams in a profile
UNKNOWN = "und"
BLANK = 32
PENDING = 1_000_000  # n-grams a task gathers before it counts them


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> np.ndarray:
    """Codes of all n-grams of one to three letters, in lower case.

    Words are padded by a blank on either side and n-grams don't cross words.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    points[~_letters()[points]] = BLANK
    points = points[np.r_[True, (points[1:] != BLANK) | (points[:-1] != BLANK)]]
    letter = points != BLANK
    if not letter.any():
        return np.empty(0, np.int64)
    two = points[:-1] << 21 | points[1:]
    three = two[:-1] << 21 | points[2:]
    return np.concatenate([points[letter], two, three[letter[1:-1]]])


def ranked(text: str, size: int = PROFILE) -> np.ndarray:
    """The text's most frequent n-grams, most frequent first, ties by code."""
    codes, counts = np.unique(ngrams(text), return_counts=True)
    return codes[np.argsort(-counts, kind="stable")[:size]]


def ngram_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of each n-gram in the texts of each ``lang``, as (lang, gram, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[str, list[np.ndarray]] = {}

        def flush(lang: str) -> pa.RecordBatch:
            codes, counts = np.unique(np.concatenate(pending.pop(lang)), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(codes)), pa.array(codes), pa.array(counts)], ["lang", "gram", "n"])

        held = 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                grams = ngrams(text.as_py())
                pending.setdefault(lang.as_py(), []).append(grams)
                held += len(grams)
                if held > PENDING:
                    yield from [flush(lang) for lang in list(pending)]
                    held = 0
        yield from [flush(lang) for lang in list(pending)]

    known = texts.where("lang is not null and text is not null").select("lang", "text")
    return known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_profiles(texts: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """Profile of each language, from all given texts; ``size`` n-grams each reach the driver."""
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = ngram_counts(texts).withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.select("lang", "gram", "rank").orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


def language(text: Column, profiles: dict[str, np.ndarray], size: int = PROFILE) -> Column:
    """``lang`` and ``score`` (1: same order as the profile, 0: nothing shared).

    A text that is null or has no letter, or one for which there is no profile at
    all, is ``und`` with score 0.  Of languages equally near, the first by name wins.
    """
    names = sorted(profiles)
    grams = np.unique(np.concatenate([profiles[n] for n in names])) if names else np.empty(0, np.int64)
    places = np.full((len(names), len(grams) + 1), -1)  # the last column is for n-grams in no profile
    for i, name in enumerate(names):
        places[i, np.searchsorted(grams, profiles[name])] = np.arange(len(profiles[name]))

    def nearest(text: str | None) -> tuple[str, float]:
        own = ranked(text or "", size)
        if not len(own) or not names:
            return UNKNOWN, 0.0
        at = np.searchsorted(grams, own)
        at[grams[np.minimum(at, len(grams) - 1)] != own] = len(grams)
        there = places[:, at]
        away = np.where(there < 0, size, np.abs(there - np.arange(len(own)))).sum(axis=1)
        return names[int(away.argmin())], 1 - float(away.min()) / (size * len(own))

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(batch: pa.Array) -> pa.Array:
        found = [nearest(t.as_py()) for t in batch]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"]
        )

    return identify(text)


def held_out() -> Column:
    """The third of documents, by a checksum of their id, that profiles never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def predicted_languages(spark, base_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of those with a known one."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    profiles = fit_profiles(documents.where(~held_out()))
    found = documents.withColumn("found", language(F.col("text"), profiles))
    return found.select("doc_id", held_out().alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")
