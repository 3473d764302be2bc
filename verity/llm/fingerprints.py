"""Fingerprints of texts from their less common terms (I-Match).

Terms in a large share of the documents say little about a text, so only those with a
high enough inverse document frequency count.  They are split at random into
lexicon subsets; the text's terms in each subset are sorted and hashed.  Texts with the
same terms have equal hashes, and an edit changes only the subsets that its terms are
in.  How finely the lexicon is split depends on the number of terms in the text, so
that about two of them share a subset in short and long texts alike, and each counts.

The band is open above: terms of a single document count too.  So the terms outside
the band are few whatever the size of the collection, and no text has to look its
terms up in a table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_SHARE = 0.1  # a term in a larger share of the documents is too common
TERMS = 2  # of a text, in a subset, at most on average
LEVEL = 4  # subsets of short texts, as a power of two
NOT_TERM = r"[^\p{L}\p{N}]+"
GROUP_SHARE = 0.01  # groups of copies with a larger share of the documents count once
GROUP_TERMS = 16  # that copies have in common
HASH_MASK = 2**15 - 1  # bits kept of a hash
FINGERPRINT = "struct<level:int,hashes:array<smallint>,finer:array<smallint>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case terms of a text, sorted; null counts as empty."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_TERM))
    return F.sort_array(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def _short(value: Column) -> Column:
    return value.bitwiseAND(F.lit(HASH_MASK)).cast("smallint")


def _level(found: Column, per_subset: int, least: int = 0) -> Column:
    """Power of two into which to split the lexicon for about ``per_subset`` terms in each."""
    return F.greatest(F.ceil(F.log2(F.greatest(F.size(found), F.lit(1)) / per_subset)).cast("int"), F.lit(least))


def _hashes(found: Column, level: Column) -> Column:
    """One hash for each of the 2**level subsets that sorted terms fall into; a
    subset is named by the first bits of its terms, so it is a run of them."""

    def subset(place: Column) -> Column:
        return F.call_function("shiftrightunsigned", F.get(found, place), 64 - level)

    def of_runs(starts: Column) -> Column:
        end = lambda i: F.coalesce(F.get(starts, i + 1), F.size(found))
        return F.transform(starts, lambda start, i: F.hash(F.slice(found, start + 1, end(i) - start)))

    places = F.slice(F.sequence(F.lit(0), F.size(found)), F.lit(1), F.size(found))
    return _once(F.filter(places, lambda i: (i == 0) | ((level > 0) & (subset(i) != subset(i - 1)))), of_runs)


def common_terms(documents: DataFrame, most: float = MOST_SHARE) -> list[int]:
    """Terms in a larger share than ``most`` of the documents, at most 1/``most`` times as many
    as a document has on average.

    Copies and near copies of a text count once together if they are more than a
    hundredth of all documents: else one text, copied often, would make all its terms
    common.  Such groups are told by many documents with the same terms in a subset.
    """
    total = documents.count()
    found = documents.select(terms(F.col("text")).alias("terms"))
    keys = _once(_level(F.col("terms"), GROUP_TERMS), lambda level: _hashes(F.col("terms"), level))
    sizes = found.select(F.explode(F.array_distinct(keys)).alias("key")).groupBy("key").count()
    large = {r["key"]: r["count"] for r in sizes.where(F.col("count") > max(GROUP_SHARE * total, 1)).collect()}
    if large:
        size = F.create_map(*(F.lit(x) for pair in large.items() for x in pair))
        copies = F.array_max(F.transform(keys, lambda k: F.try_element_at(size, k)))
        found = found.withColumn("weight", 1 / F.coalesce(copies, F.lit(1)))
        total = found.agg(F.sum("weight")).first()[0]
    else:
        found = found.withColumn("weight", F.lit(1.0))
    frequency = found.select(F.explode("terms").alias("term"), "weight").groupBy("term").agg(F.sum("weight").alias("n"))
    # With few documents, one of them is a large share.
    return sorted(r.term for r in frequency.where(F.col("n") > max(most * total, 1.5)).select("term").collect())


def fingerprint(text: Column, common: Sequence[int]) -> Column:
    """The ``level`` to which the lexicon is split for a text, and ``hashes`` of its terms there
    and one level ``finer``.  A text without terms that count has level -1 and a hash of its own."""

    def of_terms(own: Column) -> Column:
        return _once(_level(own, TERMS, LEVEL), lambda level: at_level(own, level))

    def at_level(own: Column, level: Column) -> Column:
        whole = F.array(_short(F.hash(F.coalesce(text, F.lit("")))), _short(F.hash(F.reverse(F.coalesce(text, F.lit(""))))))
        some = F.size(own) > 0
        return F.struct(
            F.when(some, level).otherwise(-1).alias("level"),
            F.when(some, F.transform(_hashes(own, level), _short)).otherwise(whole).alias("hashes"),
            F.when(some, F.transform(_hashes(own, level + 1), _short)).otherwise(whole).alias("finer"),
        ).cast(FINGERPRINT)

    return _once(F.filter(terms(text), lambda t: ~t.isin(*common)) if common else terms(text), of_terms)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes in two fingerprints, 0 to 1, at the finer of their levels.

    Levels further apart mean that one text has at least twice the terms of the other: 0.
    """
    ours = F.when(a.level < b.level, a.finer).otherwise(a.hashes)
    theirs = F.when(b.level < a.level, b.finer).otherwise(b.hashes)
    comparable = (F.abs(a.level - b.level) <= 1) & ((a.level < 0) == (b.level < 0))
    equal = 2 * F.size(F.array_intersect(ours, theirs)) / (F.size(F.array_distinct(ours)) + F.size(F.array_distinct(theirs)))
    return F.when(comparable, equal).otherwise(0.0)


def written(found: Column) -> Column:
    """A fingerprint as text: the level, then the hashes at both levels in hexadecimal."""
    digits = lambda hashes: F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 4, "0")), "")
    return F.concat_ws(":", found.level.cast("string"), digits(found.hashes), digits(found.finer))


def compare_versions(versions: DataFrame, common: Sequence[int]) -> DataFrame:
    """Fingerprints of texts and of edited versions of them, and how alike they are.

    ``versions`` has the text's ``fingerprint``, the ``edited`` text, and ``next_fingerprint`` of
    an unrelated text; its other columns stay.
    """
    both = versions.withColumn("edited_fingerprint", fingerprint(F.col("edited"), common))
    own, edited, following = F.col("fingerprint"), F.col("edited_fingerprint"), F.col("next_fingerprint")
    others = [c for c in versions.columns if c not in ("fingerprint", "edited", "next_fingerprint")]
    return both.select(
        *others,
        written(own).alias("fingerprint"),
        written(edited).alias("edited_fingerprint"),
        likeness(own, edited).alias("near_edited"),
        likeness(own, following).alias("near_next"),
    )
