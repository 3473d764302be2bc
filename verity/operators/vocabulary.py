"""Term statistics and vocabulary selection.

Statistics take one shuffle.  Inside each document the terms are sorted, so a
term's first occurrence is the one whose predecessor differs; every occurrence
then adds 1 to cf and every first occurrence 1 to df, in one aggregation per
term with map-side partial aggregation.  No (document, term) pairs are
shuffled, the document key never leaves the task that read it, and a term held
by a third of all documents is combined map-side before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def term_document_stats(
    docs: DataFrame,
    id_col: str,
    token_columns: dict[str, Column],
    group_cols: Sequence[str] = (),
    parts: dict[str, Column] | None = None,
) -> DataFrame:
    """(group_cols..., field, term, cf, df) for several token-array columns in one pass.

    cf is the total number of occurrences of the term in the field, df the
    number of documents (rows of ``docs``, one per ``id_col``) whose field
    contains it.  ``parts`` names conditions on documents: ``cf_<name>`` and
    ``df_<name>`` count only those that meet one.  Unlike groups, parts may overlap
    and add no rows.
    """
    parts = parts or {}
    carried = [*group_cols, *(f"_in_{name}" for name in parts)]
    fields = F.array(
        *[F.struct(F.lit(name).alias("field"), col.alias("tokens")) for name, col in token_columns.items()]
    )
    conditions = [condition.alias(f"_in_{name}") for name, condition in parts.items()]
    per_field = docs.select(*[F.col(g) for g in group_cols], *conditions, F.explode(fields).alias("_f")).select(
        *carried, F.col("_f.field").alias("field"), F.sort_array("_f.tokens").alias("_sorted")
    )
    # The outer form keeps Spark from adding a size() filter that would sort
    # each array a second time; the null rows of empty arrays are dropped.
    occurrences = per_field.select(
        *carried, "field", "_sorted", F.posexplode_outer("_sorted").alias("_pos", "term")
    ).filter(F.col("term").isNotNull()).select(
        *carried,
        "field",
        "term",
        ((F.col("_pos") == 0) | (F.get("_sorted", F.col("_pos") - 1) != F.col("term"))).cast("int").alias("_first"),
    )
    return occurrences.groupBy(*group_cols, "field", "term").agg(
        F.count(F.lit(1)).cast("bigint").alias("cf"),
        F.sum("_first").cast("bigint").alias("df"),
        *[F.count_if(f"_in_{name}").alias(f"cf_{name}") for name in parts],
        *[F.count_if(F.col(f"_in_{name}") & (F.col("_first") == 1)).alias(f"df_{name}") for name in parts],
    )


def top_terms(stats: DataFrame, vocab_size: int, min_df: int) -> DataFrame:
    """Top ``vocab_size`` terms with ``df >= min_df`` by cf descending, then term.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): each
    task keeps k rows, so no task ever sorts all terms.
    """
    return stats.filter(F.col("df") >= min_df).orderBy(F.desc("cf"), F.asc("term")).limit(vocab_size)


def rank_terms(stats: DataFrame, vocab_size: int, min_df: int) -> DataFrame:
    """``top_terms`` with slots numbered from 0 over the at most k survivors."""
    top = top_terms(stats, vocab_size, min_df)
    slot = F.row_number().over(Window.orderBy(F.desc("cf"), F.asc("term"))) - 1
    return top.select(slot.cast("int").alias("slot"), "term", "cf", "df")


def require_terms(rows: list, field: str, min_df: int) -> None:
    if not rows:
        raise ValueError(
            f"no {field} term occurs in at least {min_df} training articles; "
            "the vocabulary would be empty"
        )
