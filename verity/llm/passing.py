"""Rows that stream past others which a task holds in memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Holder = Callable[[pa.Table], Any]
Visit = Callable[[Any, pa.Table], Iterator[pa.RecordBatch]]


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    part = batch.column("part").to_numpy(zero_copy_only=False)
    passes = batch.column("passes").to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero((part[1:] != part[:-1]) | (passes[1:] != passes[:-1])) + 1
    for start, end in zip([0, *cuts], [*cuts, len(part)]):
        if start < end:
            yield part[start], passes[start], batch.slice(start, end - start)


def pass_by(held: DataFrame, passing: DataFrame, hold: Holder, visit: Visit, schema: str) -> DataFrame:
    """Let the rows of ``passing`` meet the rows of ``held`` that have the same ``part``, a long.

    For each part, ``hold`` turns its held rows into what the task keeps, and ``visit``
    gives that and some passing rows at a time, as often as there are more.  So a part's
    held rows have to fit into memory, and any number may pass.  Both tables may lack
    columns that the other has; they are null then.  Parts without held rows are skipped.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, gathered, kept = None, [], None
        for batch in batches:
            for part, passes, rows in _runs(batch):
                if part != current:
                    current, gathered, kept = part, [], None
                if not passes:
                    gathered.append(rows)
                    continue
                if gathered:
                    kept, gathered = hold(pa.Table.from_batches(gathered)), []
                if kept is not None:
                    yield from visit(kept, pa.Table.from_batches([rows]))

    both = held.withColumn("passes", F.lit(False)).unionByName(passing.withColumn("passes", F.lit(True)), allowMissingColumns=True)
    return both.repartition("part").sortWithinPartitions("part", "passes").mapInArrow(work, schema)
