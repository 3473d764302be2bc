"""Hard negatives: vectors of another label that are almost as near as the positives.

Scores are inner products of whole numbers.  Several candidates' components are made
non-negative and packed into separate fields of one wide integer, so that a single
multiplication by an anchor's component serves them all, and the exact scores are read
from the fields of the sum.  A double holds whole numbers up to 2**53, which lets the
matrix product do the multiplications; where two fields need more, Python's integers
take over, which have no limit.

Candidates are split by id into parts that a task can hold, and all anchors pass each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verity.llm.passing import pass_by

POSITIVES = 5
NEGATIVES = 10
NEAREST, FARTHEST = 90, 30  # a negative's score, in percent of the positive's
SCALE = 256
LARGEST = 2**27  # of a component; larger ones count as this
PART = 2**18  # candidates in memory
SCORES = 2**22  # scores in memory
EXACT = 53  # bits of a whole number in a double
LONG_FIELDS = 16  # candidates in one of Python's integers


class PackedVectors:
    """Vectors, one a row, whose inner products with others are taken several at a time."""

    def __init__(self, vectors: np.ndarray, low: int, high: int):
        """``low`` and ``high`` bound the components of the vectors to multiply with."""
        self.count, dims = vectors.shape
        self.bias, self.other_bias = max(0, -int(vectors.min(initial=0))), max(0, -low)
        largest = (int(vectors.max(initial=0)) + self.bias) * (max(high, 0) + self.other_bias) * dims
        self.width = max(largest.bit_length(), 1)
        self.fields, self.kind = (EXACT // self.width, np.float64) if 2 * self.width <= EXACT else (LONG_FIELDS, object)
        self.whole = np.int64 if self.kind is np.float64 else object
        padded = np.zeros((-(-self.count // self.fields) * self.fields, dims), np.int64)
        padded[: self.count] = vectors + self.bias
        fields = padded.reshape(-1, self.fields, dims).astype(self.whole)
        self.packed = sum(fields[:, i] << (self.width * i) for i in range(self.fields)).T.astype(self.kind)
        self.offset = self.other_bias * (vectors.sum(axis=1) + dims * self.bias)

    def inner_products(self, others: np.ndarray) -> np.ndarray:
        """A row of exact scores for each row of ``others``."""
        sums = ((others + self.other_bias).astype(self.kind) @ self.packed).astype(self.whole)
        fields = [(sums >> (self.width * i)) & ((1 << self.width) - 1) for i in range(self.fields)]
        scores = np.stack(fields, axis=2).reshape(len(others), -1)[:, : self.count]
        return (scores - self.bias * others.sum(axis=1)[:, None] - self.offset).astype(np.int64)


def _matrix(vectors: pa.ChunkedArray, dims: int = 0) -> np.ndarray:
    """One row a vector; missing components are 0."""
    lists = vectors.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lists), max(dims, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _first(scores: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest allowed scores; of equal ones, the first."""
    places = np.flatnonzero(allowed)
    if len(places) > count:
        among = scores[places]
        places = places[among >= np.partition(among, len(places) - count)[len(places) - count]]
    return places[np.argsort(-scores[places], kind="stable")[:count]]


def _candidates(held: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
    vectors = _matrix(held["vector"])
    # Of rows that share an id, the one with the smallest label and vector counts.
    order = np.lexsort((*vectors.T[::-1], labels, ids))
    order = order[np.unique(ids[order], return_index=True)[1]]
    return ids[order], labels[order], vectors[order]


def _scored(candidates, anchors: pa.Table, alike: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor: its place, and ids and scores of candidates with the same label, or with others."""
    ids, labels, vectors = candidates
    asked = _matrix(anchors["vector"], vectors.shape[1])
    vectors = np.pad(vectors, ((0, 0), (0, asked.shape[1] - vectors.shape[1])))
    asked_labels = anchors["label"].to_numpy()
    for label in np.unique(asked_labels):
        chosen = np.flatnonzero((labels == label) == alike)
        places = np.flatnonzero(asked_labels == label)
        if not len(chosen):
            continue
        packed = PackedVectors(vectors[chosen], int(asked.min(initial=0)), int(asked.max(initial=0)))
        step = max(SCORES // len(chosen), 1)
        for start in range(0, len(places), step):
            some = places[start : start + step]
            for place, scores in zip(some, packed.inner_products(asked[some])):
                yield place, ids[chosen], scores


def _positives(candidates, anchors: pa.Table) -> Iterator[pa.RecordBatch]:
    anchor_ids = anchors["vec_id"].to_numpy()
    found = []
    for place, ids, scores in _scored(candidates, anchors, alike=True):
        best = _first(scores, ids != anchor_ids[place], POSITIVES)
        found.append((np.full(len(best), anchor_ids[place]), ids[best], scores[best]))
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["anchor_id", "positive_id", "positive_score"])


def _negatives(candidates, anchors: pa.Table) -> Iterator[pa.RecordBatch]:
    anchor_ids, positives = anchors["vec_id"].to_numpy(), anchors["positives"].to_pylist()
    found = []
    for place, ids, scores in _scored(candidates, anchors, alike=False):
        for positive in positives[place]:
            near = positive["positive_score"]
            best = _first(scores, (100 * scores >= FARTHEST * near) & (100 * scores <= NEAREST * near), NEGATIVES)
            known = (np.full(len(best), v) for v in (anchor_ids[place], positive["positive_id"], near))
            found.append((*known, ids[best], scores[best]))
    if found:
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)


def _ranked(rows: DataFrame, keys: list[str], kind: str, count: int) -> DataFrame:
    """The first ``count`` rows of each key by score, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, with components times ``scale`` rounded down.

    Rows without an id, a label or a vector, and those with a component that is null or
    not finite, are left out.
    """
    known = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    complete = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & known
    return vectors.where(complete).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its nearest vectors with the same label, the nearest
    ones of other labels whose score is 30 to 90 % of the positive's.

    ``vectors`` has ``vec_id, embedding, label`` and any others; ``is_anchor`` picks
    anchors by those columns.  Higher scores come first, then smaller ids.  Of rows that
    share an id one counts, shorter vectors are filled up with zeros, and anchors without
    positives or negatives have no rows.
    """
    spark = vectors.sparkSession
    parts = max(2 * spark.sparkContext.defaultParallelism, -(-vectors.count() // PART))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part")
    candidates = whole_vectors(vectors, scale).select("*", part)
    first = F.min(F.struct("label", "vector")).alias("row")
    anchors = whole_vectors(vectors.where(is_anchor), scale).groupBy("vec_id").agg(first).select("vec_id", "row.*")

    scores = "anchor_id long, positive_id long, positive_score long"
    near = pass_by(candidates, anchors.select("*", every), _candidates, _positives, scores)
    near = _ranked(near, ["anchor_id"], "positive", POSITIVES)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    scores += ", negative_id long, negative_score long"
    far = pass_by(candidates, anchors.join(near, "vec_id").select("*", every), _candidates, _negatives, scores)
    return _ranked(far, ["anchor_id", "positive_id"], "negative", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
