"""Hard negatives against all pairs in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from verity.llm import negatives


@pytest.mark.parametrize("largest", [1, 300, 2**20, 2**27])
def test_packed_products_are_exact(largest):
    rnd = np.random.default_rng(largest)
    a, b = rnd.integers(-largest, largest + 1, (7, 65)), rnd.integers(-largest, largest + 1, (33, 65))
    packed = negatives.PackedVectors(b, int(a.min()), int(a.max()))
    want = a.astype(object) @ b.T.astype(object)
    assert (packed.inner_products(a) == want).all()
    assert packed.fields > 1


def test_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "PART", 40)
    monkeypatch.setattr(negatives, "SCORES", 100)
    rnd = random.Random(8)
    centres = [[rnd.gauss(0, 0.3) for _ in range(6)] for _ in range(3)]
    rows = []
    for i in range(400):
        vector = [c + rnd.gauss(0, 0.2) for c in rnd.choice(centres)]
        rows.append((i, rnd.randint(0, 3), [round(x, 1) for x in vector] if i % 3 else vector))  # rounding makes ties
    odd = [(500, None, [1.0]), (600, 1, None), (700, 1, [None, 1.0]), (800, 1, [float("nan")]), (900, 2, [float("inf")]), (1000, 9, [0.5] * 6)]
    odd += [(1100, 1, []), (1200, 1, [0.3, 0.4]), (1300, 2, [3e30] * 2), (None, 1, [1.0])]
    table = spark.createDataFrame([(*r, 0, False) for r in rows + odd + rows[:50]], "vec_id long, label int, embedding array<double>, part int, passes boolean")
    got = negatives.hard_negatives(table.repartition(4), F.col("vec_id") % 20 == 0).collect()

    known = {i: (y, [max(min(math.floor(256 * x), 2**27), -(2**27)) for x in v]) for i, y, v in rows + odd[5:9]}
    want = []
    for a, (label, vector) in known.items():
        if a % 20:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in known.items() if i != a)
        for p, positive in [s for s in scores if known[s[1]][0] == label][:5]:
            others = [(i, -n) for n, i in scores if known[i][0] != label and 30 * -p <= 100 * -n <= 90 * -p]
            want += [(a, positive, rank, i, -p, n) for rank, (i, n) in enumerate(others[:10], 1)]
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 300


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert negatives.hard_negatives(table, F.lit(True)).count() == 0
