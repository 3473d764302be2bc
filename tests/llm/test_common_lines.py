"""Removal of common lines, against a plain count of every line."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from verity.llm import common_lines


def test_places_are_a_permutation():
    pairs = np.random.default_rng(1).integers(0, 2**64, (5000, 2), dtype=np.uint64)
    pairs[1000:2000, 0] = 7  # pairs that differ in one hash only
    places = common_lines.PerfectHash(pairs)
    assert sorted(places.places(pairs)) == list(range(5000))
    assert len(places.words) * 64 < 4 * 5000
    assert common_lines.PerfectHash(pairs[:0]).places(pairs[:3]).tolist() == [-1] * 3


def _expected(docs: list[tuple]) -> list[tuple]:
    def key(line: str) -> str:
        return "".join(c.lower() if c < "\x80" else c for c in line.strip(" \t\n\v\f\r"))

    holders = defaultdict(list)
    for i, text in docs:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(-1 if i is None else i)
    rows = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == (-1 if i is None else i)]
        rows.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return rows


def test_common_lines_against_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(common_lines, "SHARD", 20)
    monkeypatch.setattr(common_lines, "PROBES", 50)
    rnd = random.Random(9)
    pool = ["É" * 19, "É" * 20, "é" * 20, "x" * 20, "X" * 20, " \t" + "x" * 20 + "\r", " " + "x" * 20, "", "a" * 5000, "İ" * 20]
    pool += [f"line number {i} is long enough" for i in range(150)]
    docs = [(i, "\n".join(rnd.choices(pool, k=rnd.randint(0, 12)))) for i in range(200)]
    docs += [(900, None), (901, ""), (902, "\n\n"), (None, "x" * 20), (None, "\n".join(pool)), (5, "\n".join(pool)), (5, pool[12]), *docs[:20]]
    docs += [(i, "a line that every one of these documents holds\n" + str(i)) for i in range(1000, 1300)]
    rows = [(*d, 1, "x") for d in docs]
    table = spark.createDataFrame(rows, "doc_id long, text string, version int, kept string").repartition(5)
    got = common_lines.without_common_lines(table).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, _expected(docs)))
    assert common_lines.without_common_lines(table.limit(0)).count() == 0
