"""The manifest of documents, against a tree built in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from verity.llm import merkle

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, tree string, node string, received long"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and the concatenated siblings of each leaf."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            proofs[leaf] += "".join(nodes[j] for j in range(i // 2 * 2, min(i // 2 * 2 + 2, len(nodes))) if j != i)
        nodes = [_digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], proofs


@pytest.mark.parametrize("height", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, height):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    monkeypatch.setattr(merkle, "BLOCK", 2**height)
    rnd = random.Random(height)
    langs = ["en"] * 9 + ["de", "é", None, ""]
    rows = [(3 * i, rnd.choice(["s", None]), rnd.choice(langs), rnd.choice([i, None]), rnd.choice(["é\n", "", None, "x" * i])) for i in range(150)]
    rows += [(9999, None, "one", 1, "alone")]
    docs = [(*r, "x", "y", None if r[3] is None else r[3] + (r[0] % 2)) for r in rows]
    got = {r.doc_id: r for r in merkle.audit(spark.createDataFrame(docs, COLUMNS).repartition(5), {"n_chars": "received"}).collect()}
    assert len(got) == len(rows)

    def leaf(row) -> str:
        return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    parts = {}
    for r in rows:
        parts.setdefault(r[2], []).append(r)
    order = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _tree([leaf(r) for r in parts[lang]]) for lang in order}
    root, above = _tree([trees[lang][0] for lang in order])
    for lang, rest in zip(order, above):
        for r, proof in zip(parts[lang], trees[lang][1]):
            have = got[r[0]]
            assert (have.leaf, have.subroot, have.root) == (leaf(r), trees[lang][0], root)
            assert have.proof_sha256 == _digest(proof + rest)
            tampered = r[3] is not None and r[0] % 2 == 1
            assert have.verified == (have.folded_root == root) == (not tampered)


def test_manifest_of_repeated_null_and_no_rows(spark):
    rows = [(1, None, "en", 1, "a", "", "", 1)] * 3 + [(None,) * 8] * 2
    docs = spark.createDataFrame(rows, COLUMNS)
    got = merkle.audit(docs, {}).collect()
    assert len(got) == 5 and all(r.verified for r in got)
    assert merkle.manifest(docs.limit(0)).count() == 0
