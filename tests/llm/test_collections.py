"""Operators that compare or balance many texts, against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from verity.llm import fingerprints, mixing, near_duplicates, repeats
from verity.operators.graphs import connected_components


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(200, 200), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)} | {200: 200}


def test_near_duplicates_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)  # so that groups are split
    rnd = random.Random(2)
    base = [[f"w{rnd.randint(0, 9999)}" for _ in range(120)] for _ in range(6)]
    docs: list[tuple[int | None, str | None]] = [(None, "no id"), (900, None), (901, ""), (902, "a b"), (903, "a  b")]
    for i in range(120):
        words = list(rnd.choice(base))
        for _ in range(rnd.randint(0, 5)):
            words[rnd.randrange(120)] = f"e{rnd.randint(0, 9999)}"
        docs.append((i, " ".join(words)))
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()}

    def shingled(text: str) -> frozenset:
        w = text.split()
        return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()

    sets = {" ".join((t or "").split()): shingled(t or "") for i, t in docs if i is not None}
    links = {t: sum(t != u and len(a & b) >= 0.8 * len(a | b) > 0 for u, b in sets.items()) for t, a in sets.items()}
    assert {i: links[" ".join((t or "").split())] for i, t in docs if i is not None} == {i: r.n_links for i, r in got.items()}
    assert got[901].class_id == 900 and got[903].class_id == 902 and got[902].class_id == 902


def _searched(docs: list[tuple[int, str | None]]) -> dict:
    """What is left of each text, and the bytes and runs removed, by a search of every string."""
    seen: set[bytes] = set()
    want = {}
    for i, text in docs:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(raw[p : p + 100])
        want[i] = bytes(x for x, g in zip(raw, gone) if not g), sum(gone), len(gone.replace(b"\0", b" ").split())
    return want


def _without_repeats(spark, docs: list[tuple[int, str | None]]) -> dict:
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    return {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in repeats.without_repeats(table).collect()}


def test_repeats_against_a_search_of_every_string(spark):
    rnd = random.Random(3)
    base = ["".join(rnd.choices("abcé \n", k=600)) for _ in range(4)]
    docs = [(0, None), (1, ""), (2, "a" * 99), (3, "a" * 350), (4, "ab" * 300), (5, "ab" * 300)]
    for i in range(6, 150):
        starts = [rnd.randint(0, 500) for _ in range(rnd.randint(1, 4))]
        docs.append((i, "".join(rnd.choice(base)[a : a + rnd.choice([60, 99, 100, 101, 170, 250])] + rnd.choice(["", "x"]) for a in starts)))
    assert _without_repeats(spark, docs) == _searched(docs)


def test_repeats_around_a_frequent_phrase(spark):
    rnd = random.Random(8)
    letters = lambda n: "".join(rnd.choices("abcdefgh ", k=n))
    phrase, before, after = letters(70), [letters(60) for _ in range(30)], [letters(60) for _ in range(30)]
    docs = [(i, rnd.choice([letters(60), *before]) + phrase + rnd.choice([letters(60), *after])) for i in range(600)]
    docs += [(i, letters(60) + phrase + letters(60)) for i in range(600, 900)]
    want = _searched(docs)
    assert 0 < sum(removed > 0 for _, removed, _ in want.values()) < 600
    assert _without_repeats(spark, docs) == want


def test_mix_reaches_targets(spark):
    rnd = random.Random(4)
    docs = [(i, "w " * rnd.randint(1, 30), rnd.choice(["a", "b", "c", None])) for i in range(3000)] + [(None, None, "d"), (1, "", "b")]
    got = mixing.mixed(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert len(got) == len(docs) and all(0 <= r.copies <= 2 for r in got)
    total = sum(r.size for r in got)
    targets = {r.source: r.target for r in got}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    for source, target in targets.items():
        assert abs(sum(r.size * r.copies for r in got if r.source == source) - target) <= 30


def _compared(spark, rows) -> dict:
    """Fingerprints of (doc_id, text, edited, next_id) by id, where the texts are all documents there are."""
    table = spark.createDataFrame(rows, "doc_id long, text string, edited string, next_id long")
    common = fingerprints.common_terms(table)
    versions = table.withColumn("fingerprint", fingerprints.fingerprint(F.col("text"), common)).drop("text")
    following = versions.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return {r.doc_id: r for r in fingerprints.compare_versions(versions.join(following, "next_id", "left"), common).collect()}


def test_fingerprints_of_equal_and_edited_texts(spark):
    rnd = random.Random(6)
    texts = [" ".join(f"t{rnd.randint(0, 3000)}" for _ in range(200)) for _ in range(200)]
    rows = [(i, t, t if i % 2 else t[: len(t) * 9 // 10], (i + 1) % 200) for i, t in enumerate(texts)] + [(900, None, "", 0)]
    got = _compared(spark, rows)
    assert all(got[i].fingerprint == got[i].edited_fingerprint and got[i].near_edited == 1 for i in [*range(1, 200, 2), 900])
    edited = [got[i].near_edited for i in range(0, 200, 2)]
    assert sum(edited) / len(edited) > 0.5 > 10 * sum(got[i].near_next for i in range(200)) / 200


def test_fingerprints_of_a_text_that_is_copied_often(spark):
    rnd = random.Random(7)
    words = lambda n: [f"t{rnd.randint(0, 3000)}" for _ in range(n)]
    hot, texts = words(200), [" ".join(words(200)) for _ in range(200)]
    texts += [" ".join(hot)] * 50  # exact copies
    for _ in range(50):  # near copies
        copy = list(hot)
        for at in rnd.sample(range(200), 6):
            copy[at] = f"t{rnd.randint(0, 3000)}"
        texts.append(" ".join(copy))
    got = _compared(spark, [(i, t, t[: len(t) * 9 // 10], (i + 1) % 300) for i, t in enumerate(texts)])
    for group in (range(200), range(200, 250), range(250, 300)):
        assert sum(got[i].near_edited for i in group) / len(group) > 0.5


def test_terms_of_a_single_text_count(spark):
    got = _compared(spark, [(1, "one two three four five six seven eight", "one two three four five six seven nine", 1)])
    assert 0.5 < got[1].near_edited < 1


def test_every_term_that_is_not_common_counts_in_texts_of_any_length(spark):
    words = [f"w{i}" for i in range(1500)]
    rows = [(i, " ".join(words), " ".join(["everywhere", *words[:i], "other", *words[i + 1 :]]), i) for i in range(0, 1500, 100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, edited string, next_id long")
    everywhere = table.select(F.xxhash64(F.lit("everywhere"))).first()[0]
    prints = table.select(*(fingerprints.fingerprint(F.col(c), [everywhere]).alias(c) for c in ("text", "edited")))
    got = prints.select((F.col("text") == F.col("edited")).alias("same"), fingerprints.likeness(F.col("text"), F.col("edited")).alias("near")).collect()
    assert all(not r.same and 0.98 < r.near < 1 for r in got)


def test_common_terms_are_those_of_many_documents(spark):
    texts = [f"The a{i} b{i // 2} c{i % 5} d{i % 20}" for i in range(100)] + ["", None]
    common = fingerprints.common_terms(spark.createDataFrame([(t,) for t in texts], "text string"))
    wanted = spark.createDataFrame([("the",), *((f"c{i}",) for i in range(5))], "w string").select(F.xxhash64("w")).collect()
    assert common == sorted(r[0] for r in wanted)
