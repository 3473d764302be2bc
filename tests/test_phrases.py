"""Phrases against a plain count, and the model that uses them."""

from __future__ import annotations

import math
import random
from collections import Counter

from tests.compare import diff, rows_of_spark
from verity.operators.phrases import top_phrases
from verity.plans.articles import load_split_corpus
from verity.plans.phrases import train_with_phrases
from verity.sources.models import load_model


def ratio(n: int, a: int, b: int, total: int) -> float:
    cells = [(n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b), (total - a - b + n, (total - a) * (total - b))]
    return 2 * sum(o * math.log(o * total / e) for o, e in cells if o)


def test_phrases_equal_a_plain_count(spark):
    rnd = random.Random(3)
    texts = [" ".join(rnd.choices("red blue green tax the of".split(), [5, 4, 3, 2, 4, 4], k=rnd.randint(0, 30))) for _ in range(60)]
    texts += [None, "", "alone", "White House, white HOUSE", "the white house", "tea tea tea", "tea tea", "once only"]
    words = [(t or "").lower().replace(",", "").split() for t in texts]
    pairs = [list(zip(w, w[1:])) for w in words]
    both = Counter(p for of_text in pairs for p in of_text)
    first, second = Counter(a for a, _ in both.elements()), Counter(b for _, b in both.elements())
    found = Counter(p for of_text in pairs for p in set(of_text))
    total = both.total()
    want = [
        (f"{a} {b}", n, found[a, b], round(ratio(n, first[a], second[b], total), 6))
        for (a, b), n in both.items()
        if not {"the", "of"} & {a, b} and found[a, b] >= 2 and n * total > first[a] * second[b]
    ]
    want.sort(key=lambda r: (-r[3], r[0]))
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    assert "white house" in [r[0] for r in want] and "tea tea" in [r[0] for r in want] and len(want) > 3
    for size in (3, 1000):
        assert diff([tuple(r) for r in top_phrases(table, size).collect()], want[:size]) == []


def test_no_phrases(spark):
    table = spark.createDataFrame([(1, "one two"), (2, None)], "id long, text string")
    assert top_phrases(table, 10).count() == 0
    assert top_phrases(table.limit(0), 10).count() == 0


def test_saved_model_takes_raw_texts(spark, odd, scratch):
    _, want = rows_of_spark(train_with_phrases(spark, odd, 50, 20, f"{scratch}/out").select("id", "prediction"))
    held_out = load_split_corpus(spark, odd).where("not is_train").select("id", "text")
    _, got = rows_of_spark(load_model(f"{scratch}/out/NaiveBayesPhrases").transform(held_out).select("id", "prediction"))
    assert diff(got, want) == []
    assert spark.read.parquet(f"{scratch}/out/phrases").columns == ["term", "cf", "df", "g"]


def test_without_phrases_both_models_agree(spark, odd):
    rows = train_with_phrases(spark, odd, 50, 0).collect()
    assert rows and all(r.prediction == r.words_prediction for r in rows)
