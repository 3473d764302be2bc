"""Cross-validated model choice against separate fits, and repost chains against a walk."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from verity.operators.cascades import repost_roots
from verity.operators.corpus import fold, with_split
from verity.operators.features import FeatureParams, article_statistics
from verity.operators.models import fit_variants, score
from verity.plans import models, selection
from verity.plans.articles import load_split_corpus
from verity.plans.selection import choose_flag_threshold, lowest_threshold, select_nb_model
from verity.sources.models import load_model, model_exists


def test_choice_equals_separate_fits(spark, sf001, scratch):
    variants, sizes = ("nb_simple", "nb_with_subject"), (3, 40)
    got = select_nb_model(spark, sf001, variants, sizes, model_dir=f"{scratch}/chosen").collect()
    corpus = load_split_corpus(spark, sf001, materialize=True)
    train = corpus.where("is_train").withColumn("fold", fold())
    want = {}
    for size in sizes:
        for number in range(3):
            fitted = fit_variants(train.withColumn("is_train", F.col("fold") != number), variants, FeatureParams(size, size))
            for name in variants:
                right = score(fitted.models[name], train.where(F.col("fold") == number)).where("prediction = target").count()
                want[name, size] = want.get((name, size), 0) + right
    assert {(r.variant, r.vocab_size): r.correct for r in got} == want
    (chosen,) = [r for r in got if r.chosen]
    assert chosen.correct == max(want.values()) and all((r.test_accuracy is None) != r.chosen for r in got)
    assert all(abs(r.cv_accuracy - r.correct / train.count()) < 1e-12 for r in got)
    assert model_exists(spark, f"{scratch}/chosen")
    held_out = corpus.where("not is_train")
    right = score(load_model(f"{scratch}/chosen"), held_out).where("prediction = target").count()
    assert abs(chosen.test_accuracy - right / held_out.count()) < 1e-12


ARTICLES = 150


@pytest.fixture(scope="module")
def made_up(spark):
    """Invented articles, some of them without title, text or subject, with their split."""
    rnd = random.Random(5)

    def words(often: str) -> str | None:
        return rnd.choice([None, "", *[" ".join(rnd.choices(["rain", "vote", "bank", "moon", often], k=9)) for _ in range(8)]])

    rows = []
    for i in range(ARTICLES):
        often = ("vote", "moon")[i % 2]
        rows.append((i, words(often), words(often), rnd.choice([None, "", "world", "gossip"]), i % 2))
    return with_split(spark.createDataFrame(rows, "id long, title string, text string, subject string, target int")).persist()


def counting_reads(spark, articles):
    """The articles, and a counter of how many rows have been read from them."""
    reads = spark.sparkContext.accumulator(0)

    def read(row):
        reads.add(1)
        return row

    return spark.createDataFrame(articles.rdd.map(read), articles.schema), reads


def test_bayes_from_statistics_equals_bayes_from_articles(spark, made_up):
    names, params = ("nb_simple", "nb_with_title", "nb_with_subject"), FeatureParams(4, 2)
    train, test = made_up.where("is_train"), made_up.where("not is_train")
    statistics = article_statistics(train, params, with_subject=True, parts={"fake": F.col("target") == 1})
    unread = made_up.withColumn("text", F.raise_error(F.lit("an article was read")).cast("string"))
    got, want = fit_variants(unread, names, params, statistics), fit_variants(made_up, names, params)
    assert got.fitted == want.fitted
    for name in names:
        pairs = zip(*(score(m.models[name], test).orderBy("id").collect() for m in (got, want)))
        assert all(a.prediction == b.prediction and abs(a.p_positive - b.p_positive) < 1e-12 for a, b in pairs)


def test_choice_reads_articles_once_per_fold_and_twice_more(spark, made_up, scratch, monkeypatch):
    articles, reads = counting_reads(spark, made_up)
    monkeypatch.setattr(selection, "load_split_corpus", lambda *_, **__: articles)
    rows = select_nb_model(spark, "", ("nb_with_subject",), (2, 4), model_dir=f"{scratch}/chosen").collect()
    assert reads.value <= 5 * ARTICLES  # term counts, three folds scored, held-out articles scored
    train = made_up.where("is_train").withColumn("fold", fold())
    for r in rows:
        right = 0
        for number in range(3):
            split, params = train.withColumn("is_train", F.col("fold") != number), FeatureParams(r.vocab_size, r.vocab_size)
            model = fit_variants(split, [r.variant], params).models[r.variant]
            right += score(model, split.where("not is_train")).where("prediction = target").count()
        assert r.correct == right


def test_threshold_reads_articles_once_per_fold_and_twice_more(spark, made_up, scratch, monkeypatch):
    articles, reads = counting_reads(spark, made_up)
    monkeypatch.setattr(selection, "load_split_corpus", lambda *_, **__: articles)
    rows = choose_flag_threshold(spark, "", 0.4, out_dir=f"{scratch}/out").collect()
    assert reads.value <= 5 * ARTICLES  # term counts, three folds scored, held-out articles scored
    train = made_up.where("is_train").withColumn("fold", fold())
    scores = []
    for number in range(3):
        split = train.withColumn("is_train", F.col("fold") != number)
        scored = score(fit_variants(split, ["nb_simple"]).models["nb_simple"], split.where("not is_train"))
        scores += [(r.target, round(r.p_positive, 6)) for r in scored.collect()]
    threshold = lowest_threshold(spark.createDataFrame(scores, "target int, p double"), 0.4)
    want = score(fit_variants(made_up, ["nb_simple"]).models["nb_simple"], made_up.where("not is_train")).collect()
    assert threshold is not None and len({r.flagged for r in rows}) == 2
    assert {r.id: r.flagged for r in rows} == {r.id: round(r.p_positive, 6) >= threshold for r in want}


def test_cleaned_training_reads_articles_three_times(spark, made_up, scratch, monkeypatch):
    articles, reads = counting_reads(spark, made_up)
    monkeypatch.setattr(models, "load_split_corpus", lambda *_, **__: articles)
    rows = models.train_on_cleaned_text(spark, "", f"{scratch}/out").collect()
    assert reads.value <= 3 * ARTICLES  # raw terms, cleaned terms, held-out articles scored
    test = made_up.where("not is_train")
    raw, cleaned = (
        {r.id: r for r in score(fit_variants(made_up, ["nb_with_title"], p).models["nb_with_title"], test).collect()}
        for p in (FeatureParams(), FeatureParams(clean=True))
    )
    assert {r.id: (r.prediction, r.raw_prediction) for r in rows} == {i: (cleaned[i].prediction, raw[i].prediction) for i in raw}
    assert all(abs(r.p_positive - cleaned[r.id].p_positive) < 1e-12 for r in rows)
    accuracy = {r.variant: r.correct for r in spark.read.parquet(f"{scratch}/out/accuracy").collect()}
    assert accuracy["raw"] == sum(r.prediction == r.target for r in raw.values())


def test_roots_of_chains_circles_and_stars(spark):
    rnd = random.Random(8)
    parent = {i: i - 1 for i in range(1, 70)} | {0: None}  # a chain
    parent |= {100: 102, 101: 100, 102: 101, 103: 100, 104: 103, 105: 105}  # a circle with followers, and a loop
    parent |= {200: 999} | {i: 200 for i in range(201, 260)}  # a star around a repost of an unknown status
    parent |= {i: rnd.randint(300, i - 1) if i > 300 else None for i in range(300, 400)}
    want = {}
    for i in parent:
        at, steps, seen = i, 0, set()
        while parent[at] in parent and at not in seen:
            seen.add(at)
            at, steps = parent[at], steps + 1
        if steps and parent[at] not in parent:
            want[i] = at, steps
    table = spark.createDataFrame(list(parent.items()), "status_id long, reposted_id long")
    assert {r.status_id: (r.root, r.steps) for r in repost_roots(table).collect()} == want
    assert repost_roots(table.limit(0)).count() == 0


def test_threshold_is_the_lowest_with_few_false_alarms(spark):
    rnd = random.Random(4)
    for share in (0.0, 0.05, 0.3, 1.0):
        rows = [(rnd.randint(0, 1), round(rnd.random(), 1)) for _ in range(60)]
        real = [p for target, p in rows if target == 0]
        fine = [p for _, p in rows if sum(x >= p for x in real) / len(real) <= share]
        table = spark.createDataFrame(rows, "target int, p double")
        assert lowest_threshold(table, share) == min(fine, default=None)


def test_no_threshold_where_a_real_article_scores_highest(spark):
    table = spark.createDataFrame([(0, 0.9), (1, 0.9), (1, 0.2)], "target int, p double")
    assert lowest_threshold(table, 0.05) is None


def test_saved_threshold_and_shares_match_the_flags(spark, sf001, scratch):
    rows = choose_flag_threshold(spark, sf001, 0.3, out_dir=f"{scratch}/out").collect()
    threshold = spark.read.parquet(f"{scratch}/out/threshold").first().threshold
    assert all(r.flagged == (threshold is not None and round(r.p_positive, 6) >= threshold) for r in rows)
    for r in spark.read.parquet(f"{scratch}/out/shares").collect():
        flags = [x.flagged for x in rows if x.target == r.target]
        assert r.articles == len(flags) and abs(r.flagged - sum(flags) / len(flags)) < 1e-12
    assert model_exists(spark, f"{scratch}/out/NaiveBayes")
