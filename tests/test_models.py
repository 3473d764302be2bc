"""Features and models on a six-row corpus whose values are worked out by hand,
plus the laws the forests must keep."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from verity.operators.features import FeatureParams, fit_features
from verity.operators.models import fit_variants, score
from verity.sources.models import load_model, save_model

# Invented headlines and bodies.
SIX_ROWS = [
    (1, "Budget vote", "The budget vote and the budget, budget", "politics", 0),
    (2, "Budget plan", "Budget vote today", "politics", 0),
    (3, "Budget vote delayed", "A budget hoax", "world", 0),
    (4, "Shock budget", "Hoax hoax vote", "politics", 1),
    (5, "Shock vote", "Hoax", "gossip", 1),
    (6, "Aliens", "alien alien alien alien alien alien", "world", 1),
]
P_POSITIVE = {1: 0.165817, 2: 0.372811, 3: 0.488535, 4: 0.737145, 5: 0.622889, 6: 0.5}
PREDICTION = {1: 0.0, 2: 0.0, 3: 0.0, 4: 1.0, 5: 1.0, 6: 0.0}


@pytest.fixture(scope="module")
def six(spark):
    df = spark.createDataFrame(SIX_ROWS, "id bigint, title string, text string, subject string, target int")
    return df.withColumn("is_train", F.lit(True))


@pytest.fixture(scope="module")
def fitted(six):
    return fit_features(six, FeatureParams())


def test_vocabularies_and_idf(fitted):
    text = fitted.vocabularies["text"]
    assert text.terms == ["budget", "hoax", "vote"]
    assert all(abs(w - math.log(7 / 4)) < 1e-9 for w in text.idf)
    title = fitted.vocabularies["title"]
    assert title.terms == ["budget", "vote", "shock"]
    assert [round(w, 6) for w in title.idf] == [0.336472, 0.559616, 0.847298]


def test_subject_index_and_classes(fitted):
    assert fitted.subjects == ["politics", "world", "gossip"]
    assert fitted.class_rows == {0: 3, 1: 3}
    assert fitted.train_rows == 6


def test_naive_bayes_values(six):
    model = fit_variants(six, ["nb_simple"]).models["nb_simple"]
    nb = model.stages[-1]
    assert [round(x, 6) for x in nb.pi.toArray()] == [-0.693147, -0.693147]
    theta = [[round(x, 6) for x in row] for row in nb.theta.toArray().tolist()]
    assert theta == [[-0.677326, -1.567382, -1.260768], [-1.656028, -0.670642, -1.211589]]
    got = {r["id"]: r for r in score(model, six).collect()}
    for i in P_POSITIVE:
        assert abs(got[i]["p_positive"] - P_POSITIVE[i]) < 1e-6
        assert got[i]["prediction"] == PREDICTION[i]
    counts = model.transform(six).select(vector_to_array("text_ct_vectorized").alias("c")).collect()
    assert [r["c"] for r in counts][0] == [3.0, 0.0, 1.0]


def test_scores_do_not_depend_on_other_rows(six):
    model = fit_variants(six, ["nb_with_subject"]).models["nb_with_subject"]
    alone = {r["id"]: r for r in score(model, six.filter(F.col("id") == 4)).collect()}
    together = {r["id"]: r for r in score(model, six).collect()}
    assert alone[4] == together[4]


def test_unseen_and_null_subjects_take_the_extra_index(spark, six):
    model = fit_variants(six, ["nb_with_subject"]).models["nb_with_subject"]
    rows = spark.createDataFrame(
        [(10, "x", "hoax", "sports"), (11, "x", "hoax", None)], "id bigint, title string, text string, subject string"
    )
    idx = [r[0] for r in model.transform(rows).select("subject_idx").collect()]
    assert idx == [3.0, 3.0]


def test_empty_vocabulary_fails_clearly(spark):
    df = spark.createDataFrame(
        [(1, "a", "unique words", "s", 0), (2, "b", "other things", "s", 1)],
        "id bigint, title string, text string, subject string, target int",
    ).withColumn("is_train", F.lit(True))
    with pytest.raises(ValueError, match="vocabulary would be empty"):
        fit_features(df)


def test_training_needs_both_labels(spark):
    df = spark.createDataFrame(
        [(1, "vote", "budget vote", "s", 1), (2, "vote", "budget vote", "s", 1)],
        "id bigint, title string, text string, subject string, target int",
    ).withColumn("is_train", F.lit(True))
    with pytest.raises(ValueError, match="both labels"):
        fit_variants(df, ["nb_simple"])


def test_saved_model_scores_identically(six, scratch):
    model = fit_variants(six, ["nb_with_subject"]).models["nb_with_subject"]
    path = f"{scratch}/NaiveBayesSTT"
    save_model(model, path)
    save_model(model, path)
    loaded = load_model(path)
    assert score(loaded, six).collect() == score(model, six).collect()


def test_null_text_scores_like_empty(spark, six):
    model = fit_variants(six, ["nb_with_title"]).models["nb_with_title"]
    rows = spark.createDataFrame(
        [(1, None, None, None), (2, "", "", "")], "id bigint, title string, text string, subject string"
    )
    got = score(model, rows, keep=("id",)).collect()
    assert got[0]["p_positive"] == got[1]["p_positive"] and got[0]["prediction"] == got[1]["prediction"]


def test_forest_laws(spark):
    """20 trees of depth at most 7; probabilities in [0, 1]; separable data is
    learnt; equal features give equal outputs."""
    rows = []
    for i in range(60):
        fake = i % 2 == 1
        # Invented texts: fake rows name a hoax, real rows a budget vote.
        text = "hoax shock hoax" if fake else "budget vote budget"
        rows.append((i, "headline", text, "desk", int(fake)))
    df = spark.createDataFrame(rows, "id bigint, title string, text string, subject string, target int")
    df = df.withColumn("is_train", F.lit(True))
    trained = fit_variants(df, ["rf_simple", "rf_with_subject"])
    for name, model in trained.models.items():
        forest = model.stages[-1]
        assert forest.getNumTrees == 20
        assert all(t.depth <= 7 for t in forest.trees)
        out = model.transform(df).select("target", "prediction", vector_to_array("probability").alias("p")).collect()
        for r in out:
            assert abs(sum(r["p"]) - 1.0) < 1e-9 and 0.0 <= r["p"][1] <= 1.0
            assert r["prediction"] == float(r["target"])
            assert r["prediction"] == (1.0 if r["p"][1] > 0.5 else 0.0)


def test_forest_refit_is_reproducible_under_repartitioning(spark, sf001):
    from verity.plans.articles import load_split_corpus

    corpus = load_split_corpus(spark, sf001)
    test = corpus.filter(~F.col("is_train"))
    a = score(fit_variants(corpus, ["rf_with_subject"]).models["rf_with_subject"], test).collect()
    shuffled = corpus.repartition(7).sortWithinPartitions(F.rand(11))
    b = score(fit_variants(shuffled, ["rf_with_subject"]).models["rf_with_subject"], test).collect()
    assert sorted(a) == sorted(b)


def test_text_model_needs_no_title_vocabulary(spark):
    # Made-up rows whose headlines share no term, while bodies do.
    rows = [
        (1, "Alpha", "budget vote", "s", 0),
        (2, "Bravo", "budget vote", "s", 0),
        (3, "Charlie", "hoax hoax", "s", 1),
        (4, "Delta", "hoax shock", "s", 1),
    ]
    df = spark.createDataFrame(rows, "id bigint, title string, text string, subject string, target int")
    df = df.withColumn("is_train", F.lit(True))
    model = fit_variants(df, ["nb_simple"]).models["nb_simple"]
    assert score(model, df).count() == 4
    with pytest.raises(ValueError, match="title"):
        fit_variants(df, ["nb_with_title"])


def test_subjects_are_only_read_for_models_that_use_them(spark, six):
    assert fit_variants(six, ["nb_simple"]).fitted.subjects == []
    assert fit_variants(six, ["nb_simple", "nb_with_subject"]).fitted.subjects == ["politics", "world", "gossip"]
