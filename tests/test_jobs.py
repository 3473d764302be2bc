"""Jobs whose results are only partly fixed: routed scoring, JSON verdicts,
the vocabulary sweep, model comparison, training of all variants, forests."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_with_tables
from verity.operators.features import FeatureParams
from verity.operators.models import fit_variants, score
from verity.plans import models, requests
from verity.plans.articles import load_split_corpus
from verity.sources.models import load_model


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_with_tables(sf001)


def _sql_map(duck, sql, key):
    rel = duck.sql(sql)
    cols = [d[0] for d in rel.description]
    return {r[cols.index(key)]: dict(zip(cols, r)) for r in rel.fetchall()}


@pytest.fixture(scope="module")
def routed(spark, sf001):
    return {r["request_id"]: r for r in requests.routed_request_scoring(spark, sf001).collect()}


def test_routed_scoring_validates_and_routes_every_request(routed, duck):
    checks = _sql_map(duck, requests.REQUEST_VALIDATION_SQL, "request_id")
    routes = _sql_map(duck, requests.REQUEST_ROUTING_SQL, "request_id")
    assert set(routed) == set(checks)
    for rid, r in routed.items():
        assert r["reject_reason"] == checks[rid]["reject_reason"]
        assert r["variant"] == (routes[rid]["variant"] if rid in routes else None)


def test_routed_naive_bayes_verdicts_follow_the_formulas(routed, duck):
    simple = _sql_map(duck, requests.SCORED_REQUESTS_SQL, "request_id")
    subject = _sql_map(duck, requests.SCORED_REQUESTS_WITH_SUBJECT_SQL, "request_id")
    seen = set()
    for rid, r in routed.items():
        want = {"nb_simple": simple, "nb_with_subject": subject}.get(r["variant"])
        if want is None:
            continue
        seen.add(r["variant"])
        assert r["prediction"] == want[rid]["prediction"]
        assert abs(r["p_positive"] - want[rid]["p_positive"]) < 1e-6
    assert seen == {"nb_simple", "nb_with_subject"}


def test_routed_forest_verdicts_keep_their_laws(routed):
    forest = [r for r in routed.values() if r["variant"] in ("rf_simple", "rf_with_subject")]
    assert forest
    for r in forest:
        assert 0.0 <= r["p_positive"] <= 1.0
        assert r["prediction"] == (1.0 if r["p_positive"] > 0.5 else 0.0)


def test_request_verdicts_are_json_of_the_formulas(spark, sf001, duck):
    want = _sql_map(duck, requests.SCORED_REQUESTS_SQL, "request_id")
    rows = requests.score_requests_json(spark, sf001).collect()
    assert len(rows) == len(want)
    for r in rows:
        verdict = json.loads(r["verdict"])
        p = want[r["request_id"]]["p_positive"]
        assert verdict["prediction"] == want[r["request_id"]]["prediction"] == r["prediction"]
        assert verdict["probability"]["type"] == 1
        q0, q1 = verdict["probability"]["values"]
        assert abs(q1 - p) < 1e-6 and abs(q0 - (1 - p)) < 1e-6


def test_article_verdict_json(spark, sf001, duck):
    want = _sql_map(duck, models.NB_SIMPLE_SQL, "id")
    rows = models.verdict_json(spark, sf001).collect()
    assert len(rows) == len(want)
    for r in rows:
        v = json.loads(r["verdict"])
        assert v["prediction"] == want[r["id"]]["prediction"]
        assert abs(v["probability"]["values"][1] - want[r["id"]]["p_positive"]) < 1e-6


def test_vocabulary_sweep_equals_separate_fits(spark, sf001):
    sweep = {r["vocab_size"]: r for r in models.vocabulary_sweep(spark, sf001).collect()}
    corpus = load_split_corpus(spark, sf001)
    test = corpus.filter(~F.col("is_train"))
    for size in (3, 10, 100, 1000):
        trained = fit_variants(corpus, ["nb_simple"], FeatureParams(text_vocab_size=size))
        scored = score(trained.models["nb_simple"], test)
        correct = scored.filter(F.col("prediction") == F.col("target").cast("double")).count()
        assert sweep[size]["terms"] == len(trained.fitted.vocabularies["text"].terms)
        assert sweep[size]["correct"] == correct
        assert abs(sweep[size]["accuracy"] - correct / test.count()) < 1e-12


def test_model_comparison_and_training(spark, sf001, duck, scratch):
    test_rows = load_split_corpus(spark, sf001).filter(~F.col("is_train")).count()
    nb_sql = {"nb_simple": models.NB_SIMPLE_SQL, "nb_with_title": models.NB_WITH_TITLE_SQL, "nb_with_subject": models.NB_WITH_SUBJECT_SQL}
    expected = {}
    for name, sql in nb_sql.items():
        rows = duck.sql(f"SELECT count(*) FILTER (WHERE prediction = target), count(*) FILTER (WHERE prediction = 1) FROM ({sql})").fetchall()[0]
        expected[name] = rows
    comparison = {r["variant"]: r for r in models.model_comparison(spark, sf001).collect()}
    assert sorted(comparison) == sorted(models.ALL_VARIANTS)
    for name, r in comparison.items():
        assert r["test_rows"] == test_rows
        assert 0 <= r["correct"] <= test_rows and 0 <= r["flagged"] <= test_rows
        if name in expected:
            assert (r["correct"], r["flagged"]) == expected[name]

    out_dir = os.path.join(scratch, "train-all")
    trained = {r["variant"]: r for r in models.train_all_variants(spark, sf001, out_dir).collect()}
    widths = {"rf_simple": 3, "nb_simple": 3, "rf_with_title": 6, "nb_with_title": 6, "rf_with_subject": 7, "nb_with_subject": 7}
    for name, r in trained.items():
        assert r["feature_count"] == widths[name] and r["test_rows"] == test_rows
        if name in expected:
            assert r["correct"] == expected[name][0]
    reloaded = load_model(os.path.join(out_dir, "NaiveBayesSTT"))
    scored = reloaded.transform(load_split_corpus(spark, sf001).filter(~F.col("is_train")))
    assert scored.filter("prediction = target").count() == trained["nb_with_subject"]["correct"]


def test_forest_job_laws(spark, sf001):
    rows = models.rf_with_subject(spark, sf001).collect()
    test_rows = load_split_corpus(spark, sf001).filter(~F.col("is_train")).count()
    assert len(rows) == test_rows == len({r["id"] for r in rows})
    for r in rows:
        assert 0.0 <= r["p_positive"] <= 1.0 and r["prediction"] == (1.0 if r["p_positive"] > 0.5 else 0.0)


def test_routed_verdicts_by_day(spark, sf001, duck):
    got = {(r["day"], r["variant"]): r for r in requests.routed_verdicts_by_day(spark, sf001).collect()}
    served = duck.sql(
        f"""WITH r AS ({requests.REQUEST_ROUTING_SQL}),
        s AS (SELECT DISTINCT request_id, submitted_at FROM score_requests)
        SELECT (DATE '1970-01-01' + CAST(floor(epoch_us(s.submitted_at) / 86400000000) AS INTEGER)) AS day, r.variant, count(*) AS n
        FROM r JOIN s USING (request_id) GROUP BY 1, 2"""
    ).fetchall()
    assert {(d, v): n for d, v, n in served} == {k: r["requests"] for k, r in got.items()}
    flagged = duck.sql(
        f"""WITH r AS ({requests.REQUEST_ROUTING_SQL}),
        s AS (SELECT DISTINCT request_id, submitted_at FROM score_requests),
        a AS ({requests.SCORED_REQUESTS_SQL}), b AS ({requests.SCORED_REQUESTS_WITH_SUBJECT_SQL})
        SELECT (DATE '1970-01-01' + CAST(floor(epoch_us(s.submitted_at) / 86400000000) AS INTEGER)) AS day, r.variant,
               count(*) FILTER (WHERE CASE r.variant WHEN 'nb_simple' THEN a.prediction ELSE b.prediction END = 1.0)
        FROM r JOIN s USING (request_id) JOIN a USING (request_id) JOIN b USING (request_id)
        WHERE r.variant IN ('nb_simple', 'nb_with_subject') GROUP BY 1, 2"""
    ).fetchall()
    for day, variant, n in flagged:
        assert got[(day, variant)]["flagged"] == n
    for (day, variant), r in got.items():
        assert 0 <= r["flagged"] <= r["requests"]


def test_model_agreement(spark, sf001, duck):
    got = {(r["variant_a"], r["variant_b"]): r for r in models.model_agreement(spark, sf001).collect()}
    assert len(got) == 15
    test_rows = load_split_corpus(spark, sf001).filter(~F.col("is_train")).count()
    sql = {"nb_simple": models.NB_SIMPLE_SQL, "nb_with_title": models.NB_WITH_TITLE_SQL, "nb_with_subject": models.NB_WITH_SUBJECT_SQL}
    for (a, b), r in got.items():
        assert r["test_rows"] == test_rows and 0 <= r["agreements"] <= test_rows
        if a in sql and b in sql:
            n = duck.sql(
                f"SELECT count(*) FROM ({sql[a]}) x JOIN ({sql[b]}) y USING (id) WHERE x.prediction = y.prediction"
            ).fetchall()[0][0]
            assert r["agreements"] == n


def test_verdict_counts_by_variant(spark, sf001, duck):
    got = {r["variant"]: r for r in requests.verdict_counts_by_variant(spark, sf001).collect()}
    served = dict(duck.sql(f"SELECT variant, count(*) FROM ({requests.REQUEST_ROUTING_SQL}) GROUP BY variant").fetchall())
    assert {v: r["requests"] for v, r in got.items()} == served
    for variant, sql in (("nb_simple", requests.SCORED_REQUESTS_SQL), ("nb_with_subject", requests.SCORED_REQUESTS_WITH_SUBJECT_SQL)):
        n = duck.sql(
            f"SELECT count(*) FROM ({requests.REQUEST_ROUTING_SQL}) r JOIN ({sql}) s USING (request_id) "
            f"WHERE r.variant = '{variant}' AND s.prediction = 1.0"
        ).fetchall()[0][0]
        assert got[variant]["flagged"] == n
    for r in got.values():
        assert 0 <= r["flagged"] <= r["requests"]
