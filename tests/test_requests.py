"""Form requests: validation, routing and routed scoring."""

from __future__ import annotations

from pyspark.sql import functions as F

from verity.operators import requests as req
from verity.operators.models import fit_variants
from tests.test_models import SIX_ROWS

# Made-up form requests: (id, news, subject, model, expected variant or reject reason).
ROUTING = [
    (1, "Budget vote", "none", "nb", "nb_simple"),
    (2, "Budget vote", "None", "rf", "rf_simple"),
    (3, "Hoax", "politics", "nb", "nb_with_subject"),
    (4, "Hoax", "Middle_East", "rf", "rf_with_subject"),
    (5, "   ", "world", "nb", "empty news"),
    (6, "Hoax", None, "nb", "empty subject"),
    (7, "Hoax", "world", "svm", "unknown model"),
    (8, "Hoax", " NONE\t", "nb", "nb_simple"),
    (9, "\t\n", None, "xx", "empty news"),
    (10, "Hoax", "sports", " nb", "unknown model"),
    (11, "Hoax", "sports", "RF", "unknown model"),
    (12, None, "us", "nb", "empty news"),
    (13, "Hoax", "sports", None, "unknown model"),
]


def _requests(spark):
    return spark.createDataFrame(
        [(i, n, s, m) for i, n, s, m, _ in ROUTING], "request_id bigint, news string, subject string, model string"
    )


def test_validation_and_routing(spark):
    got = {r["request_id"]: r for r in req.validate_and_route(_requests(spark)).collect()}
    for i, _, _, _, want in ROUTING:
        outcome = got[i]["variant"] if got[i]["valid"] else got[i]["reject_reason"]
        assert outcome == want, i


def test_routed_scoring_gives_one_row_per_request(spark):
    six = spark.createDataFrame(SIX_ROWS, "id bigint, title string, text string, subject string, target int")
    models = fit_variants(six.withColumn("is_train", F.lit(True)), req.ROUTED_VARIANTS).models
    checked = req.validate_and_route(_requests(spark))
    out = {r["request_id"]: r for r in req.score_routed(checked, models).collect()}
    assert sorted(out) == [i for i, *_ in ROUTING]
    for i, _, _, _, want in ROUTING:
        r = out[i]
        if want in req.ROUTED_VARIANTS:
            assert r["variant"] == want and r["reject_reason"] is None
            assert 0.0 <= r["p_positive"] <= 1.0 and r["prediction"] in (0.0, 1.0)
        else:
            assert r["variant"] is None and r["reject_reason"] == want and r["prediction"] is None


def test_sample_rows_align_by_position(spark):
    sample = spark.createDataFrame(
        [("T1", "body", "Desk", "May 1, 2026 ", "1"), ("T2", "b", "Desk", "d", "x")],
        "Title string, text string, subject string, date string, target string",
    )
    rows = req.sample_as_articles(sample).collect()
    assert [(r["title"], r["target"], r["request_id"]) for r in rows] == [("T1", 1, None), ("T2", None, None)]


def test_ad_hoc_texts_score_like_request_rows(spark):
    six = spark.createDataFrame(SIX_ROWS, "id bigint, title string, text string, subject string, target int")
    model = fit_variants(six.withColumn("is_train", F.lit(True)), ["nb_simple"]).models["nb_simple"]
    # Made-up article texts typed in by hand.
    rows = req.request_articles(req.requests_from_texts(spark, ["Hoax hoax vote", "", None]))
    from verity.operators.models import score

    got = {r["request_id"]: r for r in score(model, rows, keep=("request_id",)).collect()}
    assert abs(got[1]["p_positive"] - 0.737145) < 1e-6 and got[1]["prediction"] == 1.0
    assert got[2]["p_positive"] == got[3]["p_positive"] == 0.5


def test_viral_texts_count_each_request_once(spark, odd):
    from collections import defaultdict

    from verity.plans import requests

    by_text = defaultdict(dict)
    for r in spark.read.parquet(f"{odd}/score_requests.parquet").collect():
        if r.news is not None:
            by_text[r.news][r.request_id] = r.submitted_at
    want = {t: (len(ids), min(ids.values()), max(ids.values())) for t, ids in by_text.items() if len(ids) >= 3 and t.strip()}
    got = requests.viral_request_texts(spark, odd).collect()
    assert {r.news: (r.requests, r.first_submitted, r.last_submitted) for r in got} == want
    assert len(got) == len(want) > 0


def test_requests_are_scored_with_a_saved_model_of_any_variant(spark, sf001, scratch, monkeypatch):
    from verity.operators.models import VARIANTS, fit_variants
    from verity.plans import requests
    from verity.plans.articles import load_split_corpus
    from verity.sources.models import model_exists, save_model

    names = ["nb_with_title", "nb_with_subject"]
    for name, model in fit_variants(load_split_corpus(spark, sf001), names).models.items():
        assert not model_exists(spark, f"{scratch}/{VARIANTS[name].folder}")
        save_model(model, f"{scratch}/{VARIANTS[name].folder}")
        assert model_exists(spark, f"{scratch}/{VARIANTS[name].folder}")
    monkeypatch.setattr(requests, "fit_variants", None)  # fitting would fail
    for name in names:
        assert requests.score_requests_json(spark, sf001, variant=name, model_dir=scratch).count() > 0


def test_all_variants_score_requests_from_saved_models(spark, odd, scratch, monkeypatch):
    from verity.operators.models import VARIANTS, score
    from verity.plans import models, requests
    from verity.sources.models import load_model

    models.train_all_variants(spark, odd, f"{scratch}/models")
    monkeypatch.setattr(requests, "fit_variants", None)  # fitting would fail
    got = {r.request_id: r for r in requests.score_requests_by_variant(spark, odd, f"{scratch}/models").collect()}
    rows = requests.request_articles(spark, odd)
    assert len(got) == rows.count() > 0
    for name, variant in VARIANTS.items():
        alone = score(load_model(f"{scratch}/models/{variant.folder}"), rows, keep=("request_id",)).collect()
        assert all(abs(got[r.request_id][name] - r.p_positive) < 1e-9 for r in alone)
