"""A model that learns month by month equals one fitted on everything so far."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from verity.operators.models import fit_variants, score
from verity.plans.articles import load_corpus
from verity.plans.learning import incremental_nb_training
from verity.plans.models import published
from verity.sources.models import load_model
from verity.sources.tables import ARTICLE_SCHEMA


@pytest.fixture(scope="module")
def few_months(spark, sf001, tmp_path_factory):
    """Article tables with the undated articles and those of five months; the last two arrive later."""
    base = str(tmp_path_factory.mktemp("articles"))

    def deliver(*months):
        for name in ("real_news", "fake_news"):
            rows = spark.read.schema(ARTICLE_SCHEMA).parquet(f"{sf001}/{name}.parquet")
            month = F.date_format(published(F.col("date")), "yyyy-MM")
            chosen = rows.where(month.isin(*months) | (month.isNull() if "2025-01" in months else F.lit(False)))
            chosen.write.mode("append").parquet(f"{base}/{name}.parquet")

    return base, deliver


def test_months_are_learned_once_and_add_up(spark, few_months, scratch):
    base, deliver = few_months
    deliver("2025-01", "2025-02", "2025-03")
    first = incremental_nb_training(spark, base, root=scratch).collect()
    deliver("2025-04", "2025-05")
    rows = sorted(incremental_nb_training(spark, base, root=scratch).collect())
    assert rows[:3] == sorted(first) and [str(r.month)[:7] for r in rows] == [f"2025-0{i}" for i in range(1, 6)]
    assert rows[0].known == 0 and rows[0].correct is None and rows[0].accuracy is None

    corpus = load_corpus(spark, base).withColumn("month", F.trunc(published(F.col("date")), "month"))
    dated = corpus.where("month is not null")
    for row in rows[1:]:
        fitted = fit_variants(dated.withColumn("is_train", F.col("month") < F.lit(row.month)), ["nb_simple"]).models["nb_simple"]
        scored = score(fitted, dated.where(F.col("month") == F.lit(row.month)))
        assert (row.arrived, row.correct) == scored.agg(F.count("*"), F.count_if(F.col("prediction") == F.col("target"))).first()
        assert row.known == dated.where(F.col("month") < F.lit(row.month)).count()

    last = spark.read.parquet(f"{scratch}/months").orderBy(F.desc("month")).first()
    saved, whole = load_model(f"{last.state}/model"), fit_variants(dated.withColumn("is_train", F.lit(True)), ["nb_simple"]).models["nb_simple"]
    assert saved.stages[1].vocabulary == whole.stages[1].vocabulary
    for values in ("pi", "theta"):
        assert getattr(saved.stages[-1], values).toArray() == pytest.approx(getattr(whole.stages[-1], values).toArray())
    undated = [r.id for r in spark.read.parquet(f"{scratch}/undated").collect()]
    assert sorted(undated) == sorted(r.id for r in corpus.where("month is null").collect()) != []
