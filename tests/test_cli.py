"""The command-line runner resolves jobs by name and writes their results."""

from __future__ import annotations

import os

import pytest

from verity.__main__ import main, resolve
from verity.plans import corpus


def test_resolve_names_a_job():
    assert resolve("corpus.corpus_count") is corpus.corpus_count
    with pytest.raises(SystemExit):
        resolve("corpus_count")
    with pytest.raises(SystemExit):
        resolve("corpus.no_such_job")


def test_main_writes_the_result(spark, sf001, scratch):
    out = os.path.join(scratch, "count")
    main(["corpus.corpus_count", sf001, "--output", out])
    row = spark.read.parquet(out).first()
    assert row["articles"] == row["real"] + row["fake"] > 0
