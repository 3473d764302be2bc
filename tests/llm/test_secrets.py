"""Credentials in texts, however they are written.  All of them are made up for the test."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql import functions as F

from verity.llm import mixing, secrets

WAYS = ["token = \"{}\"", "token=\"{}\"", "API_KEY={}", "{{\"user\":\"me\",\"password\":\"{}\"}}", "Authorization: Bearer {}", "{{\"Authorization\":\"Bearer {}\"}}"]
HARMLESS = ["see the {} file", "https://{}.example/index", "id {} was shipped", "the {} said"]
COLUMNS = "doc_id long, text string, source string, secrets string, text_key long, row int"


@pytest.fixture(scope="module")
def texts() -> list[tuple[str, str, bool]]:
    """Text, candidate, and whether it is a secret."""
    rnd = random.Random(16)
    letters = [string.ascii_letters + string.digits + "+/", string.ascii_letters, string.ascii_uppercase]
    found = []
    for i in range(600):
        value = "".join(rnd.choices(letters[i % 3], k=rnd.randint(20, 40))) + rnd.choice(["", "=="])
        found.append((f"some words {WAYS[i % len(WAYS)].format(value)} and more", value, True))
        plain = "-".join(rnd.choices(["report", "summary", "international", "annual", "2024", "final"], k=4))
        found.append((f"some words {HARMLESS[i % len(HARMLESS)].format(plain)} and more", plain, False))
    return found


def test_every_way_to_write_a_credential_is_found_and_masked(spark, texts):
    rows = [(i, text, "web", "x", 1, 2) for i, (text, _, _) in enumerate(texts)] + [(9000, None, None, None, None, None), (9001, "", "web", "", 0, 0)]
    table = spark.createDataFrame(rows, COLUMNS)
    verdicts = {(r.doc_id, r.candidate): r.is_secret for r in secrets.scan(table).collect()}
    for is_secret in (True, False):
        right = [verdicts.get((i, value), None if is_secret else False) == is_secret for i, (_, value, secret) in enumerate(texts) if secret == is_secret]
        assert sum(right) / len(right) > 0.98
    masked = secrets.masked(table)
    assert masked.columns == table.columns and masked.count() == len(rows)
    for r in masked.where("doc_id < 9000").collect():
        text, value, _ = texts[r.doc_id]
        assert r.text == (text.replace(value, secrets.MASK) if verdicts.get((r.doc_id, value)) else text)


def test_a_secret_that_begins_another_leaves_nothing_of_it(spark, texts):
    short = "Zx81kQpLm20VbnRt"
    rows = [(i, text, "web", "", 0, 0) for i, (text, _, _) in enumerate(texts)]
    rows.append((9000, f"token = {short} and token = {short}SECRETTAIL99", "web", "", 0, 0))
    got = secrets.masked(spark.createDataFrame(rows, COLUMNS)).where("doc_id = 9000").first()
    assert got.text == "token = <secret> and token = <secret>"


def test_mix_keeps_columns_named_like_its_own(spark):
    rows = [(i, "w " * (i % 7), "ab"[i % 2], 1, 2, 3, 4, 5) for i in range(50)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, cut int, whole int, mixed_key int, key int, rank int")
    got = mixing.mixed(table)
    assert got.columns == [*table.columns, "size", "source_size", "target", "copies"]
    assert sorted(map(tuple, got.select(*table.columns).collect())) == rows
    plain = mixing.mixed(table.select("doc_id", "text", "source")).select("doc_id", "copies")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, got.select("doc_id", "copies").collect()))
