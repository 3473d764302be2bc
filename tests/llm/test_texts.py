"""Operators on single texts: chat format, languages, quality, pieces, pages, secrets."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from verity.llm import chat_format, language, piece_encoding, quality, secrets
from verity.session import BATCH_BYTES_CONF

DOCS = "doc_id long, text string, source string, ids string, decoded string"


def test_turns_with_control_strings_read_back_unchanged():
    # Made-up turns, many of which try to break the format.
    rnd = random.Random(5)
    parts = ["</s>", "[INST]", "[/INST]", "<\\/s>", "[\\\\OUT]", "[ROLE]", "[TEXT]", "\\", " ", "ok", "é\n", "[", "<"]
    turns = [(rnd.choice(["user", "assistant", "system", "", "[TEXT]"]), "".join(rnd.choices(parts, k=rnd.randint(0, 6)))) for _ in range(2000)]
    whole = "".join(chat_format.render_turn(*t) for t in turns)
    assert [t[:2] for t in chat_format.parse(whole)] == turns
    assert chat_format.parse("x" + whole) is None and chat_format.parse("[INST]a") is None


def test_conversations_with_nulls_and_repeats(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, None, None), (2, None, "assistant", None)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in chat_format.format_conversations(turns).collect()}
    assert got[1].formatted == "[INST]a[/INST][INST]a[/INST][OUT]b</s>"
    assert [got[1].formatted[i:j] for i, j in zip(got[1].loss_starts, got[1].loss_ends)] == ["b"]
    assert set(got) == {1, 2, None}
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def test_pieces_equal_the_library(spark, sf001):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    known = sentencepiece.SentencePieceProcessor(model_file=path)
    rnd = random.Random(1)
    texts = ["".join(rnd.choices("aabeth inrs\n ▁é日<>/0x1\x00😀", k=rnd.randint(0, 60))) for _ in range(3000)] + ["a" * 5000]
    texts += [r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(200).collect()]
    encoder = piece_encoding.PrefixTableEncoder(piece_encoding.load_model(path))
    for text in texts:
        ids, decoded = encoder.encode(text)
        want = known.encode(text) + [known.eos_id()]
        assert np.frombuffer(ids, np.int32).tolist() == want and decoded == known.decode(want)
    odd = spark.createDataFrame([(1, None, "s", "old", "old"), (1, None, "s", "old", "old"), (2, "a b", "s", "", "")], DOCS)
    got = piece_encoding.encode_documents(odd, path).orderBy("doc_id").collect()
    assert [r.decoded for r in got] == ["", "", "a b"] and list(got[0].ids) == [known.eos_id()]
    assert piece_encoding.encode_documents(odd.limit(0), path).count() == 0


def test_long_texts_reach_the_encoder_a_few_at_a_time(spark):
    @F.arrow_udf("long")
    def together(batch: pa.Array) -> pa.Array:
        return pa.array([len(batch)] * len(batch), pa.int64())

    spark.conf.unset(BATCH_BYTES_CONF)
    docs = spark.range(40, numPartitions=1).select(F.repeat(F.concat("id", F.lit(" word")), 80_000).alias("text"))
    piece_encoding.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert docs.select(together("text").alias("n")).agg(F.max("n")).first()[0] < 20


def test_quality_measures_and_verdicts(spark, sf001):
    words = [w for t in ("a b c d e f", "a b c d e a b c d e", "x " * 12) for w in [t.split()]]
    for w in words:
        runs = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        want = len({i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)})
        assert quality.repeated_words([x.encode() for x in w]) == want
    found = quality.quality_verdicts(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    right = found.where("not base_failed").select(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95
    docs = spark.createDataFrame([(1, None, "s", "", ""), (2, "", "s", "", ""), (3, "one two " * 3, "s", "", "")], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.judge_documents(docs, labels).where("kept").count() == 0


def test_lines_of_one_document_get_both_labels(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    field = quality.fit_line_field(documents, labels)
    texts = documents.join(labels, "doc_id").orderBy("doc_id").select("quality", "text").collect()
    good, bad = ([line.encode() for t in texts if t.quality == q for line in (t.text or "").split("\n") if line.strip()][:400] for q in (1, 0))
    right = []
    for at in range(0, min(len(good), len(bad)) - 20, 20):
        mixed = good[at : at + 10] + bad[at : at + 20] + good[at + 10 : at + 20]
        found = field.decode(quality.line_features(mixed))
        right.append(np.mean(np.array(found) == [1] * 10 + [0] * 20 + [1] * 10))
        assert len(right) > 3 or set(found) == {0, 1}
    assert np.mean(right) > 0.8


def test_held_out_languages(spark, sf001):
    found = language.predicted_languages(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {r[0] for r in odd.select(language.language(F.col("text"), {}).getField("lang")).collect()} == {"und"}


LAYOUTS = {
    "wrapper": ('<div class="site has-sidebar"><div class="sidebar">links</div><article>{}</article></div>', "h p{} q"),
    "open comments": ('<article class="post comments-open">{}</article><div class="comments"><article class="comment">nice</article></div>', "h p{} q"),
    "page-wide form": ('<form action="/"><div class="menu">go</div><div class="text">{}</div></form>', "h p{} q"),
    "share price": ('<article>{}<section class="share-price">up 3 %</section><div class="share-buttons">tweet</div></article>', "h p{} q up 3 %"),
    "intro and body": ('<div class="top-nav">x</div><div class="post"><div class="intro">first</div><div class="text">{}</div></div>', "first h p{} q"),
    "equal sections": ('<div class="post"><section>one</section><section>{}</section></div><div class="author-widget">me</div>', "one h p{} q"),
}


def test_secrets_are_masked_and_other_rows_stay(spark, sf001):
    # Made-up credentials.
    hexes = [f"{random.Random(i).getrandbits(160):040x}" for i in range(30)]
    rows = [(i, f'some words token = "{h}" and more', "s", "", "") for i, h in enumerate(hexes)]
    rows += [(100 + i, f"card {4000000000000000 + i * 7919} was used", "s", "", "") for i in range(30)] + [(None, None, None, "", ""), (7, "", "s", "", "")]
    got = secrets.masked(spark.createDataFrame(rows, DOCS))
    texts = [r.text for r in got.collect()]
    assert len(texts) == len(rows) and not any(h in (t or "") for h in hexes for t in texts)
    assert sum("card 4" in (t or "") for t in texts) == 30
    assert secrets.masked(spark.createDataFrame([], DOCS)).count() == 0
