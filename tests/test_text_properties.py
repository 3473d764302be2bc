"""Text functions equal a brute-force Python version on generated text."""

from __future__ import annotations

import re
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from verity.functions import ENGLISH_STOP_WORDS, clean_text, strip_punctuation, strip_urls, terms, tokenize

STOP = set(ENGLISH_STOP_WORDS)
WS = " \t\n\x0b\x0c\r"

pieces = st.one_of(
    st.text(alphabet=string.ascii_letters + string.digits + "_", min_size=1, max_size=8),
    st.sampled_from(list(string.punctuation)),
    st.sampled_from(list(WS) + [" ", " ", "​"]),
    st.sampled_from(["İ", "K", "é", "ß", "Σ", "ǅ", "😀", "“", "—", "ﬁ", "ǰ"]),
    st.sampled_from(["http://a.example/x?y=1", "https://b.example", "HTTP://C.example", "https://", "www.d.example"]),
    st.sampled_from(["The", "AND", "don't", "isn't", "Won't", "s", "T"]),
)
texts = st.lists(pieces, max_size=30).map("".join)


def brute_tokens(s: str | None) -> list[str]:
    return re.findall(r"[a-z0-9_]+", (s or "").lower())


def brute_urls(s: str | None) -> str:
    return re.sub(r"https?://[^ \t\n\x0b\x0c\r]+[ \t\n\x0b\x0c\r]?", "", s or "")


def brute_punct(s: str | None) -> str:
    return "".join(c for c in (s or "") if c not in string.punctuation)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=60))
def test_text_functions_match_brute_force(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    rows = df.select(
        "i", tokenize("t").alias("w"), terms("t").alias("s"), strip_urls("t").alias("u"),
        strip_punctuation("t").alias("p"), clean_text("t").alias("c"),
    ).collect()
    for r in rows:
        t = batch[r["i"]]
        words = brute_tokens(t)
        assert r["w"] == words
        assert r["s"] == [w for w in words if w not in STOP]
        assert r["u"] == brute_urls(t)
        assert r["p"] == brute_punct(t)
        assert r["c"] == brute_punct(brute_urls(t))
