"""Keeping documents whose lines are mostly content.

A linear-chain conditional random field labels the lines of a document as
content or boilerplate: each line has a few categorical features, neighbouring
labels influence each other, and Viterbi decoding finds the most likely
sequence.  A document stays if enough of its words are in content lines.  Before
that, a document fails outright if it has too few words or repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verity.session import prefer_small_batches

WHITE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED = 0.2  # share of words in repeated windows
WINDOW = 5
CONTENT_SHARE = 0.5
SAMPLE_DOCUMENTS = 1000  # labelled documents the field is fitted on
RUN = 32  # lines in a sequence to fit on
SURE = 2.0  # log odds from which a line's own label counts, whatever its document's

# Categories of each line feature; see line_features.
LEVELS = 8
FEATURES = 9
MEASURES_TYPE = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,content_words:bigint>"
)


def _without(line: bytes, characters: bytes) -> int:
    return len(line) - len(line.translate(None, characters))


def line_features(lines: list[bytes]) -> np.ndarray:
    """Categories 0 to 7 of each line that has a word: words, word length, and per
    word the symbols, digits, capitals, sentence ends and exclamation marks; whether
    the line ends a sentence; whether it occurred before."""
    seen: set[bytes] = set()
    rows = []
    for line in lines:
        words, repeated = len(line.split()), line in seen
        seen.add(line)
        rows.append(
            (
                words,
                len(line) / words,
                _without(line, SYMBOLS) / words,
                _without(line, b"0123456789") / words,
                _without(line, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / words,
                line.count(b".") / words,
                line.count(b"!") / words,
                line.rstrip().endswith((b".", b"?", b"!", b":")),
                repeated,
            )
        )
    values = np.array(rows, float).reshape(-1, FEATURES)
    values[:, :2] /= 4
    values[:, 2:7] *= 8
    return np.minimum(np.ceil(np.log2(values + 1)), LEVELS - 1).astype(np.int8)


class LineField:
    """Weights of a chain over the labels 0 (boilerplate) and 1 (content)."""

    def __init__(self) -> None:
        self.emit = np.zeros((FEATURES, LEVELS, 2))
        self.step = np.zeros((2, 2))

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self.emit[np.arange(FEATURES), features].sum(axis=1)

    def fit(self, sequences: list[tuple[np.ndarray, np.ndarray]], rounds: int = 60, rate: float = 1.0) -> LineField:
        """Maximum likelihood by gradient ascent with forward-backward expectations.

        Each sequence comes with the labels of its lines.  Without both labels
        there is nothing to tell apart and all weights stay zero.
        """
        sequences = [s for s in sequences if len(s[0])]
        content = sum(int(labels.sum()) for _, labels in sequences)
        if not 0 < content < sum(len(labels) for _, labels in sequences):
            return self
        longest = max(len(f) for f, _ in sequences)
        x = np.zeros((len(sequences), longest, FEATURES), np.int8)
        there = np.zeros((len(sequences), longest), bool)
        y = np.zeros((len(sequences), longest), np.int8)
        for i, (f, labels) in enumerate(sequences):
            x[i, : len(f)], there[i, : len(f)], y[i, : len(f)] = f, True, labels
        # Both labels weigh the same, however many lines carry each.
        share = (y * there).sum(axis=1) / there.sum(axis=1)
        weight = share * 0.5 / share.sum() + (1 - share) * 0.5 / (1 - share).sum()
        weight /= there.sum(axis=1).mean()
        truth = np.eye(2)[y] * there[..., None]
        pairs = there[:, 1:] & there[:, :-1]
        for _ in range(rounds):
            e = self.emit[np.arange(FEATURES), x].sum(axis=2) * there[..., None]
            ahead, back = np.zeros_like(e), np.zeros_like(e)
            ahead[:, 0] = e[:, 0]
            for t in range(1, longest):
                ahead[:, t] = e[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.step, axis=1)
                ahead[~there[:, t], t] = ahead[~there[:, t], t - 1]
            for t in range(longest - 2, -1, -1):
                new = np.logaddexp.reduce(self.step + (e[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
                back[:, t] = np.where(there[:, t + 1, None], new, 0)
            total = np.logaddexp.reduce(ahead[:, -1], axis=1)
            gap = (truth - np.exp(ahead + back - total[:, None, None])) * (there * weight[:, None])[..., None]
            for k in range(FEATURES):
                for label in (0, 1):
                    self.emit[k, :, label] += rate * np.bincount(x[..., k].ravel(), gap[..., label].ravel(), LEVELS)
            both = ahead[:, :-1, :, None] + self.step + (e + back)[:, 1:, None, :] - total[:, None, None, None]
            expected = np.einsum("dtij,dt->ij", np.exp(np.where(pairs[..., None, None], both, -np.inf)), pairs * weight[:, None])
            observed = np.einsum("dti,dtj,dt->ij", truth[:, :-1], truth[:, 1:], pairs * weight[:, None])
            self.step += rate * (observed - expected)
        return self

    def learn(self, documents: list[tuple[np.ndarray, int]]) -> LineField:
        """Fit on documents that are labelled as a whole.

        A first field looks at each line by itself.  Where it is sure, the line takes the
        label it gives, else that of the document.  So the chain learns how often
        content and boilerplate really follow each other.
        """
        every = [(f[i : i + 1], np.array([label])) for f, label in documents for i in range(len(f))]
        alone = LineField().fit(every)
        sequences = []
        for f, label in documents:
            odds = alone.scores(f) @ [-1, 1]
            labels = np.where(np.abs(odds) > SURE, odds > 0, label == 1).astype(np.int8)
            sequences += [(f[i : i + RUN], labels[i : i + RUN]) for i in range(0, len(f), RUN)]
        return self.fit(sequences)

    def decode(self, features: np.ndarray) -> list[int]:
        """Most likely labels (Viterbi); a tie means content."""
        (a, b), (c, d) = self.step.tolist()
        back: list[tuple[int, int]] = []
        low = high = 0.0
        for i, (e0, e1) in enumerate(self.scores(features).tolist()):
            if i:
                from0, from1 = int(high + c >= low + a), int(high + d >= low + b)
                back.append((from0, from1))
                low, high = (high + c if from0 else low + a), (high + d if from1 else low + b)
            low, high = low + e0, high + e1
        labels = [int(high >= low)]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def repeated_words(words: list[bytes]) -> int:
    """Words within five-word windows that occur at least twice in the text."""
    if len(words) <= WINDOW:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - WINDOW + 1
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        windows = (windows ^ (windows >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + h[k : k + n]
    ranked = np.sort(windows)
    twice = ranked[1:][ranked[1:] == ranked[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(windows, twice))
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def measured(text: Column, field: LineField) -> Column:
    """Counts of each whole text and its words in content lines; null counts as empty."""

    def measure(text: str | None) -> tuple[int, ...]:
        raw = (text or "").encode()
        words = raw.split()
        if not words:
            return 0, 0, _without(raw, SYMBOLS), 0, 0, 0
        lines = [line for line in raw.split(b"\n") if line.strip(WHITE)]
        labels = field.decode(line_features(lines))
        return (
            len(words),
            len(text) - _without(raw, WHITE),
            _without(raw, SYMBOLS),
            len(lines) - len(set(lines)),
            repeated_words(words),
            sum(len(line.split()) for line, label in zip(lines, labels) if label),
        )

    @F.arrow_udf(MEASURES_TYPE)
    def measure_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = [part.split(":")[0] for part in MEASURES_TYPE[7:-1].split(",")]
        for batch in batches:
            values = np.array([measure(t.as_py()) for t in batch], np.int64).reshape(-1, len(names))
            yield pa.StructArray.from_arrays([pa.array(v) for v in values.T], names)

    return measure_all(text)


def fit_line_field(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LineField:
    """Fit the field on at most ``sample`` documents with a ``quality`` of 0 or 1.

    The sample is the same on every run: the ids with the smallest hashes.  Only the
    features of its lines reach the driver, nine bytes each.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )

    @F.arrow_udf("binary")
    def features(batch: pa.Array) -> pa.Array:
        kept = ([x for x in (t.as_py() or "").encode().split(b"\n") if x.strip(WHITE)] for t in batch)
        return pa.array([line_features(lines).tobytes() for lines in kept], pa.binary())

    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", features("text").alias("features"))
        .dropDuplicates(["doc_id"])
        .orderBy("doc_id")
        .collect()
    )
    return LineField().learn([(np.frombuffer(r.features, np.int8).reshape(-1, FEATURES), r.quality) for r in rows])


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with their measures (struct ``measures``), ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ten words or with over a fifth
    of its words in repeated windows; null and empty texts therefore fail.  Else
    it is kept if half of its words or more are in content lines.  Every row is
    judged on its own, so repeated rows agree.  Without usable labels only the
    base rules decide.  Columns of the three names are replaced.
    """
    prefer_small_batches(documents.sparkSession)
    m = F.col("measures")
    failed = (m.n_words < MIN_WORDS) | (m.n_repeat_words > MAX_REPEATED * m.n_words)
    return (
        documents.withColumn("measures", measured(F.col("text"), fit_line_field(documents, labels)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (m.content_words >= CONTENT_SHARE * m.n_words))
    )


def quality_verdicts(spark, base_dir: str) -> DataFrame:
    """One row per document: its counts, whether the base rules reject it, and whether it is kept."""
    judged = judge_documents(
        spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/labels.parquet")
    )
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(f"measures.{c}" for c in counts), "base_failed", "kept")
