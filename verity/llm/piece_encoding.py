"""Encoding and decoding with a SentencePiece BPE model.

The encoder never runs the merge loop over a text.  For each prefix of a word
it stores the one piece that ends the prefix's encoding: an Aho-Corasick
automaton lists the pieces ending there, and the right one is the piece that is
compatible with the last piece of the prefix before it (the pair, encoded
alone, stays that pair).  The ids are then read off backwards, so time is
linear in the text, also for words of a million characters.

The model must use BPE with byte fallback, no text normalization and a dummy
prefix; ``load_model`` checks that on the model's own answers.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verity.session import prefer_small_batches

SPACE = "▁"  # how pieces write a space
CACHED_WORDS = 200_000  # encoded words in each of two generations per Python worker (about 60 MB)
CACHED_PAIRS = 400_000  # decisions on pairs of pieces kept (about 60 MB)
ROWS = 1000  # texts encoded at a time
ENCODED_TYPE = "struct<ids:array<int>,decoded:string>"


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary of a model: text pieces with scores, ids of the 256 byte pieces, end id."""

    name: str
    pieces: tuple[tuple[str, int, float], ...]
    byte_ids: tuple[int, ...]
    end_id: int


def load_model(path: str) -> PieceModel:
    """Read a model file; the result is small (one entry per piece) and is sent to the tasks."""
    import sentencepiece

    p = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(p.get_piece_size())
    by_byte = {p.id_to_piece(i): i for i in ids if p.is_byte(i)}
    if len(by_byte) != 256 or p.decode(p.encode(" Ａ  b ")) != " Ａ  b ":
        raise ValueError(f"{path}: needs byte fallback, no normalization and a dummy prefix")
    pieces = tuple(
        (p.id_to_piece(i), i, p.get_score(i))
        for i in ids
        if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))
    )
    return PieceModel(path, pieces, tuple(by_byte[f"<0x{b:02X}>"] for b in range(256)), p.eos_id())


class PrefixTableEncoder:
    def __init__(self, model: PieceModel):
        self.model = model
        self.ids = {piece: i for piece, i, _ in model.pieces}
        self.scores = {piece: score for piece, _, score in model.pieces}
        surface = {i: piece.replace(SPACE, " ").encode() for piece, i, _ in model.pieces}
        surface |= {i: bytes([b]) for b, i in enumerate(model.byte_ids)}
        self.surface = np.array([surface.get(i, b"") for i in range(max(*surface, model.end_id) + 1)], object)
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # No piece crosses these boundaries, so each part encodes on its own.
        inside = {c for piece in self.ids for c in piece[1:]} | {piece[0] for piece in self.ids if len(piece) > 1}
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        lone = "" if "\n" in inside else "\n"
        part = rf"{lone}|{SPACE}+[^{SPACE}{lone}]*|[^{SPACE}{lone}]+" if lone else rf"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"
        self.parts = re.compile("(?s:.+)" if crossing else part)

    def merged(self, text: str) -> list[str]:
        """The merge loop itself, for a pair of pieces: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            scored = [(self.scores[s], -i) for i in range(len(parts) - 1) if (s := parts[i] + parts[i + 1]) in self.scores]
            if not scored:
                break
            at = -max(scored)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left`` (or start a text, if ``left`` is empty)."""
        key = (left, right)
        if (known := self.pairs.get(key)) is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            known = self.pairs[key] = self.merged(left + right) == [p for p in key if p]
        return known

    def last_pieces(self, word: str) -> list[str]:
        """For each prefix of ``word``, from length 0, the last piece of its encoding.

        A character that ends no known piece is a piece of its own.
        """
        last = [""] * (len(word) + 1)
        known = self.pairs.get
        for end, piece in self.automaton.iter(word):  # ends ascend, so shorter prefixes are complete
            if last[end + 1]:
                continue
            start = end + 1 - len(piece)
            if start and not last[start]:
                last[start] = word[start - 1]
            fits = known((last[start], piece))
            if fits or (fits is None and self.compatible(last[start], piece)):
                last[end + 1] = piece
        return [piece or word[end - 1 : end] for end, piece in enumerate(last)]

    def encode_word(self, word: str) -> list[int]:
        last, end, backwards = self.last_pieces(word), len(word), []
        while end:
            piece = last[end]
            known = self.ids.get(piece)
            backwards += [known] if known is not None else [self.model.byte_ids[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return backwards[::-1]

    def decode(self, ids: np.ndarray) -> bytes:
        """Text of ids, with the dummy prefix still in front."""
        return b"".join(self.surface[ids].tolist())

    def _word(self, word: str) -> bytes:
        if (known := self.words.get(word)) is None:
            if (known := self.older.get(word)) is None:
                known = np.array(self.encode_word(word), np.int32).tobytes()
            if len(word) < 100:
                if len(self.words) >= CACHED_WORDS:
                    self.older, self.words = self.words, {}
                self.words[word] = known
        return known

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids (as int32 bytes, end id last) and the text that these ids decode to."""
        parts = [self._word(w) for w in self.parts.findall(SPACE + text.replace(" ", SPACE))] if text else []
        ids = b"".join([*parts, np.int32(self.model.end_id).tobytes()])
        return ids, self.decode(np.frombuffer(ids, np.int32))[1:].decode("utf-8", "replace")


_encoders: dict[str, PrefixTableEncoder] = {}  # one per model in each Python worker


def _encoder(model: PieceModel) -> PrefixTableEncoder:
    if model.name not in _encoders:
        _encoders[model.name] = PrefixTableEncoder(model)
    return _encoders[model.name]


def encoded(text: Column, model: PieceModel) -> Column:
    """``ids`` of the whole text, end id last, and the text ``decoded`` from them.

    Null counts as empty and gives the end id alone.
    """

    @F.arrow_udf(ENCODED_TYPE)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model)
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, len(b), ROWS)):
            rows = [encoder.encode(t.as_py() or "") for t in batch]
            ends = np.cumsum([0] + [len(ids) // 4 for ids, _ in rows], dtype=np.int32)
            ids = pa.array(np.frombuffer(b"".join(ids for ids, _ in rows), np.int32))
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends), ids), pa.array([d for _, d in rows], pa.string())],
                ["ids", "decoded"],
            )

    return encode(text)


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Documents with columns ``ids`` and ``decoded``; columns of these names are replaced.

    Rows are independent: repeated rows, an empty table and null texts need no
    special care, and nothing is shuffled.
    """
    prefer_small_batches(documents.sparkSession)
    both = documents.withColumn("ids", encoded(F.col("text"), load_model(model_path)))
    return both.withColumn("decoded", F.col("ids.decoded")).withColumn("ids", F.col("ids.ids"))


def piece_digests(spark, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of the ids of every document and of the text they decode to.

    The model is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR unless given.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    both = encode_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), model_path)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
