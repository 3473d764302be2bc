"""Dropping lines that many documents share, but for their last occurrence.

Counting gives each line that more than one document holds its number of documents and
the largest id among them.  These go into arrays without the lines themselves: a minimal
perfect hash gives every line a place of its own, where a fingerprint tells it from lines
that are not in the arrays.  The arrays are split by hash into shards that fit into
memory, and the hashes of all documents' lines pass them; a shard that many of them ask
for is held by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verity.llm.passing import pass_by
from verity.session import fresh_folder

MIN_DOCUMENTS = 3
MIN_CHARS = 20
SHARD = 2**20  # lines in memory
PROBES = 2**22  # lines that pass one copy of a shard
SPACE = b" \t\n\v\f\r"
NO_ID = -(2**63)
NOWHERE = -1
LEFT_TYPE = T.StructType().add("kept", "string").add("n_lines", "long").add("n_dropped", "long")


class PerfectHash:
    """Places 0 to n-1 for n distinct pairs of hashes, in about four bits each.

    Each level has a bit for every place a pair can fall on; a pair alone on its place
    sets it, the others go on to the next level.  A pair's number is that of set bits
    before its own.
    """

    def __init__(self, pairs: np.ndarray):
        self.sizes, words = [], [np.zeros(0, np.uint64)]
        while len(pairs):
            size = -(-len(pairs) // 64) * 64
            places = self._fall(pairs, len(self.sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            pairs = pairs[~alone[places]]
            self.sizes.append(size)
        self.words = np.concatenate(words)
        set_bits = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(set_bits) - set_bits

    @staticmethod
    def _fall(pairs: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (pairs[:, 0] ^ (pairs[:, 1] * np.uint64(2 * level + 1))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def places(self, pairs: np.ndarray) -> np.ndarray:
        """The place of each pair; any place, or NOWHERE, for pairs that it was not made from."""
        found, start = np.full(len(pairs), NOWHERE), 0
        still = np.arange(len(pairs))
        for level, size in enumerate(self.sizes):
            at = start + self._fall(pairs[still], level, size)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[still[hit]] = (self.before[at >> 6] + lower)[hit]
            still, start = still[~hit], start + size
        return found


def _lines(text: str | None) -> tuple[list[bytes], list[int], list[bytes]]:
    """All lines, the numbers of those long enough to count, and their hashes."""
    lines = (text or "").encode().split(b"\n")
    keys = [line.strip(SPACE).lower() for line in lines]
    chosen = [i for i, k in enumerate(keys) if len(k) >= MIN_CHARS and (len(k) >= 4 * MIN_CHARS or len(k.decode()) >= MIN_CHARS)]
    return lines, chosen, [xxhash.xxh3_128_digest(keys[i]) for i in chosen]


def _pairs(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


def list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct lines, as two hashes."""
    for batch in batches:
        found = [list(set(_lines(text.as_py())[2])) for text in batch["text"]]
        row = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
        line, mark = _pairs([d for digests in found for d in digests]).T
        columns = [batch["document"].take(row), batch["version"].take(row), pa.array(line), pa.array(mark)]
        yield pa.RecordBatch.from_arrays(columns, ["document", "version", "line", "mark"])


def _arrays(held: pa.Table) -> tuple[PerfectHash, np.ndarray, np.ndarray, np.ndarray]:
    pairs = np.stack([held["line"].to_numpy(), held["mark"].to_numpy()], axis=1).view(np.uint64)
    places = PerfectHash(pairs)
    order = np.argsort(places.places(pairs))
    return places, pairs[order, 1], held["documents"].to_numpy()[order], held["last"].to_numpy()[order]


def _probe(arrays, passing: pa.Table) -> Iterator[pa.RecordBatch]:
    """Lines that enough documents share, in documents other than the last."""
    places, marks, documents, last = arrays
    pairs = np.stack([passing["line"].to_numpy(), passing["mark"].to_numpy()], axis=1).view(np.uint64)
    at = places.places(pairs)
    known = (at != NOWHERE) & (marks[at] == pairs[:, 1])
    common = known & (documents[at] >= MIN_DOCUMENTS) & (last[at] != passing["document"].to_numpy())
    chosen = passing.select(["document", "version", "line"]).filter(pa.array(common)).combine_chunks()
    yield from chosen.to_batches()


@F.arrow_udf(LEFT_TYPE)
def _without(texts: pa.Array, common: pa.Array) -> pa.Array:
    kept, n_lines, n_dropped = [], [], []
    for text, dropped in zip(texts, common):
        if not dropped.is_valid:
            whole = text.as_py() or ""
            kept.append(whole)
            n_lines.append(whole.count("\n") + 1)
            n_dropped.append(0)
            continue
        lines, chosen, digests = _lines(text.as_py())
        gone = {i for i, common in zip(chosen, np.isin(_pairs(digests)[:, 0], dropped.values.to_numpy())) if common}
        kept.append(b"\n".join(line for i, line in enumerate(lines) if i not in gone).decode())
        n_lines.append(len(lines))
        n_dropped.append(len(gone))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], ["kept", "n_lines", "n_dropped"])


def without_common_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` with ``kept``, its text without common lines, ``n_lines`` before that and ``n_dropped``.

    Lines are the same if they are equal after removing white space at both ends and
    ignoring the case of ASCII letters.  Those with at least 20 characters that at least
    three documents hold stay only in the document with the largest id.  A null
    text is one empty line.  Rows that share an id are documents of their own,
    and all of them keep the line if the id is the largest; no id counts as the smallest.
    """
    spark = documents.sparkSession
    folder = fresh_folder(spark, "common-lines")

    def table(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    # An id may repeat, so the version tells its texts apart.
    document = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("document")
    texts = documents.select("doc_id", document, F.xxhash64("text").alias("version"), "text")
    listed = texts.select("document", "version", "text").mapInArrow(list_lines, "document long, version long, line long, mark long")
    lines = table(listed, "lines")
    counted = lines.groupBy("line", "mark").agg(F.count("*").alias("documents"), F.max("document").alias("last"))
    shared = table(counted.where("documents > 1"), "shared")

    shards = max(-(-shared.count() // SHARD), 1)
    shard = F.pmod("line", F.lit(shards)).alias("shard")
    tasks = -(-max(4 * spark.sparkContext.defaultParallelism, lines.count() // PROBES) // shards)
    copies = shared.groupBy(shard).agg((F.floor(F.sum("documents") / PROBES) + tasks).alias("copies"))
    part = (F.col("shard") + F.col("copy") * shards).alias("part")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy")
    held = shared.withColumn("shard", shard).join(copies, "shard").select("*", every).select("line", "mark", "documents", "last", part)
    one = F.pmod(F.xxhash64("document", "version"), F.col("copies")).alias("copy")
    passing = lines.withColumn("shard", shard).join(copies, "shard").select("*", one).select("document", "version", "line", "mark", part)
    common = pass_by(held, passing, _arrays, _probe, "document long, version long, line long")

    dropped = common.groupBy("document", "version").agg(F.collect_set("line").alias("common"))
    joined = texts.join(table(dropped, "dropped"), ["document", "version"], "left")
    return joined.select("doc_id", _without("text", "common").alias("left")).select("doc_id", "left.*")


def line_removal(spark, base_dir: str) -> DataFrame:
    """What is left of every document without the lines that it shares with many others."""
    kept = without_common_lines(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
