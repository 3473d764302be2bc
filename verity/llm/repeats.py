"""Removing long byte strings that already occurred earlier in the collection.

Sorting every suffix would mean exchanging about a hundred bytes for each byte of
text.  Instead every window of 100 bytes names an anchor: the 32-byte string in it
with the smallest hash.  Equal windows name equal anchors, so windows are only
compared where an anchor occurs more than once:

1. every text lists its anchors, about one for every 35 bytes, as hashes;
2. those that occur once in the collection are dropped;
3. the bytes around the others meet by anchor, in order of documents, and each
   window there that came earlier is found by its hash.

No task gets all places of a frequent anchor.  Tasks settle among their own rows what
they can, so a passage that all documents share leaves each a few times.  A phrase in
ever new surroundings can't be settled that way: the windows around it meet by their
own hash instead of their anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verity.session import fresh_folder

LENGTH = 100  # bytes of a repeated string
ANCHOR = 32  # bytes of an anchor
SPAN = LENGTH - ANCHOR + 1  # anchors in a window
PIECE = 1 << 20  # bytes of a text that are looked at together
GATHERED = 1 << 20  # bytes of windows that a task compares together
FREQUENT = 16  # places among those from which the windows of an anchor meet by their own hash
_LEAST = -(2**63)
_BASE, _MIX = 0xD1342543DE82EF95, np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_tables: list[np.ndarray] = []


def rolling_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` bytes, the same wherever the run stands."""
    n = max(len(raw), PIECE + LENGTH)
    if not _tables or len(_tables[0]) < n:
        _tables[:] = _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
    up, down = _tables
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * up[: len(raw)], out=sums[1:])
    hashes = (sums[size:] - sums[:-size]) * down[: len(raw) - size + 1] * _MIX
    return (hashes ^ (hashes >> np.uint64(29))) * _MIX


def anchors(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each anchor, and the first and last window start that names it."""
    found = []
    for at in range(0, len(raw) - LENGTH + 1, PIECE - LENGTH + 1):
        piece = raw[at : at + PIECE]
        if len(piece) < LENGTH:
            break
        hashes = rolling_hashes(piece, ANCHOR)
        # The place in the low bits lets the leftmost of equal hashes win.
        low = np.uint64(PIECE - 1)
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= SPAN:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < SPAN:
            least = np.minimum(least[: -(SPAN - width)], least[SPAN - width :])
        places = (least & low).astype(np.int64)
        first = np.r_[0, np.flatnonzero(places[1:] != places[:-1]) + 1]
        last = np.r_[first[1:] - 1, len(places) - 1]
        found.append((hashes[places[first]].view(np.int64), first + at, last + at))
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(column) for column in zip(*found))


def _bytes(value: pa.Scalar) -> np.ndarray:
    buffer = value.as_buffer()
    return np.frombuffer(buffer, np.uint8) if buffer is not None else np.empty(0, np.uint8)


@F.arrow_udf(T.BinaryType())
def packed(texts: pa.Array) -> pa.Array:
    """Texts as they travel between tasks: compressed."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array([compress(_bytes(text)) for text in texts], pa.binary())


def _unpacked(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(text.as_buffer()), np.uint8)


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of anchors: the text's ``tag`` and the ``first`` window start.

    Two places of an anchor tell all others that it is repeated.  So the third and later
    ones in a batch are ``settled``, and have the tag as their anchor to go elsewhere.
    """
    for batch in batches:
        found = [anchors(_bytes(text))[:2] for text in batch["text"]]
        times = [len(hashes) for hashes, _ in found]
        if not sum(times):
            continue
        anchor, first = (np.concatenate(column) for column in zip(*found))
        tag = np.repeat(batch["tag"].to_numpy(), times)
        order = np.lexsort((first, tag, anchor))
        anchor, tag, first = anchor[order], tag[order], first[order]
        new = np.r_[True, (anchor[1:] != anchor[:-1]) | (tag[1:] != tag[:-1]) | (first[1:] != first[:-1])]
        anchor, tag, first = anchor[new], tag[new], first[new]
        settled = np.r_[False, False, anchor[2:] == anchor[:-2]][: len(anchor)]
        yield _batch(anchor=np.where(settled, tag, anchor), tag=tag, first=first.astype(np.int32), settled=settled)


def keep_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor and place, the places whose anchor occurs at several.

    Equal rows come from copies of one text and are one place.
    """
    names = ("anchor", "tag", "first")
    held, repeated = np.empty((0, 3), np.int64), False  # the last row, and whether it shares its anchor with one before
    for batch in batches:
        yield batch.filter(batch["settled"]).select(["tag", "first"])
        batch = batch.filter(pc.invert(batch["settled"]))
        rows = np.concatenate([held, np.stack([batch[c].to_numpy().astype(np.int64) for c in names], axis=1)])
        if not len(rows):
            continue
        rows = rows[np.r_[True, (rows[1:] != rows[:-1]).any(axis=1)]]
        same = rows[1:, 0] == rows[:-1, 0]
        kept = np.r_[repeated, same] | np.r_[same, False]
        done = rows[:-1][kept[:-1]]
        if len(done):
            yield _batch(tag=done[:, 1], first=done[:, 2].astype(np.int32))
        held, repeated = rows[-1:], bool(kept[-1])
    if repeated:
        yield _batch(tag=held[:, 1], first=held[:, 2].astype(np.int32))


def _distinct(rows: pa.Table, before: np.ndarray | None = None) -> tuple[pa.Table, np.ndarray]:
    """Sorted rows without those that equal the one before, and the last row.

    Equal rows of documents repeat their windows; they are one document.
    """
    keys = np.stack([rows[c].to_numpy().astype(np.int64) for c in ("anchor", "doc_id", "tag", "first")], axis=1)
    new = np.r_[before is None or (keys[0] != before).any(), (keys[1:] != keys[:-1]).any(axis=1)]
    return rows.filter(pa.array(new)), keys[-1]


def _windows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and hash of each window in the rows' bytes."""
    parts = rows["bytes"].to_pylist()
    sizes = np.array([len(p) for p in parts])
    hashes = rolling_hashes(np.frombuffer(b"".join(parts), np.uint8), LENGTH)
    row = np.repeat(np.arange(len(parts)), sizes - LENGTH + 1)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(sizes - LENGTH + 1) - (sizes - LENGTH + 1), sizes - LENGTH + 1)
    return row, rows["first"].to_numpy()[row] + offset, hashes[np.repeat(np.cumsum(sizes) - sizes, sizes - LENGTH + 1) + offset]


def _seen_before(hashes: np.ndarray) -> np.ndarray:
    """Whether each hash equals one before it."""
    order = np.argsort(hashes, kind="stable")
    repeated = np.zeros(len(hashes), bool)
    repeated[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return repeated


def _runs(tag: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts and the bytes that runs of window starts cover in them: from, and up to."""
    order = np.lexsort((start, tag))
    tag, start = tag[order], start[order]
    begins = np.flatnonzero(np.r_[True, (tag[1:] != tag[:-1]) | (start[1:] > start[:-1] + 1)][: len(tag)])
    ends = np.r_[begins[1:] - 1, len(tag) - 1][: len(begins)]
    return tag[begins], start[begins], start[ends] + LENGTH


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of all windows that name a repeated anchor.

    What a task can tell by itself, it does: of windows that are equal within some
    rows, only the first has to meet those of other tasks.  The others come out as
    spans, with ``until`` instead of ``bytes``.  So a passage that many texts share
    leaves each task a few times, not once a text.

    Rows of an anchor that is still frequent then are ``spread``: they have the tag as
    their anchor to go elsewhere.  One row without bytes tells the anchor's other rows,
    before which it sorts.
    """

    def without_bytes(anchor: np.ndarray, tag: np.ndarray, first: np.ndarray, until: np.ndarray | pa.Array, spread: bool) -> pa.RecordBatch:
        none = pa.nulls(len(tag), pa.binary())
        return _batch(anchor=anchor, doc_id=tag, tag=tag, first=first, bytes=none, until=until, spread=np.full(len(tag), spread))

    def compare(out: dict[str, list]) -> Iterator[pa.RecordBatch]:
        rows, _ = _distinct(pa.table(out).sort_by([(c, "ascending") for c in ("anchor", "doc_id", "tag", "first")]))
        row, start, hashes = _windows(rows)
        repeated = _seen_before(hashes)
        undecided = rows.take(pa.array(np.unique(row[~repeated])))
        anchor, tag = undecided["anchor"].to_numpy(), undecided["tag"].to_numpy()
        found, places, times = np.unique(anchor, return_inverse=True, return_counts=True)
        frequent, spread = found[times >= FREQUENT], times[places] >= FREQUENT
        undecided = undecided.set_column(0, "anchor", pa.array(np.where(spread, tag, anchor)))
        undecided = undecided.append_column("until", pa.nulls(len(undecided), pa.int64())).append_column("spread", pa.array(spread))
        yield from undecided.combine_chunks().to_batches()
        least = np.full(len(frequent), _LEAST)
        yield without_bytes(frequent, least, np.full(len(frequent), -1), pa.nulls(len(frequent), pa.int64()), spread=True)
        tag, first, until = _runs(rows["tag"].to_numpy()[row[repeated]], start[repeated])
        yield without_bytes(tag, tag, first, until, spread=False)

    names = ("anchor", "doc_id", "tag", "first", "bytes")
    out: dict[str, list] = {name: [] for name in names}
    size = 0
    for batch in batches:
        for doc_id, tag, text, firsts in zip(batch["doc_id"], batch["tag"], batch["text"], batch["firsts"]):
            raw = _unpacked(text)
            hashes, first, last = anchors(raw)
            chosen = np.flatnonzero(np.isin(first, firsts.values.to_numpy()))
            out["anchor"] += hashes[chosen].tolist()
            out["first"] += first[chosen].tolist()
            out["bytes"] += [raw[a : b + LENGTH].tobytes() for a, b in zip(first[chosen], last[chosen])]
            out["doc_id"] += [doc_id.as_py()] * len(chosen)
            out["tag"] += [tag.as_py()] * len(chosen)
            size += len(chosen) * LENGTH
            if size > GATHERED:
                yield from compare(out)
                out, size = {name: [] for name in names}, 0
    if size:
        yield from compare(out)


def find_earlier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of bytes that occurred earlier, from rows sorted by anchor, document and place.

    Windows of frequent anchors come out one by one, with their ``hash`` and ``doc_id``,
    whether they occurred earlier or not.
    """
    held: list[pa.RecordBatch] = []
    seen, open_anchor, open_frequent, last_row = np.empty(0, np.uint64), None, False, None

    def spans(tag: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        none = pa.nulls(len(tag), pa.int64())
        return _batch(hash=none, doc_id=none, tag=tag, start=start.astype(np.int32), end=end.astype(np.int32))

    def single(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(rows), GATHERED // LENGTH):
            part = rows.slice(at, GATHERED // LENGTH)
            row, start, hashes = _windows(part)
            doc_id, tag = part["doc_id"].to_numpy()[row], part["tag"].to_numpy()[row]
            yield _batch(hash=hashes.view(np.int64), doc_id=doc_id, tag=tag, start=start.astype(np.int32), end=(start + LENGTH).astype(np.int32))

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """Compare the windows of ``rows``, and with ``seen`` those of the anchor left open."""
        nonlocal seen, open_anchor, open_frequent, last_row
        anchor = rows["anchor"].to_numpy()
        frequent = np.isin(anchor, anchor[rows["bytes"].is_null().to_numpy()]) | ((anchor == open_anchor) & open_frequent)
        open_frequent, last_anchor = bool(frequent[-1]), anchor[-1]
        yield from single(rows.filter(pa.array(frequent)).filter(pc.field("bytes").is_valid()))
        rows = rows.filter(pa.array(~frequent))
        if len(rows):
            rows, last_row = _distinct(rows, last_row)
        if len(rows):
            anchor, tag = rows["anchor"].to_numpy(), rows["tag"].to_numpy()
            row, start, hashes = _windows(rows)
            # Rows of an anchor are in order, so the first of equal hashes is the earliest.
            repeated = _seen_before(hashes)
            again = anchor[row] == open_anchor
            repeated[again] |= np.isin(hashes[again], seen)
            own = anchor[row] == last_anchor
            seen = np.union1d(hashes[own], seen if open_anchor == last_anchor else hashes[:0])
            yield spans(*_runs(tag[row[repeated]], start[repeated]))
        open_anchor = last_anchor

    for batch in batches:
        decided = batch.filter(batch["until"].is_valid())
        yield spans(*(decided[c].to_numpy() for c in ("tag", "first", "until")))
        has_bytes = batch["bytes"].is_valid()
        yield from single(pa.Table.from_batches([batch.filter(pc.and_(batch["spread"], has_bytes))]))
        batch = batch.filter(pc.and_(batch["until"].is_null(), pc.invert(pc.and_(batch["spread"], has_bytes))))
        if len(batch):
            held.append(batch)
        if sum(b["bytes"].nbytes for b in held) > GATHERED:
            yield from compare(pa.Table.from_batches(held))
            held = []
    if held:
        yield from compare(pa.Table.from_batches(held))


def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, runs, kept = [], [], []
        for text, copy, starts, ends in zip(batch["text"], batch["is_copy"], batch["starts"], batch["ends"]):
            raw = _unpacked(text)
            gone = np.full(len(raw), copy.as_py() and len(raw) >= LENGTH)
            if starts.is_valid and not copy.as_py():
                edges = np.zeros(len(raw) + 1, np.int32)
                np.add.at(edges, starts.values.to_numpy(), 1)
                np.add.at(edges, ends.values.to_numpy(), -1)
                gone = np.cumsum(edges[:-1]) > 0
            removed.append(int(gone.sum()))
            runs.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
            kept.append(raw[~gone].tobytes())
        columns = [batch["doc_id"], batch["n_bytes"], pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """``kept``, the bytes of each text that no earlier 100-byte string covers, with
    ``doc_id``, ``n_bytes``, ``n_removed`` and the number of removed runs ``n_spans``.

    Earlier means a smaller id, or the same document and an earlier start.  Null
    texts count as empty.  Of equal texts only the first is compared with others;
    the rest is removed whole.  Rows that share an id are ordered by a hash of their
    text; rows equal in both are one document and all get its result.  Rows
    without an id come before all others.
    """
    spark = documents.sparkSession
    folder = fresh_folder(spark, "repeats")
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LEAST)).alias("doc_id"), F.xxhash64(text).alias("tag"), text.cast("binary").alias("text")
    )
    long_texts = texts.where(F.length("text") >= LENGTH)
    listed = long_texts.select("tag", "text").mapInArrow(list_anchors, "anchor long, tag long, first int, settled boolean")
    repeated = listed.repartition("anchor").sortWithinPartitions("anchor", "tag", "first").mapInArrow(keep_repeated, "tag long, first int")
    # One row per text: no more places than it has.
    suspects = repeated.groupBy("tag").agg(F.collect_set("first").alias("firsts"))
    originals = texts.groupBy("tag").agg(F.min("doc_id").alias("doc_id"))
    sent = long_texts.withColumn("text", packed("text"))
    windows = sent.join(suspects.join(originals, "tag"), ["doc_id", "tag"]).mapInArrow(
        cut_out, "anchor long, doc_id long, tag long, first long, bytes binary, until long, spread boolean"
    )
    in_order = windows.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "tag", "first")
    found = in_order.mapInArrow(find_earlier, "hash long, doc_id long, tag long, start int, end int")
    found.write.parquet(f"{folder}/found")
    found = spark.read.schema(found.schema).parquet(f"{folder}/found")
    place = F.struct("doc_id", "tag", "start")
    earliest = F.first(place).over(Window.partitionBy("hash").orderBy("doc_id", "tag", "start"))
    later = found.where("hash is not null").withColumn("later", place != earliest).where("later")
    spans = found.where("hash is null").select("tag", "start", "end").unionByName(later.select("tag", "start", "end"))
    per_text = spans.groupBy("tag").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    plan = originals.withColumnRenamed("doc_id", "original").join(per_text, "tag", "left")
    plan.write.parquet(f"{folder}/spans")
    return (
        texts.withColumn("n_bytes", F.length("text").cast("long"))
        .withColumn("text", packed("text"))
        .join(spark.read.schema(plan.schema).parquet(f"{folder}/spans"), "tag")
        .select("doc_id", "n_bytes", "text", (F.col("doc_id") != F.col("original")).alias("is_copy"), "starts", "ends")
        .mapInArrow(remove_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumn("doc_id", F.nullif("doc_id", F.lit(_LEAST)))
    )


def repeat_removal(spark, base_dir: str) -> DataFrame:
    """What is left of every document without strings that occurred earlier."""
    kept = without_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
