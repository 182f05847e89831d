"""Passages repeated across or within documents, by refining buckets of text positions.

A text repeats if its ``length`` bytes also start somewhere else. Sorting every position of a
corpus would move many times its size, so buckets start from few positions: each window of
``length`` bytes is represented by its anchor, the byte string of half that length with the
smallest hash inside it. Equal windows have equal anchors at equal offsets. Neighbouring
windows mostly share an anchor, and such a stretch of windows travels as one row.

1. Stretches are put into buckets by their anchor. Most buckets hold one, which repeats nowhere.
2. Inside a bucket, stretches are sorted by an identifier of all the text they cover. Equal
   neighbours repeat as a whole.
3. Buckets that hold different texts are refined: one stretch of each text is cut into its
   single windows, which are put into smaller buckets by their distance from the anchor, then
   sorted and compared in the same way.

Identifiers are polynomial hashes; two texts count as equal if 96 bits agree. Rows are kept
small and in the order of the documents, since they outnumber these by far.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.sources.tables import load

# Longer texts are read in pieces of so many windows.
PIECE = 2**18

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
# Single windows are told apart by so many distances from their anchor at a time. Fewer make
# more rows; more let the windows around a very common passage gather in one place.
DISTANCES = 4

_STRETCH = "anchor long, content int, known boolean, start int, windows int"


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base, and their inverses, modulo 2^64."""
    step = lambda base: np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])
    return step(_BASE), step(pow(_BASE, -1, 2**64))


class TextHashes:
    """Identifiers of all parts of ``data``: equal parts have equal ones, wherever they stand."""

    def __init__(self, data: bytes, room: int):
        powers, self.inverse = _powers(room)
        codes = _BYTE_CODES[np.frombuffer(data, np.uint8)] * powers[: len(data)]
        self.sums = np.r_[np.uint64(0), np.cumsum(codes, dtype=np.uint64)]

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.inverse[start]

    def of_size(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return (self.sums[size:] - self.sums[:n]) * self.inverse[:n]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _ranked(grams: np.ndarray) -> np.ndarray:
    """A hash of each anchor candidate with room for its position in the low bits."""
    mixed = (grams ^ grams >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed >> np.uint64(24) << np.uint64(24)


def _short(ids: np.ndarray) -> np.ndarray:
    return (ids >> np.uint64(32)).astype(np.uint32).view(np.int32)


def stretches(texts: list[bytes], length: int, room: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share an anchor: text number, start, windows, anchor, content."""
    gram, data = -(-length // 2), b"".join(texts)
    hashes = TextHashes(data, room)
    grams = hashes.of_size(gram)
    # The first of equal anchors counts.
    anchor = sliding_min(_ranked(grams) | np.arange(len(grams), dtype=np.uint64), length - gram + 1)
    anchor = (anchor & np.uint64(2**24 - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    inside = text[: len(anchor)] == text[length - 1 :]
    start = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])])
    stop = np.r_[start[1:], len(anchor)]
    start, stop = start[inside[start]], stop[inside[start]]
    anchor = anchor[start]
    # Where the anchor lies in its stretch is part of the content.
    content = hashes.of(start, stop + length - 1) + (anchor - start).astype(np.uint64) * np.uint64(_BASE)
    first = np.cumsum([0] + [len(t) for t in texts])[text[start]]
    return text[start], start - first, stop - start, grams[anchor], content


def _rows(batch: pa.RecordBatch, found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Stretches as rows. Of equal ones in a batch, only the first stays in their common
    bucket, so a text in a third of all documents doesn't fill it; the others are known to
    repeat and are spread over buckets of their own."""
    row, start, windows, anchor, content = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((content, anchor))
    same = (anchor[order][1:] == anchor[order][:-1]) & (content[order][1:] == content[order][:-1])
    known, copy, place = np.empty(len(row), bool), np.empty(len(row), np.uint64), np.arange(len(row))
    known[order] = np.r_[False, same] | np.r_[same, False]
    copy[order] = place - np.maximum.accumulate(np.where(np.r_[False, same], 0, place))
    anchor = (anchor + copy * np.uint64(_BASE)).view(np.int64)
    columns = anchor, _short(content), known, start.astype(np.int32), windows.astype(np.int32)
    names = [f.split()[0] for f in _STRETCH.split(", ")]
    return pa.RecordBatch.from_arrays([batch["key"].take(pa.array(row)), *map(pa.array, columns)], ["key", *names])


def _stretch_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    room = 2 * (PIECE + length)
    for batch in batches:
        found, pieces, size = [], [], 0
        last = len(batch) - 1
        for row, value in enumerate(batch["text"]):
            data = value.as_py()
            for offset in range(0, len(data) - length + 1, PIECE):
                pieces.append((row, offset, data[offset : offset + PIECE + length - 1]))
                size += len(pieces[-1][2])
                if size >= PIECE:
                    found.append(_with_places(pieces, length, room))
                    pieces, size = [], 0
            if row == last and pieces:
                found.append(_with_places(pieces, length, room))
        if found:
            yield _rows(batch, found)


def _with_places(pieces: list[tuple[int, int, bytes]], length: int, room: int) -> tuple[np.ndarray, ...]:
    piece, start, *rest = stretches([p[2] for p in pieces], length, room)
    rows, offsets = np.array([p[0] for p in pieces]), np.array([p[1] for p in pieces])
    return rows[piece], start + offsets[piece], *rest


def _packed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as they travel: compressed, since they are most of what is shuffled."""
    for batch in batches:
        packed = pa.array([zlib.compress(t.as_py(), 1) for t in batch["text"]], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["key"], packed], ["key", "packed"])


def _window_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The single windows of each document's open stretches, a few neighbours to a row."""
    gram = -(-length // 2)
    for batch in batches:
        rows, starts, anchors, sizes, contents = [], [], [], [0], []
        for row, (packed, open_stretches) in enumerate(zip(batch["packed"], batch["open"])):
            data = zlib.decompress(packed.as_py())
            for s in open_stretches.as_py():
                start, n = s["start"], s["windows"]
                hashes = TextHashes(data[start : start + n + length - 1], 2 * length)
                at = int(np.argmin(_ranked(hashes.of_size(gram)[: length - gram + 1])))
                group = (at - np.arange(n)) // DISTANCES
                first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
                rows += [row] * len(first)
                starts.append(start + first)
                anchors.append(np.uint64(s["anchor"] % 2**64) + group[first].astype(np.uint64) * np.uint64(_BASE))
                sizes.append(np.diff(np.r_[first, n]))
                contents.append(_short(hashes.of_size(length)))
        if rows:
            ends = np.cumsum(np.r_[tuple(sizes)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(contents)))
            columns = [np.concatenate(anchors).view(np.int64), np.concatenate(starts).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([batch["key"].take(pa.array(rows)), *map(pa.array, columns), lists], ["key", "anchor", "start", "contents"])


def _compared(rows: DataFrame) -> DataFrame:
    """Rows with ``repeats``, whether an equal one exists, and ``open``: set for one row of each
    text in a bucket that holds several."""
    bucket = Window.partitionBy("anchor")
    before, after = (f("content").over(bucket.orderBy("content")) for f in (F.lag, F.lead))
    several = F.min("content").over(bucket) != F.max("content").over(bucket)
    same = {"same_before": before.eqNullSafe(F.col("content")), "same_after": after.eqNullSafe(F.col("content"))}
    out = rows.withColumns(same | {"several": several})
    # Both need the same columns (``known`` is never NULL), so one shuffle serves both.
    repeats, first = F.expr("known OR same_before OR same_after"), F.expr("several AND NOT same_before AND known IS NOT NULL")
    return out.withColumns({"repeats": repeats, "open": first})


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated spans, and these, joined where they touch."""
    for batch in batches:
        sizes, kept, spans = [], [], []
        for packed, found in zip(batch["packed"], batch["found"]):
            data, merged = zlib.decompress(packed.as_py()), []
            for span in sorted((s["start"], s["stop"]) for s in found.as_py() or []):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            sizes.append(len(data))
            edges = [0, *(e for span in merged for e in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "stop": b} for a, b in merged])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        columns = [batch["key"].field("doc_id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(spans, kind)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "kept", "spans"])


def cut_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``kept`` (the bytes that stay) and
    ``spans``, the byte ranges removed.

    A byte goes if some ``length`` bytes around it, in UTF-8, also start anywhere else: in
    another document, or in the same one, overlapping or not. All copies go. ``kept`` is
    binary, since a cut may fall inside a character. A NULL text is empty; texts shorter than
    ``length`` stay whole. Repeated rows are documents of their own, so they remove each
    other. NULL ids are allowed. Other columns are ignored; an empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    # Rows that share an id are told apart by their text. As a struct, a NULL id equals another.
    texts = docs.select(F.struct("doc_id", F.hash(text).alias("text_hash")).alias("key"), text.alias("text"))
    key = f"key struct<doc_id: {kind}, text_hash: int> NOT NULL"
    packed = texts.mapInArrow(_packed_batches, f"{key}, packed binary")

    whole = _compared(texts.mapInArrow(partial(_stretch_batches, length=length), f"{key}, {_STRETCH}"))
    unclear = whole.where("open").groupBy("key").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("open"))
    windows = packed.join(unclear, "key").mapInArrow(partial(_window_batches, length=length), f"{key}, anchor long, start int, contents array<int>")
    windows = windows.repartition("anchor").select("key", "anchor", "start", F.posexplode("contents").alias("place", "content"))
    windows = windows.select("key", "anchor", "content", F.lit(False).alias("known"), (F.col("start") + F.col("place")).alias("start"), F.lit(1).alias("windows"))

    repeated = whole.where("repeats").unionByName(_compared(windows).where("repeats"))
    span = F.struct("start", (F.col("start") + F.col("windows") + (length - 1)).alias("stop"))
    found = repeated.groupBy("key").agg(F.collect_list(span).alias("found"))
    cut = packed.join(found, "key", "left")
    return cut.mapInArrow(_cut_batches, f"doc_id {kind}, n_bytes long, kept binary, spans array<struct<start int, stop int>>")


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages of 200 bytes or more that stand elsewhere too: how
    much is removed, in how many places, and a digest of what stays."""
    cut = cut_repeated_passages(load(spark, base, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
