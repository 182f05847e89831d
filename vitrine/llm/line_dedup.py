"""Lines repeated across documents, found by sorting line hashes.

Every long line becomes a row (hash, document, position). The rows are range-partitioned and
sorted by hash, then document from the largest id down, then position, so one pass over a
partition sees each line's first document before the others. Partitions are cut by all
sort keys: a line that stands in a third of all documents covers many partitions, and a
small table of what each partition begins and ends with joins its parts again.

The result is a compressed bitmap of the lines to keep for each document that loses any,
never text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import shared_dir
from vitrine.sources.tables import load

# Stands for a missing id in sorted arrays: the smallest of all.
NO_ID = -(2**63)

_LINE = "high long, low long, doc long, text_hash long, line int"


def line_key(line: bytes) -> bytes:
    """A line without ASCII white space at its ends, A-Z lower-cased."""
    return line.strip().lower()  # on bytes, both know ASCII only


def _line_batches(batches: Iterator[pa.RecordBatch], least_chars: int) -> Iterator[pa.RecordBatch]:
    """Hashes of all lines of at least ``least_chars`` characters."""
    for batch in batches:
        hashes, owners, numbers, texts = [], [], [], []
        for row, text in enumerate(batch["text"]):
            data = (text.as_py() or "").encode()
            texts.append(xxhash.xxh64_intdigest(data, 42))
            for number, line in enumerate(data.split(b"\n")):
                key = line_key(line)
                if len(key) >= least_chars and (key.isascii() or len(key.decode()) >= least_chars):
                    hashes.append(xxhash.xxh3_128_digest(key))
                    owners.append(row)
                    numbers.append(number)
        pair = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
        docs = np.asarray(batch["doc"])[owners] if owners else np.empty(0, np.int64)
        of_text = np.array(texts, np.uint64).view(np.int64)[owners] if owners else np.empty(0, np.int64)
        columns = pair[:, 0], pair[:, 1], docs, of_text, np.array(numbers, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["high", "low", "doc", "text_hash", "line"])


def _lines(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Of rows sorted by line and document: where each line starts, its number of documents,
    and for each row the number of its line."""
    new_line = np.r_[True, (rows["high"][1:] != rows["high"][:-1]) | (rows["low"][1:] != rows["low"][:-1])]
    new_doc = new_line | np.r_[True, rows["doc"][1:] != rows["doc"][:-1]]
    starts = np.flatnonzero(new_line)
    return starts, np.add.reduceat(new_doc.astype(np.int64), starts), np.cumsum(new_line) - 1


def _with_more(lines: list[dict], more: dict) -> None:
    """Add what comes next in sort order: more documents of the last line, or another line."""
    if lines and (last := lines[-1])["high"] == more["high"] and last["low"] == more["low"]:
        last["docs"] += more["docs"] - (last["last_doc"] == more["first_doc"])
        last["last_doc"] = more["last_doc"]
    else:
        lines.append(dict(more))


def _edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the first and the last line of a partition have in it: documents, and the first and last of them."""
    lines = []
    for batch in filter(len, batches):
        rows = {c: np.asarray(batch[c]) for c in ("high", "low", "doc")}
        starts, docs, _ = _lines(rows)
        ends = np.r_[starts[1:], len(batch)]
        for k in sorted({0, len(starts) - 1}):
            s, e = starts[k], ends[k]
            _with_more(lines, {"high": int(rows["high"][s]), "low": int(rows["low"][s]), "docs": int(docs[k]), "first_doc": int(rows["doc"][s]), "last_doc": int(rows["doc"][e - 1])})
        lines = lines[:1] + lines[1:][-1:]
    if lines:
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist([{"part": part, "last": k > 0} | line for k, line in enumerate(lines)])


_EDGE = "part long, last boolean, high long, low long, docs long, first_doc long, last_doc long"


def _joined_edges(edges: list) -> dict[int, dict[tuple[int, int], tuple[int, int]]]:
    """For each partition and each line at its edges: the line's documents in all partitions,
    and the first of them."""
    lines, places = [], []
    for e in sorted((e.asDict() for e in edges), key=lambda e: (e["part"], e["last"])):
        _with_more(lines, e)
        places.append((e["part"], len(lines) - 1))
    out = {}
    for part, k in places:
        out.setdefault(part, {})[lines[k]["high"], lines[k]["low"]] = lines[k]["docs"], lines[k]["first_doc"]
    return out


def _dropped_batches(batches: Iterator[pa.RecordBatch], edges: dict, least_docs: int) -> Iterator[pa.RecordBatch]:
    """The lines that go: all of a repeated line but those of its first document.

    A line that continues in the next batch waits for it only until it has ``least_docs``
    documents; from then on, its first document is all that must be remembered.
    """
    names = ["high", "low", "doc", "text_hash", "line"]
    at_edges, current, waiting = edges.get(TaskContext.get().partitionId(), {}), {}, None
    for batch in filter(len, batches):
        rows = {c: np.asarray(batch[c]) for c in names}
        if waiting:
            rows = {c: np.r_[waiting[c], rows[c]] for c in names}
        starts, docs, of_line = _lines(rows)
        first = rows["doc"][starts]
        for (high, low), known in (current | at_edges).items():
            k = np.flatnonzero((rows["high"][starts] == high) & (rows["low"][starts] == low))
            docs[k], first[k] = known
        gone = (docs[of_line] >= least_docs) & (rows["doc"] != first[of_line])
        yield pa.RecordBatch.from_arrays([pa.array(rows[c][gone]) for c in names[2:]], names[2:])
        s = starts[-1]
        decided = docs[-1] >= least_docs
        current = {(int(rows["high"][s]), int(rows["low"][s])): (int(docs[-1]), int(first[-1]))} if decided else {}
        waiting = None if decided else {c: rows[c][s:] for c in names}


def pack_lines(dropped: list[int]) -> bytes:
    """A compressed bitmap, 1 for each line that stays; lines after its end stay too."""
    keep = np.ones((max(dropped) // 8 + 1) * 8, np.uint8)
    keep[dropped] = 0
    return zlib.compress(np.packbits(keep, bitorder="little").tobytes())


def kept_lines(text: str | None, keep: bytes | None) -> tuple[list[str], int]:
    """The lines of ``text`` that stay, and how many it had."""
    lines = (text or "").split("\n")
    if keep is None:
        return lines, len(lines)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), bitorder="little")
    bits = np.r_[bits, np.ones(max(0, len(lines) - len(bits)), np.uint8)]
    return [line for line, stays in zip(lines, bits) if stays], len(lines)


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = pa.array([pack_lines(d.as_py()) for d in batch["dropped"]], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc"], batch["text_hash"], keep], ["doc", "text_hash", "keep"])


def line_bitmaps(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """``doc``, ``text_hash`` and ``keep``, a bitmap for :func:`kept_lines`, for each document
    that loses lines.

    A line of at least ``least_chars`` characters that stands in at least ``least_docs``
    documents stays only in the one with the largest id, as often as it stands there. Rows
    that share an id are one document; rows without an id are one too, the smallest.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.col("text").cast("string").alias("text"))
    lines = texts.mapInArrow(partial(_line_batches, least_chars=least_chars), _LINE)
    order = [F.col("high"), F.col("low"), F.col("doc").desc(), F.col("text_hash"), F.col("line")]
    # Written once sorted, so that both passes below see the same partitions.
    lines = lines.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    # Two rows per partition.
    edges = _joined_edges(lines.select("high", "low", "doc").mapInArrow(_edge_batches, _EDGE).collect())
    gone = lines.mapInArrow(partial(_dropped_batches, edges=edges, least_docs=least_docs), "doc long, text_hash long, line int")
    per_doc = gone.groupBy("doc", "text_hash").agg(F.collect_set("line").alias("dropped"))
    return per_doc.mapInArrow(_pack_batches, "doc long, text_hash long, keep binary")


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of every document with its bitmap, NULL if all lines stay."""
    same = (F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)) == F.col("doc")) & (
        F.xxhash64(F.coalesce(F.col("text"), F.lit(""))) == F.col("text_hash")
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.join(bitmaps.hint("shuffle_hash"), same, "left").select("doc_id", "text", "keep")


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, keep in zip(batch["text"], batch["keep"]):
            lines, before = kept_lines(text.as_py(), keep.as_py())
            out.append((before, before - len(lines), hashlib.sha256("\n".join(lines).encode()).hexdigest()))
        columns = list(zip(*out)) or [(), (), ()]
        types = pa.int64(), pa.int64(), pa.string()
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns, types)], ["doc_id", "n_lines", "n_dropped", "kept_sha256"])


def line_digests(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """One row per document: ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_sha256``, the
    digest of the lines that stay. A NULL or empty text is one empty line. Other columns are
    ignored; an empty table gives an empty result."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    joined = with_bitmaps(docs, line_bitmaps(docs, least_chars, least_docs))
    return joined.mapInArrow(_digest_batches, f"doc_id {kind}, n_lines long, n_dropped long, kept_sha256 string")


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the long lines that five or more documents share."""
    return line_digests(load(spark, base, "documents"))
