"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints at distance 2 have one in the middle that differs from both by one bit. So
each fingerprint emits itself and all its one-bit variants, and fingerprints that share a
variant are candidates; with a larger maximum distance, variants of half as many bits. An
odd distance has one bit too many for that. The bits are then cut into ``BLOCKS`` blocks, and
each block in turn is left out: for one of them, at least one differing bit goes with it.

Candidates are verified by their full distance before they count as links. Documents with
equal fingerprints travel as one, so a text with millions of copies emits its variants once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.components import component_roots
from vitrine.session import shared_dir
from vitrine.sources.tables import load

BITS = 64

# With three blocks, 43 bits remain to tell fingerprints apart: among 10^10 of them, chance
# collisions are still far fewer than variants. Fewer blocks emit less and collide more.
BLOCKS = 3

# Larger groups that share a variant are searched by lookup, since comparing all their pairs
# would take longer. Both ways find the same links.
DENSE = 8192

_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's lower-cased word shingles: bit i is 1 if it is set in over
    half of their 64-bit hashes. No words: 0."""
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), seed) for r in runs), np.uint64)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    seen = np.bincount((octets + 256 * np.arange(8)).ravel(), minlength=2048).reshape(8, 256)
    ones = (seen @ _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), np.uint64, len(batch))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])


def variant_masks(distance: int) -> list[tuple[int, int, np.ndarray]]:
    """For each block left out: the bits that remain, a mark to tell the blocks apart, and the
    bit flips of up to half of ``distance``."""
    half, out = distance // 2, []
    blocks = np.array_split(np.arange(BITS), BLOCKS) if distance % 2 else [np.arange(0)]
    for number, block in enumerate(blocks):
        left_out = sum(1 << int(b) for b in block)
        rest = [b for b in range(BITS) if not left_out >> b & 1]
        flips = [sum(1 << b for b in bits) for n in range(half + 1) for bits in combinations(rest, n)]
        mark = number << int(block[0]) if len(block) else 0
        out.append((2**BITS - 1 - left_out, mark, np.array(flips, np.uint64)))
    return out


def _variant_batches(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    masks = variant_masks(distance)
    for batch in batches:
        prints = np.asarray(batch["fingerprint"]).view(np.uint64)
        for kept, mark, flips in masks:
            for part in np.array_split(prints, len(prints) * len(flips) // 2**18 + 1):
                variants = (part[:, None] & np.uint64(kept) | np.uint64(mark)) ^ flips
                columns = variants.ravel(), np.repeat(part, len(flips))
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["variant", "fingerprint"])


def _pairs(a: np.ndarray, b: np.ndarray, distance: int) -> pa.RecordBatch:
    close = (a != b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= distance)
    a, b = a[close], b[close]
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _close_pairs(variants: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    """Pairs within ``distance`` among neighbours that share a variant."""
    first, step = np.arange(len(prints)), 1
    while True:
        first = first[first + step < len(prints)]
        first = first[variants[first] == variants[first + step]]
        if not len(first):
            return
        yield _pairs(prints[first], prints[first + step], distance)
        step += 1


def _dense_pairs(prints: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    """Pairs within ``distance`` in one large group, in time that grows with the group and not
    with its square.

    Members of a group differ mostly in one block of bits. They are filed by their bits there,
    and files are compared only if these differ in at most ``distance`` places. A file is
    small, since its members differ from the group's variant in few other bits.
    """
    blocks = np.array_split(np.arange(BITS), BLOCKS)
    parts = [prints.view(np.uint64) & np.uint64(sum(1 << int(i) for i in block)) for block in blocks]
    block, part = max(zip(blocks, parts), key=lambda option: len(np.unique(option[1])))
    order = np.argsort(part)
    prints = prints[order]
    files, starts, sizes = np.unique(part[order], return_index=True, return_counts=True)
    for bits in (b for n in range(distance + 1) for b in combinations(block, n)):
        other = files ^ np.uint64(sum(1 << int(i) for i in bits))
        at = np.searchsorted(files, other)
        here = np.flatnonzero((at < len(files)) & (files[np.minimum(at, len(files) - 1)] == other) & (at >= np.arange(len(files))))
        at = at[here]
        # Every member of one file with every member of the other, some files at a time.
        for some in np.array_split(np.arange(len(here)), int(sizes[here] @ sizes[at]) // 2**20 + 1):
            n, m = sizes[here[some]], sizes[at[some]]
            pair = np.repeat(np.arange(len(some)), n * m)
            place = np.arange(len(pair)) - np.repeat(np.cumsum(n * m) - n * m, n * m)
            a = starts[here[some]][pair] + place // m[pair]
            b = starts[at[some]][pair] + place % m[pair]
            yield _pairs(prints[a], prints[b], distance)


def _group_pairs(variants: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    """Pairs within ``distance`` among rows that share a variant, sorted by it."""
    edges = np.r_[0, np.flatnonzero(variants[1:] != variants[:-1]) + 1, len(variants)]
    done = 0
    for k in np.flatnonzero(np.diff(edges) > DENSE):
        start, end = edges[k], edges[k + 1]
        yield from _close_pairs(variants[done:start], prints[done:start], distance)
        yield from _dense_pairs(prints[start:end], distance)
        done = end
    yield from _close_pairs(variants[done:], prints[done:], distance)


def _link_batches(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links among rows sorted by variant; the last variant waits for the next batch."""
    variants = prints = np.empty(0, np.int64)
    for batch in batches:
        variants = np.concatenate([variants, np.asarray(batch["variant"])])
        prints = np.concatenate([prints, np.asarray(batch["fingerprint"])])
        whole = np.searchsorted(variants, variants[-1]) if len(variants) else 0
        yield from _group_pairs(variants[:whole], prints[:whole], distance)
        variants, prints = variants[whole:], prints[whole:]
    yield from _group_pairs(variants, prints, distance)


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """All pairs a < b of the distinct ``fingerprint`` values that differ by 1 to ``distance`` bits."""
    # A row becomes many: spread rows over all tasks, whatever their own small size.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = prints.repartition(tasks).mapInArrow(partial(_variant_batches, distance=distance), "variant long, fingerprint long")
    by_variant = variants.repartition("variant").sortWithinPartitions("variant")
    return by_variant.mapInArrow(partial(_link_batches, distance=distance), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that links of up to ``distance`` bits lead to.

    A NULL text has no words, like an empty one: fingerprint zero, linked like any other. A
    NULL id never names a component, unless all its members have none. Repeated rows each
    give a row. Other columns are ignored; an empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    shared_dir(docs.sparkSession)
    rows = rows.mapInArrow(partial(_fingerprint_batches, shingle=shingle), f"doc_id {kind}, fingerprint long").checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(fingerprint_links(prints.select("fingerprint"), distance))
    prints = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    prints = prints.withColumn("root", F.coalesce("root", "fingerprint"))
    named = prints.join(prints.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    out = rows.join(named.select("fingerprint", "component_id"), "fingerprint")
    return out.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with all its columns; of each component only the document with the smallest
    id stays. Rows that share an id stay or go together; so do rows without one."""
    found = near_duplicates(docs, shingle, distance).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = found.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.alias("d").join(kept, F.col("d.doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint of three-word shingles, and its component of documents
    linked by three differing bits or fewer."""
    return near_duplicates(load(spark, base, "documents"))
