"""SimHash links and repeated lines against brute force on built rows."""

from __future__ import annotations

import hashlib
import random
import time
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.conftest import DOCUMENTS
from vitrine.llm import line_dedup, simhash
from vitrine.operators.components import component_roots


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, distance):
    root = {p: p for p in prints}
    def find(p):
        while root[p] != p:
            p = root[p]
        return p
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= distance:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {p: find(p) for p in prints}


def test_components_of_paths_and_stars(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(rng.randint(200, 260), rng.randint(261, 300)) for _ in range(40)]
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for e in edges for n in e}
    want = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            want[a] = want[b] = min(want[a], want[b])
    assert got == {n: r for n, r in want.items() if n != r}


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_all_links_are_found(spark, distance):
    rng = random.Random(distance)
    prints = {0, 2**63, 2**64 - 1}
    for _ in range(25):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(8)}
    signed = lambda p: p - 2**64 * (p >> 63)
    df = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    got = {(r.a, r.b) for r in simhash.fingerprint_links(df, distance).collect()}
    assert got == {(signed(a), signed(b)) for a in prints for b in prints if signed(a) < signed(b) and (a ^ b).bit_count() <= distance}


@pytest.mark.parametrize("distance", [2, 3])
def test_dense_groups_find_the_same_links(distance):
    """Made-up fingerprints that differ mostly in one block of bits, between two small groups."""
    rng = np.random.default_rng(distance)
    dense = rng.integers(0, 2**13, 3000, np.uint64) << np.uint64(21) ^ np.uint64(1) << rng.integers(0, 64, 3000, np.uint64)
    prints = np.r_[[np.uint64(5), np.uint64(7)], np.unique(dense), [np.uint64(9), np.uint64(2**64 - 1)]].view(np.int64)
    variants = np.r_[[1, 1], np.full(len(prints) - 4, 2), [3, 3]]
    links = lambda batches: {pair for b in batches for pair in zip(b["a"].to_pylist(), b["b"].to_pylist())}
    want = links(simhash._close_pairs(variants, prints, distance))
    assert len(want) > 3000
    before, simhash.DENSE = simhash.DENSE, 1000
    try:
        assert links(simhash._group_pairs(variants, prints, distance)) == want
    finally:
        simhash.DENSE = before


def test_large_dense_group_takes_no_square_time():
    prints = np.unique(np.random.default_rng(1).integers(0, 2**21, 60_000)) << 43
    start = time.process_time()
    found = sum(len(b) for b in simhash._dense_pairs(prints, 3))
    assert found > 60_000 and time.process_time() - start < 15  # all pairs: over 30 seconds


def test_near_duplicates(spark, odd_documents):
    rng, rows = random.Random(2), list(odd_documents)
    words = rows[-42][1].split()[:400]
    for i in range(60):
        changed = list(words)
        changed[rng.randrange(len(words))] = f"new{i}"
        rows.append((500 + i, " ".join(changed), None, None, None))
    rows.append((None, rows[0][1], None, None, None))
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumns({"fingerprint": F.lit(1), "root": F.lit(2)})
    prints = [(r[0], brute_fingerprint(r[1])) for r in rows]
    roots = brute_components({p for _, p in prints}, 3)
    members = defaultdict(list)
    for i, p in prints:
        members[roots[p]].append(i)
    want = {(i, f"{p:016x}", min(m for m in members[roots[p]] if m is not None)) for i, p in prints}
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows) and set(map(tuple, got)) == want
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted({w[2] for w in want})


def brute_lines(rows, least_chars, least_docs):
    key = lambda line: line.encode().strip().lower().decode()
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if i is None else i)
    out = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_chars or len(holders[key(x)]) < least_docs or max(holders[key(x)]) == (-1 if i is None else i)]
        out.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("partitions,batch", [("1", "10000"), ("40", "10000"), ("1", "3"), ("7", "2")])
def test_repeated_lines(spark, odd_documents, partitions, batch):
    """With many partitions or small batches, the most frequent line covers several of them."""
    line = "ein Satz, der überall steht"
    rows = list(odd_documents) + [(600 + i, f"{i}\n \t{line.upper()}\r\n{line}\nend {i % 7} of all these texts", None, None, None) for i in range(300)]
    rows += [(None, f"{line}\nx", None, None, None), (None, line, None, None, None), (899, line, None, None, None), (899, line, None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumns({"doc": F.lit(1), "keep": F.lit(b"x")})
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = line_dedup.line_digests(docs, least_chars=20, least_docs=5).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got), key=str) == brute_lines(rows, 20, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCUMENTS)
    assert simhash.near_duplicates(docs).count() == simhash.drop_near_duplicates(docs).count() == 0
    assert line_dedup.line_digests(docs).count() == 0
