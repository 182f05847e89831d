"""Exact de-duplication, sharding, mixing and decontamination against brute force on built rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import DOCUMENTS
from vitrine.llm import decontamination, exact_dedup, mixing, sharding

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return (text or "").translate(ASCII_LOWER)


def frame(spark, rows, partitions=7):
    """The rows over several partitions, with columns whose names the operators use inside."""
    df = spark.createDataFrame(rows, DOCUMENTS).repartition(partitions)
    return df.withColumns({"row": F.lit("x"), "size": F.lit(1), "key": F.lit("k"), "copies": F.lit(-1), "shard": F.lit(9)})


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies(spark, odd_documents, keep):
    groups = defaultdict(list)
    for r in odd_documents:
        groups[lower(r[1])].append(r[0])
    best = min if keep == "smallest" else max
    want = {
        (i, best(ids), len(ids), i == best(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }
    got = exact_dedup.duplicate_groups(frame(spark, odd_documents), keep, fan_in=2).collect()
    assert len(got) == len(odd_documents) and set(map(tuple, got)) == want


def test_exact_copies_without_ids_and_repeated_rows(spark):
    rows = [(None, "a", None, None, None), (None, "b", None, None, None), (4, "B", None, None, None), (7, "c", None, None, None), (7, "C", None, None, None)]
    for keep in ("smallest", "largest"):
        got = sorted(map(tuple, exact_dedup.duplicate_groups(frame(spark, rows), keep).drop("text_sha256").collect()), key=str)
        assert got == sorted([(None, None, 1, True), (None, 4, 2, False), (4, 4, 2, True), (7, 7, 2, True), (7, 7, 2, True)], key=str)


def test_shards_are_contiguous_and_even(spark, odd_documents):
    got = sharding.shard_rows(frame(spark, odd_documents), 5).orderBy("doc_id").collect()
    sizes = {r[0]: len((r[1] or "").encode()) + 8 for r in odd_documents}
    assert {r.doc_id: r["size"] for r in got} == sizes
    assert {r.doc_id: r.text_crc32 for r in got} == {r[0]: zlib.crc32((r[1] or "").encode()) for r in odd_documents}
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    total, before = sum(sizes.values()), 0
    slots = defaultdict(int)
    for r in got:
        assert r.shard == min(4, int((before + r["size"] / 2) / total * 5))
        assert r.slot == slots[r.shard]
        slots[r.shard] += 1
        before += r["size"]


def test_assigned_shards_agree_and_keep_columns(spark, odd_documents):
    docs = frame(spark, odd_documents)
    got = sharding.assign_shards(docs, 5, "part_of")
    assert got.columns == [*docs.columns, "part_of"]
    want = {r.doc_id: r.shard for r in sharding.shard_rows(docs, 5).collect()}
    assert {r.doc_id: r.part_of for r in got.collect()} == want


def brute_targets(sizes, weights, budget, cap):
    """Clamp and reshare until no target is above its cap."""
    targets, open_sources, left = {}, set(sizes), budget
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if level * weights[s] > cap * sizes[s]}
        if not over:
            return targets | {s: level * weights[s] for s in open_sources}
        for s in over:
            targets[s] = cap * sizes[s]
            left -= targets[s]
        open_sources -= over
    return targets


def test_mix_meets_its_targets(spark, odd_documents):
    docs = frame(spark, odd_documents)
    words = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in odd_documents}
    source = {r[0]: r[3] for r in odd_documents}
    sizes = defaultdict(int)
    for i, s in source.items():
        sizes[s] += words[i]
    order = sorted((s for s in sizes if s is not None)) + [None]
    want = brute_targets(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    got = mixing.mixed_sizes(docs).collect()
    assert len(got) == len(odd_documents)
    taken, longest = defaultdict(int), defaultdict(int)
    for r in got:
        s = source[r.doc_id]
        assert (r["size"], r.source_size) == (words[r.doc_id], sizes[s])
        assert r.target == pytest.approx(want[s])
        assert r.taken % max(1, r["size"]) == 0 and r.taken <= 2 * r["size"]
        taken[s] += r.taken
        longest[s] = max(longest[s], r["size"])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= longest[s] / 2 + 1e-6
    again = {r.doc_id: r.taken for r in mixing.mixed_sizes(docs.repartition(3)).collect()}
    assert again == {r.doc_id: r.taken for r in got}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert all(counts.get(r.doc_id, 0) * r["size"] == r.taken for r in got)


def brute_hits(text, items, window):
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for item, passage in items:
        p = WORD.findall(lower(passage))
        n = min(window, len(p))
        runs = {tuple(p[i : i + n]) for i in range(len(p) - n + 1)} if p else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in runs:
                hit.update(range(i, i + n))
                found.add(item)
    return words, hit, found


def test_benchmark_words_are_found(spark, odd_documents, monkeypatch):
    long = WORD.findall(odd_documents[-42][1])
    passages = [("7", "ka-ba"), ("10", " ".join(long[100:125]).upper()), ("2", " - ".join(long[110:140])), ("0", None), ("1", "!?"), (None, "ß")]
    passages += [("11", odd_documents[3][1])]
    benchmark = spark.createDataFrame(passages, "item_id string, text string")
    for block in (250_000, 10):
        monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
        got = decontamination.find_hits(frame(spark, odd_documents), benchmark).collect()
        assert len(got) == len(odd_documents)
        texts = {r[0]: r[1] for r in odd_documents}
        for r in got:
            words, hit, found = brute_hits(texts[r.doc_id], passages, 10)
            assert (r.n_words, r.n_hit) == (len(words), len(hit))
            assert r["items"] == sorted(f for f in found if f is not None)
            assert [i for k in r.kept for i in range(k["first"] - 1, k["first"] - 1 + k["n"])] == [i for i in range(len(words)) if i not in hit]


def test_contaminated_documents_or_passages_go(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Start, {passage}; end.", "x", "s", 0), (2, "one two three", "x", "s", 0), (3, None, "x", "s", 0), (None, passage, "x", "s", 0)]
    docs, benchmark = frame(spark, rows), spark.createDataFrame([(0, passage.upper())], "item_id long, text string")
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {2, 3}
    cut = decontamination.cut_contaminated(docs, benchmark)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "Start, end.", 2: "one two three", 3: None, None: ""}


def test_empty_tables(spark):
    docs, benchmark = frame(spark, []), spark.createDataFrame([], "item_id long, text string")
    assert exact_dedup.duplicate_groups(docs).count() == 0
    assert sharding.shard_rows(docs, 3).count() == sharding.assign_shards(docs, 3).count() == 0
    assert mixing.mixed_sizes(docs).count() == mixing.mix(docs).count() == 0
    assert decontamination.find_hits(docs, benchmark).count() == 0
    one = frame(spark, [(1, "a b", None, None, None)])
    assert decontamination.find_hits(one, benchmark).first().n_hit == 0
    assert sharding.shard_rows(one, 3).count() == mixing.mixed_sizes(one).count() == 1
