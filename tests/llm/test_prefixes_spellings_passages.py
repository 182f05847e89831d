"""The prefix trie, spelling variants and repeated passages against brute-force versions.
All words, turns and texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.conftest import DOCUMENTS
from vitrine.llm import repeated_passages
from vitrine.llm.prefix_trie import prefix_trie
from vitrine.llm.repeated_passages import cut_repeated_passages
from vitrine.llm.spelling_variants import spelling_variants

TURNS = "turn int, text string, conv_id long, role string, depth string, node string"


def brute_trie(rows, ids=()):
    turns = defaultdict(list, {c: [] for c in ids})
    for turn, text, conv, role in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    whole = {c: tuple(t[2:] for t in sorted(v)) for c, v in turns.items()}
    for conv, seq in whole.items():
        for depth in range(len(seq) + 1):
            members[seq[:depth]].append(conv)
    children = Counter(p[:-1] for p in members if p)
    out = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        ends = ",".join(str(c) for c in sorted(convs) if whole[c] == prefix)
        out.add((
            min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), children[prefix],
            sum(not children[p] for p in below), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


def test_trie_equals_brute_force(spark):
    rng = random.Random(11)
    rows = [(t, rng.choice(["hi", "héllo", "", None]), c, rng.choice(["user", None])) for c in range(90) for t in range(rng.randint(0, 4))]
    rows += [(t, "same", c, "user") for c in range(200, 260) for t in range(3)]  # a group of copies
    rows += [(None, "first", 300, "user"), (0, "next", 300, "user"), (0, "next", 300, "user"), (1, "x" * 50_000, 301, "user"), (1, "no id", None, "user")]
    rows += [(1, "b", 302, "a"), (1, "", 303, "ab"), (1, "long", 304, "user")]
    rows += [(t, "on and on", 305, "user") for t in range(300)]
    ids = [500, 501, None]
    clashing = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS)
    found = prefix_trie(clashing, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_trie(rows, [500, 501])


def test_trie_of_no_conversations_is_empty(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_variants(counts):
    near = {w: [o for o in counts if one_letter_apart(w, o)] for w in counts}
    best = {w: min(o, key=lambda x: (-counts[x], x)) for w, o in near.items() if o}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(12)
    # Short alphabets make many neighbours, equal neighbouring letters and ties.
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 7))): rng.choice([3, 3, 4, 6, 12, 24, 60]) for _ in range(250)}
    counts |= {"aaaaaaa": 3, "aaaaaa": 6, "aaaaa": 12}
    rows = [(i, f"{w}. " * (n - 1) + w.replace("a", "A"), None, None, None) for i, (w, n) in enumerate(counts.items())]
    rows += [(None, None, None, None, None), (-1, "", "", "", 0), (-2, "rareword abab abab abab", "", "", 0)]
    found = [tuple(r) for r in spelling_variants(spark.createDataFrame(rows, DOCUMENTS)).collect()]
    assert len(found) == len(counts) and set(found) == brute_variants(counts)


def test_spelling_variants_of_nothing(spark):
    assert spelling_variants(spark.createDataFrame([], DOCUMENTS)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], DOCUMENTS), ratio=1)


def brute_cut(rows, length):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    out = []
    for doc_id, text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(text), bytes(b for b, g in zip(text, gone) if not g), spans))
    return sorted(out, key=repr)


@pytest.mark.parametrize("length,piece", [(7, 2**18), (12, 40), (31, 2**18)])
def test_cut_passages_equal_brute_force(spark, monkeypatch, length, piece):
    monkeypatch.setattr(repeated_passages, "PIECE", piece)
    rng = random.Random(length)
    rows = [(i, "".join(rng.choice("ab") for _ in range(rng.choice([0, 6, 7, 12, 13, 40, 90])))) for i in range(50)]
    passage = "".join(rng.choice("cdefgh") for _ in range(100))
    rows += [(100 + i, f"{i} {passage[rng.randint(0, 30):]} {i * 7}") for i in range(40)]
    rows += [(200, None), (None, "é" * 30), (201, "é" * 30), (202, "twice the same row, id and all"), (202, "twice the same row, id and all"), (203, "x" * 70)]
    docs = spark.createDataFrame([(*r, "", "", 0) for r in rows], DOCUMENTS.replace("source", "owner"))
    found = [(r.doc_id, r.n_bytes, bytes(r.kept), len(r.spans)) for r in cut_repeated_passages(docs, length).collect()]
    assert sorted(found, key=repr) == brute_cut(rows, length)


def test_passages_of_real_length(spark, odd_documents):
    rng = random.Random(13)
    shared = "".join(rng.choice("klmnop ") for _ in range(450))
    rows = [(r[0], r[1]) for r in odd_documents] + [(1000 + i, f"{'uvw' * i} {shared} {'xyz' * i}") for i in range(12)]
    docs = spark.createDataFrame([(*r, "", "", 0) for r in rows], DOCUMENTS)
    found = [(r.doc_id, r.n_bytes, bytes(r.kept), len(r.spans)) for r in cut_repeated_passages(docs).collect()]
    assert sorted(found, key=repr) == brute_cut(rows, 200)


def test_passages_of_no_documents(spark):
    assert cut_repeated_passages(spark.createDataFrame([], DOCUMENTS)).count() == 0
