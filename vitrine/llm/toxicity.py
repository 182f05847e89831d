"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled documents becomes an inverted index of all its words and
beginnings of words. A document's neighbours are the examples with the largest TF-IDF cosine.
Terms that are clearly more, or less, frequent in one class weigh most, so that a few insults
in a long text are not outweighed by everything else it says; no term weighs nothing, so rare
words count too, and a copy of an example always finds it.

The search is exact, but skips examples that are far away. Similar examples lie together in
blocks, and the index keeps the largest weight of each common term in each block. Rare terms are
looked up in lists of the examples that have them. Then the blocks that promise most are
compared in full, and the others only if their largest weights allow a nearer neighbour.

Neighbours vote with more weight the nearer they are. How often documents with such a vote
are toxic, measured on the sample itself with each example left out in turn, is the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from vitrine.llm.columns import in_training_fold
from vitrine.llm.labelled import labelled_sample
from vitrine.sources.tables import load

_WORD = re.compile(r"\w+")
_BEGINNINGS = range(4, 9)


def word_terms(word: str) -> list[str]:
    """A lower-cased word and its beginnings."""
    return [word, *(word[:n] + "*" for n in _BEGINNINGS if len(word) > n)]


def without_copies(sample: list[tuple[str, int, object]]) -> list[tuple[str, int, object]]:
    """The sample with one example of each group of copies and near copies, whose shared words
    would otherwise look typical of their class. Texts that share one of two smallest hashes
    of three-word runs count as copies."""
    seen, out = set(), []
    for example in sample:
        words = example[0].lower().split()
        runs = [" ".join(words[i : i + 3]).encode() for i in range(max(1, len(words) - 2))]
        marks = {(seed, min(crc32(r, seed) for r in runs)) for seed in (1, 2)}
        if not marks & seen:
            out.append(example)
        seen |= marks
    return out


def class_contrast(seen: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How much the share of documents with a term differs between two classes, in standard
    errors. ``seen`` counts these documents by class and term, ``sizes`` all of a class."""
    sizes = np.maximum(sizes, 1)
    share = seen.sum(axis=0) / sizes.sum()
    error = np.sqrt(share * (1 - share) * (1 / sizes).sum())
    return np.abs(seen[1] / sizes[1] - seen[0] / sizes[0]) / np.where(error > 0, error, 1)


class _WordPlaces(dict):
    """The places in ``terms`` of a word's terms, packed, remembered for frequent words."""

    def __init__(self, terms: dict[str, int]):
        self.terms = terms

    def __missing__(self, word: str) -> bytes:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = np.array([self.terms[t] for t in word_terms(word) if t in self.terms], np.int32).tobytes()
        return found

    def __reduce__(self):
        return _WordPlaces, (self.terms,)


class NeighbourIndex:
    """Labelled examples by term. A term weighs in full if its classes differ by ``least_z``
    standard errors, else in proportion, but never less than ``LEAST_WEIGHT``."""

    LEAST_WEIGHT = 0.02
    # Terms in more than this share of the examples have a row with a weight for every example.
    COMMON = 1 / 16
    # Examples in a block, and blocks compared before any is skipped.
    BLOCK = 256
    FIRST = 3

    def __init__(self, sample: list[tuple[str, int, object]], neighbours: int = 15, least_z: float = 5.0):
        sample = without_copies(sample)
        self.neighbours, self.ids = neighbours, [i for _, _, i in sample]
        self.labels = np.array([label for _, label, _ in sample], np.int64)
        words = sorted({w for text, _, _ in sample for w in _WORD.findall(text.lower())})
        self.terms = {t: i for i, t in enumerate(dict.fromkeys(t for w in words for t in word_terms(w)))}
        self.places = _WordPlaces(self.terms)
        counts = [self._counts(text) for text, _, _ in sample]

        term = np.concatenate([c[0] for c in counts] or [np.empty(0, np.int32)])
        example = np.repeat(np.arange(len(sample), dtype=np.int32), [len(c[0]) for c in counts])
        seen = np.array([np.bincount(term[self.labels[example] == c], minlength=len(self.terms)) for c in (0, 1)])
        contrast = class_contrast(seen, np.bincount(self.labels, minlength=2))
        self.worth = np.log((1 + len(sample)) / seen.sum(axis=0)) * np.clip(contrast / least_z, self.LEAST_WEIGHT, 1)
        vectors = [self._vector(*c) for c in counts]
        weight = np.concatenate([v[1] for v in vectors] or [np.empty(0)]).astype(np.float32)

        common = np.flatnonzero(seen.sum(axis=0) > self.COMMON * len(sample))
        self.row = np.full(len(self.terms), -1, np.int32)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(sample)), np.float32)
        in_row = self.row[term] >= 0
        self.rows[self.row[term[in_row]], example[in_row]] = weight[in_row]
        order = self._similar_order()
        self.rows, self.labels, self.ids = self.rows[:, order], self.labels[order], [self.ids[i] for i in order]
        example = np.argsort(order).astype(np.int32)[example]

        self.blocks = np.arange(0, len(sample), self.BLOCK)
        self.largest = np.maximum.reduceat(self.rows, self.blocks, axis=1) if len(sample) else self.rows
        term, example, weight = term[~in_row], example[~in_row], weight[~in_row]
        by_term = np.argsort(term, kind="stable")
        self.example, self.weight = example[by_term], weight[by_term]
        self.starts = np.searchsorted(term[by_term], np.arange(len(self.terms) + 1)).astype(np.int32)
        self._calibrate([vectors[i] for i in order])

    def _similar_order(self) -> np.ndarray:
        """The examples, those on the same side of the main axes of their common terms together."""
        if not self.rows.size:
            return np.arange(len(self.labels))
        heaviest = self.rows[np.argsort(-self.rows.sum(axis=1))[:400]]
        along = np.linalg.eigh(heaviest @ heaviest.T)[1][:, -6:].T @ heaviest
        sides = along > along.mean(axis=1, keepdims=True)
        return np.lexsort(sides)

    def _counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The indexed terms of ``text`` and how often each occurs."""
        words, places = Counter(_WORD.findall(text.lower())), self.places
        own = [places[word] for word in words]
        terms, where = np.unique(np.frombuffer(b"".join(own), np.int32), return_inverse=True)
        times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), np.fromiter(map(len, own), np.int64, len(own)) // 4)
        return terms, np.bincount(where, times)

    def _vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Terms and their TF-IDF weights, of length one together."""
        weights = (1 + np.log(counts)) * self.worth[terms]
        return terms, weights / (np.linalg.norm(weights) or 1.0)

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        return self._vector(*self._counts(text))

    def _rare_cosines(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the terms without a row add to the cosine with each example."""
        starts = self.starts[terms]
        sizes = self.starts[terms + 1] - starts
        places = np.repeat(starts - np.cumsum(sizes, dtype=np.int32) + sizes, sizes) + np.arange(sizes.sum(), dtype=np.int32)
        return np.bincount(self.example[places], self.weight[places] * np.repeat(weights.astype(np.float32), sizes), len(self.labels))

    def nearest_of_all(self, vectors: list[tuple[np.ndarray, np.ndarray]], but: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vector, the examples with the largest cosine above zero, and the cosines.
        ``but`` names an example for each vector that doesn't count."""
        count, k = len(self.labels), self.neighbours
        if not count:
            return [(np.empty(0, np.int64), np.empty(0))] * len(vectors)
        common, cosines = np.zeros((len(vectors), len(self.rows)), np.float32), np.empty((len(vectors), count), np.float32)
        for i, (terms, weights) in enumerate(vectors):
            rows = self.row[terms]
            common[i, rows[rows >= 0]] = weights[rows >= 0]
            cosines[i] = self._rare_cosines(terms, weights)
        bounds = np.maximum.reduceat(cosines, self.blocks, axis=1) + common @ self.largest
        compared = np.zeros(bounds.shape, bool)

        def compare(wanted: np.ndarray) -> None:
            for block, start in enumerate(self.blocks):
                if len(which := np.flatnonzero(wanted[:, block])):
                    cosines[which, start : start + self.BLOCK] += common[which] @ self.rows[:, start : start + self.BLOCK]
            compared[wanted] = True
            if but is not None:
                cosines[np.arange(len(vectors)), but] = -1

        most = np.zeros(bounds.shape, bool)
        np.put_along_axis(most, np.argsort(-bounds, axis=1)[:, : self.FIRST], True, axis=1)
        compare(most)
        # Weights are never negative, so cosines only grow: these are sure already.
        sure = np.partition(cosines, -k, axis=1)[:, -k, None] if count > k else 0
        compare(~compared & (bounds + 1e-5 >= sure))
        cosines[~np.repeat(compared, self.BLOCK, axis=1)[:, :count]] = 0
        return [self._best(np.minimum(c, 1).astype(np.float64)) for c in cosines]

    def _best(self, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        least = np.partition(cosines, -self.neighbours)[-self.neighbours] if len(cosines) > self.neighbours else 0
        found = np.flatnonzero((cosines > 0) & (cosines >= least))
        found = found[np.lexsort((found, -cosines[found]))][: self.neighbours]
        return found, cosines[found]

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.nearest_of_all([(terms, weights)])[0]

    def _vote(self, examples: np.ndarray, cosines: np.ndarray) -> float:
        """The share of toxic neighbours, each weighed by the inverse of its distance."""
        weights = 1 / (1.1 - cosines)
        return float(weights @ self.labels[examples] / weights.sum()) if len(examples) else -1.0

    def _calibrate(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Toxic share of the sample by vote: neighbouring votes are pooled until the share
        never falls. Documents without neighbours have the lowest vote. The first pool begins
        with half a toxic document of one, so that no score rests on nothing."""
        parts = np.split(np.arange(len(vectors)), np.arange(64, len(vectors), 64))
        near = [n for p in parts if len(p) for n in self.nearest_of_all([vectors[i] for i in p], but=p)]
        votes = np.array([self._vote(*n) for n in near])
        pools: list[list[float]] = [[-1.0, 0.5, 1.0]]  # vote, toxic documents, all documents
        for vote in np.unique(votes):
            own = votes == vote
            pools.append([vote, self.labels[own].sum(), own.sum()])
            while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
                _, toxic, total = pools.pop()
                pools[-1][1] += toxic
                pools[-1][2] += total
        self.votes = np.array([p[0] for p in pools])
        self.shares = np.array([p[1] / p[2] for p in pools])

    def scores(self, texts: Iterable[str]) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """The score of each text, and its neighbours with their cosines."""
        texts = iter(texts)
        while vectors := [self.vector(text) for text in islice(texts, 64)]:
            for examples, cosines in self.nearest_of_all(vectors):
                yield float(np.interp(self._vote(examples, cosines), self.votes, self.shares)), examples, cosines

    def score(self, text: str) -> tuple[float, np.ndarray, np.ndarray]:
        return next(self.scores([text]))


def _score_batches(batches: Iterator[pa.RecordBatch], index: NeighbourIndex, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    near = pa.list_(pa.struct([("doc_id", kind), ("label", pa.int32()), ("similarity", pa.float64())]))
    for batch in batches:
        scores, evidence = [], []
        for score, examples, cosines in index.scores(text.as_py() or "" for text in batch["text"]):
            scores.append(score)
            evidence.append([{"doc_id": index.ids[e], "label": int(index.labels[e]), "similarity": float(c)} for e, c in zip(examples, cosines)])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64()), pa.array(evidence, near)], ["doc_id", "score", "evidence"])


def toxicity_scores(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 3_000, neighbours: int = 15) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` from 0 to 1, higher for label 1, and
    ``evidence``, the labelled examples that voted (doc_id, label, similarity), nearest first.

    The index holds at most ``per_class`` labelled documents of each class in the training
    fold; whole texts of all documents are scored. A NULL text counts as empty. A document
    that shares no word with any example has no neighbours and the lowest score.
    Repeated rows each give a row. Other columns are ignored; an empty table gives an empty result.
    """
    index = NeighbourIndex(labelled_sample(docs, labels, label, per_class), neighbours)
    kind = docs.select("doc_id").schema
    name = kind["doc_id"].dataType.simpleString()
    score = partial(_score_batches, index=index, kind=to_arrow_schema(kind).field(0).type)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = f"doc_id {name}, score double, evidence array<struct<doc_id: {name}, label: int, similarity: double>>"
    return texts.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity score, whether it was held out from the labelled examples,
    and the examples nearest to it."""
    scores = toxicity_scores(load(spark, base, "documents"), load(spark, base, "labels"))
    return scores.select(
        "doc_id", (~in_training_fold(F.col("doc_id"))).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence",
    )
