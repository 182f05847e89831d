"""A quality classifier: hashed word n-grams and logistic regression.

Texts are read as tokens, which are words or runs of punctuation. Two views of them are cut
into n-grams: the tokens themselves, and their shapes (lower case, capitalised, upper case,
number, same as the token before), which tell junk in words never seen before. All n-grams
are hashed into one weight vector, so a score is a sparse dot product.

The weights are learned by follow-the-regularised-leader updates, which keep the weight of
an n-gram at zero until it has earned one.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.columns import in_training_fold
from vitrine.llm.labelled import labelled_sample
from vitrine.sources.tables import load

DIMENSION_BITS = 18
DIMENSIONS = 2**DIMENSION_BITS
_TOKEN = re.compile(r"\w+|[^\w\s]+")
_SAME = np.uint64(crc32(b"same as before"))


class _TokenHashes(dict):
    """Hashes of a token (high half) and of its shape (low half), remembered for frequent tokens."""

    def __missing__(self, token: str) -> int:
        if not (token[0].isalnum() or token[0] == "_"):
            shape = token[:3]
        elif token.isdigit():
            shape = "0"
        elif token.islower():
            shape = "a"
        elif len(token) > 1 and token.isupper():
            shape = "AA"
        else:
            shape = "Aa" if token[1:].islower() or len(token) == 1 else "aA"
        if len(self) > 200_000:
            self.clear()
        value = self[token] = crc32(token.lower().encode()) << 32 | crc32(shape.encode())
        return value


_hashes = _TokenHashes()


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of ``text``: places in the weight vector, and the square root of the share
    each has in its view. An empty text has only the constant feature 0."""
    tokens = _TOKEN.findall(text)
    both = np.fromiter(map(_hashes.__getitem__, tokens), np.uint64, len(tokens))
    words, shapes = both >> np.uint64(32), both & np.uint64(2**32 - 1)
    shapes[1:][words[1:] == words[:-1]] = _SAME
    mix = np.uint64(0x9E3779B97F4A7C15)
    grams = [words * mix]
    for seen in (words, shapes):
        grams.append((seen[:-1] * mix ^ seen[1:]) * mix + np.uint64(len(grams)))
    grams.append((shapes + np.uint64(7)) * mix)
    found, counts = np.unique(np.concatenate(grams) >> np.uint64(64 - DIMENSION_BITS), return_counts=True)
    places = np.r_[0, found.astype(np.int64) % (DIMENSIONS - 1) + 1]
    return places, np.r_[1.0, np.sqrt(counts / max(1, len(tokens)))]


def _probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def train(
    sample: list[tuple[str, int]], epochs: int = 4, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1
) -> np.ndarray:
    """Weights that tell label 1 from label 0. Both classes count equally, whatever their
    numbers; without examples of both, all weights are zero and every score is 0.5."""
    gradients, squares = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)

    def weights(places: np.ndarray | slice) -> np.ndarray:
        z = gradients[places]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(squares[places])) / alpha + l2)

    ones = sum(label for _, label in sample)
    if 0 < ones < len(sample):
        share = {1: len(sample) / 2 / ones, 0: len(sample) / 2 / (len(sample) - ones)}
        # All features in two arrays, a third of the memory that an array for each text takes.
        all_places, all_values, ends = array("i"), array("f"), [0]
        for text, _ in sample:
            places, values = features(text)
            all_places.frombytes(places.astype(np.int32).tobytes())
            all_values.frombytes(values.astype(np.float32).tobytes())
            ends.append(len(all_places))
        all_places, all_values = np.frombuffer(all_places, np.int32), np.frombuffer(all_values, np.float32)
        for _ in range(epochs):
            for start, end, (_, label) in zip(ends, ends[1:], sample):
                places, values = all_places[start:end], all_values[start:end]
                w = weights(places)
                g = (_probability(w @ values) - label) * share[label] * values
                grown = squares[places] + g * g
                gradients[places] += g - (np.sqrt(grown) - np.sqrt(squares[places])) / alpha * w
                squares[places] = grown
    return weights(slice(None)).astype(np.float32)


def _score_batches(batches: Iterator[pa.RecordBatch], learned: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    weights = np.zeros(DIMENSIONS, np.float32)
    weights[learned["places"]] = learned["weights"]
    for batch in batches:
        scores = []
        for text in batch["text"]:
            places, values = features(text.as_py() or "")
            scores.append(_probability(weights[places] @ values))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])


def _good_batches(batches: Iterator[pa.RecordBatch], learned: dict[str, np.ndarray], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.RecordBatch.from_arrays([batch["text"], batch["text"]], ["doc_id", "text"])
        for scored in _score_batches([texts], learned):
            yield batch.filter(pa.array(np.asarray(scored["score"]) >= least))


def _learn(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> dict[str, np.ndarray]:
    """The places of all weights that are not zero, and these weights."""
    weights = train([(text, y) for text, y, _ in labelled_sample(docs, labels, label, per_class)])
    used = np.flatnonzero(weights)
    return {"places": used.astype(np.int32), "weights": weights[used]}


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 5_000) -> DataFrame:
    """One row per document: ``doc_id`` and ``score``, from 0 to 1, higher for label 1.

    The classifier learns from at most ``per_class`` labelled documents of each class in the
    training fold, and scores whole texts of all documents. A NULL text counts as empty.
    Repeated rows each give a row. Other columns are ignored; an empty table gives an empty result.
    """
    learned = _learn(docs, labels, label, per_class)
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(partial(_score_batches, learned=learned), f"doc_id {kind}, score double")


def drop_low_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 5_000, least: float = 0.5) -> DataFrame:
    """``docs`` with all its columns, without the documents whose score is below ``least``.
    ``text`` must be a string column."""
    learned = _learn(docs, labels, label, per_class)
    return docs.mapInArrow(partial(_good_batches, learned=learned, least=least), docs.schema)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality score, and whether it was held out from training."""
    scores = quality_scores(load(spark, base, "documents"), load(spark, base, "labels"))
    return scores.select(
        "doc_id", (~in_training_fold(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
