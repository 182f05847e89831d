"""Nearest vectors by cosine, with an inverted file whose reach follows from the data.

Vectors are put into cells around centres. A vector is compared with those of the cells
nearest to it; how many cells that takes is measured on a sample, against an exhaustive
search. Clustered vectors need a few; vectors without structure need most of them, and get them.

Vectors are dealt into a fixed number of parts, whatever their cells, and each pair of parts is
compared by itself. So neither a very large cell nor a popular one becomes a large task, and
each vector is sent to as many places however many there are. Only when parts would grow too
large for a task's memory are there more of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

# Parts that vectors are dealt into, and the vectors in one at most, about, if they have up to
# ``NUMBERS`` numbers each; parts of longer vectors hold fewer.
PARTS = 12
BLOCK = 131_072
NUMBERS = 128
# Similarities held at once, and those in a group of which only the largest is looked at first.
HELD = 4_000_000
GROUP = 32


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Cells:
    """Centres learned from ``sample``, and the number of cells to search for ``recall``."""

    def __init__(self, sample: np.ndarray, k: int, recall: float, rounds: int = 8, tests: int = 500):
        sample = _unit(sample)
        self.size = sample.shape[1]
        self.centres = sample[: max(1, int(len(sample) ** 0.5))].copy()
        for _ in range(rounds):
            nearest = np.argmax(sample @ self.centres.T, axis=1)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, nearest, sample)
            filled = np.linalg.norm(sums, axis=1) > 1e-9
            self.centres[filled] = _unit(sums[filled])
        self.probes = self._needed(sample, k, recall, tests)

    def ranked(self, unit: np.ndarray) -> np.ndarray:
        """All cells for each vector, nearest first."""
        return np.argsort(-(unit @ self.centres.T), axis=1, kind="stable")

    def _needed(self, sample: np.ndarray, k: int, recall: float, tests: int) -> int:
        """Cells to search so that the share ``recall`` of the true neighbours in the sample is found."""
        queries = sample[-tests:]
        similarity = queries @ sample.T
        similarity[np.arange(len(queries)), np.arange(len(sample) - len(queries), len(sample))] = -np.inf
        k = min(k, len(sample) - 1)
        if k < 1:
            return 1
        neighbours = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
        home = self.ranked(sample)[:, 0]
        place = np.argsort(self.ranked(queries), axis=1)  # of each cell in a query's order
        needed = np.sort(np.take_along_axis(place, home[neighbours], axis=1).ravel())
        return int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1


def _largest(values: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` largest values in each row. They lie in the ``k`` groups of columns
    with the largest maxima, or in the columns left over."""
    width = values.shape[1] // GROUP
    if width <= k:
        return np.argpartition(-values, min(k, values.shape[1]) - 1, axis=1)[:, :k]
    most = values[:, :width].copy()
    for i in range(1, GROUP):
        np.maximum(most, values[:, i * width : (i + 1) * width], out=most)
    groups = np.argpartition(-most, k - 1, axis=1)[:, :k]
    columns = (groups[:, None] + np.arange(GROUP)[:, None] * width).reshape(len(values), -1)
    left = np.arange(GROUP * width, values.shape[1])
    columns = np.hstack([columns, np.broadcast_to(left, (len(values), len(left)))])
    best = np.argpartition(-np.take_along_axis(values, columns, axis=1), k - 1, axis=1)[:, :k]
    return np.take_along_axis(columns, best, axis=1)


class _Part:
    """Vectors of one length, in the order of their cells."""

    def __init__(self, rows: pa.Table, length: int, cells: Cells):
        ids, vectors = (rows[c].combine_chunks() for c in ("vec_id", "vector"))
        unit = _unit(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length))
        # Vectors of another length than the centres' are in one cell.
        count = len(cells.centres) if length == cells.size else 1
        ranked = cells.ranked(unit)[:, : cells.probes] if count > 1 else np.zeros((len(unit), 1), np.int64)
        order = np.argsort(ranked[:, 0], kind="stable")
        self.ids, self.unit, self.probes = ids.to_numpy(zero_copy_only=False)[order], unit[order], ranked[order]
        self.single = self.unit.astype(np.float32)
        self.starts = np.searchsorted(self.probes[:, 0], np.arange(count + 1))


def _compare(queries: _Part, members: _Part, k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` nearest members of each query in the cells that it searches: query, neighbour
    and similarity."""
    found = []
    for start, end in zip(queries.starts[:-1], queries.starts[1:]):
        # Queries of one cell search nearly the same cells.
        searched = np.unique(queries.probes[start:end])
        among = np.concatenate([np.arange(members.starts[c], members.starts[c + 1]) for c in searched] or [np.empty(0, np.int64)])
        if not len(among):
            continue
        ends = np.cumsum(members.starts[searched + 1] - members.starts[searched])
        ids, near = members.ids[among], members.single[among].T
        step = max(1, HELD // len(among))
        for at in range(start, end, step):
            query = np.arange(at, min(at + step, end))
            similarity = queries.single[query] @ near
            skipped = np.ones((len(query), len(searched)), bool)
            np.put_along_axis(skipped, np.searchsorted(searched, queries.probes[query]), False, axis=1)
            for cell in np.flatnonzero(skipped.any(axis=0)):
                similarity[skipped[:, cell], ends[cell - 1] if cell else 0 : ends[cell]] = -np.inf
            if queries is members:
                similarity[queries.ids[query, None] == ids] = -np.inf
            best = _largest(similarity, k)
            row, place = np.nonzero(np.take_along_axis(similarity, best, axis=1) > -np.inf)
            query, best = query[row], among[best[row, place]]
            exact = np.einsum("ij,ij->i", queries.unit[query], members.unit[best])
            found.append((queries.ids[query], members.ids[best], np.clip(exact, -1, 1)))
    return found


def _compare_parts(rows: pa.Table, cells: Cells, k: int) -> pa.Table:
    """The ``k`` nearest vectors that each one has in the other of two parts, or in its own part
    if there is only one. Vectors of different length are never compared."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    lengths = pc.list_value_length(rows["vector"])
    for length in pc.unique(lengths).to_pylist():
        alike = rows.filter(pc.equal(lengths, length))
        if rows["low"][0] == rows["high"][0]:
            part = _Part(alike, length, cells)
            found += _compare(part, part, k)
        else:
            low, high = (_Part(alike.filter(pc.equal(alike["part"], alike[c])), length, cells) for c in ("low", "high"))
            found += _compare(low, high, k) + _compare(high, low, k)
    return pa.table([np.concatenate(c) for c in zip(*found)], ["vec_id", "neighbour_id", "similarity"])


def _pairs_of_parts(vectors: DataFrame) -> DataFrame:
    """The vectors of each pair of parts, ``low`` and ``high``, and the part that each is in."""
    size = vectors.agg(F.sum(F.greatest(F.size("vector") / NUMBERS, F.lit(1.0)))).first()[0]
    parts = max(PARTS, math.ceil(size / BLOCK))
    dealt = vectors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.select(F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "vec_id", "vector")


def nearest_by_cosine(vectors: DataFrame, k: int = 10, recall: float = 0.95, sample: int = 4000) -> DataFrame:
    """``vec_id``, ``position`` from 1, ``neighbour_id`` and ``similarity`` of the ``k`` nearest
    other vectors of each one.

    ``vectors`` has vec_id (a unique whole number) and embedding. Vectors that are NULL, empty,
    all zeros or hold a NULL or non-finite number are left out; those of different length are
    never compared. Cells are learned from at most ``sample`` vectors.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    kind = vectors.schema["embedding"].dataType
    kind = "float" if isinstance(kind, ArrayType) and isinstance(kind.elementType, FloatType) else "double"
    usable = vectors.select("vec_id", F.col("embedding").cast(f"array<{kind}>").alias("vector"))
    usable = usable.where(F.forall("vector", number) & F.exists("vector", lambda x: x != 0))
    drawn = usable.withColumn("_size", F.size("vector")).orderBy(F.xxhash64("vec_id")).limit(sample).toPandas()
    if not len(drawn):
        return usable.select("vec_id", F.lit(0).alias("position"), F.col("vec_id").alias("neighbour_id"), F.lit(0.0).alias("similarity"))
    common = drawn["_size"].mode()[0]
    cells = Cells(np.array(drawn["vector"][drawn["_size"] == common].tolist(), np.float64), k, recall)
    found = _pairs_of_parts(usable).groupBy("low", "high").applyInArrow(lambda rows: _compare_parts(rows, cells, k), "vec_id long, neighbour_id long, similarity double")
    best = Window.partitionBy("vec_id").orderBy(F.col("similarity").desc(), "neighbour_id")
    return found.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select("vec_id", "position", "neighbour_id", "similarity")
