"""Mixing sources to target weights by capped water-filling.

Each source has a weight and may be repeated ``max_epochs`` times at most. Sources whose
share of the budget exceeds that cap are held at it, and what they cannot take is shared
among the others by weight until no target is above its cap. A target of 1.3 times a
source's size takes every document once and 0.3 of the source once more. Those extra
documents are the first ones in a seeded random order, cut where their words reach the
target, so that even a source with a few very long documents comes near it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.columns import SPACE, words_between
from vitrine.session import shared_dir
from vitrine.sources.tables import load

# The random order is cut first between 2^12 ranges of draws, then inside one range.
DRAW_BITS, RANGE_BITS = 63, 12

# Above this many sources their table is joined by a shuffle instead of a broadcast.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    return F.size(words_between(F.coalesce(text.cast("string"), F.lit("")), SPACE)).cast("long")


def fill_targets(sources: DataFrame, budget: Column, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (one row each, with ``source_size`` and ``weight``).

    In the order of cap per weight, a source is held at its cap if the budget still covers
    that level for all sources after it. This is where repeated clamping and resharing ends.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    levels = sources.withColumns({"cap": cap, "budget": budget}).withColumns({
        "capped_before": F.coalesce(F.sum("cap").over(before), F.lit(0.0)),
        "weight_onwards": F.sum("weight").over(onwards),
    })
    used = F.col("capped_before") + F.col("cap") / F.col("weight") * F.col("weight_onwards")
    levels = levels.withColumn("full", used <= F.col("budget"))
    everything = Window.partitionBy()
    rest = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    share = F.least(F.col("cap"), F.try_divide(rest * F.col("weight"), open_weight))
    return levels.withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(share)).select(*sources.columns, "target")


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Weigh sources by their place in code-point order, NULL last, repeating ``cycle``."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (place % len(cycle) + 1).cast("int")))


def _draw(seed: int) -> Column:
    """A document's place in the seeded random order, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)


def _source_key(source: Column) -> Column:
    """A join key that is never NULL, and differs between a NULL and an empty source."""
    return F.when(source.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), source.cast("string")))


def mixing_rows(docs: DataFrame, seed: int) -> DataFrame:
    """One narrow row per document, written to the shared checkpoint folder so that texts are read once."""
    rows = docs.select(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        _source_key(F.col("source")).alias("key"),
        word_count(F.col("text")).alias("size"),
        _draw(seed).alias("draw"),
    )
    shared_dir(docs.sparkSession)
    return rows.withColumn("range", F.shiftright("draw", DRAW_BITS - RANGE_BITS).cast("int")).checkpoint()


def source_plan(rows: DataFrame, cycle: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """One row per source: its size and target, how often each document is taken whole
    (``whole``), and the last draw (``last_draw``) of those taken once more."""
    ranges = rows.groupBy("key", "source", "range").agg(F.sum("size").alias("words"))
    sources = cyclic_weights(ranges.groupBy("key", "source").agg(F.sum("words").alias("source_size")), cycle)
    targets = fill_targets(sources, F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)), max_epochs)
    epochs = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    targets = targets.withColumn("whole", F.floor(epochs).cast("long"))
    targets = targets.withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))

    # The range of draws in which the extra words of a source end.
    upto = Window.partitionBy("key").orderBy("range")
    ranges = ranges.select("key", "range", (F.sum("words").over(upto) - F.col("words")).alias("before"), "words")
    edge = ranges.join(targets.select("key", "extra"), "key")
    edge = edge.where((F.col("before") <= F.col("extra")) & (F.col("extra") < F.col("before") + F.col("words")))
    # Inside that range, the document whose middle word lies beyond the target is the first left out.
    order = Window.partitionBy("key").orderBy("draw", "doc_id")
    inside = rows.join(edge.drop("words"), ["key", "range"]).withColumn("upto", F.sum("size").over(order))
    inside = inside.where(F.col("before") + F.col("upto") - F.col("size") / 2 <= F.col("extra"))
    last = inside.groupBy("key").agg(F.max("draw").alias("last_inside"))
    range_start = F.shiftleft(F.col("range").cast("long"), DRAW_BITS - RANGE_BITS)
    ends = edge.join(last, "key", "left").select("key", F.coalesce("last_inside", range_start - 1).alias("last_draw"))
    plan = targets.join(ends, "key", "left").withColumn("last_draw", F.coalesce("last_draw", F.lit(-1)))
    return plan.select("key", "source_size", "target", "whole", "last_draw").checkpoint()


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes a document, to
    rows with a ``key`` and a ``draw``."""
    plan = F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan
    copies = F.col("whole") + (F.col("draw") <= F.col("last_draw")).cast("long")
    return rows.join(plan, "key").withColumn("copies", copies)


def mixed_sizes(
    docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2, seed: int = 17
) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` in words, ``source_size``, ``target`` of its
    source, and ``taken``, the words the mix takes from it, repeats counted.

    Sources are weighed by ``cycle`` in code-point order and share ``share`` times all words.
    A NULL source is a source of its own, the last one; a NULL text has no words. A source
    without words has target 0. Rows that share an id are taken equally often. Other columns
    are ignored; an empty table gives an empty result.
    """
    rows = mixing_rows(docs, seed)
    out = with_copies(rows, source_plan(rows, cycle, share, max_epochs))
    return out.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix(
    docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2, seed: int = 17
) -> DataFrame:
    """The mixed corpus: each row of ``docs``, with its own columns, as often as the mix takes it.

    The choice needs only a row's id and source, so texts are not shuffled. Documents
    without words follow the repetitions of their source.
    """
    plan = source_plan(mixing_rows(docs, seed), cycle, share, max_epochs)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = docs.select(row, _source_key(F.col("source")).alias("key"), _draw(seed).alias("draw"))
    taken = with_copies(keyed, plan).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes from every document."""
    return mixed_sizes(load(spark, base, "documents"))
