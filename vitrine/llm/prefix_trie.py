"""The prefix trie of conversations: which openings they share, and how often.

A training or serving job that has seen the first turns of a conversation once can reuse that
work for every other conversation that begins alike. The trie tells where this pays.

Conversations collapse before any counting. Identical ones become a single weighted sequence
with the list of those that end there. An anti-join finds the leaves: sequences that are no
proper prefix of another. Only the distinct sequences then spread their weight over their
prefixes, so a greeting that opens a third of all conversations costs one row for each way
it goes on.

A prefix is known by the combined 128-bit hash of its turns and their places, which a window
adds up turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import shared_dir

# Ids in one piece of an end list: at most the ids of such a stretch of numbers.
END_BLOCK = 2**16

_NOBODY = hashlib.sha256(b"").hexdigest()


def _prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Each conversation's prefixes from the empty one on: conv_id, depth, node, parent, bytes
    of the last text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role, text).where("conv_id IS NOT NULL")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    halves = ["high", "low"]
    turns = turns.withColumn("depth", F.row_number().over(order).cast("long"))
    turns = turns.withColumns({h: F.xxhash64(F.lit(h), "depth", "role", "text") for h in halves})
    turns = turns.withColumn("node", F.struct(*[F.bit_xor(h).over(so_far).alias(h) for h in halves]))
    parent = F.struct(*[F.col("node")[h].bitwiseXOR(F.col(h)).alias(h) for h in halves])
    turns = turns.select("conv_id", "depth", "node", parent.alias("parent"), F.octet_length("text").cast("long").alias("bytes"))
    root = F.struct(*[F.lit(0).cast("long").alias(h) for h in halves])
    ids = ids.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
    roots = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), root.alias("node"), F.lit(None).alias("parent"), F.lit(0).cast("long").alias("bytes"))
    return turns.unionByName(roots)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of its sorted end list, read piece by piece."""
    node = digest = None
    done = lambda: pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}])
    for batch in batches:
        for row in batch.to_pylist():
            if row["node"] == node:
                digest.update(b",")
            else:
                if digest:
                    yield done()
                node, digest = row["node"], hashlib.sha256()
            digest.update(row["ids"].encode())
    if digest:
        yield done()


def _end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and the digest of the ids, in ascending order, of the conversations ending there."""
    block = F.floor(F.col("conv_id") / F.lit(END_BLOCK)).alias("block")
    lists = ends.groupBy("node", block).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    lists = lists.repartition("node").sortWithinPartitions("node", "block")
    return lists.mapInArrow(_digest_batches, "node struct<high: long, low: long>, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations, the empty one included.

    - ``conv_id``: the smallest id of those that begin so; ``depth``: its number of turns.
    - ``parent_conv_id``: ``conv_id`` of the prefix one turn shorter; NULL for the empty one.
    - ``n_convs``: conversations that begin so; ``n_children``: prefixes one turn longer;
      ``n_leaves``: prefixes without any longer one, among this one and those it begins.
    - ``saved_tokens``: UTF-8 bytes of text that needn't be read again, from here on: each
      prefix saves its last text for all its conversations but one.
    - ``ends_sha256``: digest of the comma-joined ids of the conversations that end here.

    ``turns`` has conv_id (a number), turn, role and text. Turns are ordered by ``turn``, NULL
    first, then by role and text; repeated rows are turns of their own. A NULL role or text
    counts as empty. Turns without a conv_id belong to no conversation and are left out.
    ``ids`` may name conversations that have no turns. Other columns are ignored; without any
    conversation there is no row.
    """
    shared_dir(turns.sparkSession)
    ids = turns if ids is None else ids.select("conv_id").unionByName(turns.select("conv_id"))
    paths = _prefixes(turns, ids).checkpoint()

    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end"))
    ends = ends.select("conv_id", "end.node", F.col("end.depth").alias("length"))
    sequences = ends.groupBy("node", "length").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"))

    # One path for each distinct sequence, under the smallest id that has it.
    paths = paths.join(sequences.select("conv_id", "length", "weight"), "conv_id")
    inner = paths.where("depth < length").select("node").distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    paths = paths.join(leaves, "conv_id", "left")
    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.min(c).alias(c) for c in ("depth", "parent", "bytes")],
        F.sum("weight").alias("n_convs"),
        F.count("leaf").alias("n_leaves"),
    ).checkpoint()

    # A prefix saves its bytes on the path of its own conv_id; running sums from the end carry
    # them up that path, and adding up all paths through a prefix gives its whole subtree.
    saved = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    from_end = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    saved = paths.select("conv_id", "depth", "node").join(saved, ["conv_id", "depth"], "left")
    saved = saved.withColumn("saved", F.coalesce(F.sum("saved").over(from_end), F.lit(0)))
    saved = saved.groupBy("node").agg(F.sum("saved").alias("saved_tokens"))

    children = nodes.where("parent IS NOT NULL").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(parents, "parent", "left").join(saved, "node").join(_end_digests(ends), "node", "left")
    out = out.drop("parent").join(children.withColumnRenamed("parent", "node"), "node", "left")
    return out.select(
        "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_NOBODY)).alias("ends_sha256"),
    )
