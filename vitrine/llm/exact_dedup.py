"""Exact de-duplication of documents by a tree merge of sorted digest runs.

Every input partition is a run of text digests. A run keeps one entry per digest: the id
that stays and the number of copies. Runs then merge in rounds, ``fan_in`` neighbours at a
time, until one logical run is left; each round removes the copies it meets, so a text
repeated in a third of all rows arrives at the next round as one entry per run. Only
digests and ids move, never texts, and every round is spread over all tasks by digest.

Entries merge only if SHA-256, length and a second, independent hash of the text agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.columns import ascii_lower
from vitrine.session import shared_dir
from vitrine.sources.tables import load

_TEXT = ["digest", "second", "bytes"]


def digest_rows(docs: DataFrame) -> DataFrame:
    """One narrow row per document (id, digests of the lower-cased text, its run), written
    to the shared checkpoint folder so that texts are read once."""
    text = docs.select(F.col("doc_id"), ascii_lower(F.col("text")).alias("text"))
    rows = text.select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.xxhash64("text").alias("second"),
        F.octet_length("text").alias("bytes"),
        F.spark_partition_id().alias("run"),
    )
    shared_dir(docs.sparkSession)
    return rows.checkpoint()


def merge_runs(runs: DataFrame, keep: str) -> DataFrame:
    """Merge entries (run, digest, pick, copies) that share a run and a text.

    ``pick`` is a struct, which Spark aggregates in sorted order: each task merges sorted
    runs and holds one entry at a time.
    """
    best = F.max("pick") if keep == "largest" else F.min("pick")
    return runs.groupBy("run", *_TEXT).agg(best.alias("pick"), F.sum("copies").alias("copies"))


def duplicate_groups(docs: DataFrame, keep: str = "smallest", fan_in: int = 8) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the id of its group that stays),
    ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they agree after lower-casing A-Z. ``keep`` chooses the ``smallest``
    or ``largest`` id of a group. A NULL text counts as empty, so all such documents are one
    group. A NULL id stays only if its whole group has none. Rows repeated with the same id
    all carry ``kept`` if that id stays. Other columns are ignored; an empty table gives an
    empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    rows = digest_rows(docs)
    has_id = F.col("doc_id").isNotNull() if keep == "largest" else F.col("doc_id").isNull()
    leaves = merge_runs(rows.select("run", *_TEXT, F.struct(has_id.alias("rank"), "doc_id").alias("pick"), F.lit(1).cast("long").alias("copies")), keep)
    runs, merged = (rows.agg(F.max("run")).first()[0] or 0) + 1, leaves
    while runs > 1:
        merged = merge_runs(merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")), keep)
        runs = -(-runs // fan_in)
    winners = merged.select(*_TEXT, F.col("pick.doc_id").alias("keep_id"), F.col("copies").alias("group_size"))
    # The winners go back down to every run first: a text's rows are then joined run by run.
    by_run = leaves.select("run", *_TEXT).join(winners, _TEXT)
    out = rows.join(by_run, ["run", *_TEXT])
    return out.select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the copy of its text that stays, the one with the largest id."""
    return duplicate_groups(load(spark, base, "documents"), keep="largest")
