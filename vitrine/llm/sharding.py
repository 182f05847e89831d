"""Contiguous shards of equal size from prefix sums.

Documents are put in id order over range partitions. The totals of the partitions, one row
each, give every partition the bytes before it; a running sum inside the partition then
gives each document its place in the whole corpus. Cutting that line at equal targets makes
shards whose sizes differ by no more than about one document. Only ids, sizes and checksums
are sorted, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import shared_dir
from vitrine.sources.tables import load

# Bytes that a stored document takes besides its text.
RECORD_BYTES = 8


def stored_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text.cast("string")), F.lit(0)).cast("long") + F.lit(RECORD_BYTES)


def shard_rows(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` from 0 to
    ``shards`` - 1, and ``slot``, its gapless place inside the shard from 0.

    Shards are contiguous in id order, NULL ids first; rows that share an id are ordered by
    checksum and size. A NULL text has size ``RECORD_BYTES``. A document lies in the shard
    that holds its middle byte. With fewer documents than shards, some shards stay empty.
    Other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id"), stored_bytes(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"))
    shared_dir(docs.sparkSession)
    order = ["doc_id", "text_crc32", "size"]
    # Written before the sort, which reads its input twice, and after it, so that row places are fixed.
    line = rows.checkpoint().repartitionByRange(*order).sortWithinPartitions(*order)
    line = line.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}).checkpoint()

    totals = line.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy("at")
    placed = line.withColumns({"end": F.sum("size").over(inside), "row": F.row_number().over(inside)})
    # One row per partition: bounded by the number of shuffle partitions.
    placed = placed.join(F.broadcast(offsets), "part")
    middle = (F.col("bytes_before") + F.col("end") - F.col("size") / 2) / F.col("all_bytes")
    placed = placed.withColumns({
        "shard": F.least(F.floor(middle * shards), F.lit(shards - 1)).cast("int"),
        "row": F.col("rows_before") + F.col("row"),
    })
    starts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    placed = placed.join(F.broadcast(starts), "shard")
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).cast("long").alias("slot"))


def assign_shards(docs: DataFrame, shards: int, name: str = "shard") -> DataFrame:
    """``docs`` with all its columns and the shard of each row, without moving any text.

    Since shards are ranges of ids, the first id of each shard is enough to place a row.
    Rows that share an id lie in one shard; NULL ids lie in the first.
    """
    firsts = shard_rows(docs, shards).where("shard > 0").groupBy("shard").agg(F.min("doc_id").alias("first"))
    cuts = [r for r in firsts.collect() if r["first"] is not None]
    passed = [F.when(F.col("doc_id") >= F.lit(r["first"]), F.lit(r["shard"])) for r in cuts]
    return docs.withColumn(name, F.array_max(F.array(F.lit(0), *passed)))


def document_shards(spark: SparkSession, base: str, shards: int = 24) -> DataFrame:
    """Every document's shard, when the corpus is cut into ``shards`` parts of near equal bytes."""
    rows = shard_rows(load(spark, base, "documents"), shards)
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
