"""Streaming order ingest and daily revenue per state on Structured Streaming.

Both jobs read ``;``-separated order files from a folder as they arrive, keep their
progress in a checkpoint folder and can be stopped and restarted at any time: the file
source and the checkpoint make every file count once, and a streaming de-duplication on
``id_pedido`` (its state kept in the checkpoint) makes a repeated order count once, however
late it arrives. There is no watermark, because late orders must never be dropped; the
de-duplication state therefore holds every order id (use the RocksDB state store).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.dates import utc_date
from vitrine.functions.money import MONEY, line_total
from vitrine.sources import schemas
from vitrine.sources.versions import write_version


def order_file_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New order files under ``source`` as a stream, typed by the declared schema."""
    reader = spark.readStream.schema(schemas.ORDERS).option("sep", ";").option("header", True)
    reader = reader.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(source)


def distinct_order_stream(orders: DataFrame) -> DataFrame:
    """Drop orders whose id was already seen in this or any earlier batch."""
    return orders.dropDuplicates(["id_pedido"])


def start_orders_ingest(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each new distinct order, with UTC order date and exact total, to the Parquet ``table``.

    The file sink commits each batch atomically in its metadata log, so readers of ``table``
    see every order exactly once even after a failure between batches.
    """
    rows = distinct_order_stream(order_file_stream(spark, source)).select(
        *schemas.ORDERS.fieldNames(), utc_date("data_criacao").alias("order_date"), line_total().alias("total")
    )
    writer = rows.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.outputMode("append").start()


def start_revenue_by_state(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain daily revenue and order counts per state in the Parquet ``table``.

    Aggregates live in the checkpoint's state store; each batch writes the complete aggregate
    as a version of its own (read it with ``vitrine.sources.versions.read_latest``), so a late
    order updates its own day, a replayed batch replaces itself, and readers always find a table. The result has one row per (state, day), so its size
    follows the calendar, not the number of orders.
    """
    orders = distinct_order_stream(order_file_stream(spark, source))
    orders = orders.where(F.col("uf").isNotNull() & F.col("data_criacao").isNotNull())
    daily = orders.groupBy("uf", utc_date("data_criacao").alias("dia")).agg(
        F.count(F.lit(1)).alias("pedidos"), F.sum(line_total()).cast(MONEY).alias("receita")
    )

    def replace_table(batch: DataFrame, epoch_id: int) -> None:
        write_version(batch, table, epoch_id)

    writer = daily.writeStream.outputMode("complete").foreachBatch(replace_table).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
