"""Streaming fraud alerts: one alert per failed payment marked as fraud, enriched with the
order's customer and state.

Payment events arrive as JSON Lines files. A streaming de-duplication on the payment key
(state in the checkpoint) makes a re-delivered event raise no second alert, across batches
and restarts. Each batch picks its orders out of the static orders table, which is scanned
but never shuffled; a payment whose order is unknown still alerts, with NULL customer and
state. Late events are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.sources import schemas
from vitrine.sources.versions import read_all, write_version


def payment_event_stream(spark: SparkSession, source: str) -> DataFrame:
    return spark.readStream.schema(schemas.PAYMENTS).option("recursiveFileLookup", True).json(source)


def risky_payments(payments: DataFrame) -> DataFrame:
    """Failed payments marked as fraud, each once, from a stream or a table of payments."""
    risky = payments.where((F.col("status") == F.lit(False)) & (F.col("avaliacao_fraude.fraude") == F.lit(True)))
    alert = risky.select("id_pedido", "data_processamento", "valor_pagamento", F.col("avaliacao_fraude.score").alias("score"))
    return alert.dropDuplicates(["id_pedido", "data_processamento"])


def with_orders(alerts: DataFrame, orders: DataFrame, broadcast_ids: int = 1_000_000) -> DataFrame:
    """``alerts`` with customer and state of their orders.

    Up to ``broadcast_ids`` order ids are sent to where the orders are read, so that only
    matching orders travel; with more, orders are shuffled.
    """
    ids = alerts.select("id_pedido").distinct()
    few = ids.limit(broadcast_ids + 1).count() <= broadcast_ids
    named = orders.select("id_pedido", "id_cliente", "uf").join(F.broadcast(ids) if few else ids, "id_pedido", "left_semi")
    return alerts.join(named.distinct(), "id_pedido", "left").select(*alerts.columns, "id_cliente", "uf")


def start_fraud_alerts(
    spark: SparkSession, source: str, orders: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append alerts to ``sink``, to be read with :func:`read_alerts`; progress and seen payments
    live in ``checkpoint``. A batch repeated after a failure replaces itself."""

    def append(batch: DataFrame, number: int) -> None:
        batch = batch.persist()  # read twice: for its order ids and for itself
        write_version(with_orders(batch, orders), sink, number)
        batch.unpersist()

    alerts = risky_payments(payment_event_stream(spark, source))
    writer = alerts.writeStream.outputMode("append").foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return read_all(spark, sink)
