"""Orders left unpaid after a grace period, kept up to date as orders and payments stream in.

One query reads both streams and keeps, for every order id, the order and its first payment,
whichever arrives first. A micro-batch passes on only the orders that it changed; the list is
put together from these changes on reading, and orders that were paid in time leave it (see
``vitrine.sources.changes``). So no batch reads or rewrites what grows with the shop's
history, and a payment that was made in time but arrives late takes its order off the list.

The state holds every order id, since late payments must never be dropped (use the RocksDB
state store).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.money import line_total
from vitrine.sources.changes import add_changes, read_changes
from vitrine.streaming.fraud_alerts import payment_event_stream
from vitrine.streaming.orders import order_file_stream


def order_states(orders: DataFrame, payments: DataFrame, hours: int = 72) -> DataFrame:
    """Per order id: the order, when its payment is due, and its first and last payment times.

    Orders and payments may be streams or tables; either side may be missing for an id.
    """
    due = F.col("data_criacao") + F.expr(f"INTERVAL {int(hours)} HOURS")
    order = F.struct("id_cliente", "data_criacao", due.alias("prazo"), line_total().alias("valor_total"))
    placed = orders.select("id_pedido", order.alias("order"))
    paid = payments.select("id_pedido", "data_processamento")
    rows = placed.withColumn("paid", F.lit(None).cast("timestamp")).unionByName(
        paid.select("id_pedido", F.lit(None).cast(placed.schema["order"].dataType).alias("order"), F.col("data_processamento").alias("paid"))
    )
    return rows.groupBy("id_pedido").agg(F.max("order").alias("order"), F.min("paid").alias("first_paid"), F.max("paid").alias("last_paid"))


def merge_states(rows: DataFrame) -> DataFrame:
    """The latest state of each order that still lacks a payment in time, and of those with the
    newest payment, which tells how far time has come."""
    state = F.struct("order", "first_paid", "last_paid")
    latest = rows.groupBy("id_pedido").agg(F.max_by(state, "batch").alias("state"), F.max("batch").alias("batch"))
    latest = latest.select("id_pedido", "state.*", "batch")
    newest = F.broadcast(rows.agg(F.max("last_paid").alias("_newest")))  # one row
    unpaid = F.col("order.prazo").isNotNull() & (F.col("first_paid").isNull() | (F.col("first_paid") > F.col("order.prazo")))
    return latest.join(newest, unpaid | (F.col("last_paid") == F.col("_newest"))).drop("_newest")


def overdue(states: DataFrame) -> DataFrame:
    """Orders without a payment up to ``prazo``, if that time has passed by the newest payment."""
    newest = F.broadcast(states.agg(F.max("last_paid").alias("_newest")))  # one row
    late = F.col("first_paid").isNull() | (F.col("first_paid") > F.col("order.prazo"))
    return states.where(late).join(newest, F.col("order.prazo") <= F.col("_newest")).select("id_pedido", "order.*")


def unpaid_orders(orders: DataFrame, payments: DataFrame, hours: int = 72) -> DataFrame:
    """The list from whole tables of orders and payments. Orders without a date are left out."""
    return overdue(order_states(orders, payments, hours))


def start_unpaid_orders(
    spark: SparkSession, orders: str, payments: str, table: str, checkpoint: str, hours: int = 72, available_now: bool = True
) -> StreamingQuery:
    """Keep the list at ``table`` up to date with the files that arrive in the folders ``orders``
    and ``payments``; read it with :func:`read_unpaid_orders`."""
    states = order_states(order_file_stream(spark, orders), payment_event_stream(spark, payments), hours)
    writer = states.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, number: add_changes(batch, table, number, merge_states))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_unpaid_orders(spark: SparkSession, table: str) -> DataFrame:
    return overdue(read_changes(spark, table, merge_states))
