"""Merging batches of payment events into a table with one row per order.

The table keeps the distinct payments of each order, from which its summary follows: amount
paid, number of payments, latest processing time and status, and whether any payment was
flagged as fraud. Payments are merged by order id, so one that is already there changes
nothing, and batches may come repeatedly and in any order.

A batch is added beside the table and merged on reading (see ``vitrine.sources.changes``); a
batch that fails leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.money import MONEY
from vitrine.sources.changes import add_changes, next_number, read_changes


def payments_by_order(events: DataFrame) -> DataFrame:
    """``id_pedido`` and its distinct payments, oldest first."""
    payment = F.struct(
        F.col("data_processamento").alias("processed"), F.col("valor_pagamento").alias("amount"), "status",
        F.col("avaliacao_fraude.fraude").alias("fraud"),
    )
    return events.groupBy("id_pedido").agg(F.sort_array(F.collect_set(payment)).alias("payments"))


def merge_payments(rows: DataFrame) -> DataFrame:
    """One row per order with the distinct payments of all its rows."""
    payments = F.sort_array(F.array_distinct(F.flatten(F.collect_list("payments"))))
    return rows.groupBy("id_pedido").agg(payments.alias("payments"), F.max("batch").alias("batch"))


def summarised(orders: DataFrame) -> DataFrame:
    """The summary of each order's payments."""
    latest = F.element_at("payments", -1)
    amount = F.aggregate("payments", F.lit(0).cast(MONEY), lambda total, p: (total + F.coalesce(p["amount"], F.lit(0))).cast(MONEY))
    return orders.select(
        "id_pedido", amount.alias("amount_paid"), F.size("payments").cast("long").alias("payments"),
        latest["processed"].alias("last_processed"), latest["status"].alias("last_status"),
        F.array_max("payments.fraud").alias("any_fraud"),
    )


def merge_payment_batch(spark: SparkSession, batch: DataFrame, table: str, every: int = 16) -> None:
    """Merge one batch of payment events into the per-order table at ``table``, which is
    rewritten only with every ``every``-th batch."""
    add_changes(payments_by_order(batch), table, next_number(spark, table), merge_payments, every)


def payment_table(spark: SparkSession, table: str) -> DataFrame:
    """The table with all complete batches, one row per order."""
    return summarised(read_changes(spark, table, merge_payments))
