"""How many different customers buy, over any range of days.

Each day leaves one small sketch of its customers. Sketches of several days join without
counting anybody twice, so no question about days needs the orders again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_date
from vitrine.session import run_dir
from vitrine.sources.tables import load

# Logarithm of a sketch's size; 13 gives a standard error of 1.2% in 8 KB.
SKETCH_BITS = 13


def add_days(pedidos: DataFrame, table: str) -> None:
    """Write the summaries of the days that ``pedidos`` covers, replacing those of these days alone.

    Orders without customer or time are left out. Each day must be given whole.
    """
    days = pedidos.where(F.col("id_cliente").isNotNull()).groupBy(utc_date("data_criacao").alias("dia"))
    summaries = days.agg(F.hll_sketch_agg("id_cliente", SKETCH_BITS).alias("resumo")).where("dia IS NOT NULL")
    writer = summaries.repartition("dia").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("dia").parquet(table)


def read_days(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema("resumo binary, dia date").parquet(table)


def customers_between(days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row with ``clientes``, the estimated number of different customers from ``first`` to ``last``."""
    total = F.hll_sketch_estimate(F.hll_union_agg("resumo"))
    return days.where(F.col("dia").between(first, last)).agg(F.coalesce(total, F.lit(0)).alias("clientes"))


def rolling_customers(days: DataFrame, lengths: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For each day, the estimated customers of the last so many days, as ``clientes_<length>``."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(lengths) - 1))).alias("_ago")
    spread = days.select("dia", "resumo", ahead).withColumn("dia", F.date_add("dia", F.col("_ago")))
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_ago") < n, F.col("resumo")))).alias(f"clientes_{n}") for n in lengths]
    return spread.groupBy("dia").agg(F.min("_ago").alias("_ago"), *counts).where("_ago = 0").drop("_ago")


def active_customers(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    table = table or run_dir(spark, "active_customers")
    add_days(load(spark, base, "pedidos"), table)
    return rolling_customers(read_days(spark, table))
