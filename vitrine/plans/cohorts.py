"""Customer groups for campaigns: retention by month of first purchase, and segments by
recency, frequency and spend."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import month_text, utc_date
from vitrine.functions.money import MONEY
from vitrine.plans._common import distinct_orders, with_total
from vitrine.session import shared_dir
from vitrine.sources.tables import load


def retention(pedidos: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: customers of the cohort, and how many of
    them ordered in that month. Copies of an order change nothing."""
    day = utc_date("data_criacao")
    orders = pedidos.where(F.col("id_cliente").isNotNull() & F.col("data_criacao").isNotNull())
    active = orders.select("id_cliente", (F.year(day) * 12 + F.month(day) - 1).alias("_month")).distinct()
    first = active.groupBy("id_cliente").agg(F.min("_month").alias("_first"))
    later = active.join(first, "id_cliente").withColumn("meses_depois", F.col("_month") - F.col("_first"))
    counts = later.groupBy("_first", "meses_depois").agg(F.count(F.lit(1)).alias("ativos"))
    # One row per cohort and month: small. Everybody is active in the first month.
    size = F.max(F.when(F.col("meses_depois") == 0, F.col("ativos"))).over(Window.partitionBy("_first"))
    month = month_text(F.make_date(F.floor(F.col("_first") / 12).cast("int"), F.col("_first") % 12 + 1, F.lit(1)))
    return counts.select(
        month.alias("coorte"), "meses_depois", size.alias("clientes"), "ativos", (F.col("ativos") / size).alias("retencao")
    )


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return retention(load(spark, base, "pedidos"))


COHORT_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT id_cliente, date_trunc('month', CAST(timezone('UTC', data_criacao) AS DATE)) AS m
           FROM pedidos WHERE id_cliente IS NOT NULL AND data_criacao IS NOT NULL),
f AS (SELECT id_cliente, min(m) AS f FROM o GROUP BY 1),
n AS (SELECT f, count(*) AS clientes FROM f GROUP BY 1)
SELECT strftime(f.f, '%Y-%m') AS coorte, CAST(date_diff('month', f.f, o.m) AS INT) AS meses_depois, n.clientes,
       count(*) AS ativos, count(*) / n.clientes AS retencao
FROM o JOIN f USING (id_cliente) JOIN n ON n.f = f.f GROUP BY f.f, o.m, n.clientes
"""


def customer_measures(pedidos: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer: days since the latest order, number of orders, and spend."""
    orders = with_total(distinct_orders(pedidos, ["id_cliente", "data_criacao", "valor_unitario", "quantidade"]))
    orders = orders.where(F.col("id_cliente").isNotNull() & F.col("data_criacao").isNotNull())
    return orders.groupBy("id_cliente").agg(
        F.datediff(F.lit(as_of), F.max(utc_date("data_criacao"))).alias("recencia"),
        F.count(F.lit(1)).alias("frequencia"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(MONEY).alias("gasto"),
    )


def segments(pedidos: DataFrame, as_of: dt.date = dt.date(2026, 1, 1), groups: int = 4, seed: int = 1) -> DataFrame:
    """Each customer's measures and ``segmento``, from 1 for the segment that spends most.

    The measures are put on a log scale and standardised, then clustered by k-means, which
    passes over all customers in parallel and sends only cluster centres to the driver.
    """
    shared_dir(pedidos.sparkSession)
    people = customer_measures(pedidos, as_of).checkpoint()  # read by every pass below
    names = ["recencia", "frequencia", "gasto"]
    logs = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"_{c}") for c in names]
    vectors = VectorAssembler(inputCols=[f"_{c}" for c in names], outputCol="_raw").transform(people.select("*", *logs))
    if vectors.isEmpty():
        return people.withColumn("segmento", F.lit(None).cast("int"))
    scaled = StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True).fit(vectors).transform(vectors)
    model = KMeans(k=groups, seed=seed, maxIter=100, tol=1e-6, featuresCol="_scaled", predictionCol="_cluster").fit(scaled)
    grouped = model.transform(scaled).select("id_cliente", *names, "_cluster")
    # One row per segment.
    means = grouped.groupBy("_cluster").agg(F.avg("gasto").alias("_mean"))
    ranks = means.select("_cluster", F.row_number().over(Window.orderBy(F.col("_mean").desc(), "_cluster")).alias("segmento"))
    return grouped.join(F.broadcast(ranks), "_cluster").select("id_cliente", *names, "segmento")


def customer_segments(spark: SparkSession, base: str) -> DataFrame:
    return segments(load(spark, base, "pedidos"))
