"""Per-customer and per-state order histories: first and latest orders, gaps, moving and running sums.

One customer can hold a tenth of all orders and one state over a quarter, so nothing here
windows over a whole customer or state. Single-row picks are aggregates of ordered
structs; sequence measures split each key's history into (key, time bucket) partitions and
carry values across buckets through small per-bucket tables (see
``vitrine.operators.sequences``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_date
from vitrine.functions.money import MONEY
from vitrine.operators.joins import join_per_key
from vitrine.operators.ranking import pick_per_key
from vitrine.operators.sequences import DAY, bucketed, moving_mean, neighbour_days, running_sum
from vitrine.plans._common import distinct_orders, not_null, with_total
from vitrine.sources.tables import load

_DAY_SQL = "CAST(timezone('UTC', data_criacao) AS DATE)"


def first_purchases(pedidos: DataFrame) -> DataFrame:
    """Per (customer, product): the earliest order (ties by smallest id) and the number of orders."""
    orders = distinct_orders(pedidos, ["id_cliente", "produto", "data_criacao", "quantidade", "valor_unitario"])
    orders = orders.where(not_null("id_cliente", "produto", "data_criacao"))
    first = pick_per_key(
        orders,
        key=["id_cliente", "produto"],
        order=["data_criacao", "id_pedido"],
        carry=["quantidade", "valor_unitario"],
        latest=False,
        count_as="compras",
    )
    return first.select("id_cliente", "produto", "id_pedido", "data_criacao", "quantidade", "valor_unitario", "compras")


def first_purchase_per_product(spark: SparkSession, base: str) -> DataFrame:
    return first_purchases(load(spark, base, "pedidos"))


FIRST_PURCHASE_PER_PRODUCT_SQL = """
WITH o AS (SELECT DISTINCT * FROM pedidos
           WHERE id_cliente IS NOT NULL AND produto IS NOT NULL AND data_criacao IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY id_cliente, produto ORDER BY data_criacao, id_pedido) AS rn,
             count(*) OVER (PARTITION BY id_cliente, produto) AS compras FROM o)
SELECT id_cliente, produto, id_pedido, data_criacao, quantidade, valor_unitario, compras FROM r WHERE rn = 1
"""


def latest_orders(pedidos: DataFrame) -> DataFrame:
    """Each customer's most recent order (ties by greatest id) with its value.

    Copies carry identical values, so the maximum needs no deduplication first.
    """
    orders = pedidos.where(not_null("id_cliente", "data_criacao"))
    latest = pick_per_key(
        orders,
        key=["id_cliente"],
        order=["data_criacao", "id_pedido"],
        carry=["produto", "valor_unitario", "quantidade"],
        latest=True,
    )
    return with_total(latest).select("id_cliente", "id_pedido", "data_criacao", "produto", "total")


def latest_order_per_customer(spark: SparkSession, base: str) -> DataFrame:
    return latest_orders(load(spark, base, "pedidos"))


LATEST_ORDER_PER_CUSTOMER_SQL = """
WITH o AS (SELECT DISTINCT * FROM pedidos WHERE id_cliente IS NOT NULL AND data_criacao IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY id_cliente ORDER BY data_criacao DESC, id_pedido DESC) AS rn FROM o)
SELECT id_cliente, id_pedido, data_criacao, produto,
       CAST(valor_unitario * quantidade AS DECIMAL(38,2)) AS total
FROM r WHERE rn = 1
"""


def _dated_orders(pedidos: DataFrame, extra: list[str]) -> DataFrame:
    """Distinct orders with non-NULL customer and time, in (customer, bucket) partitions."""
    cols = ["id_pedido", "id_cliente", "data_criacao", *extra]
    return bucketed(pedidos.select(*cols), "id_cliente", "data_criacao", "id_pedido")


def purchase_gap_table(pedidos: DataFrame) -> DataFrame:
    """Per order: previous and next order dates of the customer, the days between, churn flag."""
    orders = neighbour_days(_dated_orders(pedidos, []), "id_cliente", "data_criacao", "id_pedido")
    return orders.select(
        "id_cliente",
        "id_pedido",
        F.col(DAY).alias("data_pedido"),
        F.col("_prev_day").alias("data_anterior"),
        F.datediff(DAY, "_prev_day").alias("dias_desde_ultimo"),
        F.col("_next_day").alias("data_proxima"),
        F.datediff("_next_day", DAY).alias("dias_ate_proximo"),
        F.col("_next_day").isNull().alias("risco_churn"),
    )


def purchase_gaps(spark: SparkSession, base: str) -> DataFrame:
    return purchase_gap_table(load(spark, base, "pedidos"))


PURCHASE_GAPS_SQL = f"""
WITH o AS (SELECT DISTINCT id_pedido, id_cliente, data_criacao FROM pedidos
           WHERE id_cliente IS NOT NULL AND data_criacao IS NOT NULL),
s AS (SELECT id_cliente, id_pedido, {_DAY_SQL} AS data_pedido,
             lag({_DAY_SQL}) OVER w AS data_anterior, lead({_DAY_SQL}) OVER w AS data_proxima
      FROM o WINDOW w AS (PARTITION BY id_cliente ORDER BY data_criacao, id_pedido))
SELECT id_cliente, id_pedido, data_pedido, data_anterior,
       CAST(data_pedido - data_anterior AS INTEGER) AS dias_desde_ultimo, data_proxima,
       CAST(data_proxima - data_pedido AS INTEGER) AS dias_ate_proximo, data_proxima IS NULL AS risco_churn
FROM s
"""


def purchase_intervals(pedidos: DataFrame) -> DataFrame:
    """Per customer: number of orders and mean days between consecutive orders.

    The mean of consecutive gaps telescopes to (last date - first date) / (orders - 1), so a
    plain aggregate replaces a window over the customer's whole history.
    """
    orders = distinct_orders(pedidos, ["id_cliente", "data_criacao"]).where(not_null("id_cliente", "data_criacao"))
    orders = orders.withColumn("_d", utc_date("data_criacao"))
    agg = orders.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("pedidos"), F.min("_d").alias("_first"), F.max("_d").alias("_last")
    )
    mean = F.when(F.col("pedidos") > 1, F.datediff("_last", "_first") / (F.col("pedidos") - 1))
    return agg.select("id_cliente", "pedidos", mean.cast("double").alias("intervalo_medio"))


def mean_purchase_interval(spark: SparkSession, base: str) -> DataFrame:
    return purchase_intervals(load(spark, base, "pedidos"))


MEAN_PURCHASE_INTERVAL_SQL = f"""
WITH o AS (SELECT DISTINCT id_pedido, id_cliente, data_criacao FROM pedidos
           WHERE id_cliente IS NOT NULL AND data_criacao IS NOT NULL),
g AS (SELECT id_cliente, {_DAY_SQL} - lag({_DAY_SQL}) OVER (PARTITION BY id_cliente ORDER BY data_criacao, id_pedido) AS gap
      FROM o)
SELECT id_cliente, count(*) AS pedidos, CAST(avg(gap) AS DOUBLE) AS intervalo_medio FROM g GROUP BY id_cliente
"""


def moving_average_table(pedidos: DataFrame, n: int = 3) -> DataFrame:
    """Per order: mean non-NULL order value over it and the customer's ``n - 1`` previous orders."""
    orders = with_total(_dated_orders(pedidos, ["valor_unitario", "quantidade"]), "valor_total")
    out = moving_mean(orders, "id_cliente", "data_criacao", "id_pedido", "valor_total", n, "media_movel")
    return out.select("id_cliente", "id_pedido", "data_criacao", "valor_total", "media_movel")


def moving_average_spend(spark: SparkSession, base: str) -> DataFrame:
    return moving_average_table(load(spark, base, "pedidos"))


MOVING_AVERAGE_SPEND_SQL = """
WITH o AS (SELECT DISTINCT * FROM pedidos WHERE id_cliente IS NOT NULL AND data_criacao IS NOT NULL),
v AS (SELECT id_cliente, id_pedido, data_criacao, CAST(valor_unitario * quantidade AS DECIMAL(38,2)) AS valor_total FROM o)
SELECT id_cliente, id_pedido, data_criacao, valor_total,
       CAST(avg(valor_total) OVER (PARTITION BY id_cliente ORDER BY data_criacao, id_pedido
                                   ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS media_movel
FROM v
"""


def order_shares(pedidos: DataFrame) -> DataFrame:
    """Each order with its customer's total spend and the order's share of it.

    Customer totals come from a partial aggregate and are joined back by customer; adaptive
    execution splits the join where one customer has a large part of the orders.
    """
    orders = with_total(distinct_orders(pedidos, ["id_cliente", "valor_unitario", "quantidade"]), "valor_total")
    orders = orders.where(F.col("id_cliente").isNotNull())
    joined = join_per_key(orders, orders.groupBy("id_cliente").agg(F.sum("valor_total").alias("_total")), "id_cliente")
    joined = joined.withColumn("total_cliente", F.col("_total").cast(MONEY))
    share = F.when(
        F.col("total_cliente") != 0, F.col("valor_total").cast("double") / F.col("total_cliente").cast("double")
    )
    return joined.select("id_cliente", "id_pedido", "valor_total", "total_cliente", share.alias("participacao"))


def order_share_of_customer(spark: SparkSession, base: str) -> DataFrame:
    return order_shares(load(spark, base, "pedidos"))


ORDER_SHARE_OF_CUSTOMER_SQL = """
WITH o AS (SELECT DISTINCT * FROM pedidos WHERE id_cliente IS NOT NULL),
v AS (SELECT id_cliente, id_pedido, CAST(valor_unitario * quantidade AS DECIMAL(38,2)) AS valor_total FROM o),
t AS (SELECT *, CAST(sum(valor_total) OVER (PARTITION BY id_cliente) AS DECIMAL(38,2)) AS total_cliente FROM v)
SELECT id_cliente, id_pedido, valor_total, total_cliente,
       CASE WHEN total_cliente <> 0 THEN CAST(valor_total AS DOUBLE) / CAST(total_cliente AS DOUBLE) END AS participacao
FROM t
"""


def buyers_in_both_years(pedidos: DataFrame, first_year: int = 2024, second_year: int = 2025) -> DataFrame:
    """Customers with at least one order in each of two years (UTC dates); copies change nothing."""
    year = F.year(utc_date("data_criacao"))
    orders = pedidos.select("id_cliente", year.alias("_y")).where(
        F.col("id_cliente").isNotNull() & F.col("_y").isin(first_year, second_year)
    )
    flags = orders.groupBy("id_cliente").agg(
        F.max(F.col("_y") == first_year).alias("_a"), F.max(F.col("_y") == second_year).alias("_b")
    )
    return flags.where(F.col("_a") & F.col("_b")).select("id_cliente")


def repeat_buyers_across_years(spark: SparkSession, base: str) -> DataFrame:
    return buyers_in_both_years(load(spark, base, "pedidos"))


REPEAT_BUYERS_ACROSS_YEARS_SQL = f"""
SELECT id_cliente FROM pedidos WHERE id_cliente IS NOT NULL AND year({_DAY_SQL}) = 2024
INTERSECT
SELECT id_cliente FROM pedidos WHERE id_cliente IS NOT NULL AND year({_DAY_SQL}) = 2025
"""


def cumulative_revenue(pedidos: DataFrame) -> DataFrame:
    """Running revenue per state along (time, order id), one row per order.

    Distinct orders are sorted and cut into buckets of about equal size; the running window
    inside a bucket and the join with earlier buckets' totals reuse them, so a state with a
    third of all orders is spread over many tasks.
    """
    cols = ["id_pedido", "uf", "data_criacao", "valor_unitario", "quantidade"]
    orders = with_total(bucketed(pedidos.select(*cols), "uf", "data_criacao", "id_pedido"), "valor_pedido")
    out = running_sum(orders, "uf", "data_criacao", "id_pedido", "valor_pedido", "receita_acumulada_uf")
    return out.select("uf", "id_pedido", "data_criacao", "valor_pedido", "receita_acumulada_uf")


def cumulative_revenue_by_state(spark: SparkSession, base: str) -> DataFrame:
    return cumulative_revenue(load(spark, base, "pedidos"))


CUMULATIVE_REVENUE_BY_STATE_SQL = """
WITH o AS (SELECT DISTINCT * FROM pedidos WHERE uf IS NOT NULL AND data_criacao IS NOT NULL),
v AS (SELECT uf, id_pedido, data_criacao, CAST(valor_unitario * quantidade AS DECIMAL(38,2)) AS valor_pedido FROM o)
SELECT uf, id_pedido, data_criacao, valor_pedido,
       CAST(sum(valor_pedido) OVER (PARTITION BY uf ORDER BY data_criacao, id_pedido
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS receita_acumulada_uf
FROM v
"""
