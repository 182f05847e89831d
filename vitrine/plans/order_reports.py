"""Order rankings, tiers, regional and monthly reshapes, and repeatable samples."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vitrine.functions.dates import utc_date
from vitrine.functions.money import MONEY
from vitrine.operators.ranking import global_positions, top_dense_per_group, top_n
from vitrine.operators.reshape import pivot_fixed, transpose_measures, unpivot_columns
from vitrine.operators.sampling import key_uniform, sample_fraction
from vitrine.plans._common import ORDER_COLUMNS, distinct_orders, not_null, with_total
from vitrine.sources.tables import load

_UTC = dt.timezone.utc
_ORDERS_SQL = "(SELECT DISTINCT * FROM pedidos)"
_TOTAL_SQL = "CAST(valor_unitario * quantidade AS DECIMAL(38,2))"
_DAY_SQL = "CAST(timezone('UTC', data_criacao) AS DATE)"

# Brazilian states by region (IBGE macro-regions).
REGIONS = {
    "Norte": ["AC", "AP", "AM", "PA", "RO", "RR", "TO"],
    "Nordeste": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "Centro-Oeste": ["DF", "GO", "MT", "MS"],
    "Sudeste": ["ES", "MG", "RJ", "SP"],
    "Sul": ["PR", "RS", "SC"],
}
# The 27 state codes in alphabetical order.
STATES = sorted(uf for ufs in REGIONS.values() for uf in ufs)


def utc_days_between(ts: str, start: dt.date, end: dt.date):
    """Rows whose UTC date of ``ts`` is in [start, end], as a timestamp range the scan can prune on."""
    lo = dt.datetime(start.year, start.month, start.day, tzinfo=_UTC)
    hi = dt.datetime(end.year, end.month, end.day, tzinfo=_UTC) + dt.timedelta(days=1)
    return (F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi))


def utc_month(ts: str, year: int, month: int):
    start = dt.date(year, month, 1)
    end = (dt.date(year + month // 12, month % 12 + 1, 1)) - dt.timedelta(days=1)
    return utc_days_between(ts, start, end)


def utc_year(ts: str, year: int):
    return utc_days_between(ts, dt.date(year, 1, 1), dt.date(year, 12, 31))


def top_products(pedidos: DataFrame, n: int = 3) -> DataFrame:
    """Products in each state's top ``n`` revenue positions; equal revenues share a position."""
    orders = with_total(distinct_orders(pedidos, ["uf", "produto", "valor_unitario", "quantidade"]))
    orders = orders.where(not_null("uf", "produto", "total"))
    revenue = orders.groupBy("uf", "produto").agg(F.sum("total").cast(MONEY).alias("receita_total"))
    ranked = top_dense_per_group(revenue, ["uf"], "receita_total", n, "posicao")
    return ranked.withColumn("posicao", F.col("posicao").cast("int"))


def top_products_by_state(spark: SparkSession, base: str) -> DataFrame:
    return top_products(load(spark, base, "pedidos"))


TOP_PRODUCTS_BY_STATE_SQL = f"""
WITH r AS (SELECT uf, produto, CAST(sum({_TOTAL_SQL}) AS DECIMAL(38,2)) AS receita_total
           FROM {_ORDERS_SQL} WHERE uf IS NOT NULL AND produto IS NOT NULL AND {_TOTAL_SQL} IS NOT NULL
           GROUP BY uf, produto),
k AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY uf ORDER BY receita_total DESC) AS INTEGER) AS posicao FROM r)
SELECT * FROM k WHERE posicao <= 3
"""


def top_orders_in_range(
    pedidos: DataFrame, start: dt.date = dt.date(2025, 12, 1), end: dt.date = dt.date(2025, 12, 2), n: int = 3
) -> DataFrame:
    """Each state's orders with the ``n`` highest values in a UTC date range, with rank and dense rank."""
    orders = pedidos.where(utc_days_between("data_criacao", start, end))
    orders = with_total(distinct_orders(orders, ["uf", "produto", "valor_unitario", "quantidade", "id_cliente"]), "valor_total")
    orders = orders.where(not_null("uf", "valor_total"))
    w = Window.partitionBy("uf").orderBy(F.col("valor_total").desc())
    ranked = orders.withColumn("rank", F.rank().over(w).cast("int")).withColumn(
        "dense_rank", F.dense_rank().over(w).cast("int")
    )
    return ranked.where(F.col("dense_rank") <= n).select(
        "uf", "id_pedido", "produto", "valor_total", "rank", "dense_rank", "id_cliente"
    )


def top_orders_per_state_in_range(spark: SparkSession, base: str) -> DataFrame:
    return top_orders_in_range(load(spark, base, "pedidos"))


TOP_ORDERS_PER_STATE_IN_RANGE_SQL = f"""
WITH o AS (SELECT uf, id_pedido, produto, {_TOTAL_SQL} AS valor_total, id_cliente FROM {_ORDERS_SQL}
           WHERE {_DAY_SQL} BETWEEN DATE '2025-12-01' AND DATE '2025-12-02'
             AND uf IS NOT NULL AND {_TOTAL_SQL} IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY uf ORDER BY valor_total DESC) AS INTEGER) AS rank,
             CAST(dense_rank() OVER (PARTITION BY uf ORDER BY valor_total DESC) AS INTEGER) AS dense_rank FROM o)
SELECT uf, id_pedido, produto, valor_total, rank, dense_rank, id_cliente FROM r WHERE dense_rank <= 3
"""


def largest_orders(pedidos: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` orders of largest value (ties by id), with their 1-based position."""
    orders = with_total(distinct_orders(pedidos, ["produto", "uf", "id_cliente", "valor_unitario", "quantidade"]), "valor_total")
    orders = orders.where(F.col("valor_total").isNotNull())
    top = top_n(orders, [F.col("valor_total").desc(), F.col("id_pedido").asc()], n, "posicao")
    return top.select(F.col("posicao").cast("int"), "id_pedido", "produto", "uf", "id_cliente", "valor_total")


def top_orders_overall(spark: SparkSession, base: str) -> DataFrame:
    return largest_orders(load(spark, base, "pedidos"))


TOP_ORDERS_OVERALL_SQL = f"""
WITH o AS (SELECT id_pedido, produto, uf, id_cliente, {_TOTAL_SQL} AS valor_total FROM {_ORDERS_SQL}
           WHERE {_TOTAL_SQL} IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY valor_total DESC, id_pedido) AS INTEGER) AS posicao,
       id_pedido, produto, uf, id_cliente, valor_total
FROM o ORDER BY valor_total DESC, id_pedido LIMIT 10
"""


def orders_in_sort_order(pedidos: DataFrame) -> DataFrame:
    """All orders sorted by state (NULL first), value descending (NULL last), id; with positions."""
    orders = with_total(distinct_orders(pedidos, ["uf", "valor_unitario", "quantidade"]), "valor_total")
    order = [F.col("uf").asc_nulls_first(), F.col("valor_total").desc_nulls_last(), F.col("id_pedido").asc()]
    ranked = global_positions(orders.select("id_pedido", "uf", "valor_total"), order, "posicao")
    return ranked.select("posicao", "id_pedido", "uf", "valor_total")


def sorted_orders(spark: SparkSession, base: str) -> DataFrame:
    return orders_in_sort_order(load(spark, base, "pedidos"))


SORTED_ORDERS_SQL = f"""
WITH o AS (SELECT id_pedido, uf, {_TOTAL_SQL} AS valor_total FROM {_ORDERS_SQL})
SELECT row_number() OVER (ORDER BY uf ASC NULLS FIRST, valor_total DESC NULLS LAST, id_pedido) AS posicao,
       id_pedido, uf, valor_total
FROM o
"""


def best_sellers(pedidos: DataFrame, year: int = 2025, month: int = 3) -> DataFrame:
    """Products with the most units sold in a UTC calendar month; ties all appear."""
    orders = distinct_orders(pedidos.where(utc_month("data_criacao", year, month)), ["produto", "quantidade"])
    units = orders.where(F.col("produto").isNotNull()).groupBy("produto").agg(
        F.sum("quantidade").cast("long").alias("unidades")
    )
    top = units.agg(F.max("unidades").alias("_max"))
    return units.join(F.broadcast(top), F.col("unidades") == F.col("_max")).select("produto", "unidades")


def best_seller_of_month(spark: SparkSession, base: str) -> DataFrame:
    return best_sellers(load(spark, base, "pedidos"))


BEST_SELLER_OF_MONTH_SQL = f"""
WITH u AS (SELECT produto, CAST(sum(quantidade) AS BIGINT) AS unidades FROM {_ORDERS_SQL}
           WHERE strftime({_DAY_SQL}, '%Y-%m') = '2025-03' AND produto IS NOT NULL GROUP BY produto)
SELECT produto, unidades FROM u WHERE unidades = (SELECT max(unidades) FROM u)
"""


def revenue_extreme_products(pedidos: DataFrame, year: int = 2025) -> DataFrame:
    """Products with the highest (maior) and lowest (menor) revenue of a UTC year; ties all appear."""
    orders = with_total(distinct_orders(pedidos.where(utc_year("data_criacao", year)), ["produto", "valor_unitario", "quantidade"]))
    revenue = orders.where(not_null("produto", "total")).groupBy("produto").agg(
        F.sum("total").cast(MONEY).alias("receita")
    )
    bounds = revenue.agg(F.max("receita").alias("_hi"), F.min("receita").alias("_lo"))
    joined = revenue.crossJoin(F.broadcast(bounds))
    high = joined.where(F.col("receita") == F.col("_hi")).select(F.lit("maior").alias("extremo"), "produto", "receita")
    low = joined.where(F.col("receita") == F.col("_lo")).select(F.lit("menor").alias("extremo"), "produto", "receita")
    return high.unionByName(low)


def revenue_extremes(spark: SparkSession, base: str) -> DataFrame:
    return revenue_extreme_products(load(spark, base, "pedidos"))


REVENUE_EXTREMES_SQL = f"""
WITH r AS (SELECT produto, CAST(sum({_TOTAL_SQL}) AS DECIMAL(38,2)) AS receita FROM {_ORDERS_SQL}
           WHERE year({_DAY_SQL}) = 2025 AND produto IS NOT NULL AND {_TOTAL_SQL} IS NOT NULL GROUP BY produto)
SELECT 'maior' AS extremo, produto, receita FROM r WHERE receita = (SELECT max(receita) FROM r)
UNION ALL
SELECT 'menor', produto, receita FROM r WHERE receita = (SELECT min(receita) FROM r)
"""


def states_beating_benchmark(pedidos: DataFrame) -> DataFrame:
    """States whose mean order value exceeds the unweighted mean of all state means.

    The comparison uses the unrounded values; outputs are rounded half up to cents after.
    The benchmark is a one-row aggregate attached to the per-state rows by a cross join with
    that single broadcast row (linear; a scalar subquery would read the orders again).
    """
    orders = with_total(distinct_orders(pedidos, ["uf", "valor_unitario", "quantidade"]))
    orders = orders.where(F.col("uf").isNotNull())
    per_state = orders.groupBy("uf").agg(
        # These types leave 16 decimals to the quotient; DECIMAL(38,2) by a count would leave 6.
        (F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(24,2)") / F.count(F.lit(1)).cast("decimal(13,0)")).alias("_ticket")
    )
    bench = per_state.agg(F.avg("_ticket").alias("_bench"))
    kept = per_state.crossJoin(F.broadcast(bench)).where(F.col("_ticket") > F.col("_bench"))
    return kept.select(
        "uf",
        F.round("_ticket", 2).cast(MONEY).alias("ticket_medio_uf"),
        F.round("_bench", 2).cast(MONEY).alias("media_nacional"),
        F.round(F.col("_ticket") - F.col("_bench"), 2).cast(MONEY).alias("diferenca"),
    )


def states_above_average(spark: SparkSession, base: str) -> DataFrame:
    return states_beating_benchmark(load(spark, base, "pedidos"))


STATES_ABOVE_AVERAGE_SQL = f"""
WITH s AS (SELECT uf, coalesce(sum({_TOTAL_SQL}), 0) / count(*) AS ticket FROM {_ORDERS_SQL}
           WHERE uf IS NOT NULL GROUP BY uf),
b AS (SELECT avg(ticket) AS bench FROM s)
SELECT uf, CAST(round(ticket, 2) AS DECIMAL(38,2)) AS ticket_medio_uf,
       CAST(round(bench, 2) AS DECIMAL(38,2)) AS media_nacional,
       CAST(round(ticket - bench, 2) AS DECIMAL(38,2)) AS diferenca
FROM s, b WHERE ticket > bench
"""


def tiered_orders(pedidos: DataFrame, uf: str = "SP") -> DataFrame:
    """One state's orders as OURO (> 5000), PRATA (2000 to 5000) or BRONZE (< 2000); NULL value, NULL tier."""
    orders = with_total(distinct_orders(pedidos.where(F.col("uf") == uf), ["produto", "valor_unitario", "quantidade"]), "valor_total")
    v = F.col("valor_total")
    tier = F.when(v > 5000, "OURO").when(v >= 2000, "PRATA").when(v < 2000, "BRONZE")
    return orders.select("id_pedido", "produto", "valor_total", tier.alias("categoria_cliente"))


def order_tiers(spark: SparkSession, base: str) -> DataFrame:
    return tiered_orders(load(spark, base, "pedidos"))


ORDER_TIERS_SQL = f"""
SELECT id_pedido, produto, {_TOTAL_SQL} AS valor_total,
       CASE WHEN {_TOTAL_SQL} > 5000 THEN 'OURO' WHEN {_TOTAL_SQL} >= 2000 THEN 'PRATA'
            WHEN {_TOTAL_SQL} < 2000 THEN 'BRONZE' END AS categoria_cliente
FROM {_ORDERS_SQL} WHERE uf = 'SP'
"""


def region_table(spark: SparkSession) -> DataFrame:
    """The 27 state codes with their region, built inline (a fixed, tiny lookup)."""
    rows = [(uf, region) for region, ufs in REGIONS.items() for uf in ufs]
    schema = StructType([StructField("_uf", StringType(), False), StructField("regiao", StringType(), False)])
    return spark.createDataFrame(rows, schema)


def revenue_by_region(spark: SparkSession, pedidos: DataFrame) -> DataFrame:
    """Order count and revenue per region; unknown or NULL states fall into the NULL region.

    The lookup has 27 rows by construction, so broadcasting it is safe at any scale.
    """
    orders = with_total(distinct_orders(pedidos, ["uf", "valor_unitario", "quantidade"]))
    joined = orders.join(F.broadcast(region_table(spark)), F.col("uf") == F.col("_uf"), "left")
    return joined.groupBy("regiao").agg(
        F.count(F.lit(1)).alias("pedidos"), F.sum("total").cast(MONEY).alias("receita")
    )


def orders_by_region(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_region(spark, load(spark, base, "pedidos"))


ORDERS_BY_REGION_SQL = f"""
WITH r(uf, regiao) AS (VALUES {", ".join(f"('{uf}', '{reg}')" for reg, ufs in REGIONS.items() for uf in ufs)})
SELECT r.regiao, count(*) AS pedidos, CAST(sum({_TOTAL_SQL}) AS DECIMAL(38,2)) AS receita
FROM {_ORDERS_SQL} o LEFT JOIN r ON o.uf = r.uf GROUP BY r.regiao
"""

MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]


def monthly_revenue_wide(pedidos: DataFrame, year: int = 2025) -> DataFrame:
    """Revenue per state with one column per month (m01..m12) of a UTC year; empty cells NULL."""
    orders = pedidos.where(utc_year("data_criacao", year) & F.col("uf").isNotNull())
    orders = with_total(distinct_orders(orders, ["uf", "data_criacao", "valor_unitario", "quantidade"]))
    orders = orders.withColumn("_m", F.month(utc_date("data_criacao")))
    wide = pivot_fixed(orders, ["uf"], "_m", list(range(1, 13)), MONTH_COLUMNS, F.sum("total"))
    return wide.select("uf", *[F.col(c).cast(MONEY).alias(c) for c in MONTH_COLUMNS])


def monthly_revenue_pivot(spark: SparkSession, base: str) -> DataFrame:
    return monthly_revenue_wide(load(spark, base, "pedidos"))


MONTHLY_REVENUE_PIVOT_SQL = f"""
WITH o AS (SELECT uf, month({_DAY_SQL}) AS m, {_TOTAL_SQL} AS total FROM {_ORDERS_SQL}
           WHERE year({_DAY_SQL}) = 2025 AND uf IS NOT NULL)
SELECT uf, {", ".join(f"CAST(sum(total) FILTER (WHERE m = {m}) AS DECIMAL(38,2)) AS m{m:02d}" for m in range(1, 13))}
FROM o GROUP BY uf
"""


def monthly_revenue_long(wide: DataFrame) -> DataFrame:
    """The wide monthly table back to one row per state and month; NULL cells stay as rows."""
    return unpivot_columns(wide, ["uf"], MONTH_COLUMNS, "mes", "receita")


def unpivot_monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    return monthly_revenue_long(monthly_revenue_wide(load(spark, base, "pedidos")))


UNPIVOT_MONTHLY_REVENUE_SQL = f"""
WITH w AS ({MONTHLY_REVENUE_PIVOT_SQL})
{" UNION ALL ".join(f"SELECT uf, '{c}' AS mes, {c} AS receita FROM w" for c in MONTH_COLUMNS)}
"""


def state_summary_transposed(pedidos: DataFrame) -> DataFrame:
    """Order count and revenue per state as two rows (key) with one DOUBLE column per state code."""
    orders = with_total(distinct_orders(pedidos.where(F.col("uf").isin(STATES)), ["uf", "valor_unitario", "quantidade"]))
    summary = orders.groupBy("uf").agg(F.count(F.lit(1)).alias("pedidos"), F.sum("total").alias("receita"))
    return transpose_measures(summary, "uf", ["pedidos", "receita"], STATES)


def transpose_state_summary(spark: SparkSession, base: str) -> DataFrame:
    return state_summary_transposed(load(spark, base, "pedidos"))


TRANSPOSE_STATE_SUMMARY_SQL = f"""
WITH o AS (SELECT uf, {_TOTAL_SQL} AS total FROM {_ORDERS_SQL} WHERE uf IN ({", ".join(f"'{s}'" for s in STATES)}))
SELECT 'pedidos' AS key, {", ".join(f"CAST(nullif(count(*) FILTER (WHERE uf = '{s}'), 0) AS DOUBLE) AS {s}" for s in STATES)} FROM o
UNION ALL
SELECT 'receita', {", ".join(f"CAST(sum(total) FILTER (WHERE uf = '{s}') AS DOUBLE)" for s in STATES)} FROM o
"""


def orders_fraction_sample(pedidos: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each distinct order kept with probability ``fraction``, decided by its id and the seed.

    The decision is made before removing copies (copies share the id), so only the sample
    is shuffled.
    """
    sampled = sample_fraction(pedidos, "id_pedido", fraction, seed)
    return distinct_orders(sampled).select(*ORDER_COLUMNS)


def sample_orders_fraction(spark: SparkSession, base: str) -> DataFrame:
    return orders_fraction_sample(load(spark, base, "pedidos"))


def orders_fixed_sample(pedidos: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` distinct orders (all if fewer), uniformly chosen, fixed by the seed.

    Every order gets a seeded uniform number from its id; the sample is the ``n`` smallest.
    To avoid deduplicating the whole table, only orders under a threshold sized from an
    approximate distinct count are deduplicated; the threshold doubles until at least ``n``
    distinct orders fall under it, which makes the result exact.
    """
    u = key_uniform("id_pedido", seed)
    estimate = pedidos.agg(F.approx_count_distinct("id_pedido").alias("n")).first()["n"] or 0
    p = 1.0 if estimate <= n else min(1.0, 2.0 * (n + 4.0 * math.sqrt(n) + 10.0) / estimate)
    # Size checks read only the id column; the final pass reads full rows under the threshold.
    while p < 1.0 and pedidos.select("id_pedido").where(u < F.lit(p)).distinct().count() < n:
        p = min(1.0, 2.0 * p)
    candidates = distinct_orders(pedidos.withColumn("_u", u).where(F.col("_u") < F.lit(p)), [*ORDER_COLUMNS, "_u"])
    return candidates.orderBy("_u", "id_pedido").limit(n).select(*ORDER_COLUMNS)


def sample_orders_fixed(spark: SparkSession, base: str) -> DataFrame:
    return orders_fixed_sample(load(spark, base, "pedidos"))
