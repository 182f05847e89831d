"""Reports written in Spark SQL over named views: subtotals, ranking with previous values,
bound parameters and an application-wide view shared between sessions.

The SQL runs through the same optimizer as the DataFrame reports. Values are always bound
as parameters, never pasted into SQL text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.sequences import bucketed
from vitrine.sources.tables import load

# UTC calendar date of data_criacao in Spark SQL, independent of the session time zone.
UTC_DAY = "date_from_unix_date(CAST(floor(unix_micros(data_criacao) / 86400000000D) AS INT))"
_TOTAL = "CAST(valor_unitario * quantidade AS DECIMAL(38,2))"
_DUCK_DAY = "CAST(timezone('UTC', data_criacao) AS DATE)"
_DUCK_TOTAL = "CAST(valor_unitario * quantidade AS DECIMAL(38,2))"


def register_orders(spark: SparkSession, base: str, view: str = "vitrine_pedidos") -> None:
    """Register the orders table as a session view named ``view``, a name that callers' own views won't have."""
    load(spark, base, "pedidos").createOrReplaceTempView(view)


YEARLY_REVENUE_ROLLUP_SPARK = f"""
WITH o AS (SELECT DISTINCT id_pedido, data_criacao, valor_unitario, quantidade FROM vitrine_pedidos)
SELECT CAST(year({UTC_DAY}) AS INT) AS ano, CAST(grouping_id() AS INT) AS nivel,
       CAST(sum({_TOTAL}) AS DECIMAL(38,2)) AS receita, count(*) AS pedidos
FROM o GROUP BY ROLLUP (ano)
"""


def yearly_revenue_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and order count per UTC year plus a grand total (nivel 1), in SQL over a view."""
    register_orders(spark, base)
    return spark.sql(YEARLY_REVENUE_ROLLUP_SPARK)


YEARLY_REVENUE_ROLLUP_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM pedidos)
SELECT CAST(year({_DUCK_DAY}) AS INTEGER) AS ano, CAST(grouping(year({_DUCK_DAY})) AS INTEGER) AS nivel,
       CAST(sum({_DUCK_TOTAL}) AS DECIMAL(38,2)) AS receita, count(*) AS pedidos
FROM o GROUP BY ROLLUP (year({_DUCK_DAY}))
"""

STATE_YEAR_REVENUE_CUBE_SPARK = f"""
WITH o AS (SELECT DISTINCT id_pedido, uf, data_criacao, valor_unitario, quantidade FROM vitrine_pedidos)
SELECT uf, CAST(year({UTC_DAY}) AS INT) AS ano, CAST(grouping_id() AS INT) AS nivel,
       CAST(sum({_TOTAL}) AS DECIMAL(38,2)) AS receita, count(*) AS pedidos
FROM o GROUP BY CUBE (uf, ano)
"""


def state_year_revenue_cube(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and order count over every subset of (state, UTC year), in SQL over a view."""
    register_orders(spark, base)
    return spark.sql(STATE_YEAR_REVENUE_CUBE_SPARK)


STATE_YEAR_REVENUE_CUBE_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM pedidos)
SELECT uf, CAST(year({_DUCK_DAY}) AS INTEGER) AS ano, CAST(grouping(uf, year({_DUCK_DAY})) AS INTEGER) AS nivel,
       CAST(sum({_DUCK_TOTAL}) AS DECIMAL(38,2)) AS receita, count(*) AS pedidos
FROM o GROUP BY CUBE (uf, year({_DUCK_DAY}))
"""

# Per customer: rank by value (NULL last, sharing one rank) and the previous order's value.
# A customer may hold a tenth of all orders, so neither measure windows over a whole
# customer's orders. The view holds distinct orders, sorted and cut into buckets of about equal
# size (see vitrine.operators.sequences.bucketed):
# - the previous value is a lag inside (customer, bucket); each bucket's first order takes
#   the previous bucket's last value from a per-customer window over the buckets' first and
#   last orders only (at most two per customer and bucket), stitched back with a union;
# - the rank is 1 + the number of the customer's orders with a greater value, read from a
#   running count over a histogram of distinct values (NULL sorts last, so NULL totals get
#   1 + the number of non-NULL totals).
ORDER_RANK_AND_CHANGE_SPARK = f"""
WITH orders AS (
  SELECT id_pedido, id_cliente, data_criacao, {_TOTAL} AS valor_total, _bucket AS faixa FROM vitrine_pedidos_por_cliente
),
positioned AS (
  SELECT *,
         row_number() OVER (PARTITION BY id_cliente, faixa ORDER BY data_criacao, id_pedido) AS pos,
         count(*) OVER (PARTITION BY id_cliente, faixa) AS cnt,
         lag(valor_total) OVER (PARTITION BY id_cliente, faixa ORDER BY data_criacao, id_pedido) AS lag_inside
  FROM orders
),
edges AS (
  SELECT *, lag(valor_total) OVER (PARTITION BY id_cliente ORDER BY data_criacao, id_pedido) AS lag_edge
  FROM positioned WHERE pos = 1 OR pos = cnt
),
sequenced AS (
  SELECT id_cliente, id_pedido, data_criacao, valor_total, lag_inside AS valor_pedido_anterior
  FROM positioned WHERE pos > 1
  UNION ALL
  SELECT id_cliente, id_pedido, data_criacao, valor_total, lag_edge FROM edges WHERE pos = 1
),
histogram AS (
  SELECT id_cliente, valor_total, count(*) AS n FROM orders GROUP BY id_cliente, valor_total
),
ranks AS (
  SELECT id_cliente, valor_total,
         1 + coalesce(sum(n) OVER (PARTITION BY id_cliente ORDER BY valor_total DESC NULLS LAST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rank_valor
  FROM histogram
)
SELECT s.id_cliente, s.id_pedido, s.data_criacao, s.valor_total, CAST(r.rank_valor AS INT) AS rank_valor,
       s.valor_pedido_anterior, CAST(s.valor_total - s.valor_pedido_anterior AS DECIMAL(38,2)) AS diferenca
FROM sequenced s JOIN ranks r ON s.id_cliente = r.id_cliente AND s.valor_total <=> r.valor_total
"""


def order_rank_and_change(spark: SparkSession, base: str) -> DataFrame:
    """Per order: rank by value within the customer, previous order's value and the change, in SQL."""
    orders = load(spark, base, "pedidos").select("id_pedido", "id_cliente", "data_criacao", "valor_unitario", "quantidade")
    bucketed(orders, "id_cliente", "data_criacao", "id_pedido").createOrReplaceTempView("vitrine_pedidos_por_cliente")
    return spark.sql(ORDER_RANK_AND_CHANGE_SPARK)


ORDER_RANK_AND_CHANGE_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM pedidos WHERE id_cliente IS NOT NULL AND data_criacao IS NOT NULL),
v AS (SELECT id_cliente, id_pedido, data_criacao, {_DUCK_TOTAL} AS valor_total FROM o),
w AS (SELECT *, CAST(rank() OVER (PARTITION BY id_cliente ORDER BY valor_total DESC NULLS LAST) AS INTEGER) AS rank_valor,
             lag(valor_total) OVER (PARTITION BY id_cliente ORDER BY data_criacao, id_pedido) AS valor_pedido_anterior
      FROM v)
SELECT id_cliente, id_pedido, data_criacao, valor_total, rank_valor, valor_pedido_anterior,
       CAST(valor_total - valor_pedido_anterior AS DECIMAL(38,2)) AS diferenca
FROM w
"""

ORDERS_IN_STATE_AND_DATES_SPARK = """
SELECT DISTINCT id_pedido, produto, data_criacao, id_cliente FROM IDENTIFIER(:view)
WHERE uf = :uf AND data_criacao >= :start_ts AND data_criacao < :end_ts
"""


def orders_in_state_and_dates(
    spark: SparkSession, uf: str, start: dt.date, end: dt.date, view: str = "vitrine_pedidos"
) -> DataFrame:
    """Orders in ``view`` of state ``uf`` with UTC date in [start, end], every value bound as a parameter.

    The dates become a UTC timestamp range so the scan can skip row groups. A value such as
    ``MG' OR '1'='1`` is a literal string and matches nothing.
    """
    utc = dt.timezone.utc
    lo = dt.datetime(start.year, start.month, start.day, tzinfo=utc)
    hi = dt.datetime(end.year, end.month, end.day, tzinfo=utc) + dt.timedelta(days=1)
    return spark.sql(ORDERS_IN_STATE_AND_DATES_SPARK, args={"uf": uf, "start_ts": lo, "end_ts": hi, "view": view})


def parameterized_orders_query(spark: SparkSession, base: str) -> DataFrame:
    register_orders(spark, base)
    return orders_in_state_and_dates(spark, "MG", dt.date(2025, 1, 1), dt.date(2025, 1, 31))


PARAMETERIZED_ORDERS_QUERY_SQL = f"""
SELECT DISTINCT id_pedido, produto, data_criacao, id_cliente FROM pedidos
WHERE uf = 'MG' AND {_DUCK_DAY} BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
"""

REVENUE_PER_STATE_SPARK = f"""
SELECT uf, count(*) AS pedidos, CAST(sum({_TOTAL}) AS DECIMAL(38,2)) AS receita
FROM (SELECT DISTINCT id_pedido, uf, valor_unitario, quantidade FROM vitrine_pedidos) GROUP BY uf
"""


def shared_view_query(spark: SparkSession, base: str, view: str = "receita_por_uf") -> DataFrame:
    """Publish revenue per state as an application-wide view and query it from a new session.

    Session views are private to their session; a global view lives in ``global_temp`` and
    every session of the application can read it.
    """
    register_orders(spark, base)
    spark.sql(REVENUE_PER_STATE_SPARK).createOrReplaceGlobalTempView(view)
    other = spark.newSession()
    return other.sql("SELECT uf, pedidos, receita FROM IDENTIFIER(:name)", args={"name": f"global_temp.{view}"})


SHARED_VIEW_QUERY_SQL = f"""
SELECT uf, count(*) AS pedidos, CAST(sum({_DUCK_TOTAL}) AS DECIMAL(38,2)) AS receita
FROM (SELECT DISTINCT * FROM pedidos) GROUP BY uf
"""
