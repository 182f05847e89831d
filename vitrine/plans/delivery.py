"""Delivery tables: the depot delivery report over six tables, and conforming delivery orders.

Customers are keyed by (id_cliente, uf_cliente) together: an id registered in two states is
two customers. Depots and products are small fixed lookups, which Spark broadcasts
while their size allows; the fact tables join by shuffles.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import parse_iso_date
from vitrine.operators.dedup import distinct_by_key
from vitrine.plans._common import not_null
from vitrine.session import run_dir, shared_dir
from vitrine.sources.files import conform_by_position, write_table
from vitrine.sources.schemas import DELIVERY_ORDERS_CONFORMED
from vitrine.sources.tables import load


def depot_report(
    centros: DataFrame,
    produtos: DataFrame,
    cadastros: DataFrame,
    encomendas: DataFrame,
    itens: DataFrame,
    pagamentos: DataFrame,
    depot: str = "MG",
    year: int = 2025,
    month: int = 5,
) -> DataFrame:
    """One depot's uncancelled orders of one month: item, product, payment and customer, all inner joins.

    Identical rows count once in every table. An order with two payments gives two rows per item.
    """
    start = dt.date(year, month, 1)
    end = dt.date(year + month // 12, month % 12 + 1, 1)
    items = itens.where(F.col("id_centro_dist") == depot).distinct()
    orders = encomendas.withColumn("dt_pedido", parse_iso_date("dt_pedido")).where(
        (F.col("dt_pedido") >= F.lit(start)) & (F.col("dt_pedido") < F.lit(end))
        & F.col("status").isNotNull() & (F.col("status") != "cancelado")
    )
    orders = distinct_by_key(orders, ["id_pedido"], ["id_cliente", "uf_cliente", "dt_pedido"])
    people = distinct_by_key(cadastros, ["id_cliente", "uf_cliente"], ["nome"])
    pays = pagamentos.distinct().select("id_pagamento", "id_pedido", "ds_metodo")
    depots = centros.distinct()
    products = produtos.distinct().select("id_produto", "ds_produto")

    rows = (
        items.join(orders, "id_pedido")
        .join(people, ["id_cliente", "uf_cliente"])
        .join(products, "id_produto")
        .join(depots, "id_centro_dist")
        .join(pays, "id_pedido")
    )
    return rows.select(
        "ds_centro_dist", "ds_produto", "id_pagamento", "ds_metodo", "id_pedido", "dt_pedido",
        "id_produto", "quantidade", "id_cliente", "nome",
    )


def delivery_report(spark: SparkSession, base: str) -> DataFrame:
    names = ["centros", "produtos", "cadastros", "encomendas", "itens_encomenda", "pagamentos_encomenda"]
    return depot_report(*[load(spark, base, n) for n in names])


DELIVERY_REPORT_SQL = """
WITH i AS (SELECT DISTINCT * FROM itens_encomenda WHERE id_centro_dist = 'MG'),
o AS (SELECT DISTINCT id_pedido, id_cliente, uf_cliente,
             CASE WHEN regexp_full_match(dt_pedido, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dt_pedido AS DATE) END AS dt_pedido,
             status
      FROM encomendas),
c AS (SELECT DISTINCT id_cliente, uf_cliente, nome FROM cadastros),
p AS (SELECT DISTINCT * FROM pagamentos_encomenda)
SELECT d.ds_centro_dist, pr.ds_produto, p.id_pagamento, p.ds_metodo, o.id_pedido, o.dt_pedido,
       i.id_produto, i.quantidade, o.id_cliente, c.nome
FROM i JOIN o ON i.id_pedido = o.id_pedido
JOIN c ON o.id_cliente = c.id_cliente AND o.uf_cliente = c.uf_cliente
JOIN (SELECT DISTINCT * FROM produtos) pr ON i.id_produto = pr.id_produto
JOIN (SELECT DISTINCT * FROM centros) d ON i.id_centro_dist = d.id_centro_dist
JOIN p ON o.id_pedido = p.id_pedido
WHERE o.dt_pedido >= DATE '2025-05-01' AND o.dt_pedido < DATE '2025-06-01'
  AND o.status IS NOT NULL AND o.status <> 'cancelado'
"""


def conformed_delivery_orders(encomendas: DataFrame) -> DataFrame:
    """Delivery orders renamed and retyped by position, order date parsed, repeats dropped."""
    conformed = conform_by_position(encomendas, DELIVERY_ORDERS_CONFORMED)
    conformed = conformed.withColumn("order_date", parse_iso_date("order_date"))
    return distinct_by_key(conformed, ["order_id"], ["customer_id", "customer_state", "order_date", "status"]).select(
        "order_id", "customer_id", "customer_state", "order_date", "status"
    )


def conform_delivery_orders(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Conform delivery orders and write them as a Parquet table at ``out``; return the table read back."""
    target = out or run_dir(spark, "delivery_orders")
    write_table(conformed_delivery_orders(load(spark, base, "encomendas")), target)
    return spark.read.parquet(target)


CONFORM_DELIVERY_ORDERS_SQL = """
SELECT DISTINCT id_pedido AS order_id, id_cliente AS customer_id, uf_cliente AS customer_state,
       CASE WHEN regexp_full_match(dt_pedido, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dt_pedido AS DATE) END AS order_date,
       status
FROM encomendas
"""


# Relation: the table that refers, the table referred to, and the key they share.
REFERENCES = {
    "encomendas_cadastros": ("encomendas", "cadastros", ["id_cliente", "uf_cliente"]),
    "itens_encomendas": ("itens_encomenda", "encomendas", ["id_pedido"]),
    "itens_produtos": ("itens_encomenda", "produtos", ["id_produto"]),
    "itens_centros": ("itens_encomenda", "centros", ["id_centro_dist"]),
    "pagamentos_encomendas": ("pagamentos_encomenda", "encomendas", ["id_pedido"]),
}


def checked_rows(rows: DataFrame, known: DataFrame, key: list[str]) -> DataFrame:
    """Distinct ``rows`` with ``_found``: whether their key is in ``known``; NULL if it has a gap."""
    keys = known.select(*key).where(not_null(*key)).distinct().withColumn("_known", F.lit(True))
    found = F.when(not_null(*key), F.coalesce(F.col("_known"), F.lit(False)))
    return rows.distinct().join(keys, key, "left").withColumn("_found", found).drop("_known")


def reference_check(tables: dict[str, DataFrame], orphans: str) -> DataFrame:
    """For each relation, how many rows refer to something, to nothing known, or have no key.

    Rows whose key is not known are written under ``orphans``, in a folder for each relation.
    """
    parts = []
    for name, (child, parent, key) in REFERENCES.items():
        shared_dir(tables[child].sparkSession)
        rows = checked_rows(tables[child], tables[parent], key).checkpoint()  # read for both outputs
        rows.where(~F.col("_found")).select(*tables[child].columns).write.mode("overwrite").parquet(f"{orphans.rstrip('/')}/{name}")
        parts.append(rows.agg(
            F.lit(name).alias("relacao"), F.count(F.lit(1)).alias("linhas"),
            (F.count(F.lit(1)) - F.count("_found")).alias("sem_chave"),
            F.count(F.when(~F.col("_found"), 1)).alias("orfas"), F.count(F.when(F.col("_found"), 1)).alias("validas"),
        ))
    return reduce(DataFrame.unionByName, parts)


def delivery_reference_check(spark: SparkSession, base: str, orphans: str | None = None) -> DataFrame:
    """Counts for the five relations between the delivery tables; orphan rows go to ``orphans``."""
    names = sorted({t for child, parent, _ in REFERENCES.values() for t in (child, parent)})
    return reference_check({n: load(spark, base, n) for n in names}, orphans or run_dir(spark, "delivery_orphans"))


DELIVERY_REFERENCE_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS relacao, count(*) AS linhas, count(*) FILTER (WHERE gap) AS sem_chave,
        count(*) FILTER (WHERE NOT gap AND NOT found) AS orfas, count(*) FILTER (WHERE NOT gap AND found) AS validas
        FROM (SELECT {" OR ".join(f"c.{k} IS NULL" for k in key)} AS gap,
                     EXISTS (SELECT 1 FROM {parent} p WHERE {" AND ".join(f"p.{k} = c.{k}" for k in key)}) AS found
              FROM (SELECT DISTINCT * FROM {child}) c)"""
    for name, (child, parent, key) in REFERENCES.items()
)
