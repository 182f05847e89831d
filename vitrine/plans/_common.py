"""Shared preparation of the shop's tables for the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_date
from vitrine.functions.money import line_total
from vitrine.operators.dedup import distinct_by_key

ORDER_COLUMNS = ("id_pedido", "produto", "valor_unitario", "quantidade", "data_criacao", "uf", "id_cliente")
CUSTOMER_COLUMNS = ("id", "nome", "data_nasc", "cpf", "email", "cidade", "uf")


def distinct_orders(pedidos: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Orders with copies removed (rows sharing ``id_pedido`` are copies), keeping ``columns``."""
    return distinct_by_key(pedidos, ["id_pedido"], [c for c in columns if c != "id_pedido"])


def with_total(df: DataFrame, name: str = "total") -> DataFrame:
    """Add the exact order value ``valor_unitario * quantidade`` as DECIMAL(38,2)."""
    return df.withColumn(name, line_total())


def with_order_date(df: DataFrame, name: str = "dia") -> DataFrame:
    """Add the UTC calendar date of ``data_criacao``."""
    return df.withColumn(name, utc_date("data_criacao"))


def distinct_customers(clientes: DataFrame, columns: Sequence[str] = CUSTOMER_COLUMNS) -> DataFrame:
    """Customers with copies removed (rows sharing ``id`` are copies)."""
    return distinct_by_key(clientes, ["id"], [c for c in columns if c != "id"])


def not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
