"""Loading the shop's tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The shop's own tables.
SHOP_TABLES = (
    "clientes",
    "pedidos",
    "pagamentos",
    "perfis",
    "beneficios",
    "documentos_pedido",
    "centros",
    "produtos",
    "cadastros",
    "encomendas",
    "itens_encomenda",
    "pagamentos_encomenda",
    "events",
    "embeddings",
    "equipes",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))
