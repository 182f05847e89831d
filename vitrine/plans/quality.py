"""Data-quality summary over the shop's tables: rows, distinct rows and distinct keys.

The tables promise that rows sharing a key are copies; this report measures how many
copies each table holds, the input every de-duplicating job has to handle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.dedup import groupable
from vitrine.sources.tables import load

# Key columns of each shop table (None: the register has no key).
TABLE_KEYS = {
    "clientes": ["id"],
    "pedidos": ["id_pedido"],
    "pagamentos": ["id_pedido", "data_processamento"],
    "perfis": ["id"],
    "beneficios": None,
    "documentos_pedido": ["id_pedido"],
    "centros": ["id_centro_dist"],
    "produtos": ["id_produto"],
    "cadastros": ["id_cliente", "uf_cliente"],
    "encomendas": ["id_pedido"],
    "itens_encomenda": None,
    "pagamentos_encomenda": ["id_pagamento"],
}


def copy_counts(name: str, table: DataFrame, key: list[str] | None) -> DataFrame:
    """One row: the table's name, rows, distinct rows and distinct non-NULL keys.

    One grouping by every column gives the distinct rows with their multiplicities (rows is
    their sum); one aggregate over those distinct rows counts them and their distinct keys
    (a distinct count skips keys with a NULL part). Tables with map columns are grouped on
    their JSON form, exact for copies.
    """
    cols = table.columns
    if groupable(table):
        grouped = table.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    else:
        grouped = table.groupBy(F.to_json(F.struct(*cols)).alias("_row")).agg(
            F.count(F.lit(1)).alias("_n"), *[F.first(k).alias(k) for k in (key or [])]
        )
    measures = [F.sum("_n").cast("long").alias("linhas"), F.count(F.lit(1)).alias("linhas_distintas")]
    if key:
        measures.append(F.count_distinct(*[F.col(k) for k in key]).alias("chaves_distintas"))
    counts = grouped.agg(*measures)
    if not key:
        counts = counts.withColumn("chaves_distintas", F.lit(None).cast("long"))
    return counts.select(F.lit(name).alias("tabela"), "linhas", "linhas_distintas", "chaves_distintas")


def copies_by_table(spark: SparkSession, base: str) -> DataFrame:
    """:func:`copy_counts` for every shop table, as one small table."""
    parts = [copy_counts(name, load(spark, base, name), key) for name, key in TABLE_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows_report(spark: SparkSession, base: str) -> DataFrame:
    return copies_by_table(spark, base)


def _reference_sql() -> str:
    parts = []
    for name, key in TABLE_KEYS.items():
        keys = (
            f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(key)} FROM {name} "
            f"WHERE {' AND '.join(k + ' IS NOT NULL' for k in key)}))"
            if key
            else "CAST(NULL AS BIGINT)"
        )
        parts.append(
            f"SELECT '{name}' AS tabela, (SELECT count(*) FROM {name}) AS linhas, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS linhas_distintas, {keys} AS chaves_distintas"
        )
    return "\nUNION ALL\n".join(parts)


DUPLICATE_ROWS_REPORT_SQL = _reference_sql()
