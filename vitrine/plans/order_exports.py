"""Order exports: files in several formats, a named catalog table, and delivery to an
external writer. Outputs go where the caller says, or to a fresh folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vitrine.functions.money import MONEY
from vitrine.plans._common import ORDER_COLUMNS, distinct_orders, with_total
from vitrine.session import run_dir
from vitrine.sources import schemas
from vitrine.sources.sinks import deliver_to_landing, export_files, read_landing, save_catalog_table
from vitrine.sources.tables import load


def export_orders_files(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write distinct orders as Parquet, ORC, JSON Lines, CSV and text; return the Parquet read back."""
    target = root or run_dir(spark, "orders_export")
    paths = export_files(distinct_orders(load(spark, base, "pedidos")).select(*ORDER_COLUMNS), target)
    return spark.read.schema(schemas.ORDERS).parquet(paths["parquet"])


EXPORT_ORDERS_FILES_SQL = "SELECT DISTINCT * FROM pedidos"


def save_orders_table(
    spark: SparkSession, base: str, name: str = "pedidos_distintos", path: str | None = None
) -> DataFrame:
    """Save distinct orders as catalog table ``name`` at ``path`` and read them back by name."""
    target = path or run_dir(spark, "orders_table")
    return save_catalog_table(distinct_orders(load(spark, base, "pedidos")).select(*ORDER_COLUMNS), name, target)


SAVE_ORDERS_TABLE_SQL = "SELECT DISTINCT * FROM pedidos"

_DELIVERED = StructType([StructField("id_pedido", StringType()), StructField("total", StringType())])


def deliver_orders_per_partition(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Deliver each distinct order's id and total to a landing folder, one connection per
    partition, and return its contents. An order delivered again replaces itself, whatever the
    partitioning; orders delivered earlier and missing now stay.

    ``folder`` is a path or URI on a file system that every executor reaches.
    """
    target = folder or run_dir(spark, "orders_delivery")
    orders = with_total(distinct_orders(load(spark, base, "pedidos"), ["valor_unitario", "quantidade"]))
    deliver_to_landing(orders.select("id_pedido", "total"), target)
    delivered = read_landing(spark, target, _DELIVERED, "id_pedido")
    return delivered.select("id_pedido", F.col("total").cast(MONEY).alias("total"))


DELIVER_ORDERS_PER_PARTITION_SQL = """
SELECT id_pedido, CAST(valor_unitario * quantidade AS DECIMAL(38,2)) AS total FROM (SELECT DISTINCT * FROM pedidos)
"""
