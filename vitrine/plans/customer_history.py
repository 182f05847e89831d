"""Customer details as they were: a history from successive copies of the register.

The history is two tables. Rows of customers whose details still hold lie in ``open``, which each
copy writes anew; rows that ended lie in ``closed``, to which it adds. So a copy is compared
with the customers of today, not with all of the past.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans._common import CUSTOMER_COLUMNS, distinct_customers
from vitrine.sources.versions import complete_versions, write_version

DETAILS = [c for c in CUSTOMER_COLUMNS if c != "id"]


def _number(day: dt.date) -> int:
    return int(day.strftime("%Y%m%d"))


def add_copy(spark: SparkSession, clientes: DataFrame, day: dt.date, history: str) -> None:
    """Bring ``history`` up to the register's copy of ``day``; adding a copy again changes nothing.

    Details that differ, or that a customer no longer has, end at ``day``; new ones begin there.
    Copies must come in the order of their days. A run that fails leaves the history as it was.
    """
    done = complete_versions(spark, f"{history}/open")
    if _number(day) in done:
        return
    if done and _number(day) < done[-1]:
        raise ValueError(f"the history already goes beyond {day}")
    details = F.struct(*DETAILS)
    new = distinct_customers(clientes).select("id", details.alias("new"))
    if done:
        old = spark.read.parquet(f"{history}/open/version-{done[-1]}").select("id", details.alias("old"), "valid_from")
    else:
        old = new.select("id", F.col("new").alias("old"), F.lit(day).alias("valid_from")).limit(0)
    both = old.join(new, "id", "full")
    same = F.col("old").isNotNull() & F.col("old").eqNullSafe(F.col("new"))
    ended = both.where(F.col("old").isNotNull() & ~same).select("id", "old.*", "valid_from", F.lit(day).alias("valid_to"))
    begun = both.where(F.col("new").isNotNull()).select("id", "new.*", F.when(same, F.col("valid_from")).otherwise(F.lit(day)).alias("valid_from"))
    write_version(ended, f"{history}/closed", _number(day))
    write_version(begun, f"{history}/open", _number(day))  # last: it makes the copy count


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """Customers' details with ``valid_from`` and ``valid_to``, the first day they no longer hold (NULL: they still do)."""
    done = complete_versions(spark, f"{history}/open")
    closed = spark.read.parquet(*[f"{history}/closed/version-{n}" for n in done])
    return closed.unionByName(spark.read.parquet(f"{history}/open/version-{done[-1]}"), allowMissingColumns=True)


def as_ordered(pedidos: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with its customer's name, city and state at the time, and since when they held.

    A plain join on the customer, so that adaptive execution can split a large one; the few
    rows that a customer has in the history are told apart by their days.
    """
    day = lambda c: F.unix_date(c).cast("long") * 86_400_000_000
    orders = pedidos.select("id_pedido", "id_cliente", "data_criacao").distinct()
    rows = history.select("id", "nome", "cidade", "uf", F.col("valid_from").alias("valido_desde"), day("valid_from").alias("_from"), day("valid_to").alias("_to"))
    at = F.unix_micros("data_criacao")
    valid = (F.col("id_cliente") == F.col("id")) & (at >= F.col("_from")) & (F.col("_to").isNull() | (at < F.col("_to")))
    return orders.join(rows, valid, "left").select(*orders.columns, "nome", "cidade", "uf", "valido_desde")
