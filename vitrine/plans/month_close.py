"""Closing the books: unusable orders set aside, clean ones written by month, and a report of
revenue, receipts and open amounts.

All three outputs are partitioned by month, and a run replaces only the months it closes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import month_text, utc_date
from vitrine.functions.money import MONEY
from vitrine.plans._common import distinct_orders, not_null, with_total
from vitrine.plans.payments import distinct_payments
from vitrine.session import run_dir, shared_dir
from vitrine.sources.tables import load


def usable() -> Column:
    complete = not_null("id_cliente", "uf", "valor_unitario", "quantidade", "data_criacao")
    return F.coalesce(complete & (F.col("quantidade") >= 1), F.lit(False))


def _write_months(rows: DataFrame, path: str, closed: list[str | None] = ()) -> None:
    """Replace the months that ``rows`` holds, each in few files, and empty those of ``closed``
    that it lacks. ``closed`` has at most all months of the calendar."""
    if closed:
        here = {r.mes for r in rows.select("mes").distinct().collect()}
        for month in set(closed) - here:
            folder = f"{path}/mes={month or '__HIVE_DEFAULT_PARTITION__'}"
            rows.drop("mes").limit(0).write.mode("overwrite").parquet(folder)
    writer = rows.hint("rebalance", "mes").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("mes").parquet(path)


def _stored_months(spark: SparkSession, path: str) -> set[str | None]:
    """The months that lie under ``path``; none if nothing was written yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return set()
    return {r.mes for r in spark.read.schema("mes string").parquet(path).distinct().collect()}


def month_report(accepted: DataFrame, pagamentos: DataFrame) -> DataFrame:
    """Per month and state: orders, revenue, receipts, and what is owed on orders not fully paid."""
    paid = distinct_payments(pagamentos, ["id_pedido", "data_processamento", "valor_pagamento", "status"]).where("status")
    paid = paid.groupBy("id_pedido").agg(F.sum("valor_pagamento").cast(MONEY).alias("_paid"))
    orders = with_total(accepted, "_value").join(paid, "id_pedido", "left").withColumn("_paid", F.coalesce("_paid", F.lit(0).cast(MONEY)))
    return orders.groupBy("mes", F.upper(F.trim("uf")).alias("uf")).agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.sum("_value").cast(MONEY).alias("receita"),
        F.sum("_paid").cast(MONEY).alias("recebido"),
        F.sum(F.greatest(F.col("_value") - F.col("_paid"), F.lit(0))).cast(MONEY).alias("em_aberto"),
    )


def close_months(spark: SparkSession, pedidos: DataFrame, pagamentos: DataFrame, root: str, month: str | None = None) -> DataFrame:
    """Close ``month`` (yyyy-MM), or all months, into ``orders``, ``quarantine`` and ``report``
    under ``root``, and return the whole report. Closing again changes nothing."""
    orders = distinct_orders(pedidos).withColumn("mes", month_text(utc_date("data_criacao")))
    if month is not None:
        orders = orders.where(F.col("mes") == month)
    shared_dir(spark)
    orders = orders.checkpoint()  # read for both outputs
    # An order may have been corrected, or moved to another month, since the last time.
    before = lambda name: _stored_months(spark, f"{root}/{name}") if month is None else {month} & _stored_months(spark, f"{root}/{name}")
    for name, rows in (("quarantine", orders.where(~usable())), ("orders", orders.where(usable()))):
        _write_months(rows, f"{root}/{name}", before(name))
    accepted = spark.read.schema(orders.schema).parquet(f"{root}/orders")
    if month is not None:
        accepted = accepted.where(F.col("mes") == month)
    report = month_report(accepted, pagamentos)
    _write_months(report, f"{root}/report", before("report"))
    return spark.read.schema(report.schema).parquet(f"{root}/report").select(*report.columns)


def monthly_sales_close(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return close_months(spark, load(spark, base, "pedidos"), load(spark, base, "pagamentos"), root or run_dir(spark, "sales_close"))


MONTHLY_SALES_CLOSE_SQL = """
WITH o AS (SELECT DISTINCT * FROM pedidos WHERE id_cliente IS NOT NULL AND uf IS NOT NULL AND valor_unitario IS NOT NULL
           AND quantidade >= 1 AND data_criacao IS NOT NULL),
p AS (SELECT id_pedido, sum(valor_pagamento) AS pago FROM (SELECT DISTINCT * FROM pagamentos WHERE status) GROUP BY id_pedido),
x AS (SELECT strftime(CAST(timezone('UTC', data_criacao) AS DATE), '%Y-%m') AS mes, upper(trim(uf)) AS uf,
             CAST(valor_unitario * quantidade AS DECIMAL(38,2)) AS v, coalesce(p.pago, 0) AS r FROM o LEFT JOIN p USING (id_pedido))
SELECT mes, uf, count(*) AS pedidos, CAST(sum(v) AS DECIMAL(38,2)) AS receita, CAST(sum(r) AS DECIMAL(38,2)) AS recebido,
       CAST(sum(greatest(v - r, 0)) AS DECIMAL(38,2)) AS em_aberto
FROM x GROUP BY mes, uf
"""
