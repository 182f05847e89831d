"""Merging the many small files of a table partitioned by month into few."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _files(table: DataFrame) -> DataFrame:
    """Per month: rows, data files, and bytes of these files."""
    file = F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_size").alias("bytes"))
    per_file = table.groupBy("mes", file.alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy("mes").agg(F.sum("rows").alias("linhas"), F.count(F.lit(1)).alias("files"), F.sum("file.bytes").alias("bytes"))


def _rewrite(table: DataFrame, wanted: dict[str | None, int], target: str) -> None:
    """Write the months named in ``wanted`` to ``target``, each in so many files."""
    first, plan = 0, []
    for month, files in wanted.items():
        plan.append((month, files, first))
        first += files
    plan = F.broadcast(table.sparkSession.createDataFrame(plan, "_mes string, _wanted int, _first int"))
    rows = table.join(plan, table["mes"].cast("string").eqNullSafe(F.col("_mes")))
    # Each new file is written by a task of its own, with every n-th row of its month.
    rows = rows.withColumn("_file", (F.col("_first") + F.pmod(F.monotonically_increasing_id(), F.col("_wanted"))).cast("int"))
    rows = rows.repartitionById(first, F.col("_file")).drop("_mes", "_wanted", "_first", "_file")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("mes").parquet(target)


def compact_months(spark: SparkSession, source: str, target: str, file_bytes: int = 128 * 2**20) -> DataFrame:
    """Write the table at ``source`` to ``target`` with as few files per ``mes`` as
    ``file_bytes`` allows, never more than before.

    Fewer files take less space, which may allow still fewer: such months are written again,
    so that compacting the result later changes nothing. The old files stay as they are;
    whoever owns the table removes them once readers use the new ones. Returns rows and files
    before and after per month. If any month has lost or gained rows, an error is raised.
    """
    table = spark.read.parquet(source)
    before = {r["mes"]: r for r in _files(table).collect()}  # one row per month
    after = before
    fewer = {m: min(r["files"], -(-r["bytes"] // file_bytes)) for m, r in before.items()}
    while fewer:
        _rewrite(table, fewer, target)
        after = {r["mes"]: r for r in _files(spark.read.schema(table.schema).parquet(target)).collect()}
        fewer = {m: n for m, r in after.items() if (n := -(-r["bytes"] // file_bytes)) < r["files"]}
    if {m: r["linhas"] for m, r in before.items()} != {m: r["linhas"] for m, r in after.items()}:
        raise RuntimeError(f"{target} does not hold the rows of {source}")
    rows = [(m, r["linhas"], r["files"], after[m]["files"]) for m, r in before.items()]
    return spark.createDataFrame(rows, "mes string, linhas long, arquivos_antes long, arquivos_depois long")
