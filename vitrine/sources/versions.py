"""Tables that are rewritten as a whole while others read them.

Each write goes to a new folder next to the earlier ones, and readers take the last complete
one. So there is always a table to read, a failed write leaves no trace in it, and a write
repeated under its number replaces itself. Old versions may be removed once nobody reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def complete_versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the complete versions of ``table``, on any file system Spark reaches."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/version-*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(f.getPath().getParent().getName().split("-")[1]) for f in found)


def write_version(rows: DataFrame, table: str, number: int) -> None:
    rows.write.mode("overwrite").parquet(f"{table.rstrip('/')}/version-{number}")


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(f"{table.rstrip('/')}/version-{complete_versions(spark, table)[-1]}")


def read_all(spark: SparkSession, table: str) -> DataFrame:
    """All complete versions together, for tables whose versions add to each other."""
    return spark.read.parquet(*[f"{table.rstrip('/')}/version-{n}" for n in complete_versions(spark, table)])
