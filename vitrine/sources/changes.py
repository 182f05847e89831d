"""Tables that grow by small batches of changes, put together on reading.

Each batch is written by itself, so its cost follows its own size and not the table's. Every
``every`` batches, everything so far is merged and written as one, and readers merge only
what came later. A batch written again under its number replaces itself.

What merging means is up to the table: a function from all rows, with the ``batch`` they
came in, to the merged rows. Merging merged rows with later ones must give the same as
merging all of them at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.versions import complete_versions, write_version

Merge = Callable[[DataFrame], DataFrame]


def _numbers(spark: SparkSession, table: str) -> tuple[list[int], list[int]]:
    """The last merge, if any, and the batches after it."""
    merged = complete_versions(spark, f"{table}/merged")[-1:]
    return merged, [n for n in complete_versions(spark, f"{table}/changes") if not merged or n > merged[0]]


def next_number(spark: SparkSession, table: str) -> int:
    """A number for the next batch, where nothing else numbers them."""
    return max([-1, *complete_versions(spark, f"{table}/changes")]) + 1


def read_changes(spark: SparkSession, table: str, merge: Merge) -> DataFrame:
    """The table with all complete batches."""
    merged, later = _numbers(spark, table)
    paths = [f"{table}/merged/version-{n}" for n in merged] + [f"{table}/changes/version-{n}" for n in later]
    return merge(spark.read.parquet(*paths))


def add_changes(rows: DataFrame, table: str, number: int, merge: Merge, every: int = 16) -> None:
    """Add ``rows`` as batch ``number``; numbers must rise."""
    spark = rows.sparkSession
    write_version(rows.withColumn("batch", F.lit(number).cast("long")), f"{table}/changes", number)
    if len(_numbers(spark, table)[1]) >= every:
        write_version(read_changes(spark, table, merge), f"{table}/merged", number)
