"""Removing copies.

The shop's tables promise that rows equal in their key are exact copies, so one row per
key is the same as one row per distinct projected row. Grouping on every projected column
(``distinct``) is preferred over keeping the first row per key: it runs as a hash
aggregate with partial de-duplication before the shuffle, lets filters on any column move
below it to the scan, and gives every branch of a plan the same subtree, so Spark reuses
one shuffle instead of repeating it. Columns Spark cannot group on (maps) fall back to
keeping one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def _has_map(t: DataType) -> bool:
    if isinstance(t, MapType):
        return True
    if isinstance(t, ArrayType):
        return _has_map(t.elementType)
    if isinstance(t, StructType):
        return any(_has_map(f.dataType) for f in t.fields)
    return False


def groupable(df: DataFrame) -> bool:
    """Whether Spark can group on every column of ``df`` (no map inside any column)."""
    return not any(_has_map(f.dataType) for f in df.schema.fields)


def distinct_by_key(df: DataFrame, key: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key`` (rows sharing the key are copies), keeping ``key`` and ``columns``."""
    if columns is not None:
        df = df.select(*dict.fromkeys([*key, *columns]))
    return df.distinct() if groupable(df) else df.dropDuplicates(list(key))


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact repeated rows count once."""
    if columns is not None:
        df = df.select(*columns)
    return df.distinct()


def distinct_within(df: DataFrame, partition_by: Sequence[str], key: Sequence[str]) -> DataFrame:
    """Remove copies, then hash-partition by ``partition_by`` for a later window, aggregate or
    join on those columns to reuse.

    Copies are removed before the repartition, with partial de-duplication on the map side,
    so a group of copies holding a third of the table never reaches one task whole.
    ``df`` should hold only the columns the caller needs.
    """
    return distinct_by_key(df, list(key)).repartition(*partition_by)
