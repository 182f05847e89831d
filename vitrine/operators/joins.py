"""Joining one row per key onto rows whose keys may be very uneven."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``per_key``, which has one row for each ``key``.

    Adaptive execution splits a key with many rows over several tasks only if both sides come
    straight from a shuffle. The result of an aggregate or a join on the key doesn't: it is
    already in place and isn't shuffled again. Spreading it first, which is cheap at one row
    per key, makes Spark shuffle it for the join.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.join(per_key.repartition(tasks), key)
