"""Ranking, top-k and one-row-per-key selection.

Picking one row per key (latest, first) is written as an aggregate of a struct ordered by
the sort keys. That aggregates partially before the shuffle, so a key holding a third of all
rows costs no more than any other, unlike a window over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import shared_dir


def pick_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    latest: bool = True,
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest (``latest``) or least ``order`` tuple.

    ``order`` must identify a row within its key (add a unique id as the last element).
    ``count_as`` adds the number of rows of the key.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_c_{c}") for c in carry])
    chosen = (F.max if latest else F.min)(packed).alias("_pick")
    aggs = [chosen] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    out = df.groupBy(*key).agg(*aggs)
    cols = [F.col(k) for k in key]
    cols += [F.col(f"_pick.{c}").alias(c) for c in order if c not in key]
    cols += [F.col(f"_pick._c_{c}").alias(c) for c in carry if c not in key and c not in order]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def top_dense_per_group(
    df: DataFrame, group: Sequence[str], value: str, n: int, rank_as: str = "posicao"
) -> DataFrame:
    """Rows whose ``value`` is among the ``n`` largest distinct values of their group.

    Ties share a position and positions have no gaps. Spark plans the rank filter as a
    window group limit, cutting each group to its top rows before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    ranked = df.withColumn(rank_as, F.dense_rank().over(w))
    return ranked.where(F.col(rank_as) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, position: str = "posicao") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    The limit is planned as a per-partition top-n followed by a merge of n rows per
    partition, so the sort never gathers the table.
    """
    limited = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return limited.withColumn(position, F.row_number().over(w).cast("int"))


def global_positions(df: DataFrame, order: Sequence[Column], position: str = "posicao") -> DataFrame:
    """Every row with its 1-based place in a total ``order`` (which must be unique per row).

    The table is range-partitioned and sorted, then checkpointed so that partition sizes
    and row ids come from one materialisation. A row's place is its index inside its sorted
    partition plus the sizes of all earlier partitions; only the per-partition counts (one
    row per partition) are combined, so no task ever holds more than its own partition.
    """
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    shared_dir(df.sparkSession)
    sorted_df = sorted_df.checkpoint(eager=True)
    sizes = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    joined = sorted_df.join(F.broadcast(offsets), "_part")
    pos = F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return joined.withColumn(position, pos.cast("long")).drop("_part", "_mid", "_first", "_offset")
