"""Sequence analytics per key (previous and next rows, moving and running aggregates).

A plain window partitioned by the key sends all of a key's rows to one task, and one
customer or state may hold a third of the table. These operators cut the table, sorted by
key, time and a tie-breaking id, into buckets of about equal size: the row-level window runs
inside (key, bucket), and only a small table of each bucket's edge rows or totals is sequenced
per key to carry values across bucket boundaries. A key has at most as many buckets as the
table has partitions, also when all of its rows bear the same time, as after a bulk import.
The result equals the plain window exactly.

Inputs come from :func:`bucketed`: copies removed, rows with NULL key or time dropped. Since a
bucket lies in one partition, bucket totals are nearly complete before their shuffle. Rows are ordered by (time, tie), where ``tie`` makes the order total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_date
from vitrine.session import shared_dir

DAY = "_day"
BUCKET = "_bucket"


def bucketed(df: DataFrame, key: str, ts: str, tie: str) -> DataFrame:
    """Distinct rows with ``_day`` (UTC date of ``ts``) and ``_bucket``. Buckets follow the order
    of key, ``ts`` and ``tie``.

    Copies are removed first, with partial de-duplication before the shuffle, so even a
    group of copies holding a third of the table collapses on the map side. The sorted
    buckets are written once, so that all later steps see the same boundaries.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).distinct().withColumn(DAY, utc_date(ts))
    shared_dir(df.sparkSession)
    return rows.repartitionByRange(key, ts, tie).withColumn(BUCKET, F.spark_partition_id()).checkpoint()


def _positions(df: DataFrame, key: str, ts: str, tie: str) -> DataFrame:
    """Add ``_i`` (1-based position of the row in its key and bucket) and ``_cnt`` (rows in it)."""
    w = Window.partitionBy(key, BUCKET).orderBy(ts, tie)
    return df.withColumn("_i", F.row_number().over(w)).withColumn(
        "_cnt", F.count(F.lit(1)).over(Window.partitionBy(key, BUCKET))
    )


def neighbour_days(df: DataFrame, key: str, ts: str, tie: str) -> DataFrame:
    """Add ``_prev_day`` and ``_next_day``: UTC dates of the previous and next row of the key.

    A row inside its bucket has both neighbours in the same bucket. Only each bucket's first
    and last rows (at most two per key and bucket) are sequenced per key to find neighbours
    across buckets; they are put back beside the inner rows with a union, so the table is
    never joined to itself.
    """
    cols = df.columns
    pos = _positions(df, key, ts, tie)
    w_in = Window.partitionBy(key, BUCKET).orderBy(ts, tie)
    pos = pos.withColumn("_lag_in", F.lag(DAY).over(w_in)).withColumn("_lead_in", F.lead(DAY).over(w_in))
    edge = (F.col("_i") == 1) | (F.col("_i") == F.col("_cnt"))
    inner = pos.where(~edge).select(*cols, F.col("_lag_in").alias("_prev_day"), F.col("_lead_in").alias("_next_day"))
    w = Window.partitionBy(key).orderBy(ts, tie)
    edges = pos.where(edge).select(
        *cols, "_i", "_cnt", "_lag_in", "_lead_in",
        F.lag(DAY).over(w).alias("_lag_edge"), F.lead(DAY).over(w).alias("_lead_edge"),
    )
    edges = edges.select(
        *cols,
        F.when(F.col("_i") == 1, F.col("_lag_edge")).otherwise(F.col("_lag_in")).alias("_prev_day"),
        F.when(F.col("_i") == F.col("_cnt"), F.col("_lead_edge")).otherwise(F.col("_lead_in")).alias("_next_day"),
    )
    return inner.unionByName(edges)


def moving_mean(df: DataFrame, key: str, ts: str, tie: str, value: str, n: int, out: str) -> DataFrame:
    """Add ``out``: mean of the non-NULL ``value`` over this row and the ``n - 1`` rows before it.

    Fewer rows at the start; NULL when all are NULL. Each bucket keeps its last ``n - 1``
    rows as a tail; trailing sums over the tails, sequenced per key, give every bucket the
    carry-in from earlier buckets.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    v = F.col(value)
    w_b = Window.partitionBy(key, BUCKET).orderBy(ts, tie)
    frame = w_b.rowsBetween(-(n - 1), 0)
    base = (
        _positions(df, key, ts, tie)
        .withColumn("_s_in", F.sum(v).over(frame))
        .withColumn("_c_in", F.count(v).over(frame))
    )
    if n == 1:
        result = base.withColumn("_ts", F.col("_s_in")).withColumn("_tc", F.col("_c_in"))
    else:
        tail = base.where(F.col("_i") > F.col("_cnt") - (n - 1)).select(key, BUCKET, ts, tie, value, "_i", "_cnt")
        w_t = Window.partitionBy(key).orderBy(ts, tie)
        carry_cols = []
        for k in range(1, n):
            tail = tail.withColumn(f"_S{k}", F.sum(v).over(w_t.rowsBetween(-(k - 1), 0)))
            tail = tail.withColumn(f"_C{k}", F.count(v).over(w_t.rowsBetween(-(k - 1), 0)))
            carry_cols += [f"_S{k}", f"_C{k}"]
        anchors = tail.where(F.col("_i") == F.col("_cnt"))
        anchors = anchors.withColumn("_next", F.lead(BUCKET).over(Window.partitionBy(key).orderBy(BUCKET)))
        anchors = anchors.where(F.col("_next").isNotNull()).select(key, F.col("_next").alias(BUCKET), *carry_cols)
        result = base.join(anchors, [key, BUCKET], "left")
        carry_s = F.lit(None)
        carry_c = F.lit(None)
        for i in range(n - 1, 0, -1):
            carry_s = F.when(F.col("_i") == i, F.col(f"_S{n - i}")).otherwise(carry_s)
            carry_c = F.when(F.col("_i") == i, F.col(f"_C{n - i}")).otherwise(carry_c)
        total_s = F.coalesce(F.col("_s_in"), F.lit(0)) + F.coalesce(carry_s, F.lit(0))
        total_c = F.col("_c_in") + F.coalesce(carry_c, F.lit(0))
        result = result.withColumn("_ts", total_s).withColumn("_tc", total_c).drop(*carry_cols)
    mean = F.when(F.col("_tc") > 0, F.col("_ts").cast("double") / F.col("_tc"))
    return result.withColumn(out, mean).drop("_i", "_cnt", "_s_in", "_c_in", "_ts", "_tc")


def running_sum(df: DataFrame, key: str, ts: str, tie: str, value: str, out: str) -> DataFrame:
    """Add ``out``: sum of non-NULL ``value`` over this and all earlier rows of the key.

    NULL while there is no value yet. Inside a bucket a running window adds up rows; the sum
    of all earlier buckets comes from a per-bucket total table sequenced per key.
    """
    v = F.col(value)
    w_b = Window.partitionBy(key, BUCKET).orderBy(ts, tie).rowsBetween(Window.unboundedPreceding, 0)
    inner = df.withColumn("_in", F.sum(v).over(w_b))
    totals = df.groupBy(key, BUCKET).agg(F.sum(v).alias("_bucket_sum"), F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.where(F.col("_rows") > 0).select(key, BUCKET, F.sum("_bucket_sum").over(w).alias("_before"))
    joined = inner.join(totals, [key, BUCKET])
    total = F.when(
        F.col("_in").isNull() & F.col("_before").isNull(), F.lit(None)
    ).otherwise(F.coalesce(F.col("_in"), F.lit(0)) + F.coalesce(F.col("_before"), F.lit(0)))
    return joined.withColumn(out, total.cast(df.schema[value].dataType)).drop("_in", "_before")
