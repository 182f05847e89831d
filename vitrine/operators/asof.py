"""As-of lookups: for each row, the nearest earlier row of its key that qualifies.

A key may hold a third of all rows, so no task sees a whole key. Rows are cut into stretches
of time; inside one, an ordered window finds the answer. What lies before a stretch comes from
a small table with the latest qualifying row of every stretch, whose length per key follows
the calendar and not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60_000_000


def latest_earlier(
    rows: DataFrame, key: str, time: Column, found: Column, name: str, same_time: bool = False, stretch: int = MINUTE
) -> DataFrame:
    """``rows`` with column ``name``: ``found`` of the latest row with the same ``key`` and a
    smaller ``time``; with ``same_time``, an equal one too.

    ``time`` is a whole number, such as microseconds; negated, it finds the next later row.
    ``found`` is a struct, NULL for rows that can't be found; of several with the same time,
    the largest counts. Rows without key or time find nothing and are never found.
    """
    at, bucket, pick = (F.col(f"_asof_{c}") for c in ("time", "bucket", "pick"))
    rows = rows.withColumn("_asof_time", time.cast("long")).withColumn("_asof_bucket", F.floor(at / F.lit(stretch)))
    rows = rows.withColumn("_asof_pick", F.when(found.isNotNull(), F.struct(at.alias("time"), found.alias("found"))))
    placed = rows.where(F.col(key).isNotNull() & at.isNotNull())
    homeless = rows.where(F.col(key).isNull() | at.isNull())

    before = Window.partitionBy(key, "_asof_bucket").orderBy("_asof_time").rangeBetween(Window.unboundedPreceding, 0 if same_time else -1)
    inside = placed.withColumn("_asof_inside", F.max(pick).over(before))
    latest = placed.groupBy(F.col(key).alias("_asof_key"), bucket.alias("_asof_stretch")).agg(F.max(pick).alias("_asof_latest"))
    earlier = Window.partitionBy("_asof_key").orderBy("_asof_stretch").rowsBetween(Window.unboundedPreceding, -1)
    latest = latest.withColumn("_asof_carried", F.max("_asof_latest").over(earlier)).where("_asof_carried IS NOT NULL")
    joined = inside.join(latest, (F.col(key) == F.col("_asof_key")) & (bucket == F.col("_asof_stretch")), "left")
    joined = joined.withColumn(name, F.coalesce("_asof_inside", "_asof_carried")["found"])
    out = joined.unionByName(homeless, allowMissingColumns=True)
    return out.drop(*[c for c in out.columns if c.startswith("_asof_")])
