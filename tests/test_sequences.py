"""Sequence operators against plain windows over whole keys, on built rows with a hot key
cut into many buckets, same-day and same-instant orders, a bulk import and NULL values."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import rows_match
from vitrine.operators.sequences import DAY, bucketed, moving_mean, neighbour_days, running_sum

UTC = dt.timezone.utc


def _rows(seed: int):
    rnd = random.Random(seed)
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for i in range(600):
        key = 7 if rnd.random() < 0.4 else rnd.randint(1, 30)
        ts = start + dt.timedelta(days=rnd.randint(0, 40), hours=rnd.choice([0, 3, 23]), minutes=rnd.randint(0, 2))
        v = None if rnd.random() < 0.1 else Decimal(rnd.randint(-5, 500)) / 4
        rows.append((key, f"id-{i:04d}", ts, v))
    rows += rows[:25]  # exact copies
    return rows


@pytest.fixture(scope="module", params=[(1, 1), (2, 8), (3, 60), (4, 60)])
def orders(spark, request):
    """The last case is a bulk import: most rows of the hot key bear one time."""
    seed, partitions = request.param
    rows = _rows(seed)
    if seed == 4:
        rows = [(k, i, rows[0][2] if k == 7 else ts, v) for k, i, ts, v in rows]
    df = spark.createDataFrame(rows, "k bigint, id string, ts timestamp, v decimal(12,2)")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = bucketed(df, "k", "ts", "id")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert out.where("k = 7").select("_bucket").distinct().count() >= partitions // 4
    return out


def _check(got, want):
    ok, msg = rows_match(got.collect(), want.collect())
    assert ok, msg


def test_neighbour_days(orders):
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = orders.select("id", F.lag(DAY).over(w).alias("p"), F.lead(DAY).over(w).alias("n"))
    got = neighbour_days(orders, "k", "ts", "id").select("id", F.col("_prev_day").alias("p"), F.col("_next_day").alias("n"))
    _check(got, want)


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_moving_mean(orders, n):
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(-(n - 1), 0)
    want = orders.select("id", F.avg(F.col("v").cast("double")).over(w).alias("m"))
    got = moving_mean(orders, "k", "ts", "id", "v", n, "m").select("id", "m")
    _check(got, want)


def test_running_sum(orders):
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = orders.select("id", F.sum("v").over(w).alias("s"))
    got = running_sum(orders, "k", "ts", "id", "v", "s").select("id", "s")
    _check(got, want)
