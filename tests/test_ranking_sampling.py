"""Ranking, global positions, samples and approximate summaries on the shared tables and built rows."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import rows_match
from tests.conftest import scale_dir
from vitrine.operators.ranking import global_positions, pick_per_key, top_n
from vitrine.plans import order_reports
from vitrine.plans._common import distinct_orders
from vitrine.sources.tables import load


def test_global_positions_match_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("a"), F.col("id").alias("b")).repartition(7)
    order = [F.col("a").desc(), F.col("b")]
    got = global_positions(df, order, "pos").select("pos", "a", "b")
    want = df.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("pos"), "a", "b")
    ok, msg = rows_match(got.collect(), want.collect())
    assert ok, msg


def test_pick_per_key_breaks_ties_by_id(spark):
    rows = [(1, "2024-01-02", "a", 10), (1, "2024-01-02", "b", 20), (1, "2024-01-01", "c", 30), (2, "2024-01-01", "d", None)]
    df = spark.createDataFrame(rows, "k int, t string, id string, v int")
    latest = {r.k: (r.id, r.v) for r in pick_per_key(df, ["k"], ["t", "id"], ["v"], latest=True).collect()}
    first = {r.k: (r.id, r.n) for r in pick_per_key(df, ["k"], ["t", "id"], ["v"], latest=False, count_as="n").collect()}
    assert latest == {1: ("b", 20), 2: ("d", None)}
    assert first == {1: ("c", 3), 2: ("d", 1)}


def test_top_n_positions(spark):
    df = spark.range(0, 100).select((F.col("id") % 10).alias("v"), F.col("id"))
    got = top_n(df, [F.col("v").desc(), F.col("id")], 5, "p").orderBy("p").collect()
    assert [(r.p, r.v, r.id) for r in got] == [(1, 9, 9), (2, 9, 19), (3, 9, 29), (4, 9, 39), (5, 9, 49)]


def test_fraction_sample_repeatable_and_sized(spark):
    pedidos = load(spark, scale_dir("sf0.01"), "pedidos")
    a = {r.id_pedido for r in order_reports.orders_fraction_sample(pedidos, 0.1, 7).collect()}
    b = {r.id_pedido for r in order_reports.orders_fraction_sample(pedidos.repartition(13), 0.1, 7).collect()}
    c = {r.id_pedido for r in order_reports.orders_fraction_sample(pedidos, 0.1, 8).collect()}
    n = distinct_orders(pedidos).count()
    assert a == b and a != c
    assert abs(len(a) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1


def test_fixed_sample_exact_size_and_repeatable(spark):
    pedidos = load(spark, scale_dir("odd"), "pedidos")
    a = order_reports.orders_fixed_sample(pedidos, 1000, 3).collect()
    b = order_reports.orders_fixed_sample(pedidos.repartition(5), 1000, 3).collect()
    ids = [r.id_pedido for r in a]
    assert len(ids) == 1000 == len(set(ids))
    assert set(ids) == {r.id_pedido for r in b}
    small = order_reports.orders_fixed_sample(pedidos.limit(50), 1000, 3).count()
    assert small == distinct_orders(pedidos.limit(50)).count()
