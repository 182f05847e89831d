"""Reshaping and nested-data operators on built rows: round trips, NULL and empty collections,
repeated map keys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import scale_dir
from vitrine.operators.reshape import pivot_fixed, stack_labelled, transpose_measures, unpivot_columns
from vitrine.plans import order_reports
from vitrine.sources.tables import load


def test_pivot_unpivot_round_trip(spark):
    pedidos = load(spark, scale_dir("odd"), "pedidos")
    wide = order_reports.monthly_revenue_wide(pedidos)
    long = order_reports.monthly_revenue_long(wide)
    assert long.count() == 12 * wide.count()
    back = pivot_fixed(long, ["uf"], "mes", order_reports.MONTH_COLUMNS, order_reports.MONTH_COLUMNS, F.first("receita"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, wide.collect()))


def test_pivot_keeps_absent_values_as_columns(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 1, 7), ("b", 3, None)], "k string, m int, v int")
    out = pivot_fixed(df, ["k"], "m", [1, 2, 3], ["m1", "m2", "m3"], F.sum("v"))
    assert out.columns == ["k", "m1", "m2", "m3"]
    assert sorted(map(tuple, out.collect())) == [("a", 12, None, None), ("b", None, None, None)]


def test_unpivot_and_stack_keep_nulls(spark):
    df = spark.createDataFrame([("x", 1, None)], "k string, a int, b int")
    assert sorted(map(tuple, unpivot_columns(df, ["k"], ["a", "b"], "n", "v").collect())) == [("x", "a", 1), ("x", "b", None)]
    assert sorted(map(tuple, stack_labelled(df, ["k"], [("first", "a"), ("second", "b")], "n", "v").collect())) == [
        ("x", "first", 1), ("x", "second", None)
    ]


def test_transpose_measures(spark):
    df = spark.createDataFrame([("SP", 3, Decimal("10.50")), ("RJ", 1, None)], "uf string, pedidos bigint, receita decimal(38,2)")
    out = {r.key: r for r in transpose_measures(df, "uf", ["pedidos", "receita"], ["AC", "RJ", "SP"]).collect()}
    assert (out["pedidos"].AC, out["pedidos"].RJ, out["pedidos"].SP) == (None, 1.0, 3.0)
    assert (out["receita"].AC, out["receita"].RJ, out["receita"].SP) == (None, None, 10.5)
