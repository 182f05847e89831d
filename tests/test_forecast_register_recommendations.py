"""Forecasts, recommendations and the register's month files on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np

from vitrine.plans.forecast import expected, forecast_revenue
from vitrine.plans.recommendations import recommend
from vitrine.sources import register, schemas

UTC = dt.timezone.utc


def test_expected_prefers_the_window_that_did_best():
    assert expected(np.array([5.0]), 3) == 5
    assert expected(np.array([0.0] * 12 + [100.0] * 9), 3) == 100
    assert expected(np.array([10.0, 20.0] * 12), 3) == 15


def test_forecast_ignores_the_months_to_come(spark):
    when = lambda y, m: dt.datetime(y, m, 28, 23, 59, tzinfo=UTC)
    rows = [("a", "P", Decimal("6.00"), 1, when(2025, 7), " sp", 1), ("a", "P", Decimal("6.00"), 1, when(2025, 7), " sp", 1), ("b", "P", None, 1, when(2025, 9), "RJ", 1),
            ("c", "P", Decimal("999.00"), 1, when(2025, 10), "SP", 1), ("d", "P", Decimal("9.00"), 1, when(2025, 11), "MG", 1), ("e", "P", Decimal("9.00"), 1, None, "SP", 1), ("f", "P", Decimal("9.00"), 1, when(2025, 1), None, 1)]
    got = sorted(map(tuple, forecast_revenue(spark.createDataFrame(rows, schemas.ORDERS), "2025-10").collect()))
    assert got == [(uf, mes, value) for uf, value in (("RJ", 0.0), ("SP", 2.0)) for mes in ("2025-10", "2025-11", "2025-12")]


def test_recommendations_follow_likeness_then_buyers(spark):
    baskets = {1: "ab", 2: "abc", 3: "abc", 4: "de", 5: "de", 6: "d", 7: "a", 8: "abcde"}
    df = spark.createDataFrame([(s, p) for s, b in baskets.items() for p in b * 2], "id int, produto string")
    got = {}
    for r in sorted(recommend(df, ["id"], 3).collect(), key=lambda r: (r.id, r.posicao)):
        got.setdefault(r.id, []).append(r.produto)
    assert got.keys() == {1, 2, 3, 4, 5, 6, 7}  # the last one has everything
    # d and e share one buyer with a, but e has fewer others.
    assert got[7] == ["b", "c", "e"] and got[6][0] == "e" and got[1][0] == "c"
    assert all(not set(p) & set(baskets[s]) and len(p) == min(3, 5 - len(baskets[s])) for s, p in got.items())


def test_register_files_keep_texts_and_open_only_the_months_asked_for(spark, tmp_path):
    texts = ["", None, " a ", "007", 'x;"y"', "line\nbreak", "ação", "日本 😀", "\\"]
    rows = [(202501 + i % 3, 202501, "BA", "0001", t, None, "", t, "1.234,56") for i, t in enumerate(texts)] + [(202501, 202501, "BA", "0001", "twice", None, "", "", "-")] * 2
    register.write_months(spark.createDataFrame(rows, schemas.BENEFITS), str(tmp_path / "r"))
    try:
        for _ in range(2):
            register.publish_months(spark, str(tmp_path / "r"), "registro_teste")
        table = spark.table("registro_teste").select(*schemas.BENEFITS.fieldNames())
        plain = lambda r: tuple("?? ?" if v == "日本 😀" else v for v in r)
        assert sorted(map(tuple, table.collect()), key=str) == sorted(map(plain, rows), key=str)
        assert table.schema == schemas.BENEFITS
        (tmp_path / "r" / "mes_competencia=202502" / "part-broken.csv").write_text("not read")
        january = spark.sql("SELECT * FROM registro_teste WHERE mes_competencia = 202501")
        assert january.count() == 5 and {f.split("/")[-2] for f in january.inputFiles()} >= {"mes_competencia=202501"}
        assert "PartitionFilters: [isnotnull(mes_competencia" in january._jdf.queryExecution().toString()
    finally:
        spark.sql("DROP TABLE registro_teste")
