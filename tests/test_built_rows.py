"""Reports on a few built rows with results written by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal as D

import numpy as np

from tests.conftest import scale_dir
from vitrine.plans import benefits, cohorts, delivery, month_close, order_history, order_reports, payments, students
from vitrine.sources import schemas
from vitrine.sources.tables import load

UTC = dt.timezone.utc


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def order(i, customer=1, price="1.00", quantity=1, when=dt.datetime(2025, 1, 1, tzinfo=UTC), uf="SP"):
    return (f"o{i}", "X", None if price is None else D(price), quantity, when, uf, customer)


def payment(i, when, amount="1.00", ok=True, method="PIX"):
    return (f"o{i}", method, D(amount), ok, when, None)


def benefit(spark, amounts, town="BONITO", uf="BA"):
    return spark.createDataFrame([(202501, 202501, uf, "1", town, None, str(i), "ANA LIMA", a) for i, a in enumerate(amounts)], schemas.BENEFITS)


def test_benefit_amounts_of_any_size(spark):
    table = benefit(spark, ["100.000.000,00", "1,00\n", "0,50", None, "-", "12.345.678.901.234,56"])
    assert rows(benefits.town_totals(table)) == [(202501, "BA", "1", "BONITO", 6, 6, D("12345778901235.06"), 3)]
    assert [r.valor_parcela for r in benefits.listing(table, above=D(1)).orderBy("valor_parcela").collect()] == [D("100000000.00"), D("12345678901234.56")]


def test_benefit_criteria_are_optional(spark):
    table = benefit(spark, ["2,00", "N/D", "5,00"]).union(benefit(spark, ["9,00"], "LAPA", "PR"))
    count = lambda **criteria: benefits.listing(table, **criteria).count()
    assert count() == 4 and count(town="BONITO") == 3 and count(states=["PR"]) == 1
    assert count(below=D(5)) == 1 and count(above=D(2), below=D(6)) == 1
    assert count(has_tax_id=True) == 0 and count(has_tax_id=False, first_name="ANA", last_name="LIMA") == 4


def test_states_are_compared_exactly(spark):
    orders = [order(f"a{i}", uf="AC", price="0.01" if i == 0 else "0.00") for i in range(100)]
    orders += [order(f"b{i}", uf="AP", price="0.01" if i == 0 else "0.00") for i in range(101)]
    got = rows(order_reports.states_beating_benchmark(spark.createDataFrame(orders, schemas.ORDERS)))
    assert got == [("AC", D("0.00"), D("0.00"), D("0.00"))]


def test_transposed_summary_has_its_rows_without_orders(spark):
    got = order_reports.state_summary_transposed(spark.createDataFrame([order(1, uf="ZZ")], schemas.ORDERS)).collect()
    assert {r.key for r in got} == {"pedidos", "receita"} and all(v is None for r in got for v in r[1:])


def test_large_buyer_is_split(spark):
    """One customer with most orders: adaptive execution deals the join out to several tasks."""
    orders = spark.createDataFrame([order(i, customer=7 if i % 10 else i) for i in range(6000)], schemas.ORDERS)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        shares = order_history.order_shares(orders.repartition(20))
        assert shares.where("id_cliente = 7").first().total_cliente == 5400
        shares.collect()
        assert re.search(r"skew=true", shares._jdf.queryExecution().executedPlan().toString())
    finally:
        for k in settings:
            spark.conf.unset(k)


def test_late_payments(spark):
    day = lambda n: dt.datetime(2025, 1, 1, 23, tzinfo=UTC) + dt.timedelta(days=n)
    orders = spark.createDataFrame([order(1), order(1), order(2, when=None)], schemas.ORDERS)
    pays = [payment(1, day(30)), payment(1, day(30)), payment(1, day(29)), payment(1, day(31)), payment(2, day(29)), payment(9, day(30), method=None)]
    got = rows(payments.late_by_method(orders, spark.createDataFrame(pays, schemas.PAYMENTS)))
    assert got == [("PIX", "2025-01", 3, 1, 0, 0.0, None), ("PIX", "2025-02", 1, 0, 1, 1.0, 31), (None, "2025-01", 1, 1, 0, None, None)]


def test_retention(spark):
    at = lambda y, m: dt.datetime(y, m, 28, tzinfo=UTC)
    orders = [order(1, 1, when=at(2024, 11)), order(2, 1, when=at(2025, 1)), order(3, 1, when=at(2025, 1)), order(4, 2, when=at(2024, 11)), order(5, 3, when=at(2025, 1)), order(6, None), order(7, 3, when=None)]
    got = rows(cohorts.retention(spark.createDataFrame(orders, schemas.ORDERS)))
    assert got == [("2024-11", 0, 2, 2, 1.0), ("2024-11", 2, 2, 1, 0.5), ("2025-01", 0, 1, 1, 1.0)]


def test_segments_are_compact(spark):
    got = cohorts.segments(load(spark, scale_dir("sf0.01"), "pedidos")).toPandas()
    x = np.log1p(np.maximum(0, got[["recencia", "frequencia", "gasto"]].astype(float).to_numpy()))
    x = (x - x.mean(0)) / x.std(0)
    group = got["segmento"].to_numpy()
    centres = np.array([x[group == g].mean(0) for g in (1, 2, 3, 4)])
    far = ((x[:, None] - centres) ** 2).sum(2)
    assert far[np.arange(len(x)), group - 1].sum() <= 0.45 * (x**2).sum()
    assert (far.argmin(1) + 1 == group).mean() >= 0.99
    assert got.assign(g=got["gasto"].astype(float)).groupby("segmento")["g"].mean().is_monotonic_decreasing


def test_reference_check(spark, tmp_path):
    tables = {n: load(spark, scale_dir("odd"), n) for n in ("centros", "produtos", "cadastros", "encomendas", "itens_encomenda", "pagamentos_encomenda")}
    tables["pagamentos_encomenda"] = spark.createDataFrame(
        [(1, 1, None, None, None), (1, 1, None, None, None), (2, None, None, None, None), (3, 99, None, None, 5.0)], tables["pagamentos_encomenda"].schema)
    tables["encomendas"] = spark.createDataFrame([(1, None, "SP", None, None)], tables["encomendas"].schema)
    got = {r[0]: tuple(r[1:]) for r in delivery.reference_check(tables, str(tmp_path)).collect()}
    assert got["pagamentos_encomendas"] == (3, 1, 1, 1) and got["encomendas_cadastros"] == (1, 1, 0, 0) and len(got) == 5
    assert rows(spark.read.parquet(f"{tmp_path}/pagamentos_encomendas")) == [(3, 99, None, None, 5.0)]


def test_closing_one_month_leaves_the_others(spark, tmp_path):
    when = lambda m: dt.datetime(2025, m, 3, tzinfo=UTC)
    orders = [order(1, price="10.00", when=when(1), uf=" sp"), order(2, price="4.00", when=when(1)), order(3, price="7.00", when=when(2)), order(4, quantity=0), order(5, when=None)]
    pays = spark.createDataFrame([payment(1, when(1), "12.00"), payment(2, when(1), "1.00"), payment(2, when(2), "1.00", False)], schemas.PAYMENTS)
    close = lambda data, month=None: rows(month_close.close_months(spark, spark.createDataFrame(data, schemas.ORDERS), pays, str(tmp_path), month))
    january = ("2025-01", "SP", 2, D("14.00"), D("13.00"), D("3.00"))
    assert close(orders) == close(orders) == [january, ("2025-02", "SP", 1, D("7.00"), D("0.00"), D("7.00"))]
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 2
    orders[2] = order(3, price="8.00", when=when(2))
    orders[0] = order(1, price="99.00", when=when(1))
    assert close(orders, "2025-02") == [january, ("2025-02", "SP", 1, D("8.00"), D("0.00"), D("8.00"))]


def test_corrected_order_leaves_the_quarantine(spark, tmp_path):
    when = lambda m: dt.datetime(2025, m, 3, tzinfo=UTC)
    pays = spark.createDataFrame([], schemas.PAYMENTS)
    orders = [order(1, when=when(1), quantity=0), order(2, when=when(2)), order(3, when=None), order(4, when=when(3), quantity=0)]

    def close(month=None):
        month_close.close_months(spark, spark.createDataFrame(orders, schemas.ORDERS), pays, str(tmp_path), month)
        return {n: sorted(r.id_pedido for r in spark.read.parquet(f"{tmp_path}/{n}").collect()) for n in ("orders", "quarantine")}

    ids = [o[0] for o in orders]
    assert close() == {"orders": [ids[1]], "quarantine": [ids[0], ids[2], ids[3]]}
    orders[0] = order(1, when=when(1), quantity=2)
    assert close("2025-01") == {"orders": ids[:2], "quarantine": ids[2:]}
    orders[1], orders[2] = order(2, when=when(2), quantity=-1), order(3, when=when(2))
    assert close() == {"orders": [ids[0], ids[2]], "quarantine": [ids[1], ids[3]]}


def test_best_grades(spark):
    data = [(1, "Ana", [("Física", 50), ("física ", 70), (None, 9)]), (1, "Ana", [("Física", 50), ("física ", 70), (None, 9)]), (2, "Ana", None), (3, "Rui", [("Arte", None)])]
    alunos = spark.createDataFrame(data, "id long, nome string, cursos array<struct<curso: string, nota: int>>")
    got = students.best_grades(alunos)
    assert got.columns == ["id", "nome", "ARTE", "FÍSICA"]
    assert rows(got) == [(1, "Ana", None, 75), (2, "Ana", None, None), (3, "Rui", None, None)]
