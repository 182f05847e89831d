"""Reports at their exact limits, with ties, copies and gaps. All rows are made up, and the
expected results are written by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from vitrine.plans import customers, delivery, order_reports, payments
from vitrine.sources import schemas

WHEN = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def order(i, price, customer=1, quantity=1, uf="SP", product="X"):
    return (i, product, None if price is None else D(price), quantity, WHEN, uf, customer)


def payment(i, amount, ok=True, fraud=None, hour=0):
    return (i, "PIX", D(amount), ok, WHEN + dt.timedelta(hours=hour), None if fraud is None else (fraud, 0.5))


def people(spark, *rows):
    return spark.createDataFrame([(i, name, None, None, None, None, uf) for i, name, uf in rows], schemas.CUSTOMERS)


def result(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reconciliation(spark):
    orders = [order("a", "10.00"), order("b", None), order("c", "10.00"), order("d", "5.00", quantity=2), order("e", "10.00"), order("f", "10.00"), order("g", "10.00")]
    pays = [payment("a", "9.99"), payment("b", "5.00"), payment("c", "9.98", False), payment("d", "10.01"), payment("e", "10.02"),
            payment("f", "4.00"), payment("f", "4.00"), payment("f", "6.00", hour=1), payment("z", "3.00")]
    got = payments.reconciliation(spark.createDataFrame(orders + orders[:2], schemas.ORDERS), spark.createDataFrame(pays, schemas.PAYMENTS))
    assert result(got) == [
        ("a", True, True, D("10.00"), D("9.99"), "quitado"),
        ("b", True, True, None, D("5.00"), None),
        ("c", True, True, D("10.00"), D("9.98"), "parcial"),
        ("d", True, True, D("10.00"), D("10.01"), "quitado"),
        ("e", True, True, D("10.00"), D("10.02"), "excedente"),
        ("f", True, True, D("10.00"), D("10.00"), "quitado"),
        ("g", True, False, D("10.00"), None, "sem_pagamento"),
        ("z", False, True, None, D("3.00"), "sem_pedido"),
    ]


def test_payment_status(spark):
    register = people(spark, (1, "Ana", "RJ"), (1, "Ana", "RJ"), (2, None, None), (3, "Cy", "SP"))
    orders = [order("a", "10.00", 1), order("b", "20.00", 1), order("c", "40.00", 1), order("d", None, 1), order("e", "80.00", 2),
              order("f", "1.00", 2), order("g", "1.00", None), order("h", "1.00", 99), order("a", "10.00", 1)]
    pays = [payment("a", "1.00", True, True), payment("a", "1.00", False, hour=1), payment("b", "1.00", False, True), payment("b", "1.00", None, False, hour=1),
            payment("d", "1.00"), payment("e", "1.00", None), payment("f", "1.00", False, False)]
    got = payments.status_report(register, spark.createDataFrame(orders, schemas.ORDERS), spark.createDataFrame(pays, schemas.PAYMENTS))
    assert result(got) == [
        ("a", "Ana", "RJ", "X", "Venda Confirmada", D("10.00")),
        ("b", "Ana", "RJ", "X", "Fraude Detectada", D("10.00")),
        ("c", "Ana", "RJ", "X", "Pagamento Pendente", D("10.00")),
        ("d", "Ana", "RJ", "X", "Venda Confirmada", D("10.00")),
        ("e", None, None, "X", "Pagamento Recusado", D("0.00")),
        ("f", None, None, "X", "Pagamento Recusado", D("0.00")),
    ]


def test_arrears_and_vip(spark):
    register = people(spark, *[(i, f"C{i}", "SP") for i in range(1, 8)])
    orders = [order("a", "2000.00", 1), order("b", "2000.01", 2), order("c", "3000.00", 3), order("d", "3000.00", 4),
              order("e", "10.00", 5), order("f", "10.00", 5), order("g", None, 6), order("h", "1.00", None), order("b", "2000.01", 2)]
    pays = [payment("a", "2000.00"), payment("b", "1000.00"), payment("b", "1000.01", False, hour=1), payment("c", "2999.99"), payment("d", "2999.98"), payment("e", "20.00")]
    got = payments.arrears_classes(register, spark.createDataFrame(orders, schemas.ORDERS), spark.createDataFrame(pays, schemas.PAYMENTS))
    assert result(got) == [
        (1, "C1", D("2000.00"), D("0.00"), "EM DIA", "STANDARD"),
        (2, "C2", D("2000.01"), D("0.00"), "EM DIA", "VIP"),
        (3, "C3", D("3000.00"), D("0.01"), "EM DIA", "VIP"),
        (4, "C4", D("3000.00"), D("0.02"), "INADIMPLENTE", "STANDARD"),
        (5, "C5", D("20.00"), D("0.00"), "INADIMPLENTE", "STANDARD"),
        (6, "C6", D("0.00"), D("0.00"), "EM DIA", "STANDARD"),
    ]


def test_order_tiers(spark):
    values = [("a", "5000.01"), ("b", "5000.00"), ("c", "2000.00"), ("d", "1999.99"), ("e", None), ("a", "5000.01")]
    orders = [order(i, v) for i, v in values] + [order("f", "1.00", uf="sp"), order("g", "1.00", uf=None)]
    got = {r[0]: r[3] for r in result(order_reports.tiered_orders(spark.createDataFrame(orders, schemas.ORDERS)))}
    assert got == {"a": "OURO", "b": "PRATA", "c": "PRATA", "d": "BRONZE", "e": None}


def test_age_bands(spark):
    """Ages are days divided by 365.25: 12 years are 4383 days, 18 are 6574.5 and 60 are 21915."""
    days = [4382, 4383, 6574, 6575, 21914, 21915, 0, -365, -366]
    born = [(n, "C", dt.date(2024, 1, 1) - dt.timedelta(days=d), None, None, None, None) for n, d in enumerate(days)]
    table = spark.createDataFrame([*born, born[0], (9, None, None, None, None, None, None)], schemas.CUSTOMERS)
    assert [r[3:] for r in result(customers.with_age_bands(table))] == [
        (11, False, "Criança"), (12, False, "Adolescente"), (17, False, "Adolescente"), (18, True, "Adulto"), (59, True, "Adulto"),
        (60, True, "Idoso"), (0, False, "Criança"), (0, False, "Criança"), (-1, False, "Criança"), (None, None, None),
    ]


def test_top_products_with_ties(spark):
    values = [("a", "6.00"), ("a", "4.00"), ("b", "10.00"), ("c", "8.00"), ("d", "5.00"), ("e", "4.99"), ("f", None), (None, "99.00")]
    orders = [order(f"o{n}", v, product=p) for n, (p, v) in enumerate(values)]
    orders += [orders[4], order("o8", "0.00", uf="RJ", product="a"), order("o9", "50.00", uf=None, product="a")]
    got = order_reports.top_products(spark.createDataFrame(orders, schemas.ORDERS))
    assert result(got) == [("RJ", "a", D("0.00"), 1), ("SP", "a", D("10.00"), 1), ("SP", "b", D("10.00"), 1), ("SP", "c", D("8.00"), 2), ("SP", "d", D("5.00"), 3)]


def test_delivery_report(spark):
    table = lambda rows, schema: spark.createDataFrame(rows + rows[:1], schema)  # the first row twice
    orders = [(1, 7, "SP", "2025-05-01", "entregue"), (2, 7, "MG", "2025-05-31", "enviado"), (3, 7, "SP", "2025-06-01", "enviado"),
              (4, 7, "SP", "2025-05-09", "cancelado"), (5, 7, "SP", "2025-05-09", None), (6, 8, "SP", "2025-05-09", "enviado"), (7, 7, "SP", "09/05/2025", "enviado")]
    items = [(i, 100, 2, "MG") for i in range(1, 8)] + [(1, 100, 1, "SP"), (1, 999, 1, "MG")]
    got = delivery.depot_report(
        table([("MG", "Minas"), ("SP", "Paulista")], "id_centro_dist string, ds_centro_dist string"),
        table([(100, "Mesa", None, 1.0)], "id_produto long, ds_produto string, ds_categoria string, vl_unitario double"),
        table([(7, "SP", None, "Ana"), (7, "MG", None, "Bo")], "id_cliente long, uf_cliente string, dt_cadastro string, nome string"),
        table(orders, "id_pedido long, id_cliente long, uf_cliente string, dt_pedido string, status string"),
        table(items, "id_pedido long, id_produto long, quantidade long, id_centro_dist string"),
        table([(50 + i, i, None, "PIX", 1.0) for i in range(1, 8)] + [(60, 1, None, None, 1.0)], "id_pagamento long, id_pedido long, dt_pagamento string, ds_metodo string, valor double"),
    )
    assert result(got) == [
        ("Minas", "Mesa", 51, "PIX", 1, dt.date(2025, 5, 1), 100, 2, 7, "Ana"),
        ("Minas", "Mesa", 52, "PIX", 2, dt.date(2025, 5, 31), 100, 2, 7, "Bo"),
        ("Minas", "Mesa", 60, None, 1, dt.date(2025, 5, 1), 100, 2, 7, "Ana"),
    ]
