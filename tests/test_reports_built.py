"""Edge cases of the payment and profile reports on built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from vitrine.plans.payments import fraud_score_bands, instalments
from vitrine.plans.profiles import name_mismatches
from vitrine.sources import schemas

UTC = dt.timezone.utc


def _pay(order, day, score, fraud=False, method="PIX"):
    return (order, method, Decimal("10.00"), True, dt.datetime(2025, 1, day, 23, 30, tzinfo=UTC),
            None if score == "no-check" else (fraud, score))


def test_fraud_score_bands_edges(spark):
    rows = [_pay("a", 1, 0.0), _pay("b", 1, 0.0999), _pay("c", 1, 0.1, True), _pay("d", 1, 1.0, True),
            _pay("e", 1, None), _pay("f", 1, "no-check"), _pay("f", 1, "no-check")]
    df = spark.createDataFrame(rows, schemas.PAYMENTS)
    got = sorted(((r.faixa_score if r.faixa_score is not None else -1), r.pagamentos, r.fraudes)
                 for r in fraud_score_bands(df).collect())
    assert got == [(-1, 2, 0), (0, 2, 0), (1, 1, 1), (9, 1, 1)]


def test_instalments_mean_gap(spark):
    rows = [_pay("a", 1, 0.1), _pay("a", 11, 0.1), _pay("a", 31, 0.1), _pay("a", 31, 0.1), _pay("b", 5, 0.2)]
    got = {r.id_pedido: (r.parcelas, r.dias_entre_parcelas) for r in instalments(spark.createDataFrame(rows, schemas.PAYMENTS)).collect()}
    assert got == {"a": (3, 15.0)}


def test_name_mismatch_normalisation(spark):
    # Made-up customers and profiles.
    customers = spark.createDataFrame(
        [(1, "Ana  Lima"), (2, "Bo Sá"), (3, "Cy"), (4, None), (5, "Di")], "id bigint, nome string"
    )
    profiles = spark.createDataFrame(
        [(1, " ana\tLIMA "), (2, "Bo Sa"), (3, "Cy"), (4, "Dé"), (6, "X")], "id bigint, nome string"
    )
    got = {r.id: r.mesmo_nome_normalizado for r in name_mismatches(customers, profiles).collect()}
    assert got == {1: True, 2: False}
