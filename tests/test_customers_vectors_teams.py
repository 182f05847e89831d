"""Identity groups, register links, histories, rolling counts and nearest vectors on rows made
up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.operators import vectors
from vitrine.plans import active_customers, customer_history
from vitrine.plans.identity import identity_groups, link_names
from vitrine.plans.teams import return_on_sponsoring, standings
from vitrine.sources import schemas
from vitrine.sources.tables import load

from tests.conftest import duck, scale_dir

UTC = dt.timezone.utc


def customer(i, cpf=None, email=None, nome="Ana", uf="SP"):
    return (i, nome, None, cpf, email, "X", uf)


def test_identity_groups_follow_chains(spark):
    rows = [
        customer(5, "123.456.789-01"), customer(3, "12345678901", " A@b.c "), customer(9, None, "a@B.c"), customer(9, None, "a@B.c"),
        customer(20, "1234567890"), customer(21, "1234567890"), customer(22, None, "a@@b"), customer(23, None, "a@@b"), customer(24, None, "@b"), customer(25, None, "@b"),
        *[customer(100 + i, f"{i:011d}", f"{i // 2 + (i % 2) * 50}@x") for i in range(8)], *[customer(200 + i, f"{i:011d}") for i in range(3)],
        *[customer(300 + i, f"9{i // 2:010d}", f"n{(i + 1) // 2}@x") for i in range(40)],
    ]
    got = {r.id: (r.grupo, r.tamanho) for r in identity_groups(spark.createDataFrame(rows, schemas.CUSTOMERS)).collect()}
    want = {i: (3, 3) for i in (3, 5, 9)} | {300 + i: (300, 40) for i in range(40)}
    want |= {100: (100, 2), 200: (100, 2), 101: (101, 2), 201: (101, 2), 102: (102, 2), 202: (102, 2)}
    assert got == want


def test_links_allow_one_edit_and_leave_ambiguity_open(spark):
    shop = [customer(1, nome="JOÃO  Lima"), customer(2, nome="joao lina"), customer(3, nome="Eva Sá", uf=" rj"), customer(4, nome=" "), customer(5, nome="Max", uf=None), customer(6, nome="ab")]
    registers = [(1, "SP", None, "Joao Lima"), (2, "RJ", None, "Eva  Sa"), (3, "SP", None, "Eva Sá"), (4, "SP", None, None), (5, "SP", None, ""), (6, "SP", None, "João Limas"), (7, "SP", None, "ba"), (7, "SP", None, "ba")]
    df = spark.createDataFrame(registers, "id_cliente long, uf_cliente string, dt_cadastro string, nome string")
    got = {r.id_cliente: (r.candidatos, r.id_loja) for r in link_names(df, spark.createDataFrame(shop, schemas.CUSTOMERS)).collect()}
    assert got == {1: (2, None), 2: (1, 3), 3: (0, None), 4: (0, None), 5: (0, None), 6: (1, 1), 7: (0, None)}


def test_history_of_three_copies(spark, tmp_path):
    copies = [(dt.date(2024, 1, 1), [customer(1), customer(2), customer(3)]), (dt.date(2024, 2, 1), [customer(1), customer(2, uf="RJ")]), (dt.date(2024, 3, 1), [customer(1), customer(3), customer(2, uf="RJ")])]
    for day, rows in [*copies[:2], copies[0], copies[1], copies[2]]:
        customer_history.add_copy(spark, spark.createDataFrame(rows, schemas.CUSTOMERS), day, str(tmp_path))
    history = customer_history.read_history(spark, str(tmp_path))
    got = sorted((r.id, r.uf, r.valid_from.month, r.valid_to and r.valid_to.month) for r in history.collect())
    assert got == [(1, "SP", 1, None), (2, "RJ", 2, None), (2, "SP", 1, 2), (3, "SP", 1, 2), (3, "SP", 3, None)]
    with pytest.raises(ValueError):
        customer_history.add_copy(spark, history, dt.date(2024, 2, 15), str(tmp_path))

    times = [dt.datetime(2024, 1, 31, 23, 59, 59, tzinfo=UTC), dt.datetime(2024, 2, 1, tzinfo=UTC), dt.datetime(2023, 12, 31, tzinfo=UTC), None]
    orders = [(f"{c}-{i}", "P", None, 1, t, "SP", c) for c in (2, 3, None) for i, t in enumerate(times)]
    found = {r.id_pedido: r.uf for r in customer_history.as_ordered(spark.createDataFrame(orders, schemas.ORDERS), history).collect()}
    assert found == {f"{c}-{i}": None for c in (2, 3, None) for i in range(4)} | {"2-0": "SP", "2-1": "RJ", "3-0": "SP"}


def test_rolling_customers_stay_within_their_error(spark, tmp_path):
    base = scale_dir("sf0.1")
    active_customers.add_days(load(spark, base, "pedidos").where("data_criacao < '2024-06-01'"), str(tmp_path))
    active_customers.add_days(load(spark, base, "pedidos").where("data_criacao >= '2024-05-31'"), str(tmp_path))
    days = active_customers.read_days(spark, str(tmp_path))
    exact = duck(base).sql("""
        WITH o AS (SELECT DISTINCT CAST(timezone('UTC', data_criacao) AS DATE) AS d, id_cliente AS c FROM pedidos WHERE id_cliente IS NOT NULL AND data_criacao IS NOT NULL),
        t AS (SELECT DISTINCT d AS dia FROM o)
        SELECT dia, count(DISTINCT c) FILTER (d = dia), count(DISTINCT c) FILTER (d > dia - 7), count(DISTINCT c) FROM t JOIN o ON d BETWEEN dia - 29 AND dia GROUP BY dia""").fetchall()
    exact = {r[0]: r[1:] for r in exact}
    got = {r.dia: tuple(r)[1:] for r in active_customers.rolling_customers(days).collect()}
    assert got.keys() - exact.keys() <= set() and len(exact) - len(got) <= 1
    off = [(abs(g - e), e) for d in got if d.month != 5 for g, e in zip(got[d], exact[d])]
    assert all(o <= 2 if e < 50 else o <= 0.1 * e for o, e in off)
    assert np.mean([o <= 0.05 * e or e < 50 for o, e in off]) >= 0.99


def test_nearest_vectors_against_exhaustive_search(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 100)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16)) * 4
    data = np.concatenate([centres[i % 12] + rng.normal(size=16) for i in range(700)]).reshape(-1, 16)
    data = np.concatenate([data, rng.normal(size=(200, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [None] * 16), (5005, [1.0, 2.0]), (5006, [2.0, 4.0]), (5007, [1.0]), (5008, data[0].tolist())]
    got = vectors.nearest_by_cosine(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    data = np.concatenate([data, data[:1]])
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    similarity = unit @ unit.T
    np.fill_diagonal(similarity, -2)
    least = np.sort(similarity, axis=1)[:, -10]
    place = {i: i for i in range(900)} | {5008: 900}
    close = [r for r in got if r.vec_id in place]
    assert len(close) == 9010 and len({(r.vec_id, r.neighbour_id) for r in close}) == 9010
    assert all(abs(similarity[place[r.vec_id], place[r.neighbour_id]] - r.similarity) < 1e-9 for r in close)
    assert np.mean([r.similarity >= least[place[r.vec_id]] - 1e-9 for r in close]) >= 0.9
    assert sorted((r.vec_id, r.neighbour_id, r.position) for r in got if r.vec_id not in place) == [(5005, 5006, 1), (5006, 5005, 1)]


def test_each_vector_is_sent_to_as_many_places_however_many_there_are(spark, monkeypatch):
    rows = lambda n: spark.range(n).select(F.col("id").alias("vec_id"), F.array(F.rand(1), F.rand(2)).alias("vector"))
    assert [vectors._pairs_of_parts(rows(n)).count() for n in (500, 50_000)] == [500 * vectors.PARTS, 50_000 * vectors.PARTS]
    # Parts stay small enough for a task's memory.
    monkeypatch.setattr(vectors, "BLOCK", 100)
    pairs = vectors._pairs_of_parts(rows(2000)).groupBy("low", "high").count().collect()
    assert len(pairs) == 20 * 21 / 2 and max(r["count"] for r in pairs) < 300


def test_largest_values_with_ties():
    rng = np.random.default_rng(5)
    for columns in (3, 10, 319, 352, 1000):
        values = rng.integers(0, 60, (40, columns)).astype(np.float32)
        values[:5] = -np.inf
        got = vectors._largest(values, 10)
        assert all(len(set(row)) == min(10, columns) for row in got.tolist())
        assert (np.sort(np.take_along_axis(values, got, axis=1)) == np.sort(values)[:, -10:]).all()


TEAMS = "id long, campeonato long, time string, jogadores array<struct<nome: string, gols: int, cartoes: int>>, estatisticas struct<vitorias: int, empates: int, derrotas: int>, patrocinadores map<string, int>"


def test_standings_and_sponsors(spark):
    rows = [
        (1, 1, "A", [("x", 2, 0), ("y", 2, 0), ("z", None, 0)], (2, 0, 1), {"Bank": 10, "BANK ": 5}),
        (2, 1, "B", [], (2, 0, 0), {"bank": None}), (3, 1, "C", None, (1, 3, 0), None), (4, 1, "D", [(None, 1, 0)], (0, 1, 0), {}),
        (5, 1, "E", [("w", None, 0)], (9, None, 0), {"Zoo": None}), (5, 1, "E", [("w", None, 0)], (9, None, 0), {"Zoo": None}), (6, 2, "F", None, None, {"Açaí": 7}),
    ]
    df = spark.createDataFrame(rows, TEAMS)
    got = {r.time: (r.jogos, r.pontos, r.posicao, r.gols, r.artilheiro) for r in standings(df).collect()}
    assert got == {
        "A": (3, 6, 1, 4, "x"), "B": (2, 6, 1, 0, None), "C": (4, 6, 3, 0, None), "D": (1, 1, 4, 1, None),
        "E": (None, None, None, 0, None), "F": (None, None, None, 0, None),
    }
    got = {r.patrocinador: tuple(r)[1:] for r in return_on_sponsoring(df).collect()}
    assert got == {"BANK": (2, 15, 4, 3.75), "ZOO": (1, 0, 9, 0.0), "AÇAÍ": (1, 7, 0, None)}
