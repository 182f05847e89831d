"""Physical plans: native jobs stay in the JVM, filters and columns reach the scan, broadcasts
are bounded, rank filters cut groups before the shuffle, one shuffle serves both branches of
the sequence jobs; plus behaviour of the SQL surface and screening lists on built rows."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql.types import StringType

from tests.compare import rows_match
from tests.conftest import scale_dir
from vitrine.operators.scoring import apply_row_function
from vitrine.plans import (
    benefits,
    customers,
    order_history,
    order_reports,
    payments,
    quality,
    sql_reports,
)
from vitrine.sources import schemas
from vitrine.sources.tables import load


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_functions_run_in_arrow_batches(spark):
    plan = _planned(customers.batch_score(spark, scale_dir("sf0.01")))
    assert "ArrowEvalPython" in plan
    plan = _planned(customers.name_flag_function(spark, scale_dir("sf0.01")))
    assert "ArrowEvalPython" in plan


def test_date_range_filter_reaches_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _planned(order_reports.top_orders_per_state_in_range(spark, scale_dir("sf0.01")))
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "GreaterThanOrEqual(data_criacao" in pushed and "LessThan(data_criacao" in pushed


def test_rank_filter_limits_groups_before_shuffle(spark):
    plan = _planned(order_reports.top_products_by_state(spark, scale_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_inline_lookup_is_broadcast(spark):
    plan = _planned(order_reports.orders_by_region(spark, scale_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_parameters_are_literals(spark):
    sql_reports.register_orders(spark, scale_dir("sf0.01"))
    hostile = sql_reports.orders_in_state_and_dates(spark, "MG' OR '1'='1", dt.date(2024, 1, 1), dt.date(2025, 12, 31))
    assert hostile.count() == 0
    normal = sql_reports.orders_in_state_and_dates(spark, "MG", dt.date(2024, 1, 1), dt.date(2025, 12, 31))
    assert normal.count() > 0


def test_query_reads_the_view_it_is_given(spark):
    row = ("mine", "P", None, 1, dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc), "MG", 1)
    spark.createDataFrame([row], schemas.ORDERS).createOrReplaceTempView("mine")
    found = sql_reports.orders_in_state_and_dates(spark, "MG", dt.date(2025, 1, 1), dt.date(2025, 1, 31), "mine")
    assert [r.id_pedido for r in found.collect()] == ["mine"]


def test_row_function_of_several_columns(spark):
    people = spark.createDataFrame([("Ana", 3), (None, 2), ("Rui", None)], "name string, times int")
    repeat = lambda name, times: None if name is None or times is None else name * times
    found = apply_row_function(people, repeat, ["name", "times"], "cheer", StringType())
    assert [r.cheer for r in found.collect()] == ["AnaAnaAna", None, None]


def test_global_view_is_shared_and_session_view_is_not(spark):
    out = sql_reports.shared_view_query(spark, scale_dir("sf0.01"), view="receita_teste")
    assert out.count() > 0
    other = spark.newSession()
    assert other.sql("SELECT count(*) AS n FROM global_temp.receita_teste").first().n == out.count()
    with pytest.raises(Exception):
        other.sql("SELECT * FROM pedidos").collect()


def test_benefit_screening_on_built_rows(spark):
    # Made-up register rows: names, masked tax ids and amounts are invented for the test.
    cols = benefits.BENEFIT_COLUMNS
    rows = [
        (202501, 202501, "AM", "0001", "MANAUS", "***.111.222-**", "1", "RENAN DIAS SAMPAIO", "999,99"),
        (202501, 202501, "AM", "0001", "MANAUS", "***.111.222-**", "1", "RENAN DIAS SAMPAIO", "999,99"),
        (202501, 202501, "AM", "0001", "MANAUS", "***.111.222-**", "2", "RENAN\tSAMPAIO", "1.000,00"),
        (202501, 202501, "PA", "0002", "BELEM", None, "3", "RENAN SAMPAIO", "10,00"),
        (202501, 202501, "SP", "0003", "SANTOS", "***.333.444-**", "4", "RENAN SAMPAIO", "10,00"),
        (202501, 202501, "TO", "0004", "PALMAS", "***.555.666-**", "5", " RENAN  SAMPAIO ", "N/D"),
        (202501, 202501, "RR", "0005", "BOA VISTA", "***.777.888-**", "6", "RENANA SAMPAIO", "5,00"),
        (202501, 202412, "AP", "0006", "MACAPA", "***.999.000-**", "7", " RENAN X SAMPAIO ", "600.00"),
        (202501, 202412, "AC", "0007", "RIO BRANCO", "***.999.001-**", "8", "RENAN X SAMPAIO", "6,5"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c.startswith('mes') else 'string'}" for c in cols))
    got = sorted((r.nis_favorecido, r.valor_parcela) for r in benefits.screening(df).collect())
    assert got == [("1", Decimal("999.99")), ("1", Decimal("999.99")), ("8", Decimal("6.50"))]


def test_greeting_text(spark):
    # A made-up customer.
    df = spark.createDataFrame([(1, "Ana Lima", dt.date(1990, 5, 14)), (2, None, dt.date(1990, 1, 1)), (3, "Bo", None)],
                               "id bigint, nome string, data_nasc date")
    got = {r.id: (r.idade, r.saudacao) for r in customers.greetings(df).collect()}
    assert got == {1: (33, "Olá, Ana Lima! Você tem 33 anos."), 2: (34, None), 3: (None, None)}


SHARED_INPUT = [
    order_history.order_share_of_customer,
    payments.payment_status_report,
    order_reports.revenue_extremes,
    order_reports.states_above_average,
    quality.duplicate_rows_report,
]


@pytest.mark.parametrize("job", SHARED_INPUT, ids=[j.__name__ for j in SHARED_INPUT])
def test_each_table_is_read_once(spark, job):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    final = _executed(job(spark, scale_dir("sf0.01"))).split("== Initial Plan ==")[0]
    tables = re.findall(r"Location: InMemoryFileIndex\(1 paths\)\[file:[^\]]*/([a-z_]+)\.parquet\]", final)
    assert tables and len(tables) == len(set(tables)), tables


SORTED_FIRST = [
    order_history.purchase_gaps,
    order_history.moving_average_spend,
    order_history.cumulative_revenue_by_state,
    sql_reports.order_rank_and_change,
]


@pytest.mark.parametrize("job", SORTED_FIRST, ids=[j.__name__ for j in SORTED_FIRST])
def test_sorted_orders_are_written_once_and_shuffled_once(spark, job):
    """All steps after the sort read its result, never the table. Single orders are shuffled
    once; a second reading only adds them up, before its shuffle."""
    final = _executed(job(spark, scale_dir("sf0.01"))).split("== Initial Plan ==")[0]
    assert "Scan ExistingRDD" in final and "FileScan" not in final
    lines = final.splitlines()
    scans = [i for i, line in enumerate(lines) if "Scan ExistingRDD" in line]
    above = ["".join(lines[max(0, i - 4):i]).rsplit("Exchange", 1)[-1] for i in scans]
    assert sum("HashAggregate" not in steps for steps in above) == 1, final
