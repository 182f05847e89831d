"""File round trips, catalog tables, per-partition delivery with retries, batch merging and
streaming jobs, on built rows and the odd tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.compare import rows_match
from tests.conftest import scale_dir
from vitrine.plans import order_exports
from vitrine.plans._common import ORDER_COLUMNS, distinct_orders
from vitrine.sources import compaction, schemas
from vitrine.sources.sinks import LandingFile, deliver_to_landing, read_landing
from vitrine.sources.tables import load
from vitrine.sources.versions import read_latest
from vitrine.streaming import fraud_alerts, orders as order_streams, payment_merge, unpaid_orders

UTC = dt.timezone.utc


def _same(a, b):
    ok, msg = rows_match(a.collect(), b.collect())
    assert ok, msg


def test_export_round_trips(spark, tmp_path):
    base = scale_dir("odd")
    root = str(tmp_path / "export")
    out = order_exports.export_orders_files(spark, base, root)
    expected = distinct_orders(load(spark, base, "pedidos")).select(*ORDER_COLUMNS)
    _same(out, expected)
    _same(spark.read.schema(schemas.ORDERS).orc(f"{root}/orc"), expected)
    _same(spark.read.schema(schemas.ORDERS).json(f"{root}/json"), expected)
    _same(spark.read.schema(schemas.ORDERS).csv(f"{root}/csv", header=True), expected)
    assert spark.read.text(f"{root}/text").count() == expected.count()
    again = order_exports.export_orders_files(spark, base, root)
    assert again.count() == expected.count(), "a rerun replaces, never appends"


def test_catalog_table_replaced_on_rerun(spark, tmp_path):
    base = scale_dir("odd")
    path = str(tmp_path / "table")
    first = order_exports.save_orders_table(spark, base, "pedidos_teste", path).count()
    second = order_exports.save_orders_table(spark, base, "pedidos_teste", path).count()
    assert first == second == distinct_orders(load(spark, base, "pedidos")).count()
    assert spark.catalog.getTable("pedidos_teste").tableType == "EXTERNAL"


def test_delivery_again_with_other_partitions(spark, tmp_path):
    target, schema = str(tmp_path / "target"), StructType.fromDDL("id string, total string")
    rows = [(f"id-{i:03d}", str(i)) for i in range(200)]
    deliver_to_landing(spark.createDataFrame(rows, schema).repartition(5), target)
    changed = [(f"id-{i:03d}", "new") for i in range(0, 220, 3)]
    for partitions in (1, 7):
        deliver_to_landing(spark.createDataFrame(changed, schema).repartition(partitions), target)
        got = sorted(tuple(r) for r in read_landing(spark, target, schema, "id").collect())
        assert got == sorted((dict(rows) | dict(changed)).items())


def test_failed_and_repeated_delivery_of_a_partition(tmp_path):
    first = LandingFile(str(tmp_path), 0)
    first.upsert([{"id": "a", "v": 1}])
    first.upsert([{"id": "c", "v": 1}])
    first.commit()
    first.close()
    failed = LandingFile(str(tmp_path), 0)
    failed.upsert([{"id": "b", "v": 2}])
    failed.close()
    assert [p.name for p in tmp_path.iterdir()] == ["part-00000.json"]
    assert (tmp_path / "part-00000.json").read_text() == '{"id": "a", "v": 1}\n{"id": "c", "v": 1}\n'
    again = LandingFile(str(tmp_path), 0)
    again.upsert([{"id": "a", "v": 1}])
    again.commit()
    again.close()
    assert (tmp_path / "part-00000.json").read_text() == '{"id": "a", "v": 1}\n'


def test_deliver_orders_job(spark, tmp_path):
    base = scale_dir("odd")
    got = order_exports.deliver_orders_per_partition(spark, base, str(tmp_path / "delivered"))
    want = distinct_orders(load(spark, base, "pedidos")).select(
        "id_pedido", (F.col("valor_unitario") * F.col("quantidade")).cast("decimal(38,2)").alias("total")
    )
    _same(got, want)


def _payments(spark, rows):
    return spark.createDataFrame(rows, schemas.PAYMENTS)


def test_payment_merge_idempotent_and_order_free(spark, tmp_path):
    t = [dt.datetime(2025, 1, d, tzinfo=UTC) for d in range(1, 5)]
    a = [("o1", "PIX", Decimal("10.00"), True, t[0], (False, 0.1)), ("o2", "PIX", Decimal("5.00"), None, t[0], None)]
    b = [("o1", "PIX", Decimal("2.50"), False, t[1], (True, 0.9)), ("o2", "BOLETO", Decimal("5.00"), False, t[2], (None, None))]
    c = [("o1", "PIX", Decimal("2.50"), False, t[1], (True, 0.9))]
    results = []
    for i, (order, every) in enumerate([([a, b, c], 16), ([c, b, a, b, a], 2), ([b, a, c], 1)]):
        path = str(tmp_path / f"events-{i}")
        for batch in order:
            payment_merge.merge_payment_batch(spark, _payments(spark, batch), path, every)
        results.append(sorted(tuple(r) for r in payment_merge.payment_table(spark, path).collect()))
    assert results[0] == results[1] == results[2]
    summary = {r[0]: r for r in results[0]}
    assert summary["o1"][1:3] == (Decimal("12.50"), 2) and summary["o1"][4] is False and summary["o1"][5] is True
    assert summary["o2"][1:3] == (Decimal("10.00"), 2) and summary["o2"][4] is False and summary["o2"][5] is None


def _write_orders(spark, rows, folder):
    df = spark.createDataFrame(rows, schemas.ORDERS)
    df.write.mode("overwrite").option("header", True).option("sep", ";").option(
        "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    ).csv(folder)


def _order(i, uf, day, price="10.00", qty=2):
    return (f"id-{i}", "CELULAR", Decimal(price), qty, dt.datetime(2025, 3, day, 12, 0, 0, 123456, tzinfo=UTC), uf, 7)


def test_streaming_ingest_and_revenue_restart(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    batches = [
        [_order(1, "SP", 1), _order(2, "SP", 1), _order(2, "SP", 1)],
        [_order(3, "RJ", 2), _order(1, "SP", 1)],
        [_order(4, "SP", 1, qty=None), _order(5, None, 3)],
    ]
    table, revenue = str(tmp_path / "orders"), str(tmp_path / "revenue")
    for i, rows in enumerate(batches):
        _write_orders(spark, rows, os.path.join(inbox, f"arrival-{i}"))
        order_streams.start_orders_ingest(spark, inbox, table, str(tmp_path / "cp1")).awaitTermination()
        order_streams.start_revenue_by_state(spark, inbox, revenue, str(tmp_path / "cp2")).awaitTermination()
    ids = sorted(r.id_pedido for r in spark.read.parquet(table).collect())
    assert ids == ["id-1", "id-2", "id-3", "id-4", "id-5"]
    got = sorted((r.uf, r.dia, r.pedidos, r.receita) for r in read_latest(spark, revenue).collect())
    assert got == [("RJ", dt.date(2025, 3, 2), 1, Decimal("20.00")), ("SP", dt.date(2025, 3, 1), 3, Decimal("40.00"))]


def test_streaming_fraud_alerts_once(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    t = dt.datetime(2025, 2, 1, tzinfo=UTC)
    risky = ("o1", "PIX", Decimal("9.99"), False, t, (True, 0.97))
    unknown = ("zz", "PIX", Decimal("1.00"), False, t, (True, 0.5))
    fine = ("o1", "PIX", Decimal("9.99"), True, t, (True, 0.97))
    null_flag = ("o2", "PIX", Decimal("1.00"), False, t, (None, 0.2))
    orders = spark.createDataFrame([_order(0, "SP", 1)], schemas.ORDERS).withColumn("id_pedido", F.lit("o1"))
    sink, cp = str(tmp_path / "alerts"), str(tmp_path / "cp")
    for i, rows in enumerate([[risky, fine, null_flag], [risky, unknown]]):
        _payments(spark, rows).write.mode("overwrite").json(os.path.join(inbox, f"arrival-{i}"))
        fraud_alerts.start_fraud_alerts(spark, inbox, orders, sink, cp).awaitTermination()
    got = sorted((r.id_pedido, r.id_cliente, r.uf) for r in fraud_alerts.read_alerts(spark, sink).collect())
    assert got == [("o1", 7, "SP"), ("zz", None, None)]
    alerts = fraud_alerts.risky_payments(_payments(spark, [risky, unknown, risky]))
    for limit in (0, 10):  # with and without sending the ids to the orders
        joined = fraud_alerts.with_orders(alerts, orders.union(orders), limit)
        assert sorted((r.id_pedido, r.id_cliente, r.uf) for r in joined.collect()) == got


def test_compaction_keeps_rows_and_is_stable(spark, tmp_path):
    data = [("2025-01", i % 50) for i in range(600)] + [(None, 1), ("2025-02", 2)]
    spark.createDataFrame(data, "mes string, v int").repartition(9).write.partitionBy("mes").parquet(f"{tmp_path}/0")
    first = {r.mes: r for r in compaction.compact_months(spark, f"{tmp_path}/0", f"{tmp_path}/1", 1500).collect()}
    assert {m: r.linhas for m, r in first.items()} == {"2025-01": 600, "2025-02": 1, None: 1}
    assert first["2025-01"].arquivos_antes == 9 and 1 < first["2025-01"].arquivos_depois < 9 and first[None].arquivos_depois == 1
    second = compaction.compact_months(spark, f"{tmp_path}/1", f"{tmp_path}/2", 1500).collect()
    assert all(r.arquivos_antes == r.arquivos_depois for r in second)
    back = spark.read.schema("v int, mes string").parquet(f"{tmp_path}/2")
    assert sorted(((r.mes, r.v) for r in back.collect()), key=str) == sorted(data, key=str)


def test_late_payment_takes_order_off_the_list(spark):
    at = lambda d, h=12: dt.datetime(2025, 3, d, h, 0, 0, 123456, tzinfo=UTC)
    orders = spark.createDataFrame([_order(i, "SP", d) for i, d in ((1, 1), (1, 1), (2, 1), (3, 2), (4, 9))], schemas.ORDERS)
    pays = [("id-1", at(4)), ("id-3", at(6)), ("zz", at(11))]
    open_ids = lambda rows: sorted(r.id_pedido for r in unpaid_orders.unpaid_orders(orders, spark.createDataFrame(rows, "id_pedido string, data_processamento timestamp")).collect())
    assert open_ids(pays) == ["id-2", "id-3"]
    assert open_ids([*pays, ("id-2", at(3))]) == ["id-3"]


def test_unpaid_orders_stream(spark, tmp_path):
    """Payments before their order, late payments and repeated orders, over several restarts."""
    at = lambda d: dt.datetime(2025, 3, d, 12, 0, 0, 123456, tzinfo=UTC)
    pay = lambda i, d: (f"id-{i}", "PIX", Decimal("1.00"), True, at(d), None)
    arrivals = [
        ([_order(1, "SP", 1), _order(2, "SP", 1)], [pay(3, 3)], []),
        ([_order(3, "SP", 2), _order(4, "SP", 20)], [pay(9, 10)], ["id-1", "id-2"]),
        ([_order(1, "SP", 1), _order(5, "SP", 2)], [pay(2, 4), pay(5, 6)], ["id-1", "id-5"]),
        ([_order(2, "SP", 1)], [pay(1, 9)], ["id-1", "id-5"]),
    ]
    folders = [str(tmp_path / name) for name in ("orders", "payments", "table", "progress")]
    for i, (orders, pays, want) in enumerate(arrivals):
        _write_orders(spark, orders, f"{folders[0]}/{i}")
        _payments(spark, pays).write.json(f"{folders[1]}/{i}")
        unpaid_orders.start_unpaid_orders(spark, *folders).awaitTermination()
        found = unpaid_orders.read_unpaid_orders(spark, folders[2])
        assert sorted(r.id_pedido for r in found.collect()) == want
    # The same states, merged after every change instead of on reading.
    states = unpaid_orders.merge_states(unpaid_orders.merge_states(spark.read.parquet(*[f"{folders[2]}/changes/version-{n}" for n in range(4)])))
    assert sorted(r.id_pedido for r in unpaid_orders.overdue(states).collect()) == arrivals[-1][2]
