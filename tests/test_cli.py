"""The command line lists the table jobs and runs one into an output folder."""

from __future__ import annotations

from tests.conftest import scale_dir
from vitrine.__main__ import jobs, main


def test_lists_table_jobs():
    names = jobs()
    assert "top_products_by_state" in names and "arrears_vip_report" in names
    assert "register_orders" not in names


def test_runs_a_job(spark, tmp_path):
    out = str(tmp_path / "out")
    assert main(["order_tiers", scale_dir("sf0.01"), out]) == 0
    assert spark.read.parquet(out).columns == ["id_pedido", "produto", "valor_total", "categoria_cliente"]
