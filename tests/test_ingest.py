"""Ingest jobs on small built files with odd rows: Latin-1 text, unreadable amounts, repeated
rows, NULL structs and map values, multi-line JSON documents, positional conforming."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from vitrine.plans.delivery import conformed_delivery_orders


def test_conform_by_position(spark):
    df = spark.createDataFrame(
        [(10, 5, "MG", "2025-05-03", "ativo"), (10, 5, "MG", "2025-05-03", "ativo"), (11, None, "SP", "03/05/2025", None)],
        "a bigint, b bigint, c string, d string, e string",
    )
    out = sorted(map(tuple, conformed_delivery_orders(df).collect()))
    assert out == [(10, 5, "MG", dt.date(2025, 5, 3), "ativo"), (11, None, "SP", None, None)]
