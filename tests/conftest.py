"""Shared fixtures: one local Spark session, DuckDB views over the same tables, comparison helpers.

The session time zone is deliberately not UTC, so the tests prove that every calendar
date the jobs derive is the UTC date whatever the session setting.
"""

from __future__ import annotations

import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

from pyspark.sql import SparkSession

from vitrine.sources.tables import SHOP_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("vitrine-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


_DUCK = {}


def duck(folder: str):
    """A DuckDB connection with one view per shop table under ``folder``."""
    import duckdb

    if folder not in _DUCK:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in SHOP_TABLES:
            p = os.path.join(folder, f"{t}.parquet")
            if os.path.exists(p):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
        _DUCK[folder] = con
    return _DUCK[folder]
