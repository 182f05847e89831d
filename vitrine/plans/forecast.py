"""Expected revenue per state, for planning stock and staff."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import utc_date
from vitrine.plans._common import distinct_orders, with_total
from vitrine.sources.tables import load

MEANS = (3, 6, 12)


def expected(history: np.ndarray, months: int) -> float:
    """The expected monthly value of the ``months`` after ``history``.

    It is a mean of the latest 3, 6 or 12 values: the one that would have been nearest in the
    past year, or what there is of it.
    """

    def error(window: int) -> float:
        ends = range(max(1, len(history) - 12), len(history) - months + 1)
        return sum(np.abs(history[end : end + months] - history[max(0, end - window) : end].mean()).sum() for end in ends)

    return float(history[-min(MEANS, key=lambda w: (error(w), -w)) :].mean())


def forecast_revenue(pedidos: DataFrame, first: str, months: int = 3) -> DataFrame:
    """``uf``, ``mes`` and ``previsao`` for each state with an order before month ``first`` (yyyy-MM).

    Only orders before ``first`` count. Revenue is summed up by state and month before any
    series reaches a function, so each holds one value for each month of the calendar.
    """
    number = lambda day: F.year(day) * 12 + F.month(day) - 1
    start = int(first[:4]) * 12 + int(first[5:]) - 1
    orders = with_total(distinct_orders(pedidos, ["uf", "data_criacao", "valor_unitario", "quantidade"]), "_value")
    orders = orders.select(F.upper(F.trim("uf")).alias("uf"), number(utc_date("data_criacao")).alias("_month"), "_value")
    monthly = orders.where(F.col("uf").isNotNull() & (F.col("_month") < start)).groupBy("uf", "_month").agg(F.coalesce(F.sum("_value"), F.lit(0)).cast("double").alias("_value"))

    def of_state(series: pd.DataFrame) -> pd.DataFrame:
        values = series.set_index("_month")["_value"]
        value = expected(values.reindex(range(values.index.min(), start), fill_value=0.0).to_numpy(), months)
        names = [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in range(start, start + months)]
        return pd.DataFrame({"uf": series["uf"].iloc[0], "mes": names, "previsao": value})

    return monthly.groupBy("uf").applyInPandas(of_state, "uf string, mes string, previsao double")


def revenue_forecast(spark: SparkSession, base: str) -> DataFrame:
    return forecast_revenue(load(spark, base, "pedidos"), "2025-10")
