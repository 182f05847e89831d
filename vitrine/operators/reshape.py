"""Reshaping: long to wide with a fixed column list, wide to long, and transposing summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_fixed(
    df: DataFrame,
    group: Sequence[str],
    pivot_col: str,
    values: Sequence,
    labels: Sequence[str],
    measure: Column,
) -> DataFrame:
    """One row per ``group`` and one column per pivot value, named by ``labels``.

    Giving the values up front avoids a discovery job and fixes the output schema: every
    column exists even when its value never occurs (its cells are then NULL).
    """
    wide = df.groupBy(*group).pivot(pivot_col, list(values)).agg(measure)
    renamed = {str(v): lab for v, lab in zip(values, labels)}
    return wide.select(*group, *[F.col(f"`{str(v)}`").alias(renamed[str(v)]) for v in values])


def unpivot_columns(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str, value: str
) -> DataFrame:
    """One row per input row and listed column, labelled by the column name; NULL cells stay."""
    return df.unpivot(list(ids), list(columns), name, value)


def stack_labelled(
    df: DataFrame, ids: Sequence[str], pairs: Sequence[tuple[str, str]], name: str, value: str
) -> DataFrame:
    """Like :func:`unpivot_columns` but with caller-chosen labels, given as (label, column)."""
    entries = [F.struct(F.lit(lab).alias(name), F.col(c).alias(value)) for lab, c in pairs]
    return df.select(*ids, F.inline(F.array(*entries)))


def transpose_measures(
    summary: DataFrame, index: str, measures: Sequence[str], columns: Sequence[str], key: str = "key"
) -> DataFrame:
    """Swap rows and columns of a small summary: one row per measure, one column per index value.

    Measures are cast to DOUBLE so they share a type. The listed ``columns`` fix the output
    schema; index values not listed are left out, and listed values without a row give NULL.
    Every measure has its row, even if the summary is empty.
    """
    cells = [F.max(F.when(F.col(index) == c, F.struct(*[F.col(m).cast("double").alias(m) for m in measures]))).alias(f"_{i}") for i, c in enumerate(columns)]
    one_row = summary.agg(*cells)
    rows = [F.struct(F.lit(m).alias(key), *[F.col(f"_{i}")[m].alias(c) for i, c in enumerate(columns)]) for m in measures]
    return one_row.select(F.inline(F.array(*rows)))
