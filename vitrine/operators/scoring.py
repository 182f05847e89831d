"""Running users' own Python over a table: row functions and batch model scoring.

Built-in expressions stay the default; these are for logic a user brings. Both paths move
data to Python in Arrow batches. Functions are shipped to executors by value, so workers
do not need this package installed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType


def apply_row_function(
    df: DataFrame, fn: Callable, inputs: Sequence[str], out: str, return_type: DataType
) -> DataFrame:
    """Add ``out`` = ``fn(*row values)`` computed per row with an Arrow-batched Python UDF.

    The return type is required: an undeclared Python UDF returns strings.
    """
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(out, udf(*[F.col(c) for c in inputs]))


def contains_word(word: str) -> Callable[[str | None], int | None]:
    """A row function: 1 when the text contains ``word`` (case-sensitive), 0 when not, NULL for NULL."""

    def flag(text):
        if text is None:
            return None
        return 1 if word in text else 0

    return flag


def linear_model(slope: float = 0.85, intercept: float = 0.1) -> Callable[[], Callable]:
    """A model loader returning ``x -> slope * x + intercept`` (the shop's demonstration model)."""

    def load():
        def predict(x):
            return x * slope + intercept

        return predict

    return load


def apply_vectorised(
    df: DataFrame, fn: Callable[..., pd.Series], inputs: Sequence[str], out: str, return_type: DataType
) -> DataFrame:
    """Add ``out`` = ``fn(*input Series)``: a pandas function applied to Arrow batches of rows."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out, udf(*[F.col(c) for c in inputs]))


def greeting_function(as_of) -> Callable[[pd.Series, pd.Series], pd.Series]:
    """A vectorised greeting ``Olá, <name>! Você tem <age> anos.`` with the age in completed
    years on ``as_of``: whole months (a month counts once the day of month is reached, or
    when both dates are month ends) divided by 12, rounded down. NULL inputs give NULL."""
    import datetime as _dt

    def month_end(d: pd.Series) -> pd.Series:
        return d.dt.is_month_end

    def greet(names: pd.Series, births: pd.Series) -> pd.Series:
        b = pd.to_datetime(births)
        ref = pd.Timestamp(_dt.date.fromisoformat(str(as_of)))
        months = (ref.year - b.dt.year) * 12 + (ref.month - b.dt.month)
        short = (ref.day < b.dt.day) & ~(month_end(b) & ref.is_month_end)
        years = ((months - short.astype("int64")) // 12).astype("Int64")
        text = "Olá, " + names.astype("object") + "! Você tem " + years.astype("string") + " anos."
        return text.where(names.notna() & b.notna(), None)

    return greet


def score_batches(df: DataFrame, feature: str | Column, load_model: Callable[[], Callable], out: str) -> DataFrame:
    """Add ``out`` = model(feature), loading the model once per task, not once per row.

    An iterator pandas UDF receives the task's Arrow batches as a stream of Series: the
    loader runs once before the first batch and the loaded model scores every batch.
    """
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for x in batches:
            yield pd.Series(model(x.astype("float64")), index=x.index)

    udf = F.pandas_udf(score, DoubleType())
    col = F.col(feature) if isinstance(feature, str) else feature
    return df.withColumn(out, udf(col))
