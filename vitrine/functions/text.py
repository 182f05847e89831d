"""Text helpers for names: tokens are maximal runs of non-whitespace characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_token(text: str | Column) -> Column:
    """First maximal run of non-whitespace characters; NULL when there is none."""
    t = F.regexp_extract(_col(text), r"^\s*(\S+)", 1)
    return F.when(t != F.lit(""), t)


def last_token(text: str | Column) -> Column:
    """Last maximal run of non-whitespace characters; NULL when there is none."""
    t = F.regexp_extract(_col(text), r"(\S+)\s*\z", 1)
    return F.when(t != F.lit(""), t)
