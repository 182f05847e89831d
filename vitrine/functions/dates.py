"""Date and age columns that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_lit(d: str | _dt.date | Column) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def month_text(date: str | Column) -> Column:
    """``yyyy-MM`` label of a date; NULL for NULL."""
    d = _col(date)
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), F.month(d)))


def age_days_method(birth: str | Column, as_of: str | _dt.date | Column) -> Column:
    """Days from birth to ``as_of`` divided by 365.25, truncated toward zero.

    Future birth dates give zero or a negative age; NULL gives NULL.
    """
    days = F.datediff(_date_lit(as_of), _col(birth))
    return (days / F.lit(365.25)).cast("int")


def age_completed_years(birth: str | Column, as_of: str | _dt.date | Column) -> Column:
    """Whole months from birth to ``as_of``, divided by 12 and rounded down."""
    months = F.floor(F.months_between(_date_lit(as_of), _col(birth)))
    return F.floor(months / F.lit(12)).cast("int")


def parse_iso_date(text: str | Column) -> Column:
    """``yyyy-MM-dd`` text to DATE; any other text and NULL give NULL, never an error."""
    c = _col(text)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))
