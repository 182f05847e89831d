"""Order-free comparison of result rows, exact for text, integers, decimals and dates.

Floating-point values are compared with a relative tolerance, since Spark and DuckDB may
add up doubles in different orders.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import Row


def normalise(v):
    if isinstance(v, Row):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((normalise(k), normalise(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dt.datetime):
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", v)
    return v


def _key(row):
    def k(v):
        if isinstance(v, tuple) and len(v) == 2 and v[0] == "f":
            return ("f", "")
        if v is None:
            return ("0",)
        return ("1", repr(v))
    return tuple(k(v) for v in row)


def _fkey(row):
    return tuple(
        (round(v[1], 4) if isinstance(v, tuple) and len(v) == 2 and v[0] == "f" and v[1] is not None and not math.isnan(v[1]) else 0)
        for v in row
    )


def _close(a, b, rel=1e-6):
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == 2 and len(b) == 2 and a[0] == b[0] == "f":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_match(actual, expected, rel=1e-6):
    """Compare two lists of rows ignoring order; returns (ok, message)."""
    a = sorted((tuple(normalise(x) for x in r) for r in actual), key=lambda r: (_key(r), _fkey(r)))
    e = sorted((tuple(normalise(x) for x in r) for r in expected), key=lambda r: (_key(r), _fkey(r)))
    if len(a) != len(e):
        return False, f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        if not _close(x, y, rel):
            return False, f"row {i} differs:\n  spark {x}\n  duck  {y}"
    return True, "ok"
