"""Money columns: exact decimal totals and Brazilian-format amount parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Result type of every money total and sum: exact, wide enough for any table size.
MONEY = DecimalType(38, 2)
# Declared type of a parsed benefit amount.
BENEFIT_AMOUNT = DecimalType(10, 2)

# A plain decimal number once dots are removed and the comma became the decimal point.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def line_total(price: str | Column = "valor_unitario", quantity: str | Column = "quantidade") -> Column:
    """Exact ``price * quantity`` as DECIMAL(38,2); NULL when either factor is NULL."""
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return (p * q).cast(MONEY)


def normalise_br_amount(text: str | Column) -> Column:
    """``1.234,56`` -> ``1234.56``: drop every dot, then read the comma as the decimal point."""
    c = F.col(text) if isinstance(text, str) else text
    return F.translate(F.regexp_replace(c, r"\.", ""), ",", ".")


def parse_br_amount(text: str | Column, target: DecimalType = BENEFIT_AMOUNT) -> Column:
    """Parse Brazilian-format amount text into a decimal.

    Text that is not a plain decimal number after normalising (empty, ``N/D``, ``-``,
    ``R$ 600,00``) and NULL give NULL, never an error. By this rule ``600.00`` reads as
    60000.00, since every dot is a thousands separator.
    """
    plain = normalise_br_amount(text)
    return F.when(plain.rlike(PLAIN_DECIMAL), plain.try_cast(target))


def is_readable_br_amount(text: str | Column) -> Column:
    """True when text is an amount of any size that :func:`parse_br_amount` reads, false otherwise (never NULL)."""
    return F.coalesce(parse_br_amount(text, MONEY).isNotNull(), F.lit(False))
