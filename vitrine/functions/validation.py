"""Format rules for personal data: the tax id (CPF) shape and a simple email shape.

Patterns anchor at the very end of the value (``\\z``), so a trailing newline or space is
malformed. The tax id rule checks the ``ddd.ddd.ddd-dd`` shape only, not check digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value tax id shape: three digits, dot, three digits, dot, three digits, hyphen, two digits.
CPF_PATTERN = r"^[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\z"
# Whole-value email shape: local part, @, domain, dot and a top-level domain of two or more letters.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def malformed(value: str | Column, pattern: str) -> Column:
    """True for a non-NULL value that does not match ``pattern``; false for NULL."""
    v = _col(value)
    return F.coalesce(~v.rlike(pattern), F.lit(False))


def cpf_malformed(value: str | Column = "cpf") -> Column:
    return malformed(value, CPF_PATTERN)


def email_malformed(value: str | Column = "email") -> Column:
    return malformed(value, EMAIL_PATTERN)
