"""Column expressions used by the reports: money, dates, validation, privacy, text."""

from vitrine.functions.dates import (
    age_completed_years,
    age_days_method,
    month_text,
    parse_iso_date,
    utc_date,
)
from vitrine.functions.money import MONEY, line_total, parse_br_amount
from vitrine.functions.privacy import decrypt_token, encrypt_token, sha256_hex
from vitrine.functions.text import first_token, last_token
from vitrine.functions.validation import cpf_malformed, email_malformed

__all__ = [
    "MONEY",
    "age_completed_years",
    "age_days_method",
    "cpf_malformed",
    "decrypt_token",
    "email_malformed",
    "encrypt_token",
    "first_token",
    "last_token",
    "line_total",
    "month_text",
    "parse_br_amount",
    "parse_iso_date",
    "sha256_hex",
    "utc_date",
]
