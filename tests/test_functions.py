"""Column functions on built rows, including odd values."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal


from vitrine.functions.dates import age_completed_years, age_days_method, month_text, parse_iso_date, utc_date
from vitrine.functions.money import line_total, parse_br_amount
from vitrine.functions.privacy import decrypt_token, encrypt_token, sha256_hex
from vitrine.functions.text import first_token, last_token
from vitrine.functions.validation import cpf_malformed, email_malformed
from vitrine.session import run_dir, shared_dir

UTC = dt.timezone.utc


def test_parse_br_amount(spark):
    cases = {
        "1.234,56": Decimal("1234.56"),
        "600,00": Decimal("600.00"),
        "600.00": Decimal("60000.00"),
        "12,5": Decimal("12.50"),
        "R$ 600,00": None,
        "N/D": None,
        "-": None,
        "": None,
        " 600,00": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", parse_br_amount("t").alias("v")).collect()}
    assert got == cases


def test_line_total_exact_and_null(spark):
    df = spark.createDataFrame(
        [(Decimal("10.10"), 3), (Decimal("0.01"), -2), (None, 2), (Decimal("5.00"), None)],
        "p decimal(12,2), q int",
    )
    got = [r.t for r in df.select(line_total("p", "q").alias("t")).collect()]
    assert got == [Decimal("30.30"), Decimal("-0.02"), None, None]


def test_utc_date_ignores_session_time_zone(spark):
    # 02:00 UTC on 1 January is still 31 December in the session zone (America/Sao_Paulo).
    ts = dt.datetime(2024, 1, 1, 2, 0, tzinfo=UTC)
    early = dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)
    df = spark.createDataFrame([(ts,), (early,), (None,)], "ts timestamp")
    got = [r.d for r in df.select(utc_date("ts").alias("d")).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(1969, 12, 31), None]
    assert [r.m for r in df.select(month_text(utc_date("ts")).alias("m")).collect()] == ["2024-01", "1969-12", None]


def test_ages(spark):
    rows = [(dt.date(2006, 1, 1),), (dt.date(2000, 2, 29),), (dt.date(1990, 5, 15),), (dt.date(2030, 1, 1),), (None,)]
    df = spark.createDataFrame(rows, "b date")
    out = df.select(
        age_days_method("b", dt.date(2024, 1, 1)).alias("approx"),
        age_completed_years("b", dt.date(2024, 1, 1)).alias("years"),
        age_completed_years("b", dt.date(2024, 2, 28)).alias("leap"),
    ).collect()
    # Days / 365.25 gives 17 on the 18th birthday; completed years gives 18.
    assert [r.approx for r in out] == [17, 23, 33, -6, None]
    assert [r.years for r in out] == [18, 23, 33, -6, None]
    assert out[1].leap == 23


def test_parse_iso_date_strict(spark):
    df = spark.createDataFrame([("2025-05-03",), ("03/05/2025",), ("2025-13-40",), (None,), ("",)], "t string")
    got = [r.d for r in df.select(parse_iso_date("t").alias("d")).collect()]
    assert got == [dt.date(2025, 5, 3), None, None, None, None]


def test_format_checks(spark):
    # Made-up tax ids and emails for the test.
    rows = [
        ("123.456.789-01", "ana.lima@webmail.example"),
        ("12345678901", "ANA@EXAMPLE.COM"),
        (" 123.456.789-01", "ana@@example.com"),
        ("123.456.789-0", "ana@example"),
        ("123.456.789-01\n", "ana @example.com"),
        ("abc.def.ghi-jk", "ana@example.com "),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "cpf string, email string")
    out = df.select(cpf_malformed("cpf").alias("c"), email_malformed("email").alias("e")).collect()
    assert [r.c for r in out] == [False, True, True, True, True, True, False]
    assert [r.e for r in out] == [False, False, True, True, True, True, False]


def test_name_tokens(spark):
    rows = [("RENAN DIAS SAMPAIO",), ("  RENAN\tSAMPAIO  ",), ("SAMPAIO",), ("   ",), (None,)]
    df = spark.createDataFrame(rows, "n string")
    out = df.select(first_token("n").alias("f"), last_token("n").alias("l")).collect()
    assert [(r.f, r.l) for r in out] == [
        ("RENAN", "SAMPAIO"), ("RENAN", "SAMPAIO"), ("SAMPAIO", "SAMPAIO"), (None, None), (None, None)
    ]


def test_sha256_matches_python(spark):
    values = ["ana@example.com", "  José@exemplo.test ", ""]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v string")
    got = [r.h for r in df.select(sha256_hex("v").alias("h")).collect()]
    assert got == [hashlib.sha256(v.encode("utf-8")).hexdigest() for v in values] + [None]


def test_encryption_round_trip(spark):
    key = b"k" * 32  # made up for the test
    values = ["123.456.789-01", " José da Conceição ", "", None, "123.456.789-01"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    enc = df.select("i", "v", encrypt_token("v", key).alias("t"))
    rows = enc.select("i", "v", "t", decrypt_token("t", key).alias("back"), decrypt_token("t", b"x" * 16).alias("wrong")).collect()
    for r in rows:
        assert r.back == r.v
        assert r.wrong is None
        assert (r.t is None) == (r.v is None)
    tokens = [r.t for r in rows]
    assert tokens[0] != tokens[4], "equal values should give different tokens"
    bad = spark.createDataFrame([("not base64 !",), ("AAAA",)], "t string")
    assert [r.b for r in bad.select(decrypt_token("t", key).alias("b")).collect()] == [None, None]


def test_shared_dir_is_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    assert spark.sparkContext.getCheckpointDir() is not None
    assert run_dir(spark, "job").startswith(base + "/job-")
    assert run_dir(spark, "job") != run_dir(spark, "job")
