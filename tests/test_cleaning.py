"""The shared cleaning rules on hand-built values, odd ones included (mails are made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from shoplake.functions import cleaning as C


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_normalize_email_trims_unicode_space_and_lowercases(spark):
    values = ["  Ana@Mail.COM\t", "x@y　", " b@c\n", "   ", "", None, "no-at-sign "]
    got = [r[0] for r in one_column(spark, values).select(C.normalize_email("v")).collect()]
    assert got == ["ana@mail.com", "x@y", "b@c", "", "", None, "no-at-sign"]


def test_normalize_email_is_idempotent(spark):
    df = one_column(spark, [" A@B.C ", "\tq@w\n"]).select(C.normalize_email("v").alias("e"))
    twice = df.select(C.normalize_email("e").alias("e2"), "e").collect()
    assert all(r["e"] == r["e2"] for r in twice)


@pytest.mark.parametrize("text, expected", [
    ("2024-05-10T08:30:00Z", dt.datetime(2024, 5, 10, 8, 30)),
    ("2024-05-10T08:30:00-06:00", dt.datetime(2024, 5, 10, 14, 30)),
    ("2024-05-10T23:30:00+01:30", dt.datetime(2024, 5, 10, 22, 0)),
    (" 2024-05-10 ", dt.datetime(2024, 5, 10)),
    ("10/05/2024", dt.datetime(2024, 5, 10)),
    ("1/5/2024", dt.datetime(2024, 5, 1)),
    ("10/05/2024 08:30:00", dt.datetime(2024, 5, 10, 8, 30)),
    ("29/02/2024", dt.datetime(2024, 2, 29)),
    ("31/02/2024", None), ("N/D", None), ("2024-13-45", None), ("", None),
    ("0000-00-00", None), ("ayer", None), ("15/06/24", None), (None, None),
    ("2024-05-10T08:30:00", None), ("2024-05-10T24:00:00Z", None), ("29/02/2023", None),
])
def test_parse_timestamp(spark, text, expected):
    row = one_column(spark, [text]).select(C.parse_timestamp("v").alias("t")).first()
    assert row["t"] == expected


def test_parse_timestamp_ignores_session_time_zone(spark):
    df = one_column(spark, ["2024-05-10T08:30:00-06:00", "10/05/2024 08:30:00"])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
        shifted = [r[0] for r in df.select(C.parse_timestamp("v")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == [dt.datetime(2024, 5, 10, 14, 30), dt.datetime(2024, 5, 10, 8, 30)]


def test_with_timestamps_matches_parse_timestamp(spark):
    values = ["2024-05-10T08:30:00Z", "31/02/2024", "10/05/2024 08:30:00", None, " 2024-01-02 "]
    df = one_column(spark, values)
    staged = C.with_timestamps(df, {"a": "v"}, midnight=()).select("a").collect()
    direct = df.select(C.parse_timestamp("v").alias("a")).collect()
    assert staged == direct


@pytest.mark.parametrize("text, value, overflow", [
    ("191.00", Decimal("191.00"), False), ("191.5", Decimal("191.50"), False),
    ("191", Decimal("191.00"), False), (" 1.005 ", Decimal("1.01"), False),
    ("-1.005", Decimal("-1.01"), False), ("abc", None, False), ("NaN", None, False),
    ("", None, False), ("N/A", None, False), ("12,50", None, False), ("$ 40.00", None, False),
    ("98765432109.99", None, True), ("9999999999.995", None, True), (None, None, False),
    (".5", None, False), ("5.", None, False), ("+5", None, False),
])
def test_money(spark, text, value, overflow):
    row = one_column(spark, [text]).select(C.parse_money("v").alias("m"),
                                           C.money_overflows("v").alias("o")).first()
    assert row["m"] == value and row["o"] == overflow


@pytest.mark.parametrize("text, lo, hi", [
    ("25-45", 25, 45), ("65+", None, None), ("18-x", None, None), ("1-2-3", 1, 2),
    (" 18 - 24 ", 18, 24), ("", None, None), (None, None, None), ("-5-10", None, None),
    ("99999999999-3", None, None),
])
def test_split_age_range(spark, text, lo, hi):
    a, b = C.split_age_range("v")
    row = one_column(spark, [text]).select(a.alias("a"), b.alias("b")).first()
    assert (row["a"], row["b"]) == (lo, hi)


def test_standardize_country_is_case_sensitive(spark):
    values = [" MX ", "mx", "BR", "AR", "CO", "Chile", "", None, "\tCO"]
    got = [r[0] for r in one_column(spark, values).select(C.standardize_country("v")).collect()]
    assert got == ["Mexico", "mx", "Brasil", "Argentina", "Colombia", "Chile", "", None, "Colombia"]


def test_payer_email_prefers_wallet_mail_even_blank(spark):
    df = spark.createDataFrame([(" ", "a@b.c"), (None, " X@Y.Z "), (None, None), ("P@Q", "r@s")],
                               "paypal string, plain string")
    got = [r[0] for r in df.select(C.payer_email("paypal", "plain")).collect()]
    assert got == ["", "x@y.z", None, "p@q"]


def test_too_long_counts_code_points(spark):
    df = one_column(spark, ["é" * 10, "é" * 11, None])
    got = [r[0] for r in df.select(C.too_long("v", 10)).collect()]
    assert got == [False, True, False]


def test_date_format_of(spark):
    values = ["2024-05-10T08:30:00Z", "2024-05-10", "10/05/2024", "10/05/2024 08:30:00", "ayer"]
    got = [r[0] for r in one_column(spark, values).select(C.date_format_of("v")).collect()]
    assert got == ["iso_datetime", "iso_date", "day_first_date", "day_first_datetime", None]


def test_rules_stay_in_generated_code(spark):
    df = one_column(spark, ["2024-05-10"]).select(C.parse_timestamp("v"), C.parse_money("v"),
                                                  C.normalize_email("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
