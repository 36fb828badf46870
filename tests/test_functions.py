"""Column expressions: number and date parsing, white space, ids, number formatting."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterline.functions import dates, numbers, text

NUMBER_VECTORS = [
    ("Rp. 12.500,00", Decimal("12500")),
    ("Rp. -1.234,50", Decimal("-1234.5")),
    ("  987,6 \t", Decimal("987.6")),
    ("RP. 1.500,00", Decimal("1500")),
    ("1,234.56", Decimal("1.2346")),
    ("12.500", Decimal("12500")),
    ("Rp12.500", Decimal("12500")),
    ("0.125", Decimal("125")),
    ("1.234.567", Decimal("1234567")),
    ("12345.67", Decimal("12345.67")),
    ("12345.6", Decimal("12345.6")),
    ("1.234.56", Decimal("1234.56")),
    ("1.234.5678", Decimal("12345678")),
    ("1.2345", Decimal("1.2345")),
    ("12.", Decimal("12")),
    ("5000000", Decimal("5000000")),
    ("1e3", Decimal("1000")),
    ("1,234,567", None),
    ("RP. 1500", None),
    ("rp 1500", None),
    ("-Rp 5", None),
    ("abc", None),
    ("", None),
    ("inf", None),
    ("1_000", None),
    (None, None),
]

FAULT_VECTORS = ["Rusak", "Meteran Mati", "n/a", "Tanpa Catatan", "12 (rusak)",
                 "catatan: meteran mati sejak " + "x" * 380]


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_number_vectors(spark):
    got = _one(spark, [v for v, _ in NUMBER_VECTORS], numbers.parse_locale_number)
    for (text_in, want), value in zip(NUMBER_VECTORS, got):
        assert value == want, text_in


def test_parse_number_columns_matches_single_expression(spark):
    df = spark.createDataFrame([(v, v) for v, _ in NUMBER_VECTORS], "a string, b string")
    staged = numbers.parse_number_columns(df, ["a"]).select("a").collect()
    single = df.select(numbers.parse_locale_number("b")).collect()
    assert [r[0] for r in staged] == [r[0] for r in single]


def test_fault_tokens_null_and_idempotent(spark):
    values = FAULT_VECTORS + ["12.500,00", "MATIC 5"]
    once = _one(spark, values, numbers.null_fault_token)
    assert once[: len(FAULT_VECTORS)] == [None] * len(FAULT_VECTORS)
    assert once[-2] == "12.500,00"
    assert once[-1] is None  # contains MATI as a substring
    twice = _one(spark, once, numbers.null_fault_token)
    assert twice == once


def test_whole_number_ids(spark):
    values = [" 12 ", " 12", "-7", "+3", "1.5", "3000012345.5", "99999999999999999999",
              "9223372036854775807", "Jumlah baris: 97", None, ""]
    got = _one(spark, values, text.whole_number)
    assert got == [12, 12, -7, None, None, None, None, 9223372036854775807, None, None, None]


def test_strip_unicode_white_space(spark):
    got = _one(spark, ["　 a b   ", "\t\n", None], text.strip_ws)
    assert got == ["a b", "", None]


DATE_VECTORS = [
    ("2024-03-04", "2024-03-04"), ("04/03/2024", "2024-03-04"), ("4/3/2024", "2024-03-04"),
    ("03/25/2024", "2024-03-25"), (" 2024-03-04 ", "2024-03-04"),
    ("31/02/2024", None), ("31/06/2024", None), ("x", None), ("2024-03-04 10:00:00", None),
    ("2024-3-4", None), (None, None),
]


def test_date_vectors(spark):
    got = _one(spark, [v for v, _ in DATE_VECTORS], dates.parse_mixed_date)
    assert [str(g) if g else None for g in got] == [w for _, w in DATE_VECTORS]


def test_date_labels(spark):
    df = spark.createDataFrame([("2024-03-04",)], "d string").select(F.to_date("d").alias("d"))
    row = df.select(dates.month_name("d"), dates.weekday_name("d"), dates.quarter_label("d"),
                    dates.year_quarter_label("d")).first()
    assert tuple(row) == ("March", "Monday", "Q1", "2024-Q1")


FORMAT_VECTORS = [(Decimal("1234.5"), "1.234,50"), (Decimal("-12"), "-12,00"), (Decimal("0.25"), "0,25"),
                  (Decimal("0.125"), "0,13"), (Decimal("-0.125"), "-0,13"), (Decimal("1234567.891"), "1.234.567,89"),
                  (None, None)]


def test_format_vectors(spark):
    got = _one(spark, [v for v, _ in FORMAT_VECTORS], numbers.format_locale_number, "v decimal(18,4)")
    assert got == [w for _, w in FORMAT_VECTORS]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.decimals(min_value=Decimal("-99999999"), max_value=Decimal("99999999"), places=4),
                min_size=1, max_size=30))
def test_format_then_parse_round_trips(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,4)")
    out = df.select(F.round("v", 2).alias("r"),
                    numbers.parse_locale_number(numbers.format_locale_number("v", "Rp. ")).alias("p"),
                    numbers.parse_locale_number(numbers.format_locale_number("v")).alias("q")).collect()
    for r in out:
        assert r.p == r.r and r.q == r.r


@pytest.mark.parametrize("value", ["a,b", 'say "hi"', " edge", "plain", None])
def test_csv_field_quoting(spark, value):
    got = _one(spark, [value], text.csv_field)[0]
    if value is None:
        assert got == ""
    elif value == "plain":
        assert got == "plain"
    else:
        assert got.startswith('"') and got.endswith('"') and got[1:-1].replace('""', '"') == value
