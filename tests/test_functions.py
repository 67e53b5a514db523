"""Golden cases for the column functions (prices, rounding, dates, text)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricewatch.functions import (
    clean_price,
    half_even_cents,
    parse_iso_date,
    parse_price_de,
    repr_double,
    round_price,
    split_addresses,
    strip_space,
)

PRICE_CASES = [
    # text, German amount, generic cleaner
    ("12,99€", 12.99, 1299.0),
    ("1.299,00€", 1299.0, 1.299),
    ("1299,00€", 299.0, 129900.0),
    ("$1,299.00", 1.29, 1299.0),
    ("€49", None, 49.0),
    ("79.5", None, 79.5),
    ("-5,00€", 5.0, -500.0),
    ("EUR 12,99", 12.99, None),
    ("US $12.99", None, None),
    ("UVP 99,00 € jetzt 79,00 €", 99.0, None),
    ("Sold Out", None, None),
    ("12d", None, None),
    ("nan", None, None),
    ("inf", None, None),
    ("1_000", None, None),
    ("1e999", None, None),
    ("", None, None),
    (None, None, None),
    ("EUR 12,99/Stück", 12.99, None),
    (" 12.5 ", None, 12.5),
    ("12.99 €", None, None),
    ("1e3", None, 1000.0),
    (".5", None, 0.5),
    ("١٢,٩٩", None, None),
]


def test_price_parsers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in PRICE_CASES], "t string")
    got = df.select("t", parse_price_de("t").alias("de"), clean_price("t").alias("clean")).collect()
    expected = {t: (de, clean) for t, de, clean in PRICE_CASES}
    for row in got:
        assert (row.de, row.clean) == expected[row.t], row.t


def test_round_price_half_even_on_doubles(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,), (103.8,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round_price("x")).collect()]
    # 2.675 * 100 is exactly 267.5 as a double, so the half goes to even: 268.
    assert got == [0.12, 1.01, 0.55, 103.8, 2.68]


@pytest.mark.parametrize(
    "s,n,expected",
    [(1001, 2, 5.0), (1003, 2, 5.02), (1005, 2, 5.02), (1, 3, 0.0), (2, 3, 0.01), (-1005, 2, -5.02), (-1, 2, -0.0)],
)
def test_half_even_cents(spark, s, n, expected):
    got = spark.range(1).select(half_even_cents(F.lit(s), F.lit(n))).first()[0]
    assert got == expected


def test_parse_iso_date(spark):
    cases = {
        "2026-01-05": dt.date(2026, 1, 5),
        "2026-02-30": None,
        " 2026-01-05": None,
        "2026-01-05 ": None,
        "05.01.2026": None,
        "2026-01-05T00:00:00": None,
        "2026-1-5": None,
        "2026-01-05\n": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    for row in df.select("t", parse_iso_date("t").alias("d")).collect():
        assert row.d == cases[row.t], row.t


def test_repr_double(spark):
    values = [12.99, 1299.0, 0.0, 10000000.0, 123456.78, 0.5, 1e15 + 0.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(repr_double("x")).collect()]
    assert got == [repr(v) for v in values]


def test_addresses_and_strip(spark):
    cases = [
        ("a@example.com, ,b@example.com,", ["a@example.com", "b@example.com"]),
        ("\tx@example.com\n;y@example.com ", ["x@example.com\n;y@example.com"]),
        (" , ,", []),
        ("C@Example.com, d@example.com　", ["C@Example.com", "d@example.com"]),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = {r.t: r.a for r in df.select("t", split_addresses("t").alias("a")).collect()}
    for t, want in cases:
        assert got[t] == want
    assert spark.range(1).select(strip_space(F.lit("  a b \x1f"))).first()[0] == "a b"
