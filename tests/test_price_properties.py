"""Price parsers against a plain-Python statement of their rules, on random text."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricewatch.functions import clean_price, parse_price_de

ALPHABET = "0123456789.,€$ -+eE\tUSDR/abn "
GERMAN = re.compile(r"[0-9]{1,3}(?:\.[0-9]{3})*,[0-9]{2}")
PLAIN = re.compile(r"[ \t\n\r\f\x0b]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\x0b]*")


def german(text):
    if text is None:
        return None
    m = GERMAN.search(text)
    return float(m.group(0).replace(".", "").replace(",", ".")) if m else None


def generic(text):
    if text is None:
        return None
    t = text.replace("€", "").replace("$", "").replace(",", "")
    if not PLAIN.fullmatch(t):
        return None
    v = float(t.strip(" \t\n\r\f\x0b"))
    return v if math.isfinite(v) else None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14)), min_size=200, max_size=200))
def test_parsers_agree_with_plain_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", parse_price_de("t").alias("de"), clean_price("t").alias("clean")).collect()
    for row in got:
        t = texts[row.i]
        assert row.de == german(t), t
        assert row.clean == generic(t), t


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**6)), min_size=100, max_size=100))
def test_half_even_cents_agrees_with_exact_fractions(spark, pairs):
    from fractions import Fraction

    from pricewatch.functions import exact_mean, half_even_cents

    df = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(pairs)], "i int, s long, n long")
    got = df.select("i", half_even_cents("s", "n").alias("r"), exact_mean("s", "n").alias("m")).collect()
    for row in got:
        s, n = pairs[row.i]
        assert row.r == round(Fraction(s, n)) / 100  # round() on a Fraction sends halves to even
        assert row.m == float(Fraction(s, n * 100))
