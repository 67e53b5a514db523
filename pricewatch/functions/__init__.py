"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from pricewatch.functions.dates import parse_iso_date
from pricewatch.functions.prices import (
    clean_price,
    exact_mean,
    half_even_cents,
    mean_order,
    parse_amount,
    parse_price_de,
    price_cents,
    repr_double,
    round_price,
)
from pricewatch.functions.text import clean_text, split_addresses, strip_space

__all__ = [
    "clean_price",
    "clean_text",
    "exact_mean",
    "half_even_cents",
    "mean_order",
    "parse_amount",
    "parse_iso_date",
    "parse_price_de",
    "price_cents",
    "repr_double",
    "round_price",
    "split_addresses",
    "strip_space",
]
