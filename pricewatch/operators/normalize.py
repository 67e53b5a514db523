"""Stored raw offers to typed offers, and the quarantine of rows that fail.

Raw offers carry every value as text. A row is valid when its price and its
date both parse (see :mod:`pricewatch.functions`); parsing is per row and
deterministic, so filters run before the deduplication shuffle and shrink it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.functions import clean_price, parse_iso_date, parse_price_de, price_cents, round_price
from pricewatch.operators.feed import drop_copies

TYPED_COLUMNS = [
    "offer_id",
    "run_date",
    "product",
    "obs_date",
    "seller",
    "price",
    "source_order",
    "input_seq",
    "row_order",
]

PAGE_SOURCES = (0, 1)


def parsed_price(locale: str | None = None):
    """The price rule: generic cleaner, or German amounts for scraped pages.

    ``locale="de"`` reads rows from the two shops (``source_order`` 0 and 1) as
    German-format amounts; catalog rows, whose prices are plain numbers, keep
    the generic cleaner.
    """
    generic = clean_price("price_text")
    if locale is None:
        return generic
    if locale == "de":
        return F.when(F.col("source_order").isin(*PAGE_SOURCES), parse_price_de("price_text")).otherwise(generic)
    raise ValueError(f"unsupported locale: {locale}")


def typed_offers(raw: DataFrame, locale: str | None = None) -> DataFrame:
    """Every raw row with ``price`` and ``obs_date`` parsed (null where they fail)."""
    return raw.withColumn("price", parsed_price(locale)).withColumn("obs_date", parse_iso_date("date_text"))


def normalize_offers(raw: DataFrame, locale: str | None = None) -> DataFrame:
    """One typed row per stored offer whose price and date both parse."""
    valid = typed_offers(raw, locale).where(F.col("price").isNotNull() & F.col("obs_date").isNotNull())
    return drop_copies(valid, *TYPED_COLUMNS)


def rejected_offers(raw: DataFrame, locale: str | None = None) -> DataFrame:
    """One row per stored offer that fails, with ``reason`` price, date or both."""
    t = typed_offers(raw, locale)
    bad_price = F.col("price").isNull()
    bad_date = F.col("obs_date").isNull()
    reason = (
        F.when(bad_price & bad_date, "both").when(bad_price, "price").when(bad_date, "date")
    )
    failing = t.where(bad_price | bad_date).withColumn("reason", reason)
    return drop_copies(failing, "offer_id", "run_date", "price_text", "date_text", "reason")


def parsed_fields(raw: DataFrame) -> DataFrame:
    """Per stored offer: German amount, generic price, parsed date and days late."""
    d = drop_copies(raw, "offer_id", "run_date", "price_text", "date_text")
    obs_date = parse_iso_date("date_text")
    return d.select(
        "offer_id",
        parse_price_de("price_text").alias("price_de"),
        clean_price("price_text").alias("price_clean"),
        obs_date.alias("obs_date"),
        F.datediff(F.col("run_date"), obs_date).alias("days_late"),
    )


def rounded_price(price="price"):
    """Cents rounding, halves to even, as ``DECIMAL(18,2)``; null if it does not fit."""
    p = F.col(price) if isinstance(price, str) else price
    return round_price(p).try_cast("decimal(18,2)")


def round_prices(normalized: DataFrame) -> DataFrame:
    """Per typed offer, its price rounded to cents as a decimal."""
    return normalized.select("offer_id", rounded_price().alias("price"))


def offers_in_cents(normalized: DataFrame, require_keys: bool = False) -> DataFrame:
    """Typed offers in the canonical analytics shape, prices rounded to cents.

    ``require_keys`` drops rows without product or seller (the ranking rules).
    """
    df = normalized.withColumn("price", rounded_price()).where(F.col("price").isNotNull())
    if require_keys:
        df = df.where(F.col("product").isNotNull() & F.col("seller").isNotNull())
    return df.select("product", "obs_date", "seller", price_cents("price").alias("price_cents"))
