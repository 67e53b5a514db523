"""Declared schemas of the stored tables.

Every reader binds these explicitly, so a file with a drifting or inferred type
fails loudly instead of silently changing the meaning of a column.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE_DECIMAL = DecimalType(18, 2)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CATALOG = _struct(
    ("input_seq", LongType()),
    ("product", StringType()),
    ("listing_url", StringType()),
    ("own_price", DoubleType()),
    ("brand", StringType()),
)

LISTING_URLS = _struct(
    ("input_seq", LongType()),
    ("site", StringType()),
    ("url", StringType()),
)

RESPONSES = _struct(
    ("response_id", LongType()),
    ("site", StringType()),
    ("request_key", StringType()),
    ("fetch_date", DateType()),
    ("fetched_at", TimestampNTZType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("error", StringType()),
)

PAGE_VISITS = _struct(
    ("visit_id", LongType()),
    ("site", StringType()),
    ("request_key", StringType()),
    ("fetch_date", DateType()),
    ("fetched_at", TimestampNTZType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("error", StringType()),
)

RAW_OFFERS = _struct(
    ("offer_id", LongType()),
    ("run_date", DateType()),
    ("product", StringType()),
    ("date_text", StringType()),
    ("seller", StringType()),
    ("price_text", StringType()),
    ("source_order", IntegerType()),
    ("input_seq", LongType()),
    ("row_order", IntegerType()),
)

PRICE_HISTORY = _struct(
    ("obs_id", LongType()),
    ("product", StringType()),
    ("obs_date", DateType()),
    ("seller", StringType()),
    ("price", PRICE_DECIMAL),
    ("landed_at", TimestampNTZType()),
)

ALERT_PROFILES = _struct(
    ("profile_id", LongType()),
    ("sender", StringType()),
    ("recipients", StringType()),
    ("own_seller", StringType()),
)

TABLES = {
    "catalog": CATALOG,
    "listing_urls": LISTING_URLS,
    "responses": RESPONSES,
    "page_visits": PAGE_VISITS,
    "raw_offers": RAW_OFFERS,
    "price_history": PRICE_HISTORY,
    "alert_profiles": ALERT_PROFILES,
}

__all__ = [
    "ALERT_PROFILES",
    "CATALOG",
    "LISTING_URLS",
    "PAGE_VISITS",
    "PRICE_DECIMAL",
    "PRICE_HISTORY",
    "RAW_OFFERS",
    "RESPONSES",
    "TABLES",
]
