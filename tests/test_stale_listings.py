"""Listing URLs whose pages stopped yielding a price, on pages made up for the test."""

import datetime as dt

from pricewatch import schemas
from pricewatch.operators.collection import stale_listings

PRICED = '<span id="productTitle">Kettle</span><span class="aok-offscreen">12,99 €</span>'
SOLD_OUT = '<span id="productTitle">Kettle</span>'
GONE = "<p>Not found</p>"


def day(n):
    return dt.date(2026, 1, n)


def visits(spark, pages):
    """``pages``: url, day, body, and optionally the minute of the visit."""
    rows = [
        (i, "shop_a", url, day(d), dt.datetime(2026, 1, d, 10, *minute), None if body is None else 200, body, None)
        for i, (url, d, body, *minute) in enumerate(pages)
    ]
    return spark.createDataFrame(rows, schemas.PAGE_VISITS)


def test_streaks_count_shown_pages_back_from_the_latest(spark):
    pages = [("stale", 1, PRICED), ("stale", 2, GONE), ("stale", 3, None), ("stale", 4, SOLD_OUT), ("stale", 5, GONE)]
    pages += [("never", d, GONE) for d in (1, 2, 3)]
    pages += [("back", d, GONE) for d in (1, 2, 3)] + [("back", 4, PRICED)]
    pages += [("short", 1, PRICED), ("short", 2, GONE), ("short", 3, GONE)]
    pages += [("retried", d, GONE) for d in (1, 2)] + [("retried", 3, GONE), ("retried", 3, PRICED, 30)]
    pages += [("unlisted", d, GONE) for d in (1, 2, 3)]
    urls = [(i, "shop_a", u) for i, u in enumerate(["stale", "stale", "never", "back", "short", "retried", "unseen", None])]
    got = stale_listings(spark.createDataFrame(urls, schemas.LISTING_URLS), visits(spark, pages)).collect()
    assert sorted(map(tuple, got)) == [
        ("shop_a", "never", 3, day(1), None),
        ("shop_a", "stale", 3, day(2), day(1)),
    ]
