"""The daily price feed: deduplication, sides, and feed profiles.

Stored feed rows may be delivered twice; such copies are identical in every
column and share an ``obs_id``. Deduplication shuffles on ``obs_id`` only
(uniform, so skew in products or sellers does not concentrate work), after
filters and projections have been pushed below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch import OWN_SELLER
from pricewatch.functions import price_cents


def drop_copies(df: DataFrame, *cols: str) -> DataFrame:
    """Remove repeated deliveries, keeping ``cols`` (which must include the row id).

    Copies are identical in every column, so a hash ``distinct`` over the
    projected columns equals deduplicating on the id. Unlike
    ``dropDuplicates([id])`` it needs no ``first()`` buffers over strings,
    which would force a sort-based aggregate on both sides of the shuffle.
    """
    return df.select(*cols).distinct()


def distinct_observations(feed: DataFrame, *cols: str) -> DataFrame:
    """One row per ``obs_id`` carrying ``cols``."""
    return drop_copies(feed, "obs_id", *cols)


def priced_offers(feed: DataFrame, require_seller: bool = False) -> DataFrame:
    """Observations with a price, as ``product, obs_date, seller, price_cents``.

    ``require_seller`` also drops rows without a seller (the ranking rules);
    the market figures keep them, a null seller counting as market.
    """
    cond = F.col("price").isNotNull()
    if require_seller:
        cond = cond & F.col("seller").isNotNull()
    return (
        drop_copies(feed.where(cond), "obs_id", "product", "obs_date", "seller", "price")
        .select("product", "obs_date", "seller", price_cents("price").alias("price_cents"))
    )


def is_own(own: str = OWN_SELLER):
    """Exact, case- and space-sensitive test for our own seller label."""
    return F.col("seller").eqNullSafe(F.lit(own))


def split_market_own(feed: DataFrame, own: str = OWN_SELLER) -> DataFrame:
    """Label each observation ``own`` or ``market``; null sellers are market."""
    return distinct_observations(feed, "seller").select(
        "obs_id", F.when(is_own(own), "own").otherwise("market").alias("side")
    )


def distinct_sellers(feed: DataFrame, own: str = OWN_SELLER) -> DataFrame:
    """Seller values as stored (null is one value) with row counts and an own flag."""
    return feed.groupBy("seller").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "seller", is_own(own).alias("is_own"), "n_rows"
    )


def distinct_dates(feed: DataFrame) -> DataFrame:
    """Per observation date: stored rows, distinct products and distinct sellers."""
    return feed.groupBy("obs_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("product").alias("n_products"),
        F.count_distinct("seller").alias("n_sellers"),
    )


def profile_feed(feed: DataFrame) -> DataFrame:
    """One summary row: rows, observations, dates, range, null prices, late rows.

    A single shuffle on ``obs_id`` counts copies per observation; everything
    else is a global aggregate over that (map-side combined) result.
    """
    per_obs = feed.groupBy("obs_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum(F.when(F.col("price").isNull(), 1).otherwise(0)).alias("null_copies"),
        F.first("obs_date").alias("obs_date"),
        F.first("landed_at").alias("landed_at"),
    )
    late = F.datediff(F.to_date("landed_at"), F.col("obs_date")) >= 2
    return per_obs.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_observations"),
        F.count_distinct("obs_date").alias("n_dates"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.coalesce(F.sum("null_copies"), F.lit(0)).cast("long").alias("n_null_price"),
        F.count(F.when(late, 1)).alias("n_late"),
    )


def offer_day_index(feed: DataFrame) -> DataFrame:
    """Per observation, the days since the feed's first observation date."""
    first = feed.agg(F.min("obs_date").alias("_first_date"))
    return (
        distinct_observations(feed, "obs_date")
        .crossJoin(F.broadcast(first))
        .select("obs_id", "obs_date", F.datediff("obs_date", "_first_date").alias("day_index"))
    )
