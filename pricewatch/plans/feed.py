"""Jobs over the typed daily price feed (``price_history``).

Every job dedups copies on ``obs_id`` after pushing its filters and column
selection into the Parquet scan, then runs the operators of
:mod:`pricewatch.operators`. ``own`` is the seller label compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import OWN_SELLER
from pricewatch.operators import feed as feed_ops
from pricewatch.operators import market, periods, ranking, reports
from pricewatch.sources import read_table, write_table


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_history")


def _offers(spark, tables_dir, require_seller=False) -> DataFrame:
    return feed_ops.priced_offers(_feed(spark, tables_dir), require_seller=require_seller)


# --- daily market figures --------------------------------------------------


def min_market_price(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Per day, the lowest competitor price over all products."""
    return market.min_market_price(_offers(spark, tables_dir), own)


def avg_market_price(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Per day, the mean competitor price over all competitor rows, to cents."""
    return market.avg_market_price(_offers(spark, tables_dir), own)


def own_avg_price(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Per day, our mean price over all our rows, to cents."""
    return market.own_avg_price(_offers(spark, tables_dir), own)


def min_market_vs_own(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Per day with both sides, the lowest competitor price and our mean."""
    return market.min_market_vs_own(_offers(spark, tables_dir), own)


def avg_market_vs_own(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Per day with both sides, the mean competitor price and our mean."""
    return market.avg_market_vs_own(_offers(spark, tables_dir), own)


def price_position(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Per day we offer: market minimum and mean, our mean and our rank."""
    return market.price_position(_offers(spark, tables_dir), own)


def preview_recent_position(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """The price position of the five latest days we offer.

    Those days are found first, so that only their offers are compared.
    """
    feed = _feed(spark, tables_dir)
    our_days = feed.where(F.col("price").isNotNull() & feed_ops.is_own(own)).select("obs_date").distinct()
    start = our_days.orderBy(F.desc("obs_date")).limit(5).agg(F.min("obs_date")).scalar()
    recent = feed_ops.priced_offers(feed.where(F.col("obs_date") >= start))
    return reports.preview(market.price_position(recent, own), ("obs_date",), 5, tail=True)


def report_series(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Chart data: minimum and mean market price against ours, and our rank."""
    return market.report_series(price_position(spark, tables_dir, own))


def write_report_series(spark: SparkSession, tables_dir: str, out_path: str, own: str = OWN_SELLER) -> None:
    """Store the report series as a Parquet table partitioned by chart."""
    write_table(report_series(spark, tables_dir, own), out_path, partition_by=["chart"])


# --- seller means and ranks ------------------------------------------------


def seller_daily_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and seller, the unrounded mean price over all products."""
    means = ranking.seller_means(_offers(spark, tables_dir, require_seller=True), ranking.DAY)
    return means.select("obs_date", "seller", "mean_price", "n_offers")


def product_seller_daily_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, day and seller, the unrounded mean price."""
    means = ranking.seller_means(_offers(spark, tables_dir, require_seller=True))
    return means.select("product", "obs_date", "seller", "mean_price", "n_offers")


def _product_ranks(spark, tables_dir) -> DataFrame:
    return ranking.product_ranks(_offers(spark, tables_dir, require_seller=True))


def rank_product_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and day, the sellers ranked by mean price, cheapest first."""
    return _product_ranks(spark, tables_dir).select("product", "obs_date", "seller", "mean_price", "price_rank")


def rank_sellers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, all sellers ranked by their mean over all products."""
    offers = _offers(spark, tables_dir, require_seller=True)
    ranked = ranking.rank_sellers(ranking.seller_means(offers, ranking.DAY), ranking.DAY)
    return ranked.select("obs_date", "seller", "mean_price", F.col("price_rank").alias("seller_rank"))


def our_daily_rank(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Per day we offer, our rank among all sellers by mean over all products."""
    offers = _offers(spark, tables_dir, require_seller=True)
    ranked = ranking.rank_sellers(ranking.seller_means(offers, ranking.DAY), ranking.DAY)
    return ranking.own_ranks(ranked, own).select("obs_date", F.col("price_rank").alias("our_rank"))


def our_ranks(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Our rank rows per (product, day), in the shape the change operators take."""
    return ranking.own_ranks(_product_ranks(spark, tables_dir), own)


def our_product_ranks(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Our rank history: per product and day we offer it, our rank and the seller count."""
    return our_ranks(spark, tables_dir, own).select(
        "product", "obs_date", F.col("price_rank").alias("our_rank"), "n_sellers"
    )


def write_our_product_ranks(spark: SparkSession, tables_dir: str, out_path: str, own: str = OWN_SELLER) -> None:
    """Store our rank history partitioned by day, for later incremental runs."""
    write_table(our_product_ranks(spark, tables_dir, own), out_path, partition_by=["obs_date"])


def current_product_ranks(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Per product we offer, our latest rank, its date, sellers then, and our date count."""
    return ranking.current_ranks(our_ranks(spark, tables_dir, own))


def rank_change_alerts(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Per product, our rank on our last two dates when the two ranks differ."""
    return ranking.latest_rank_changes(our_ranks(spark, tables_dir, own))


def write_rank_changes(spark: SparkSession, tables_dir: str, out_path: str, own: str = OWN_SELLER) -> None:
    """Store the rank changes as the ``rank_changes`` table."""
    write_table(rank_change_alerts(spark, tables_dir, own), out_path)


def rank_change_history(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Every change of our per-product rank between consecutive dates we offered it."""
    return ranking.rank_change_history(our_ranks(spark, tables_dir, own))


def rank_change_causes(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """For every change of our rank, which competitors caused it and how."""
    return ranking.rank_change_causes(_product_ranks(spark, tables_dir), own)


def product_daily_position(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Per product and day: seller count, cheapest competitor mean, our mean and rank."""
    return ranking.product_daily_position(_product_ranks(spark, tables_dir), own)


def price_gap_to_cheapest(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Per product and day with both sides: how far our mean lies from the cheapest competitor."""
    return ranking.price_gap_to_cheapest(product_daily_position(spark, tables_dir, own))


def competitor_undercut_rate(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Per competitor and month: on how many product-days it was cheaper, equal or dearer than us."""
    offers = _offers(spark, tables_dir, require_seller=True)
    return ranking.undercut_rate(ranking.seller_means(offers), own)


def price_for_rank(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Per product and day we offer, the highest price at which we would hold each rank."""
    return ranking.price_for_rank(ranking.seller_means(_offers(spark, tables_dir, require_seller=True)), own)


# --- prices over time ----------------------------------------------------------


def seller_price_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each seller held each price for a product, and the price before."""
    return periods.price_periods(_feed(spark, tables_dir)).select(
        "product", "seller", "from_date", "to_date", "n_days", "price", "prev_price")


def competitor_price_reactions(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Which competitors follow our price changes within a week, and how soon."""
    return periods.price_reactions(periods.price_periods(_feed(spark, tables_dir)), own)


def market_price_index(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Week by week, how competitor prices move for the same products and sellers."""
    market_rows = _feed(spark, tables_dir).where((F.col("price") > 0) & F.col("seller").isNotNull() & ~feed_ops.is_own(own))
    return periods.market_index(feed_ops.priced_offers(market_rows))


# --- feed profiles -----------------------------------------------------------


def split_market_own(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Each observation labelled ``own`` or ``market``."""
    return feed_ops.split_market_own(_feed(spark, tables_dir), own)


def distinct_sellers(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """Distinct seller values with stored row counts and which one is us."""
    return feed_ops.distinct_sellers(_feed(spark, tables_dir), own)


def distinct_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct observation dates with row, product and seller counts."""
    return feed_ops.distinct_dates(_feed(spark, tables_dir))


def profile_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the feed."""
    return feed_ops.profile_feed(_feed(spark, tables_dir))


def offer_day_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per observation, days since the feed's earliest observation date."""
    return feed_ops.offer_day_index(_feed(spark, tables_dir))
