"""Alert jobs: message body, recipients and the per-profile outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewatch import OWN_SELLER
from pricewatch.operators import alerts, ranking
from pricewatch.operators.feed import priced_offers
from pricewatch.plans.feed import rank_change_alerts
from pricewatch.sources import read_table


def rank_change_message(spark: SparkSession, tables_dir: str, own: str = OWN_SELLER) -> DataFrame:
    """The rank changes rendered as one plain-text alert body, with their count."""
    return alerts.rank_change_message(rank_change_alerts(spark, tables_dir, own))


def alert_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alert profile's recipient text split into clean addresses."""
    return alerts.alert_recipients(read_table(spark, tables_dir, "alert_profiles"))


def profile_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank changes of every profile's watched seller, keyed by ``profile_id``.

    Seller ranks are computed once for all sellers; each profile then keeps
    the ranks of its watched seller (exact text) and compares its last two
    dates per product.
    """
    profiles = read_table(spark, tables_dir, "alert_profiles")
    offers = priced_offers(read_table(spark, tables_dir, "price_history"), require_seller=True)
    ranked = ranking.product_ranks(offers)
    watched = ranking.watched_ranks(ranked, profiles)
    return ranking.latest_rank_changes(watched, keys=("profile_id", "product"))


def alert_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rank-change message per alert profile whose watched seller's rank changed."""
    profiles = read_table(spark, tables_dir, "alert_profiles")
    return alerts.outbox_messages(profile_rank_changes(spark, tables_dir), profiles)


def write_alert_outbox(spark: SparkSession, tables_dir: str, outbox_path: str, run_id: str) -> None:
    """Append this run's messages to the outbox (a rerun replaces, never duplicates)."""
    alerts.write_outbox(alert_outbox(spark, tables_dir), outbox_path, run_id)
