"""Daily market figures and our price position, all products mixed.

Input is the canonical offer shape (``product, obs_date, seller,
price_cents``). Every figure is a partial (map-side) aggregate followed by a
small shuffle on ``obs_date``; the market-versus-own comparisons are one fused
conditional aggregate instead of two aggregates and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricewatch import OWN_SELLER
from pricewatch.functions import half_even_cents, mean_order
from pricewatch.operators.feed import is_own


def _cents_to_price(c):
    return F.col(c).cast("double") / F.lit(100.0)


def daily_sides(offers: DataFrame, own: str = OWN_SELLER) -> DataFrame:
    """Per date: market count, sum and minimum, and our count and sum (cents)."""
    mine = is_own(own)
    return offers.groupBy("obs_date").agg(
        F.count(F.when(~mine, 1)).alias("market_n"),
        F.sum(F.when(~mine, F.col("price_cents"))).alias("market_sum"),
        F.min(F.when(~mine, F.col("price_cents"))).alias("market_min"),
        F.count(F.when(mine, 1)).alias("own_n"),
        F.sum(F.when(mine, F.col("price_cents"))).alias("own_sum"),
    )


def min_market_price(offers: DataFrame, own: str = OWN_SELLER) -> DataFrame:
    """Lowest competitor price per day over all products."""
    return (
        offers.where(~is_own(own))
        .groupBy("obs_date")
        .agg(F.min("price_cents").alias("m"))
        .select("obs_date", _cents_to_price("m").alias("min_market_price"))
    )


def avg_market_price(offers: DataFrame, own: str = OWN_SELLER) -> DataFrame:
    """Mean competitor price per day (each row weighs the same), to cents."""
    return (
        offers.where(~is_own(own))
        .groupBy("obs_date")
        .agg(F.sum("price_cents").alias("s"), F.count(F.lit(1)).alias("n"))
        .select("obs_date", half_even_cents("s", "n").alias("avg_market_price"))
    )


def own_avg_price(offers: DataFrame, own: str = OWN_SELLER) -> DataFrame:
    """Our mean price per day over all our rows, to cents."""
    return (
        offers.where(is_own(own))
        .groupBy("obs_date")
        .agg(F.sum("price_cents").alias("s"), F.count(F.lit(1)).alias("n"))
        .select("obs_date", half_even_cents("s", "n").alias("our_price"))
    )


def min_market_vs_own(offers: DataFrame, own: str = OWN_SELLER) -> DataFrame:
    """Lowest competitor price next to our mean, for days with both sides."""
    return (
        daily_sides(offers, own)
        .where((F.col("market_n") > 0) & (F.col("own_n") > 0))
        .select(
            "obs_date",
            _cents_to_price("market_min").alias("min_market_price"),
            half_even_cents("own_sum", "own_n").alias("our_price"),
        )
    )


def avg_market_vs_own(offers: DataFrame, own: str = OWN_SELLER) -> DataFrame:
    """Mean competitor price next to our mean, for days with both sides."""
    return (
        daily_sides(offers, own)
        .where((F.col("market_n") > 0) & (F.col("own_n") > 0))
        .select(
            "obs_date",
            half_even_cents("market_sum", "market_n").alias("avg_market_price"),
            half_even_cents("own_sum", "own_n").alias("our_price"),
        )
    )


def seller_day_totals(offers: DataFrame) -> DataFrame:
    """Per ``(obs_date, seller)``: cent sum ``s``, count ``n`` and minimum ``lo``."""
    return offers.groupBy("obs_date", "seller").agg(
        F.sum("price_cents").alias("s"),
        F.count(F.lit(1)).alias("n"),
        F.min("price_cents").alias("lo"),
    )


def position_from_totals(per_seller: DataFrame, own: str = OWN_SELLER) -> DataFrame:
    """The daily position from per ``(obs_date, seller)`` totals ``s, n, lo``.

    One small shuffle on ``obs_date`` serves both the window (our mean) and
    the final aggregate. The rank counts non-null sellers whose exact mean is
    strictly below ours.
    """
    mine = is_own(own)
    totals = per_seller.withColumn("mean", mean_order("s", "n")).withColumn("mine", mine)
    day = W.partitionBy("obs_date")
    with_own = totals.withColumn("own_mean", F.max(F.when(F.col("mine"), F.col("mean"))).over(day))
    below = F.col("seller").isNotNull() & (F.col("mean") < F.col("own_mean"))
    agg = with_own.groupBy("obs_date").agg(
        F.min(F.when(~F.col("mine"), F.col("lo"))).alias("market_min"),
        F.sum(F.when(~F.col("mine"), F.col("s"))).alias("market_sum"),
        F.sum(F.when(~F.col("mine"), F.col("n"))).alias("market_n"),
        F.sum(F.when(F.col("mine"), F.col("s"))).alias("own_sum"),
        F.sum(F.when(F.col("mine"), F.col("n"))).alias("own_n"),
        F.count(F.when(below, 1)).alias("n_below"),
    )
    return agg.where(F.col("own_n") > 0).select(
        "obs_date",
        _cents_to_price("market_min").alias("min_market_price"),
        F.when(F.col("market_n") > 0, half_even_cents("market_sum", "market_n")).alias("avg_market_price"),
        half_even_cents("own_sum", "own_n").alias("our_price"),
        (F.col("n_below") + 1).cast("int").alias("our_rank"),
    )


def price_position(offers: DataFrame, own: str = OWN_SELLER) -> DataFrame:
    """Per day with one of our rows: market minimum and mean, our mean, our rank.

    The rank is 1 plus the number of (non-null) sellers whose exact daily mean
    over all products is strictly below ours. Plan: partial aggregate per
    ``(obs_date, seller)``, then :func:`position_from_totals`.
    """
    return position_from_totals(seller_day_totals(offers), own)


def report_series(position: DataFrame) -> DataFrame:
    """Long-format chart data ``(chart, series, obs_date, value)``.

    ``min_price`` and ``avg_price`` hold the market figure and our price for
    days with both sides; ``rank`` holds our rank for every day we offer. One
    projection over the position emits all points, so the position is
    computed once.
    """

    def point(chart, series, value):
        return F.struct(
            F.lit(chart).alias("chart"), F.lit(series).alias("series"), value.cast("double").alias("value")
        )

    price_points = F.array(
        point("min_price", "min_market_price", F.col("min_market_price")),
        point("min_price", "our_price", F.col("our_price")),
        point("avg_price", "avg_market_price", F.col("avg_market_price")),
        point("avg_price", "our_price", F.col("our_price")),
    )
    rank_points = F.array(point("rank", "our_rank", F.col("our_rank")))
    points = F.when(F.col("min_market_price").isNotNull(), F.concat(price_points, rank_points)).otherwise(
        rank_points
    )
    return position.select("obs_date", F.inline(points)).select("chart", "series", "obs_date", "value")
