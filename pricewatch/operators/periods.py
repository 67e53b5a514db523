"""How prices move over time: periods of one price, and a market index without mix effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricewatch import OWN_SELLER

PAIR = ("product", "seller")


def price_periods(feed: DataFrame) -> DataFrame:
    """Per product and seller, each stretch of observed days with the same lowest price.

    Gives ``from_date, to_date, n_days, price, prev_price``. The lowest price of a day is
    a partial aggregate that repeated rows do not change, so copies need not be removed;
    a pair then has one row a day, and the stretches are found and closed on one shuffle.
    They are closed by looking ahead to the next start in the same order, so a task sorts
    its rows once and holds no table of periods in memory.
    """
    daily = feed.where("price is not null and seller is not null").groupBy(*PAIR, "obs_date").agg(F.min("price").alias("price"))
    by_date = W.partitionBy(*PAIR).orderBy("obs_date")
    so_far, whole = (by_date.rowsBetween(W.unboundedPreceding, end) for end in (-1, W.unboundedFollowing))
    starts = (
        daily.withColumn("prev_price", F.lag("price").over(by_date))
        .withColumn("before", F.struct(F.lag("obs_date").over(by_date).alias("date"), F.count("*").over(so_far).alias("n")))
        .withColumn("end", F.struct(F.max("obs_date").over(whole).alias("date"), F.count("*").over(whole).alias("n")))
        .where(~F.col("price").eqNullSafe(F.col("prev_price")))
    )
    last = F.coalesce(F.lead("before").over(by_date), F.col("end"))
    return starts.withColumn("last", last).select(
        *PAIR,
        F.col("obs_date").alias("from_date"),
        F.col("last.date").alias("to_date"),
        (F.col("last.n") - F.col("before.n")).alias("n_days"),
        "price",
        "prev_price",
    )


def price_reactions(periods: DataFrame, own: str = OWN_SELLER, within: int = 7) -> DataFrame:
    """Per competitor: how many of our price changes it faced, followed or opposed, and how soon it followed.

    A competitor faces a change if it offers the product before and after that day. Its
    first change in the next ``within`` days is its answer. Our changes and its own are put
    in one order per product and competitor, so each answer is found by looking ahead.
    """
    day, rises = F.datediff("from_date", F.lit("1970-01-01")), F.col("price") > F.col("prev_price")
    changes = periods.where("prev_price is not null").select(*PAIR, day.alias("day"), rises.alias("rises"))
    rivals = periods.where(F.col("seller") != F.lit(own)).groupBy(*PAIR).agg(
        F.min(day).alias("first"), F.max(F.datediff("to_date", F.lit("1970-01-01"))).alias("last"))
    ours = changes.where(F.col("seller") == F.lit(own)).drop("seller")
    faced = rivals.join(ours, "product").where("first <= day and last > day").select(*PAIR, "day", "rises", F.lit(True).alias("ours"))
    theirs = changes.where(F.col("seller") != F.lit(own)).withColumn("ours", F.lit(False))
    soon = W.partitionBy(*PAIR).orderBy("day").rangeBetween(1, within)
    answer = F.first(F.when(~F.col("ours"), F.struct("day", "rises")), ignorenulls=True).over(soon)
    answered = faced.union(theirs).withColumn("answer", answer).where("ours")
    follows = F.col("answer.rises") == F.col("rises")
    return answered.groupBy("seller").agg(
        F.count("*").alias("n_faced"), F.count_if(follows).alias("n_followed"), F.count_if(~follows).alias("n_opposed"),
        F.avg(F.when(follows, F.col("answer.day") - F.col("day"))).alias("mean_days"))


def market_index(offers: DataFrame) -> DataFrame:
    """``week_start, n_pairs, price_index``: a chained index of competitor prices, 100 in the first week.

    ``offers`` are competitors' offers with prices above zero, in cents. Each week's index
    follows from the one before by the geometric mean of the price ratios of the ``n_pairs``
    products and sellers with offers in both weeks. Logarithms are summed as decimals, so
    the order of rows changes nothing. Each pair has one row a week and the final running
    sum sees one row a week in all.
    """
    week = F.trunc("obs_date", "week").alias("week_start")
    weekly = offers.groupBy(*PAIR, week).agg(F.sum("price_cents").alias("s"), F.count("*").alias("n"))
    in_order = W.orderBy("week_start")
    weeks = weekly.select("week_start").distinct().withColumn("week_before", F.lag("week_start").over(in_order))
    earlier = W.partitionBy(*PAIR).orderBy("week_start")
    ratio = F.col("s").cast("double") * F.col("n0") / (F.col("n").cast("double") * F.col("s0"))
    paired = (
        weekly.withColumn("w0", F.lag("week_start").over(earlier))
        .withColumn("s0", F.lag("s").over(earlier))
        .withColumn("n0", F.lag("n").over(earlier))
        .select("week_start", "w0", F.ln(ratio).cast("decimal(28,18)").alias("change"))
        .groupBy("week_start", "w0")
        .agg(F.count("*").alias("n"), F.sum("change").alias("change"))
    )
    steps = weeks.join(paired.withColumnRenamed("w0", "week_before"), ["week_start", "week_before"], "left")
    change = F.coalesce(F.col("change").cast("double") / F.col("n"), F.lit(0.0))
    return steps.select(
        "week_start",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_pairs"),
        (F.exp(F.sum(change).over(in_order)) * 100).alias("price_index"),
    )
