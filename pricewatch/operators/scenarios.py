"""What-if repricing: spread offers over a calendar, drift prices, mark ours down.

All steps are narrow column arithmetic (doubles rounded to cents with halves
to even) plus a generator for the calendar; the only aggregates are one-row
minimum or maximum dates, broadcast back when not given as parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch import OWN_SELLER
from pricewatch.functions import round_price

CAL_START = dt.date(2026, 1, 6)
CAL_END = dt.date(2026, 1, 26)


def expand_calendar(offers: DataFrame, start: dt.date = CAL_START, end: dt.date = CAL_END) -> DataFrame:
    """Copy every row to each day of ``[start, end]``, replacing ``obs_date``.

    A generator (``explode`` of a date sequence): no shuffle, output exactly
    ``days`` times the input.
    """
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    return offers.drop("obs_date").withColumn("obs_date", F.explode(days))


def _with_edge_date(df: DataFrame, edge: dt.date | None, fn, name: str) -> DataFrame:
    if edge is not None:
        return df.withColumn(name, F.lit(edge))
    one = df.agg(fn("obs_date").alias(name))
    return df.crossJoin(F.broadcast(one))


def price_drift(offers: DataFrame, rate: float = 0.002, first_date: dt.date | None = None) -> DataFrame:
    """``price * (1 + rate * day_index)``, rounded to cents; adds ``day_index``.

    ``day_index`` counts days since ``first_date``, by default the earliest
    ``obs_date`` of the input.
    """
    df = _with_edge_date(offers, first_date, F.min, "_first")
    day_index = F.datediff(F.col("obs_date"), F.col("_first"))
    factor = F.lit(1.0) + F.lit(rate) * day_index
    return (
        df.withColumn("day_index", day_index)
        .withColumn("price", round_price(F.col("price") * factor))
        .drop("_first")
    )


def apply_markdown(offers: DataFrame, own: str = OWN_SELLER, factor: float = 0.85,
                   last_date: dt.date | None = None) -> DataFrame:
    """Cut our prices on the latest date by ``factor`` and round to cents again."""
    df = _with_edge_date(offers, last_date, F.max, "_last")
    hit = (F.col("obs_date") == F.col("_last")) & (F.col("seller") == F.lit(own))
    return df.withColumn(
        "price", F.when(hit, round_price(F.col("price") * F.lit(factor))).otherwise(F.col("price"))
    ).drop("_last")


def latest_run(raw: DataFrame) -> DataFrame:
    """Rows of the latest ``run_date``; the date is a subquery, so the scan can filter by it."""
    return raw.where(F.col("run_date") == raw.agg(F.max("run_date")).scalar())
