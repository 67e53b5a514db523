"""The recurring run: collect offers, compare them with the market, and report each run.

Every run is compared with the last earlier rank of each product, so a report depends only
on its own and earlier runs. Each step stores its rows by run and replaces those of the
runs at hand; only our own ranks, one row per product and run, are compared across runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import OWN_SELLER
from pricewatch.functions import clean_price, price_cents
from pricewatch.operators import alerts, collection as col_ops, market, ranking
from pricewatch.operators.normalize import rounded_price
from pricewatch.sources import read_catalog, read_runs, read_table, replace_runs
from pricewatch.sources.workdir import new_work_dir


def run_figures(priced: DataFrame, own: str = OWN_SELLER) -> DataFrame:
    """Per run: its offers, those with a price, and our position among the priced ones."""
    counts = priced.groupBy("run_date").agg(F.count("*").alias("n_offers"), F.count("price").alias("n_priced"))
    offers = priced.where("price is not null").select(
        F.col("run_date").alias("obs_date"), "seller", price_cents("price").alias("price_cents"))
    position = market.price_position(offers, own).withColumnRenamed("obs_date", "run_date")
    return counts.join(position, "run_date", "left")


def run_ranks(priced: DataFrame, own: str = OWN_SELLER) -> DataFrame:
    """Our rank per product and run."""
    offers = priced.where("price is not null and product is not null and seller is not null").select(
        "product", F.col("run_date").alias("obs_date"), "seller", price_cents("price").alias("price_cents"))
    return ranking.own_ranks(ranking.product_ranks(offers), own).select(
        F.col("obs_date").alias("run_date"), "product", "price_rank")


def run_messages(ranks: DataFrame) -> DataFrame:
    """Per run in which a product's rank differs from the run before it: the number of changes and the alert body."""
    changes = ranking.rank_change_history(ranks.withColumnRenamed("run_date", "obs_date"))
    return changes.groupBy(F.col("curr_date").alias("run_date")).agg(
        F.count("*").alias("n_rank_changes"), alerts.sorted_change_lines().alias("lines")
    ).select("run_date", "n_rank_changes", alerts.message_body(F.col("lines")).alias("alert_body"))


def report_runs(spark: SparkSession, catalog: DataFrame, urls: DataFrame, responses: DataFrame, out_dir: str,
                own: str = OWN_SELLER) -> DataFrame:
    """Process every run that ``responses`` belong to, and report all runs stored in ``out_dir`` so far.

    Writes ``offers``, ``failed_responses``, ``unpriced_offers``, ``report_series`` (chart
    data), ``our_ranks``, ``figures`` and ``outbox``, each to be read with ``read_runs``. Runs
    may come in any order, one by one or together, and again.
    """
    out = out_dir.rstrip("/")
    reqs, runs = col_ops.requests(catalog, urls), responses.select(F.col("fetch_date").alias("run_date")).distinct()

    def replaced(df: DataFrame, name: str, of: DataFrame = runs) -> DataFrame:
        replace_runs(df, f"{out}/{name}", of)
        return read_runs(spark, f"{out}/{name}")

    replaced(col_ops.failed_requests(reqs, responses), "failed_responses")
    offers = replaced(col_ops.number_offers(col_ops.run_offers(reqs, responses, own)), "offers")
    priced = offers.join(runs, "run_date", "left_semi").withColumn("price", rounded_price(clean_price("price_text")))
    replaced(priced.where("price is null").drop("price"), "unpriced_offers")
    figures = replaced(run_figures(priced, own), "figures")
    position = figures.join(runs, "run_date", "left_semi").where("our_rank is not null")
    replaced(market.report_series(position.withColumnRenamed("run_date", "obs_date")).withColumnRenamed("obs_date", "run_date"),
             "report_series")
    messages = run_messages(replaced(run_ranks(priced, own), "our_ranks"))
    # An added run can also change what the next one is compared with.
    messages = replaced(messages, "outbox", figures)
    return figures.join(messages, "run_date", "left").select(
        "run_date", "n_offers", "n_priced", "min_market_price", "avg_market_price", "our_price", "our_rank",
        F.coalesce("n_rank_changes", F.lit(0)).cast("long").alias("n_rank_changes"), "alert_body")


def run_price_report(spark: SparkSession, tables_dir: str, run_dates: list[dt.date] | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Report every landed run, or only ``run_dates``, and those stored in ``out_dir`` before."""
    responses = read_table(spark, tables_dir, "responses")
    if run_dates is not None:
        responses = responses.where(F.col("fetch_date").isin(run_dates))
    return report_runs(spark, read_catalog(spark, f"{tables_dir.rstrip('/')}/catalog.parquet"),
                       read_table(spark, tables_dir, "listing_urls"), responses, out_dir or new_work_dir(spark, "run-report"))
