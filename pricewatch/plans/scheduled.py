"""The scheduled run: collect, store, clean, compare, rank, alert, report.

One run writes every output table under ``out_dir``; each write replaces only
what belongs to this run (its run date, or the whole derived table), so a
rerun of the same run leaves the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import OWN_SELLER
from pricewatch.operators import alerts, collection as col_ops, market, normalize, ranking
from pricewatch.operators.feed import priced_offers
from pricewatch.sources import read_catalog, read_runs, read_table, replace_runs, write_csv_offers, write_table
from pricewatch.sources.workdir import new_work_dir
from pricewatch.streaming.state import table_exists

OUTPUTS = [
    "run_offers",
    "failed_responses",
    "stored_offers",
    "typed_offers",
    "rejected_offers",
    "price_position",
    "report_series",
    "our_ranks",
    "rank_changes",
    "outbox",
]


def run_scheduled(spark: SparkSession, tables_dir: str, out_dir: str, run_date: dt.date | None = None,
                  own: str = OWN_SELLER) -> dict[str, str]:
    """Execute one scheduled run; returns the output table paths by name.

    ``run_date`` defaults to the latest fetch date among the landed responses.
    """
    out = {name: f"{out_dir.rstrip('/')}/{name}" for name in OUTPUTS}
    catalog = read_catalog(spark, f"{tables_dir.rstrip('/')}/catalog.parquet")
    urls = read_table(spark, tables_dir, "listing_urls")
    responses = read_table(spark, tables_dir, "responses")
    if run_date is None:
        run_date = responses.agg(F.max("fetch_date")).first()[0]
    responses = responses.where(F.col("fetch_date") == F.lit(run_date))

    # 1. collect the day's offers, quarantine failed responses, store the run
    reqs = col_ops.requests(catalog, urls)
    run = col_ops.number_offers(col_ops.run_offers(reqs, responses, own))
    this_run = spark.range(1).select(F.lit(run_date).alias("run_date"))
    replace_runs(run, out["run_offers"], this_run)
    replace_runs(col_ops.failed_requests(reqs, responses), out["failed_responses"], this_run)
    # Read back, so that nothing below collects again; a day without offers gives no rows.
    run = read_runs(spark, out["run_offers"]).where(F.col("run_date") == F.lit(run_date))
    write_csv_offers(run.select(*[c for c in run.columns]), f"{out_dir.rstrip('/')}/run_extract_csv")

    # 2. stored offers: the seed when the folder is new, then this run's date replaced
    raw = read_table(spark, tables_dir, "raw_offers")
    if not table_exists(spark, out["stored_offers"]):
        replace_runs(raw.where(~F.col("run_date").eqNullSafe(F.lit(run_date))), out["stored_offers"], raw)
    replace_runs(run.select(*raw.columns), out["stored_offers"], this_run)
    stored = read_runs(spark, out["stored_offers"]).select(*raw.columns)

    # 3. clean: typed offers and the quarantine of rows that fail. Page prices are German
    # amounts; the generic cleaner would take 12,99 € for 1299 next to the feed's prices.
    typed = normalize.normalize_offers(stored, locale="de")
    typed_schema = typed.schema
    write_table(typed, out["typed_offers"], partition_by=["run_date"])
    write_table(normalize.rejected_offers(stored, locale="de"), out["rejected_offers"], partition_by=["run_date"])

    # 4. compare with the market and rank, over the daily price feed and the collected offers
    feed = read_table(spark, tables_dir, "price_history")
    typed = spark.read.schema(typed_schema).parquet(out["typed_offers"])
    position = market.price_position(priced_offers(feed).unionByName(normalize.offers_in_cents(typed)), own)
    write_table(position, out["price_position"])
    write_table(market.report_series(spark.read.parquet(out["price_position"])), out["report_series"],
                partition_by=["chart"])
    ranked = ranking.product_ranks(
        priced_offers(feed, require_seller=True).unionByName(normalize.offers_in_cents(typed, require_keys=True)))
    # All sellers are ranked once; the ranks of those that someone watches are stored for the steps below.
    profiles = read_table(spark, tables_dir, "alert_profiles")
    watched = profiles.select(F.col("own_seller").alias("seller")).union(spark.range(1).select(F.lit(own)))
    write_table(ranked.join(watched, "seller", "left_semi"), f"{out_dir.rstrip('/')}/watched_ranks")
    ranked = spark.read.parquet(f"{out_dir.rstrip('/')}/watched_ranks")
    write_table(ranking.own_ranks(ranked, own).select(
        "product", "obs_date", F.col("price_rank").alias("our_rank"), "n_sellers"), out["our_ranks"],
        partition_by=["obs_date"])
    ours = spark.read.parquet(out["our_ranks"]).withColumnRenamed("our_rank", "price_rank")
    write_table(ranking.latest_rank_changes(ours), out["rank_changes"])

    # 5. alert each profile about its watched seller
    changes = ranking.latest_rank_changes(ranking.watched_ranks(ranked, profiles), keys=("profile_id", "product"))
    alerts.write_outbox(alerts.outbox_messages(changes, profiles), out["outbox"], str(run_date))
    return out


def _rows(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.parquet(path)
    return stored.where("is_row") if "is_row" in stored.columns else stored


def run_summary(spark: SparkSession, outputs: dict[str, str]) -> DataFrame:
    """Row counts of a run's output tables, as a DataFrame."""
    empty = spark.range(1).select(F.lit(0).cast("long").alias("n_rows"))
    parts = [
        (_rows(spark, path).agg(F.count(F.lit(1)).alias("n_rows")) if table_exists(spark, path) else empty)
        .select(F.lit(name).alias("output"), "n_rows")
        for name, path in outputs.items()
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def scheduled_price_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the scheduled job into a fresh folder under the checkpoint root; summarise it."""
    outputs = run_scheduled(spark, tables_dir, new_work_dir(spark, "scheduled-run"))
    return run_summary(spark, outputs)
