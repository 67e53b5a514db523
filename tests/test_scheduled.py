"""The scheduled run, repeated into one folder."""

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from pricewatch.plans.scheduled import run_scheduled
from pricewatch.sources import read_runs


def test_runs_out_of_order_keep_their_own_dates(spark, tables_dir, scratch):
    responses = spark.read.parquet(f"{tables_dir}/responses.parquet")
    days = [r[0] for r in responses.select("fetch_date").distinct().orderBy(F.desc("fetch_date")).limit(2).collect()]
    for day in days:  # the later day first
        out = run_scheduled(spark, tables_dir, scratch, day)
    collected = read_runs(spark, out["run_offers"])
    stored = read_runs(spark, out["stored_offers"])
    for day in days:
        of_run = collected.where(F.col("run_date") == F.lit(day)).count()
        assert of_run > 0 and stored.where(F.col("run_date") == F.lit(day)).count() == of_run
    seed = spark.read.parquet(f"{tables_dir}/raw_offers.parquet").where(~F.col("run_date").isin(days))
    assert stored.where(~F.col("run_date").isin(days)).count() == seed.count()
    assert {str(r.run_id) for r in read_runs(spark, out["outbox"]).select("run_id").distinct().collect()} <= set(map(str, days))


def test_a_day_without_responses_stores_no_offers(spark, tables_dir, scratch):
    day = dt.date(2031, 1, 1)
    out = run_scheduled(spark, tables_dir, scratch, day)
    assert read_runs(spark, out["stored_offers"]).where(F.col("run_date") == F.lit(day)).count() == 0


def test_page_prices_do_not_distort_the_market_mean(spark, tables_dir, scratch):
    out, day = run_scheduled(spark, tables_dir, scratch), dt.date(2026, 1, 26)
    position = spark.read.parquet(out["price_position"]).where(F.col("obs_date") == F.lit(day)).first()
    feed = spark.read.parquet(f"{tables_dir}/price_history.parquet").where(F.col("obs_date") == F.lit(day))
    market = {r.obs_id: r.price for r in feed.collect() if r.price is not None and r.seller != "Our company"}
    for r in read_runs(spark, out["stored_offers"]).where(F.col("date_text") == str(day)).collect():
        if r.source_order == 2:
            price = re.fullmatch(r"[0-9]+[.][0-9]+", r.price_text or "")
            price = price and price[0]
        else:  # 12,99 € is no 1299
            price = re.search(r"[0-9]{1,3}([.][0-9]{3})*,[0-9]{2}", r.price_text or "")
            price = price and price[0].replace(".", "").replace(",", ".")
        if price and r.seller != "Our company":
            market[r.run_date, r.offer_id] = Decimal(price)
    assert 70 < position.avg_market_price == float(round(sum(market.values()) / len(market), 2)) < 80
