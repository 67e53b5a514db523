"""Incremental collection on made-up responses landing in two stages."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.operators import collection as col_ops
from pricewatch.sources import read_runs
from pricewatch.streaming import collect
from tests.test_collection import CATALOG, responses, urls


def land(df, landing_dir, stamp):
    df.withColumn("delivery_day", F.to_date("fetched_at")).write.mode("append").partitionBy(
        "delivery_day").parquet(landing_dir)
    for f in glob.glob(os.path.join(landing_dir, "*", "*.parquet")):
        if os.path.getmtime(f) > 2_000_000:
            os.utime(f, (stamp, stamp))


def later_retry(spark):
    # A retry of the failed search for "Zeta" lands later the same run date and now succeeds.
    body = '{"organic_results": [{"link": "https://www.pricefinder.example/z", "snippet": "ab 7,00 €"}]}'
    return spark.createDataFrame(
        [(500, "search", "site:pricefinder.example Zeta", dt.date(2026, 1, 5), dt.datetime(2026, 1, 6, 9),
          200, body, None)],
        schemas.RESPONSES,
    )


def test_incremental_collection_equals_batch_and_takes_later_retries(spark, scratch):
    catalog = spark.createDataFrame(CATALOG, schemas.CATALOG)
    landing, state_dir = f"{scratch}/landing", f"{scratch}/state"
    land(responses(spark), landing, 1_000_000)
    collect.run_collect_stream(spark, landing, state_dir, catalog, urls(spark))
    land(later_retry(spark), landing, 1_000_060)
    st = collect.run_collect_stream(spark, landing, state_dir, catalog, urls(spark))

    got = sorted(map(tuple, collect.collected_offers(spark, st).collect()))
    everything = responses(spark).unionByName(later_retry(spark))
    want = sorted(map(tuple, col_ops.collect_offers(catalog, urls(spark), everything).collect()))
    assert got == want
    assert ("Zeta", "Preisportal marketplace", "7.0") in {(r[2], r[4], r[5]) for r in got}
    failed = {(r.site, r.input_seq) for r in read_runs(spark, st.failed).collect()}
    assert ("search", 6) not in failed and ("search", 9) in failed


def test_replayed_collection_batch_changes_nothing(spark, scratch):
    catalog = spark.createDataFrame(CATALOG, schemas.CATALOG)
    st = collect.CollectState(f"{scratch}/state")
    handler = collect.CollectBatchHandler(st, catalog, urls(spark))
    handler(responses(spark), 0)
    handler(later_retry(spark), 1)
    before = sorted(map(tuple, collect.collected_offers(spark, st).collect()))
    handler(later_retry(spark), 1)
    assert sorted(map(tuple, collect.collected_offers(spark, st).collect())) == before


def test_a_run_can_lose_its_only_failure_and_its_only_offer(spark, scratch):
    """One page fetched three times on a run date: failed, usable, failed again."""
    st = collect.CollectState(f"{scratch}/state")
    shop = urls(spark).where("input_seq = 11")
    handler = collect.CollectBatchHandler(st, spark.createDataFrame([], schemas.CATALOG), shop)
    page = '<span id="productTitle">Alpha</span><span class="aok-offscreen">€5.00</span>'
    seen = []
    for batch, (status, body) in enumerate([(503, None), (200, page), (503, None)]):
        row = (batch, "shop_a", "https://a.example/1", dt.date(2026, 1, 5), dt.datetime(2026, 1, 5, 9 + batch), status, body, None)
        handler(spark.createDataFrame([row], schemas.RESPONSES), batch)
        seen.append((collect.collected_offers(spark, st).count(), read_runs(spark, st.failed).count()))
    assert seen == [(0, 1), (1, 0), (0, 1)]
