"""The stored outputs: rerun-safe tables, quarantines, extracts and reports."""

import os

import pytest

from pricewatch.plans import collection, feed, stored
from pricewatch.sources import read_runs, write_table


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_collection_outputs_replace_runs_on_rerun(spark, small_dir, scratch):
    out = f"{scratch}/collected"
    collection.store_collected_offers(spark, small_dir, out)
    collection.store_collected_offers(spark, small_dir, out)
    offers = read_runs(spark, f"{out}/offers")
    want = collection.collect_offers(spark, small_dir)
    assert sorted(map(tuple, offers.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
    failed = read_runs(spark, f"{out}/failed_responses")
    assert failed.count() == collection.failed_responses(spark, small_dir).count()
    extract = spark.read.option("header", True).csv(f"{out}/extract_csv")
    assert extract.count() == want.count()


def test_typed_offers_and_quarantine_cover_every_offer(spark, small_dir, scratch):
    stored.write_normalized(spark, small_dir, f"{scratch}/typed", f"{scratch}/rejected")
    typed = spark.read.parquet(f"{scratch}/typed")
    rejected = spark.read.parquet(f"{scratch}/rejected")
    ids = typed.select("offer_id").union(rejected.select("offer_id"))
    raw = spark.read.parquet(f"{small_dir}/raw_offers.parquet").select("offer_id").distinct()
    assert ids.count() == ids.distinct().count() == raw.count()


def test_rank_tables_and_report(spark, small_dir, scratch):
    feed.write_rank_changes(spark, small_dir, f"{scratch}/rank_changes")
    assert spark.read.parquet(f"{scratch}/rank_changes").count() == feed.rank_change_alerts(spark, small_dir).count()
    feed.write_our_product_ranks(spark, small_dir, f"{scratch}/our_ranks")
    assert spark.read.parquet(f"{scratch}/our_ranks").count() == feed.our_product_ranks(spark, small_dir).count()
    feed.write_report_series(spark, small_dir, f"{scratch}/report")
    charts = {r.chart for r in spark.read.parquet(f"{scratch}/report").select("chart").distinct().collect()}
    assert charts == {"min_price", "avg_price", "rank"}


def test_a_partition_without_rows_disappears_on_rerun(spark, scratch):
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "dynamic"
    write_table(spark.range(4).selectExpr("id", "id % 2 AS part"), scratch + "/t", partition_by=["part"])
    write_table(spark.range(4).selectExpr("id", "0 AS part"), scratch + "/t", partition_by=["part"])
    assert sorted(map(tuple, spark.read.parquet(scratch + "/t").collect())) == [(i, 0) for i in range(4)]


def test_partitions_are_written_by_few_tasks(spark, scratch):
    write_table(spark.range(0, 1000, 1, 8).selectExpr("id", "id % 2 AS part"), scratch + "/t", partition_by=["part"])
    assert len(spark.read.parquet(scratch + "/t").inputFiles()) == 2 and spark.read.parquet(scratch + "/t").count() == 1000
