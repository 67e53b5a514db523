"""The command-line job runner."""

import os

from pricewatch.__main__ import jobs, main
from pricewatch.plans import feed


def test_registry_lists_every_job():
    names = set(jobs())
    assert {"rank_change_alerts", "collect_offers", "normalize_offers", "alert_outbox", "scheduled_price_run"} <= names
    assert main(["--list"]) == 0


def test_runs_a_job_and_stores_its_result(spark, data_root, scratch):
    small = os.path.join(data_root, "sf0.001")
    out = f"{scratch}/changes"
    assert main(["rank_change_alerts", small, out]) == 0
    stored = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert stored == sorted(map(tuple, feed.rank_change_alerts(spark, small).collect()))
    assert main(["price_position", small, f"{scratch}/pos.csv", "--format", "csv"]) == 0
    assert spark.read.option("header", True).csv(f"{scratch}/pos.csv").count() == feed.price_position(spark, small).count()


def test_unknown_job_prints_help():
    assert main(["no_such_job", "a", "b"]) == 2
