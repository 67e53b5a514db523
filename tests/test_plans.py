"""Physical-plan properties that matter at scale, checked with ``explain``.

* No Python stage except the HTML page reader of the shop jobs.
* Every window is partitioned (no window over a whole table in one task).
* Copies are removed by hash aggregation, never by a sort-based aggregate.
* In collection, no shuffle carries a response body.
"""

import importlib
import os
import re

import pytest

from pricewatch.operators import ranking
from pricewatch.plans import reference_sql_names

PLAN_MODULES = [importlib.import_module(f"pricewatch.plans.{m}") for m in ("feed", "stored", "collection", "alerting")]
PAGE_JOBS = {"shop_a_offers", "shop_b_offers", "shop_b_offers_bold_seller", "collect_offers"}
JOBS = sorted(set(reference_sql_names()) | PAGE_JOBS)


def job(name):
    return next(getattr(m, name) for m in PLAN_MODULES if hasattr(m, name))


def formatted_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, small_dir, name):
    plan = formatted_plan(job(name)(spark, small_dir))
    python_nodes = re.findall(r"\b(MapInPandas|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas)\b", plan)
    if name in PAGE_JOBS:
        assert set(python_nodes) <= {"MapInPandas"}
    else:
        assert not python_nodes, name
    for spec in re.findall(r"^Arguments: \[.*?\], \[(.*?)\], \[", plan, flags=re.M):
        assert spec.strip(), f"{name}: unpartitioned window"
    for block in re.split(r"\n\(\d+\) ", plan):
        if block.startswith("SortAggregate"):
            assert "first(" not in block, f"{name}: sort-based deduplication"


@pytest.mark.parametrize("name", sorted(PAGE_JOBS | {"attach_responses", "failed_responses", "first_search_price", "catalog_offers"}))
def test_collection_shuffles_carry_no_bodies(spark, small_dir, name):
    plan = formatted_plan(job(name)(spark, small_dir))
    blocks = re.split(r"\n\(\d+\) ", plan)
    for block in blocks:
        if re.match("Exchange|BroadcastExchange|Sort", block):
            inputs = re.search(r"Input \[\d+\]: \[(.*?)\]", block)
            assert inputs is None or not re.search(r"\bbody#", inputs.group(1)), f"{name}: body shuffled or sorted"


@pytest.mark.parametrize(
    "name,pushed,absent",
    [
        ("rank_change_alerts", ["IsNotNull(price)", "IsNotNull(seller)"], ["landed_at"]),
        ("min_market_price", ["IsNotNull(price)"], ["landed_at", "product"]),
        ("distinct_sellers", [], ["price", "landed_at", "product", "obs_date"]),
        ("collection_health", [], ["error"]),
        ("clean_catalog", [], ["brand"]),
    ],
)
def test_filters_and_columns_reach_the_scan(spark, small_dir, name, pushed, absent):
    plan = formatted_plan(job(name)(spark, small_dir))
    scans = [b for b in re.split(r"\n\(\d+\) ", plan) if b.startswith("Scan parquet")]
    assert scans, name
    for scan in scans:
        schema = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
        for col in absent:
            assert not re.search(rf"\b{col}:", schema), f"{name} reads {col}"
    filters = " ".join(re.search(r"PushedFilters: \[(.*)\]", s).group(1) for s in scans if "PushedFilters" in s)
    for f in pushed:
        assert f in filters, f"{name}: {f} not pushed"


def test_collection_scans_responses_once_a_site(spark, small_dir):
    # Only a static plan shows which shuffles are used twice.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = formatted_plan(job("collect_offers")(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    scans = [b for b in re.split(r"\n\(\d+\) ", plan) if b.startswith("Scan parquet") and "responses.parquet" in b]
    assert 0 < len(scans) <= 3


@pytest.mark.parametrize("name", ["rank_product_sellers", "product_daily_position", "competitor_undercut_rate"])
def test_sellers_are_spread_by_product_and_day(spark, small_dir, name):
    plan = formatted_plan(job(name)(spark, small_dir))
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert keys and not [k for k in keys if re.fullmatch(r"product#\d+", k)]


def test_price_periods_are_closed_in_sorted_order(spark, small_dir):
    # The lowest price a day takes two aggregates; more would hold all periods of a task in memory.
    plan = formatted_plan(job("seller_price_periods")(spark, small_dir))
    nodes = [b.split()[0] for b in re.split(r"\n\(\d+\) ", plan)]
    assert nodes.count("HashAggregate") == 2 and nodes.count("Sort") == 1 and "SortAggregate" not in nodes


def test_withdrawn_changes_take_our_ranks_once(spark, small_dir):
    logged = spark.createDataFrame([], "product string, prev_date date, prev_rank int, curr_date date, curr_rank int")
    plan = formatted_plan(ranking.withdrawn_changes(logged, job("our_ranks")(spark, small_dir)))
    assert len(re.findall(r"\n\(\d+\) Scan parquet", plan)) == 1


def test_scenario_reads_the_latest_run_only(spark, small_dir):
    plan = formatted_plan(job("markdown_scenario")(spark, small_dir))
    parsing = next(b for b in re.split(r"\n\(\d+\) ", plan) if b.startswith("Filter") and "price_text" in b)
    assert re.search(r"run_date#\d+ = Subquery", parsing)
    assert parsing.index("Subquery") < parsing.index("price_text", parsing.index("Condition"))


def test_offers_stored_in_buckets_are_ranked_without_a_shuffle(spark, small_dir):
    plan = formatted_plan(job("matched_price_comparison")(spark, small_dir))
    assert "Bucketed: true" in plan and "Exchange" not in plan
