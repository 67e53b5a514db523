"""Titles, misread prices and comparisons by product, with expected rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.functions import parse_amount
from pricewatch.operators import matching

DAY = dt.date(2026, 1, 5)


def raw_offers(spark, rows):
    """``(offer_id, product, seller, price_text, source_order)``; made-up stored offers of one run."""
    return spark.createDataFrame(
        [(i, DAY, product, "2026-01-05", seller, price, source, i, 0) for i, product, seller, price, source in rows], schemas.RAW_OFFERS)


def test_titles_belong_to_the_longest_name(spark):
    names = ["Kettle 1", "Kettle 1,7 L", " Kettle  1 ", None, "", "Fan, large, red"]
    catalog = spark.createDataFrame([(i, n, "u", 1.0, None) for i, n in enumerate(names)], schemas.CATALOG)
    titles = ["Kettle 1,7 L , Rot", "Kettle 1", "Kettle 1, blue", "Kettle 12", "Fan, large", "Fan, large, red,", "N/A", " ", None,
              "Kettle 1,7 L , Rot"]
    raw = raw_offers(spark, [(i, t, "s", "1", i % 2) for i, t in enumerate(titles)] + [(99, "Kettle 1", "s", "1", 2)])
    raw = raw.union(raw.where("offer_id = 1"))  # delivered twice
    got = matching.match_titles(matching.page_titles(raw), matching.catalog_names(catalog)).collect()
    assert {(r.title, r["product"], r.n_offers, r.last_run_date) for r in got} == {
        ("Kettle 1,7 L , Rot", "Kettle 1,7 L", 2, DAY), ("Kettle 1", "Kettle 1", 1, DAY), ("Kettle 1, blue", "Kettle 1", 1, DAY),
        ("Kettle 12", None, 1, DAY), ("Fan, large", None, 1, DAY), ("Fan, large, red,", "Fan, large, red", 1, DAY)}


def test_a_beginning_shared_by_many_titles_is_spread_over_tasks(spark):
    titles = spark.range(6000).select(F.format_string("Kettle 1, colour %d", "id").alias("title"))
    names = spark.createDataFrame([("Kettle 1",)], "name string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        keys = titles.select("title", F.lit("Kettle 1").alias("name"))
        tasks = matching.join_lookup(keys, names, "name", "title").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) == 4 and max(r["count"] for r in tasks) < 4000
        assert matching.match_titles(titles, names).where("product = 'Kettle 1'").count() == 6000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("text,amount", [
    ("€1,299.00", "1299.00"), ("1.299,00 €", "1299.00"), ("1299,00", "1299.00"), ("EUR 12,99/Stück", "12.99"), ("€49", None),
    ("€1.299", None), ("US $12.99", None), ("Sold Out", None), ("", None), (None, None), ("2 x 3,50", "3.50"), (",12", None),
    ("9" * 30 + ",00", None),
])
def test_amounts_in_either_format(spark, text, amount):
    got = spark.range(1).select(parse_amount(F.lit(text).cast("string"))).first()[0]
    assert (got and str(got)) == amount


def test_misread_prices_stand_out_from_the_median(spark):
    rows = [(1, "Kettle, Rot", "a", "12,99 €", 0), (2, "Kettle", "b", "€13.50", 1), (3, "Kettle", "c", "14.00", 2),
            (4, "Kettle", "d", "1.299,00 €", 0), (5, "Kettle", "e", "0.0135", 2), (6, "Kettle", "f", "0", 2), (7, "Other", "g", "5", 0)]
    raw = raw_offers(spark, rows)
    matched = spark.createDataFrame([("Kettle, Rot", "Kettle"), ("Kettle", "Kettle"), ("Other", None)], "title string, product string")
    got = {r.offer_id: r for r in matching.misread_prices(raw, matched).collect()}
    # Read as 1299.0, 13.5, 14.0, 1.299 and 0.0135: the median is 13.5.
    assert set(got) == {1, 5} and {r.median_price for r in got.values()} == {13.5}
    assert (got[1].times_off, got[1].likely_price, got[1].price_text, got[1]["product"]) == (100.0, 12.99, "12,99 €", "Kettle")
    assert (got[5].times_off, got[5].price) == (0.001, 0.0135)


def test_comparable_offers_read_prices_by_source(spark):
    rows = [(1, "Kettle, Rot", "a", "12,99 €", 0), (2, "Kettle", "Our company", "15.0", 2), (3, "Kettle", None, "1.00", 2),
            (4, "Gone", "a", "9,99 €", 1), (5, " Kettle ", "b", "€49", 1), (6, " ", "c", "3.00", 2)]
    matched = spark.createDataFrame([("Kettle, Rot", "Kettle"), ("Kettle", "Kettle"), ("Gone", None)], "title string, product string")
    got = matching.comparable_offers(raw_offers(spark, rows), matched).collect()
    assert {(r.offer_id, r["product"], r.seller, str(r.price)) for r in got} == {
        (1, "Kettle", "a", "12.99"), (2, "Kettle", "Our company", "15.00")}
