"""Collection on small hand-made inputs: search JSON, failures, catalog rows, runs.

All catalog entries, URLs and response bodies are made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.operators import collection as col_ops

RUN = dt.date(2026, 1, 5)
ON = "https://www.pricefinder.example/p/1"
OFF = "https://other.example/p/1"


def search_body(results):
    return json.dumps({"organic_results": results}, ensure_ascii=False)


CATALOG = [
    (1, "Alpha", "https://c.example/1", 10.0, None),
    (2, "Beta", "https://c.example/2", 20.0, None),
    (3, "Gamma", "https://c.example/3", 30.0, None),
    (4, "Delta", "https://c.example/4", 0.0, None),
    (5, "Eps", "https://c.example/5", 50.0, None),
    (6, "Zeta", "https://c.example/6", 60.0, None),
    (7, "Eta", None, 70.0, None),
    (8, "Theta", "https://c.example/8", float("nan"), None),
    (9, "Iota", "https://c.example/9", 90.0, None),
]
BODIES = {
    "Alpha": (200, search_body([{"link": OFF, "snippet": "ab 1,00 €"}, {"link": ON, "snippet": "ab 1.299,00 €"}])),
    "Beta": (200, search_body([{"link": ON, "snippet": "ohne Preis"}, {"link": ON, "snippet": "5,00 €"}])),
    "Gamma": (200, search_body([{"link": ON, "snippet": "49 €"}, {"link": ON, "snippet": "45,00 €"}])),
    "Delta": (200, search_body([{"link": ON, "snippet": "0,00 €"}])),
    "Eps": (200, "{}"),
    "Zeta": (429, '{"error": "Too many requests"}'),
    "Eta": (200, search_body([{"link": ON, "snippet": "1,00 €"}])),
    "Theta": (200, search_body([{"link": ON, "snippet": "1,00 €"}])),
    "Iota": (200, '{"organic_results": [{"link": "https://www.pricefinder.exa'),
}


def responses(spark):
    rows = []
    for i, (name, (status, body)) in enumerate(BODIES.items()):
        rows.append((100 + i, "search", f"site:pricefinder.example {name}", RUN,
                     dt.datetime(2026, 1, 5, 10, i), status, body, None))
    # An earlier failed attempt of Alpha the same day, superseded by the later one.
    rows.append((99, "search", "site:pricefinder.example Alpha", RUN, dt.datetime(2026, 1, 5, 9), None, None, "timeout"))
    # Pages: a usable shop_a page and an error page on shop_b.
    rows.append((200, "shop_a", "https://a.example/1", RUN, dt.datetime(2026, 1, 5, 11), 200,
                 '<span id="productTitle">Alpha</span><span class="aok-offscreen">€5.00</span>', None))
    rows.append((201, "shop_b", "https://b.example/1", RUN, dt.datetime(2026, 1, 5, 11), 404, "<p>gone</p>", None))
    return spark.createDataFrame(rows, schemas.RESPONSES)


def urls(spark):
    return spark.createDataFrame(
        [(11, "shop_a", "https://a.example/1"), (12, "shop_b", "https://b.example/1"), (13, "shop_c", "x")],
        schemas.LISTING_URLS,
    )


def test_search_prices_failures_and_catalog_rows(spark):
    catalog = spark.createDataFrame(CATALOG, schemas.CATALOG)
    reqs, landed = col_ops.requests(catalog, urls(spark)), responses(spark)
    reasons = {(r.site, r.input_seq): r.reason for r in col_ops.failed_requests(reqs, landed).collect()}
    assert reasons == {("search", 6): "http_status", ("search", 9): "bad_json"}
    priced = col_ops.searched_catalog(reqs, landed)
    prices = {r.product: r.price for r in priced.collect()}
    assert prices == {"Alpha": 1299.0, "Beta": 5.0, "Gamma": None, "Delta": 0.0, "Eps": None}
    rows = sorted((r.product, r.row_order, r.seller, r.price) for r in col_ops.catalog_offers(priced).collect())
    assert ("Zeta", 1, "Our company", 60.0) not in rows
    assert ("Gamma", 1, "Our company", 30.0) in rows and ("Gamma", 0, "Preisportal marketplace", None) not in rows
    assert ("Alpha", 0, "Preisportal marketplace", 1299.0) in rows


def test_split_responses_is_complementary(spark):
    usable, failed = col_ops.split_responses(responses(spark))
    assert usable.count() + failed.count() == responses(spark).count()
    assert {r.reason for r in failed.collect()} == {"transport", "http_status", "bad_json"}


def test_collect_offers_numbers_a_run(spark):
    catalog = spark.createDataFrame(CATALOG, schemas.CATALOG)
    offers = col_ops.collect_offers(catalog, urls(spark), responses(spark)).orderBy("offer_id").collect()
    assert [r.offer_id for r in offers] == list(range(1, len(offers) + 1))
    assert [r.source_order for r in offers] == sorted(r.source_order for r in offers)
    first, second = offers[0], offers[1]
    assert (first.source_order, first.product, first.seller, first.price_text) == (0, "Alpha", "N/A", "€5.00")
    assert (second.source_order, second.product, second.seller, second.price_text) == (1, "N/A", "Market B", "Sold Out")
    texts = {(r.product, r.seller): r.price_text for r in offers if r.source_order == 2}
    assert texts[("Alpha", "Preisportal marketplace")] == "1299.0"
    assert texts[("Delta", "Our company")] == "0.0"
    assert all(r.date_text == "2026-01-05" for r in offers)


def test_collection_health_counts(spark):
    health = {r.site: r for r in col_ops.collection_health(responses(spark)).collect()}
    s = health["search"]
    assert (s.n_attempts, s.n_keys, s.n_retried) == (10, 9, 1)
    assert s.n_usable == 7 and s.n_http_error == 1 and s.n_transport == 0
    assert health["shop_b"].n_http_error == 1 and health["shop_b"].n_usable == 1


@pytest.mark.parametrize("body,ok", [
    ('{"a":1}', True), (' {"a":[1,{"b":2}]} \n', True), ('{"a":1,"a":2}', True), ('{}', True), ('{"a":1} x', False),
    ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False), ("[1]", False), ('{"a":1', False), ("", False), (None, False),
])
def test_only_one_whole_json_object_counts(spark, body, ok):
    assert spark.range(1).select(col_ops.is_json_object(F.lit(body).cast("string"))).first()[0] is ok
