"""The recurring run report, worked out by hand over three made-up runs."""

import datetime as dt
import json

import pytest

from pricewatch import schemas
from pricewatch.plans.run_report import report_runs
from pricewatch.sources import read_runs

D1, D2, D3 = (dt.date(2026, 1, d) for d in (5, 7, 12))
BODY = "Rank change detected:\n\n{}\n\nAutomated notification (Task 4)."


@pytest.fixture(scope="module")
def inputs(spark):
    catalog = spark.createDataFrame([(1, "Kettle", "u1", 20.0, None), (2, "Toaster", "u2", 30.0, None)], schemas.CATALOG)
    urls = spark.createDataFrame([(1, "shop_a", "p1")], schemas.LISTING_URLS)

    def search(i, product, day, price, status=200):
        body = json.dumps({"organic_results": [{"link": "https://pricefinder.example/x", "snippet": f"ab {price} €"}]})
        return (i, "search", f"site:pricefinder.example {product}", day, dt.datetime(2026, 1, 20), status, body, None)

    page = '<span id="productTitle">Kettle</span><a id="sellerProfileTriggerId">Shop</a><span class="aok-offscreen">{}</span>'
    rows = [
        # Run 1: we are third for the kettle and first for the toaster.
        search(1, "Kettle", D1, "15,00"), search(2, "Toaster", D1, "35,00"),
        # Run 2: the kettle's search fails, so we have no kettle rank; the toaster stays first.
        search(3, "Kettle", D2, "15,00", 500), search(4, "Toaster", D2, "31,00"),
        # Run 3: first for the kettle, second for the toaster; one page price is sold out.
        search(5, "Kettle", D3, "25,00"), search(6, "Toaster", D3, "29,99"),
        (7, "shop_a", "p1", D3, dt.datetime(2026, 1, 20), 200, page.format("Sold Out"), None),
        (8, "shop_a", "p1", D1, dt.datetime(2026, 1, 20), 200, page.format("€19.00"), None),
    ]
    return catalog, urls, spark.createDataFrame(rows, schemas.RESPONSES)


WANT = [
    # Market prices of the first run: 15.00 and 35.00 from the portal, 19.00 from the shop.
    (D1, 5, 5, 15.0, 23.0, 25.0, 2, 0, None),
    (D2, 2, 2, 31.0, 31.0, 30.0, 1, 0, None),
    (D3, 5, 4, 25.0, 27.5, 25.0, 1, 2, BODY.format(
        "- Kettle: 3 (on 2026-01-05) -> 1 (on 2026-01-12)\n- Toaster: 1 (on 2026-01-07) -> 2 (on 2026-01-12)")),
]


def report(spark, inputs, out, days):
    catalog, urls, responses = inputs
    return sorted(map(tuple, report_runs(spark, catalog, urls, responses.where(responses.fetch_date.isin(days)), out).collect()))


def test_all_runs_at_once(spark, inputs, scratch):
    assert report(spark, inputs, scratch, [D1, D2, D3]) == WANT


def test_runs_out_of_order_and_again_give_the_same(spark, inputs, scratch):
    report(spark, inputs, scratch, [D3])
    first = report(spark, inputs, scratch, [D1])
    assert first[0] == WANT[0]
    # Without the second run, the toaster is compared with the first.
    assert "Toaster: 1 (on 2026-01-05)" in first[1][-1]
    assert report(spark, inputs, scratch, [D2]) == WANT == report(spark, inputs, scratch, [D1])
    outbox = read_runs(spark, f"{scratch}/outbox").collect()
    assert [(r.run_date, r.alert_body) for r in outbox] == [(D3, WANT[2][-1])]
    assert {r.price_text for r in read_runs(spark, f"{scratch}/unpriced_offers").collect()} == {"Sold Out"}
    assert {r.reason for r in read_runs(spark, f"{scratch}/failed_responses").collect()} == {"http_status"}
    assert read_runs(spark, f"{scratch}/report_series").where("chart = 'rank'").count() == 3
