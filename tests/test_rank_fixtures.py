"""Ranks, daily figures, alerts and the what-if chain on small hand-made feeds."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.operators import alerts, market, ranking, scenarios
from pricewatch.operators.feed import priced_offers
from pricewatch.sources import read_runs

D1, D2, D3, D4 = (dt.date(2026, 1, d) for d in (1, 2, 3, 4))

# (product, date, seller, price): the table of the ranking cases, own seller "Us".
OFFERS = [
    ("A", D1, "Us", "10.00"), ("A", D1, "S1", "9.00"), ("A", D1, "S2", "9.00"),
    ("A", D2, "Us", "9.00"), ("A", D2, "S1", "9.00"), ("A", D2, "S2", "9.50"),
    ("B", D1, "Us", "20.00"), ("B", D1, "S1", "25.00"),
    ("B", D2, "Us", "21.00"), ("B", D2, "S1", "18.00"), ("B", D2, "S1", "26.00"),
    ("C", D2, "Us", "5.00"),
    ("D", D1, "Us", "30.00"), ("D", D1, "S1", "29.00"),
    ("D", D2, "S1", "31.00"),
    ("D", D3, "Us", "28.00"), ("D", D3, "S1", "29.00"),
    ("E", D1, "Us", "2.00"), ("E", D1, "S1", "1.00"),
    ("E", D2, "Us", "1.00"), ("E", D2, "S1", "2.00"),
    ("E", D3, "Us", "1.00"), ("E", D3, "S1", "2.00"),
    ("F", D4, "S1", "7.00"),
]


def feed_df(spark, rows, copies=()):
    data = []
    for i, (p, d, s, price) in enumerate(rows):
        data.append((i + 1, p, d, s, None if price is None else Decimal(price), dt.datetime.combine(d, dt.time(6))))
    for i in copies:
        data.append(data[i])
    return spark.createDataFrame(data, schemas.PRICE_HISTORY)


def test_rank_changes_of_the_fixture(spark):
    offers = priced_offers(feed_df(spark, OFFERS, copies=[0, 9]), require_seller=True)
    ranks = ranking.own_ranks(ranking.rank_sellers(ranking.seller_means(offers)), "Us")
    got = sorted(tuple(r) for r in ranking.latest_rank_changes(ranks).collect())
    assert got == [("A", D1, 3, D2, 1), ("D", D1, 2, D3, 1)]


def test_price_position_of_the_fixture(spark):
    got = sorted(tuple(r) for r in market.price_position(priced_offers(feed_df(spark, OFFERS)), "Us").collect())
    assert got == [
        (D1, 1.0, 14.6, 15.5, 2),
        (D2, 2.0, 15.92, 9.0, 1),
        (D3, 2.0, 15.5, 14.5, 1),
    ]


def test_inner_join_days_and_null_sellers(spark):
    rows = OFFERS + [("A", D4, None, "0.50"), ("A", D1, "S3", None)]
    offers = priced_offers(feed_df(spark, rows))
    both = sorted(r.obs_date for r in market.min_market_vs_own(offers, "Us").collect())
    assert both == [D1, D2, D3]
    mins = {r.obs_date: r.min_market_price for r in market.min_market_price(offers, "Us").collect()}
    assert mins[D4] == 0.5
    pos = {r.obs_date: r.our_rank for r in market.price_position(offers, "Us").collect()}
    assert pos[D1] == 2


def test_rank_changes_are_partitioning_independent(spark):
    offers = priced_offers(feed_df(spark, OFFERS), require_seller=True)
    for n in (1, 3, 7):
        ranks = ranking.own_ranks(ranking.rank_sellers(ranking.seller_means(offers.repartition(n))), "Us")
        got = sorted(tuple(r) for r in ranking.latest_rank_changes(ranks).collect())
        assert got == [("A", D1, 3, D2, 1), ("D", D1, 2, D3, 1)]


def test_rank_is_one_plus_strictly_cheaper(spark):
    offers = priced_offers(feed_df(spark, OFFERS), require_seller=True)
    ranked = ranking.rank_sellers(ranking.seller_means(offers)).collect()
    for r in ranked:
        cheaper = sum(1 for x in ranked if (x.product, x.obs_date) == (r.product, r.obs_date)
                      and x.mean_price < r.mean_price)
        assert r.price_rank == cheaper + 1


def test_alert_body_and_empty_message(spark):
    changes = spark.createDataFrame(
        [("D", D1, 2, D3, 1), ("A", D1, 3, D2, 1)], "product string, prev_date date, prev_rank int, "
        "curr_date date, curr_rank int"
    )
    msg = alerts.rank_change_message(changes).first()
    assert msg.n_changes == 2
    assert msg.body == (
        "Rank change detected:\n\n"
        "- A: 3 (on 2026-01-01) -> 1 (on 2026-01-02)\n"
        "- D: 2 (on 2026-01-01) -> 1 (on 2026-01-03)\n\n"
        "Automated notification (Task 4)."
    )
    empty = alerts.rank_change_message(changes.where(F.lit(False))).first()
    assert empty.n_changes == 0
    assert empty.body == "Rank change detected:\n\n\nAutomated notification (Task 4)."


def test_outbox_rerun_adds_no_second_message(spark, scratch):
    profiles = spark.createDataFrame(
        [(1, "from@example.com", "a@example.com, ,b@example.com,", "Us"), (2, "f@example.com", " ", "S9")],
        schemas.ALERT_PROFILES,
    )
    offers = priced_offers(feed_df(spark, OFFERS), require_seller=True)
    ranked = ranking.rank_sellers(ranking.seller_means(offers))
    changes = ranking.latest_rank_changes(ranking.watched_ranks(ranked, profiles), keys=("profile_id", "product"))
    messages = alerts.outbox_messages(changes, profiles)
    path = f"{scratch}/outbox"
    alerts.write_outbox(messages, path, "2026-01-03")
    alerts.write_outbox(messages, path, "2026-01-03")
    stored = read_runs(spark, path).collect()
    assert len(stored) == 1
    assert stored[0].recipients == ["a@example.com", "b@example.com"]
    assert stored[0].subject == "Rank Change Alert"
    alerts.write_outbox(messages, path, "2026-01-04")
    alerts.write_outbox(messages.limit(0), path, "2026-01-03")  # the changes no longer hold
    assert [str(r.run_id) for r in read_runs(spark, path).collect()] == ["2026-01-04"]


def test_what_if_chain(spark):
    offers = spark.createDataFrame([(1, "X", "Our company", 100.0), (2, "X", "Rival", 95.0)],
                                   "offer_id long, product string, seller string, price double")
    expanded = scenarios.expand_calendar(offers)
    assert expanded.count() == 42
    drifted = scenarios.price_drift(expanded, 0.002)
    cut = scenarios.apply_markdown(drifted, "Our company", 0.85)
    got = {(r.seller, r.obs_date): r.price for r in cut.collect()}
    assert got[("Our company", dt.date(2026, 1, 6))] == 100.0
    assert got[("Our company", dt.date(2026, 1, 25))] == 103.8
    assert got[("Rival", dt.date(2026, 1, 25))] == 98.61
    assert got[("Our company", dt.date(2026, 1, 26))] == 88.4
    assert got[("Rival", dt.date(2026, 1, 26))] == 98.8
    cents = cut.select("product", "obs_date", "seller", F.rint(F.col("price") * 100).cast("long").alias("price_cents"))
    ranks = ranking.own_ranks(ranking.rank_sellers(ranking.seller_means(cents)), "Our company")
    assert [tuple(r) for r in ranking.latest_rank_changes(ranks).collect()] == [
        ("X", dt.date(2026, 1, 25), 2, dt.date(2026, 1, 26), 1)
    ]


def test_means_that_share_a_double_rank_apart(spark):
    means = spark.createDataFrame(
        [("p", 1, "a", 42721660525, 9472652), ("p", 1, "b", 42721665035, 9472653), ("p", 1, "c", 2 * 42721660525, 2 * 9472652)],
        "product string, obs_date int, seller string, sum_cents long, n_offers long",
    )
    ranks = {r.seller: r.price_rank for r in ranking.rank_sellers(means).collect()}
    # b's mean is larger or smaller by less than a double can show; a and c are equal.
    b_first = 42721665035 * 9472652 < 42721660525 * 9472653
    assert ranks == ({"b": 1, "a": 2, "c": 2} if b_first else {"a": 1, "c": 1, "b": 3})
