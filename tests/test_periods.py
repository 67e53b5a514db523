"""Price periods, the market index and prices for a rank, worked out by hand."""

import datetime as dt
from decimal import Decimal

from pricewatch.operators import periods, ranking

OFFERS = "product string, obs_date date, seller string, price_cents long"


def day(n):
    return dt.date(2026, 1, n)


def test_a_returning_price_starts_a_new_period(spark):
    prices = [(1, "9.99"), (2, "9.99"), (2, "12.00"), (5, "9.99"), (6, "8.00"), (9, "9.99"), (10, None)]
    rows = [("Kettle", day(n), "a", p and Decimal(p)) for n, p in prices] + [("Kettle", day(1), None, Decimal(1))]
    feed = spark.createDataFrame(rows + rows[:2], "product string, obs_date date, seller string, price decimal(18,2)")
    got = sorted(periods.price_periods(feed).select("from_date", "to_date", "n_days", "price", "prev_price").collect())
    a, b = Decimal("9.99"), Decimal("8.00")
    assert list(map(tuple, got)) == [(day(1), day(5), 3, a, None), (day(6), day(6), 1, b, a), (day(9), day(9), 1, a, b)]


def test_index_ignores_who_comes_and_goes(spark):
    rows = [("k", day(5), "a", 1000), ("k", day(6), "b", 9000), ("k", day(13), "a", 1000), ("t", day(14), "c", 10),
            # No offers in the week of the 19th; then a is up by half, and c down to a half.
            ("k", day(26), "a", 1400), ("k", day(27), "a", 1600), ("t", day(28), "c", 5)]
    got = [tuple(r) for r in periods.market_index(spark.createDataFrame(rows, OFFERS)).orderBy("week_start").collect()]
    assert got[:2] == [(day(5), 0, 100.0), (day(12), 1, 100.0)]
    assert got[2][:2] == (day(26), 2) and abs(got[2][2] - 100 * 0.75 ** 0.5) < 1e-9


def test_highest_price_for_each_rank(spark):
    rows = [("k", day(1), s, c) for s, c in [("a", 1000), ("b", 1200), ("c", 1200), ("d", 1500), ("d", 1501), ("Our company", 1200)]]
    rows += [("k", day(2), "a", 1000), ("k", day(3), "Our company", 5)]
    offers = spark.createDataFrame(rows, OFFERS)
    found = ranking.price_for_rank(ranking.seller_means(offers)).orderBy("target_rank").collect()
    assert [(r.target_rank, str(r.max_price), r.our_rank) for r in found] == [(1, "10.00", 2), (2, "12.00", 2), (4, "15.00", 2)]
    for r in found:  # at that price we get the rank, and a cent more loses it
        for more in (0, 1):
            ours = [x for x in rows if x[1] == day(1) and x[2] != "Our company"] + [("k", day(1), "Our company", int(r.max_price * 100) + more)]
            ranked = ranking.own_ranks(ranking.product_ranks(spark.createDataFrame(ours, OFFERS))).first()
            assert (ranked.price_rank == r.target_rank) == (more == 0)


def test_effects_of_a_rank_change_add_up(spark):
    rows = [("k", day(1), "stays", 900), ("k", day(1), "leaves", 950), ("k", day(1), "moves", 1100), ("k", day(1), "passed", 1050),
            ("k", day(1), "Our company", 1000), ("k", day(4), "stays", 900), ("k", day(4), "moves", 1020), ("k", day(4), "passed", 1050),
            ("k", day(4), "new", 100), ("k", day(4), "Our company", 1060), ("k", day(6), "Our company", 1060), ("k", day(6), "stays", 2000)]
    ranked = ranking.product_ranks(spark.createDataFrame(rows, OFFERS))
    got = ranking.rank_change_causes(ranked).collect()
    assert {(r.curr_date.day, r.seller, r.effect, r.cause, r.prev_price, r.curr_price) for r in got} == {
        (4, "leaves", -1, "left", 9.5, None), (4, "moves", 1, "both", 11.0, 10.2), (4, "passed", 1, "own", 10.5, 10.5),
        (4, "new", 1, "appeared", None, 1.0), (6, "stays", -1, "competitor", 9.0, 20.0), (6, "moves", -1, "left", 10.2, None),
        (6, "passed", -1, "left", 10.5, None), (6, "new", -1, "left", 1.0, None)}
    assert {(r.our_prev_price, r.our_curr_price) for r in got} == {(10.0, 10.6), (10.6, 10.6)}
    for change in ranking.rank_change_history(ranking.own_ranks(ranked)).collect():
        assert sum(r.effect for r in got if r.curr_date == change.curr_date) == change.curr_rank - change.prev_rank


def test_reactions_within_a_week(spark):
    def held(seller, *prices):
        return [("k", day(n), seller, Decimal(p)) for n, p in prices]

    rows = held("Our company", (1, 10), (3, 9), (20, 11)) + held("follows", (1, 12), (5, 11), (6, 13), (27, 14), (28, 14))
    rows += held("opposes", (2, 12), (10, 13), (25, 9)) + held("late", (3, 5), (11, 4), (20, 3)) + held("absent", (4, 5), (20, 4))
    feed = spark.createDataFrame(rows, "product string, obs_date date, seller string, price decimal(18,2)")
    got = {tuple(r) for r in periods.price_reactions(periods.price_periods(feed)).collect()}
    assert got == {("follows", 2, 2, 0, 4.5), ("opposes", 2, 0, 2, None), ("late", 1, 0, 0, None)}


def test_late_rows_withdraw_changes(spark):
    ranks = spark.createDataFrame([("k", day(1), 2), ("k", day(2), 3), ("k", day(3), 1), ("t", day(1), 1), ("t", day(2), 2)],
                                  "product string, obs_date date, price_rank int")
    logged = [("k", day(1), 2, day(3), 1, day(4)), ("t", day(1), 1, day(2), 2, day(3)), ("k", day(2), 2, day(3), 1, day(5))]
    logged = spark.createDataFrame(logged, "product string, prev_date date, prev_rank int, curr_date date, curr_rank int, first_landed_day date")
    assert sorted(map(tuple, ranking.withdrawn_changes(logged, ranks).collect())) == [
        ("k", day(1), 2, day(3), 1, day(4), 2, 1), ("k", day(2), 2, day(3), 1, day(5), 3, 1)]
