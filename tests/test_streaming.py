"""Streaming jobs on a small landed feed (rows made up for the test).

The feed lands over several days, with late rows and repeated deliveries;
the stream stops after the first landings and resumes from its checkpoint.
The change log must equal recomputing the rank changes from scratch after
every landing day, and the position table must equal the batch position.
"""

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from pricewatch import schemas
from pricewatch.operators import market, ranking
from pricewatch.operators.feed import priced_offers
from pricewatch.streaming import feed as feed_stream
from pricewatch.streaming.feed import FeedBatchHandler, FeedState

OWN = "Our company"


def day(n):
    return dt.date(2026, 1, n)


# (obs_id, product, obs_date, seller, price, landing day)
ROWS = [
    (1, "P", day(1), OWN, "10.00", day(2)), (2, "P", day(1), "S1", "9.00", day(2)),
    (3, "P", day(2), OWN, "9.00", day(3)), (4, "P", day(2), "S1", "9.50", day(3)),
    (5, "P", day(3), OWN, "9.00", day(4)), (6, "P", day(3), "S1", "9.50", day(4)),
    (7, "P", day(3), "S2", "8.00", day(6)),  # late: restates day 3
    (8, "Q", day(1), OWN, "5.00", day(2)), (9, "Q", day(1), "S1", "6.00", day(2)),
    (10, "Q", day(4), OWN, "7.00", day(5)), (11, "Q", day(4), "S1", "6.00", day(5)),
    (12, "Q", day(4), None, "1.00", day(5)), (13, "Q", day(4), "S1", None, day(5)),
    (14, "R", day(5), OWN, "3.00", day(6)),
    (15, "P", day(5), OWN, "1.00", day(6)), (16, "P", day(5), "S1", "2.00", day(6)),
]
REDELIVERED = {2: day(3), 10: day(6)}  # same rows again on a later landing day


def feed_rows():
    out = []
    for oid, p, d, s, price, landed in ROWS:
        row = (oid, p, d, s, None if price is None else Decimal(price), dt.datetime.combine(landed, dt.time(8)))
        out.append((row, landed))
        if oid in REDELIVERED:
            out.append((row, REDELIVERED[oid]))
    return out


def land(spark, landing_dir, days):
    rows = [(*r, landed) for r, landed in feed_rows() if landed in days]
    schema = StructType(schemas.PRICE_HISTORY.fields + [StructField("delivery_day", DateType())])
    df = spark.createDataFrame(rows, schema)
    df.repartition("delivery_day").write.mode("append").partitionBy("delivery_day").parquet(landing_dir)
    for i, d in enumerate(sorted(glob.glob(os.path.join(landing_dir, "delivery_day=*")))):
        for f in glob.glob(os.path.join(d, "*.parquet")):
            os.utime(f, (1_000_000 + i * 60, 1_000_000 + i * 60))


def brute_force_log(spark):
    feed = spark.createDataFrame([r for r, _ in feed_rows()], schemas.PRICE_HISTORY)
    first = {}
    for d in sorted({landed for _, landed in feed_rows()}):
        prefix = feed.where(F.to_date("landed_at") <= F.lit(d))
        offers = priced_offers(prefix, require_seller=True)
        ranks = ranking.own_ranks(ranking.rank_sellers(ranking.seller_means(offers)), OWN)
        for r in ranking.latest_rank_changes(ranks).collect():
            first.setdefault(tuple(r), d)
    return sorted(k + (v,) for k, v in first.items())


def test_feed_stream_matches_recomputation_and_resumes(spark, scratch):
    landing, state_dir = f"{scratch}/landing", f"{scratch}/state"
    land(spark, landing, {day(2), day(3)})
    feed_stream.run_feed_stream(spark, landing, state_dir)
    land(spark, landing, {day(4), day(5), day(6)})
    st = feed_stream.run_feed_stream(spark, landing, state_dir, last_day_complete=True)

    log = sorted(tuple(r) for r in feed_stream.change_log(spark, st).collect())
    assert log == brute_force_log(spark)

    history = feed_stream.offer_history(spark, st)
    assert history.count() == len(ROWS)
    assert history.select("obs_id").distinct().count() == len(ROWS)

    feed = spark.createDataFrame([r for r, _ in feed_rows()], schemas.PRICE_HISTORY)
    want = sorted(tuple(r) for r in market.price_position(priced_offers(feed), OWN).collect())
    assert sorted(tuple(r) for r in feed_stream.position_table(spark, st).collect()) == want

    messages = spark.read.parquet(st.outbox).collect()
    assert sum(m.n_changes for m in messages) == len(log)


def test_replaying_a_batch_changes_nothing(spark, scratch):
    st = FeedState(f"{scratch}/state")
    handler = FeedBatchHandler(st)
    batches = {}
    for r, landed in feed_rows():
        batches.setdefault(landed, []).append(r)
    for i, d in enumerate(sorted(batches)):
        handler(spark.createDataFrame(batches[d], schemas.PRICE_HISTORY), i)
        feed_stream.log_rank_changes(spark, st)
    feed_stream.log_rank_changes(spark, st, last_day_complete=True)
    before = sorted(tuple(r) for r in feed_stream.change_log(spark, st).collect())
    last = max(batches)
    handler(spark.createDataFrame(batches[last], schemas.PRICE_HISTORY), len(batches) - 1)
    feed_stream.log_rank_changes(spark, st, last_day_complete=True)
    after = sorted(tuple(r) for r in feed_stream.change_log(spark, st).collect())
    assert before == after == brute_force_log(spark)
    assert feed_stream.offer_history(spark, st).count() == len(ROWS)


def test_a_landing_day_split_over_micro_batches(spark, scratch):
    """Files and micro-batches of three rows each, so landing days are halfway in at times."""
    landing, state_dir = f"{scratch}/landing", f"{scratch}/state"
    rows = [row for row, _ in sorted(feed_rows(), key=lambda r: (r[1], -r[0][0]))]
    for i in range(0, len(rows), 3):
        spark.createDataFrame(rows[i:i + 3], schemas.PRICE_HISTORY).coalesce(1).write.parquet(f"{landing}/part={i:02}")
        for f in glob.glob(f"{landing}/part={i:02}/*.parquet"):
            os.utime(f, (1_000_000 + i * 60, 1_000_000 + i * 60))
        if i == 6:  # a run that starts while a day is still landing
            feed_stream.run_feed_stream(spark, landing, state_dir, outputs=("history", "rank_changes"), max_files_per_trigger=1)
    st = feed_stream.run_feed_stream(spark, landing, state_dir, outputs=("history", "rank_changes"),
                                     max_files_per_trigger=1, last_day_complete=True)
    assert spark.read.parquet(st.history).select("batch_id").distinct().count() > 4
    assert sorted(tuple(r) for r in feed_stream.change_log(spark, st).collect()) == brute_force_log(spark)


def test_merged_batches_leave_few_files_and_the_same_results(spark, scratch, monkeypatch):
    landing, state_dir = f"{scratch}/landing", f"{scratch}/state"

    def run(n, **options):
        land(spark, landing, {day(n)})
        return feed_stream.run_feed_stream(spark, landing, state_dir, merge_after=1, **options)

    run(2)
    run(3)

    def fail(*args):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:  # a merge that fails before its last step changes nothing
        broken.setattr(feed_stream.state, "complete_folder", fail)
        with pytest.raises(OSError):
            run(4)
    for n in (5, 6):
        st = run(n, last_day_complete=n == 6)
    assert sorted(tuple(r) for r in feed_stream.change_log(spark, st).collect()) == brute_force_log(spark)
    assert feed_stream.offer_history(spark, st).count() == len(ROWS)
    assert sum(m.n_changes for m in spark.read.parquet(st.outbox).collect()) == len(brute_force_log(spark))
    feed = spark.createDataFrame([r for r, _ in feed_rows()], schemas.PRICE_HISTORY)
    want = sorted(tuple(r) for r in market.price_position(priced_offers(feed), OWN).collect())
    assert sorted(tuple(r) for r in feed_stream.position_table(spark, st).collect()) == want
    for table in (st.history, st.seller_days, st.rank_changes, st.outbox):
        assert spark.read.parquet(table).select("batch_id").distinct().count() <= 3, table
    assert feed_stream.current_state(spark, state_dir) == st


def test_new_observations_move_once(spark):
    def rows(*found):
        return spark.createDataFrame([(i, "P", day(d), seller, Decimal("1.00"), dt.datetime(2026, 1, 9)) for i, d, seller in found], schemas.PRICE_HISTORY)

    batch = rows((1, 1, "a"), (1, 1, "a"), (2, 1, "a"), (2, 1, "b"), (3, 2, None), (3, 2, None), (4, 2, "a"))
    found = feed_stream.new_observations(batch, rows((1, 1, "a"), (4, 1, "a")), 2)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r.obs_id, r.seller or "", r.landed_day) for r in found.collect()) == [
        (2, "a", day(9)), (2, "b", day(9)), (3, "", day(9)), (4, "a", day(9))]


def test_stored_ranks_equal_those_of_the_whole_feed(spark, scratch):
    land(spark, scratch + "/in", {day(n) for n in range(1, 10)})
    st = feed_stream.run_feed_stream(spark, scratch + "/in", scratch + "/state", own=OWN, outputs=("history",))
    feed = spark.createDataFrame([r for r, _ in feed_rows()], schemas.PRICE_HISTORY)
    want = ranking.own_ranks(ranking.product_ranks(priced_offers(feed, require_seller=True)), OWN)
    got = feed_stream.stored_ranks(spark, st, OWN)
    assert got.count() > 0 and sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
