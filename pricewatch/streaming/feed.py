"""Streaming jobs over the landed daily price feed.

One ``foreachBatch`` handler keeps, per micro-batch:

* ``history``: each observation once (compared with earlier batches' rows of
  the same observation dates, read with partition pruning), stored partitioned
  by ``obs_date``;
* ``seller_days``: pre-aggregated cents per ``(product, obs_date, seller,
  landed_day)``, the compact state every later step reads instead of raw rows;
* ``position``: the daily price position, recomputed for the days the batch
  touched and replaced partition by partition.

Rank changes follow landing days, not micro-batches. :func:`log_rank_changes`
replays every landing day that is complete and was not replayed before, so the log
is the same however the files of a day were spread over micro-batches. It keeps:

* ``rank_changes``: per replay, the new changes with the landing day after which
  each first appeared, and every product's two latest dates and ranks, which is all
  that the next replay needs;
* ``outbox``: a message per landing day with new changes.

Once many batches have been stored, :func:`merge_batches` puts all but the last together,
so the number of files follows the observation dates and not the batches.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from pricewatch import OWN_SELLER, schemas
from pricewatch.functions import price_cents
from pricewatch.operators import alerts, market, ranking
from pricewatch.streaming import state

FEED_COLUMNS = [f.name for f in schemas.PRICE_HISTORY.fields]

CHANGE_SCHEMA = StructType(
    [
        StructField("product", StringType()),
        StructField("prev_date", DateType()),
        StructField("prev_rank", IntegerType()),
        StructField("curr_date", DateType()),
        StructField("curr_rank", IntegerType()),
        StructField("first_landed_day", DateType()),
    ]
)


MERGE_AFTER = 30  # batches
CHANGE_KEYS = ["product", "prev_date", "prev_rank", "curr_date", "curr_rank"]


@dataclass(frozen=True)
class FeedState:
    """Paths of the feed job's tables under one state folder.

    ``merged`` is the folder of the tables that grow with each batch, if they were merged.
    """

    root: str
    merged: str | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def history(self) -> str:
        return f"{self.merged or self.root}/history"

    @property
    def seller_days(self) -> str:
        return f"{self.merged or self.root}/seller_days"

    @property
    def position(self) -> str:
        return f"{self.root}/position"

    @property
    def rank_changes(self) -> str:
        return f"{self.merged or self.root}/rank_changes"

    @property
    def outbox(self) -> str:
        return f"{self.merged or self.root}/outbox"


def read_feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed files as a stream with the declared feed schema."""
    reader = spark.readStream.schema(schemas.PRICE_HISTORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def new_observations(rows: DataFrame, seen: DataFrame | None, n_dates: int) -> DataFrame:
    """The ``rows`` of a batch that are not ``seen``, each once, with their landing day.

    Rows move once, to where they are written: by date, and within a date by observation, so
    that a day with many rows is spread. There, an observation's copies lie side by side.
    """
    pieces = -(-2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // n_dates)
    marked = rows.withColumn("is_new", F.lit(True))
    if seen is not None:
        marked = marked.unionByName(seen.select("obs_id", "obs_date", F.lit(False).alias("is_new")), allowMissingColumns=True)
    spread = ["obs_date", "piece"]
    copies = W.partitionBy(*spread, *[c for c in FEED_COLUMNS if c != "obs_date"]).orderBy("is_new")
    was_seen = F.col("obs_id").isNotNull() & ~F.min("is_new").over(W.partitionBy(*spread, "obs_id"))
    return (
        marked.withColumn("piece", F.pmod(F.hash("obs_id"), F.lit(pieces)))
        .repartition(*spread)
        .withColumn("copy", F.row_number().over(copies))
        .where("copy = 1")
        .withColumn("was_seen", was_seen)
        .where("is_new and not was_seen")
        .select(*FEED_COLUMNS, F.to_date("landed_at").alias("landed_day"))
    )


# --- the batch handler -----------------------------------------------------------------


class FeedBatchHandler:
    """``foreachBatch`` body for the feed stream.

    ``outputs`` selects what to maintain: ``history`` always, plus any of
    ``position`` and ``rank_changes``.
    """

    def __init__(self, st: FeedState, own: str = OWN_SELLER, outputs=("history", "position", "rank_changes")):
        self.st = st
        self.own = own
        self.outputs = set(outputs)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Only the declared columns: a landing layout may add partition columns
        # (such as a delivery day) that differ between copies of one row.
        rows = batch.select(*FEED_COLUMNS)
        dates = state.distinct_values(rows, "obs_date")
        if not dates:
            return
        new = self._append_history(spark, rows, dates, batch_id)
        if not ({"position", "rank_changes"} & self.outputs):
            return
        self._append_seller_days(new, batch_id)
        if "position" in self.outputs:
            self._update_position(spark, dates, batch_id)

    # history: each observation once
    def _append_history(self, spark, rows, dates, batch_id) -> DataFrame:
        date_filter = F.col("obs_date").isin(dates)
        seen = state.earlier_batches(spark, self.st.history, batch_id, date_filter)
        state.write_batch(new_observations(rows, seen, len(dates)), self.st.history, batch_id, ["obs_date"])
        return state.this_batch(spark, self.st.history, batch_id).where(date_filter)

    # compact per (product, obs_date, seller, landed_day) cents
    def _append_seller_days(self, new: DataFrame, batch_id: int) -> None:
        done = replayed_through(new.sparkSession, self.st)
        if done:  # rows that land after their day was replayed count with the next one
            late = F.col("landed_day") <= F.lit(done)
            new = new.withColumn("landed_day", F.when(late, F.date_add(F.lit(done), 1)).otherwise(F.col("landed_day")))
        agg = (
            new.where(F.col("price").isNotNull())
            .withColumn("price_cents", price_cents("price"))
            .groupBy("obs_date", "product", "seller", "landed_day")
            .agg(
                F.sum("price_cents").alias("sum_cents"),
                F.count(F.lit(1)).alias("n"),
                F.min("price_cents").alias("min_cents"),
            )
        )
        # One partition per batch, range-partitioned and sorted by date so the
        # Parquet statistics let later reads of a few dates skip the rest.
        ranged = agg.repartitionByRange("obs_date", "product").sortWithinPartitions("obs_date", "product")
        state.write_batch(ranged, self.st.seller_days, batch_id)

    def _seller_days(self, spark, dates, batch_id) -> DataFrame:
        return spark.read.parquet(self.st.seller_days).where(
            F.col("obs_date").isin(dates) & (F.col(state.BATCH_COL) <= batch_id)
        )

    # daily position for the touched days
    def _update_position(self, spark, dates, batch_id) -> None:
        sd = self._seller_days(spark, dates, batch_id)
        per_seller = sd.groupBy("obs_date", "seller").agg(
            F.sum("sum_cents").alias("s"), F.sum("n").alias("n"), F.min("min_cents").alias("lo")
        )
        position = market.position_from_totals(per_seller, self.own).repartition("obs_date")
        (
            position.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("obs_date")
            .parquet(self.st.position)
        )


# --- rank changes by landing day --------------------------------------------------------


def replayed_through(spark: SparkSession, st: FeedState) -> dt.date | None:
    """The last landing day whose rank changes are logged."""
    if not state.table_exists(spark, st.rank_changes):
        return None
    return dt.date.fromordinal(spark.read.parquet(st.rank_changes).agg(F.max(state.BATCH_COL)).first()[0])


def rank_versions(seller_days: DataFrame, after: dt.date | None, through: dt.date,
                  own: str = OWN_SELLER) -> DataFrame:
    """``product, obs_date, landed_day, our_rank``: our rank after each landing day that brought rows for that date.

    Landing days run from the one after ``after`` (None: the first) to ``through``. Means compare
    exactly, by cross-multiplying sums and counts.
    """
    rows = seller_days.where(F.col("seller").isNotNull() & (F.col("landed_day") <= F.lit(through)))
    new = rows if after is None else rows.where(F.col("landed_day") > F.lit(after))
    days = new.select("product", "obs_date", F.col("landed_day").alias("as_of")).distinct()
    rows = rows.where(F.col("obs_date").isin(state.distinct_values(days, "obs_date")))
    group = ["product", "obs_date", "as_of"]
    totals = (
        rows.join(days, ["product", "obs_date"])
        .where("landed_day <= as_of")
        .groupBy(*group, "seller")
        .agg(F.sum("sum_cents").cast("decimal(19,0)").alias("cents"), F.sum("n").cast("decimal(18,0)").alias("n"))
    )
    ours = F.max(F.when(F.col("seller") == own, F.struct("cents", "n"))).over(W.partitionBy(*group))
    cheaper = F.col("cents") * F.col("ours.n") < F.col("ours.cents") * F.col("n")
    return (
        totals.withColumn("ours", ours)
        .where("ours is not null")
        .groupBy(*group)
        .agg((F.count_if(cheaper) + 1).cast("int").alias("our_rank"))
        .withColumnRenamed("as_of", "landed_day")
    )


def replay_landing_days(before: DataFrame, versions: DataFrame) -> DataFrame:
    """Follow each product's two latest dates and ranks through the landing days.

    ``before`` holds them as the last replay left them, in the columns of a change.
    Returns rows of kind ``change``, each with its first landing day, and one row of
    kind ``state`` per product.

    Dates are only ever added. So the latest date is a running maximum, and the one
    before it is the greatest date that was either passed by a later one or below the
    latest when it came.
    """
    known = [before.select("product", F.col(f"{which}_date").alias("obs_date"), F.lit(None).cast("date").alias("landed_day"),
                           F.col(f"{which}_rank").alias("our_rank")).where("obs_date is not null") for which in ("prev", "curr")]
    events = versions.unionByName(known[0]).unionByName(known[1])
    order = W.partitionBy("product").orderBy("landed_day", "obs_date")  # known dates have no landing day and come first
    so_far, earlier = order.rowsBetween(W.unboundedPreceding, 0), order.rowsBetween(W.unboundedPreceding, -1)
    date, rank, passes = F.col("obs_date"), F.col("our_rank"), F.col("obs_date") > F.col("passed_date")
    events = events.withColumn("curr_date", F.max(date).over(so_far)).withColumn("passed_date", F.max(date).over(earlier))
    of_latest = F.last(F.when(date == F.col("curr_date"), rank), ignorenulls=True)
    second = F.when(passes, F.col("passed_date")).when(date < F.col("curr_date"), date)
    events = (
        events.withColumn("curr_rank", of_latest.over(so_far))
        .withColumn("passed_rank", of_latest.over(earlier))
        .withColumn("prev_date", F.max(second).over(so_far))
    )
    of_second = F.when(passes, F.col("passed_rank")).when(date == F.col("prev_date"), rank)
    events = (
        events.withColumn("prev_rank", F.last(of_second, ignorenulls=True).over(so_far))
        .withColumn("is_last", F.lead(F.lit(True)).over(order).isNull())
        .withColumn("next_day", F.lead("landed_day").over(order))
    )
    ends_day = F.col("landed_day").isNotNull() & (F.col("is_last") | (F.col("next_day") > F.col("landed_day")))
    kinds = F.array_compact(F.array(
        F.when(ends_day & (F.col("prev_rank") != F.col("curr_rank")), F.lit("change")), F.when(F.col("is_last"), F.lit("state"))))
    return events.withColumn("kind", F.explode(kinds)).groupBy("kind", *CHANGE_KEYS).agg(F.min("landed_day").alias("first_landed_day"))


def log_rank_changes(spark: SparkSession, st: FeedState, own: str = OWN_SELLER, last_day_complete: bool = False) -> None:
    """Log the rank changes of every complete landing day that is not logged yet, and write their messages.

    A landing day is complete when a later one has landed; ``last_day_complete`` says
    that the latest is complete too. Each replay is one write, so a run that fails
    leaves either all of it or nothing, and the next run continues from there.
    """
    if not state.table_exists(spark, st.seller_days):
        return
    seller_days = spark.read.parquet(st.seller_days)
    latest, done = seller_days.agg(F.max("landed_day")).first()[0], replayed_through(spark, st)
    through = latest if latest is None or last_day_complete else latest - dt.timedelta(days=1)
    if through and (done is None or through > done):
        before = change_log(spark, st, "state", after=done.toordinal() - 1 if done else 0)
        found = replay_landing_days(before, rank_versions(seller_days, done, through, own))
        logged = change_log(spark, st).select(F.lit("change").alias("kind"), *CHANGE_KEYS)
        new = found.join(logged, ["kind", *CHANGE_KEYS], "left_anti")
        state.write_batch(new.sortWithinPartitions("kind"), st.rank_changes, through.toordinal())
    write_messages(spark, st)


def last_message(spark: SparkSession, st: FeedState) -> int:
    """The ordinal of the last landing day whose replay has messages, or 0."""
    return (spark.read.parquet(st.outbox).agg(F.max(state.BATCH_COL)).first()[0] or 0) if state.table_exists(spark, st.outbox) else 0


def write_messages(spark: SparkSession, st: FeedState) -> None:
    """Add a message for each landing day whose changes were logged since the last messages."""
    done = replayed_through(spark, st)
    if done is None:
        return
    messages = (
        change_log(spark, st, after=last_message(spark, st)).groupBy("first_landed_day")
        .agg(F.count(F.lit(1)).alias("n_changes"), alerts.sorted_change_lines().alias("_lines"))
        .select("first_landed_day", "n_changes", alerts.message_body(F.col("_lines")).alias("body"))
    )
    state.write_batch(messages, st.outbox, done.toordinal())


def current_state(spark: SparkSession, state_dir: str) -> FeedState:
    """The feed job's tables under ``state_dir`` as they are now."""
    return FeedState(state_dir, state.merged_folder(spark, state_dir))


def merge_batches(spark: SparkSession, st: FeedState) -> FeedState:
    """Put the rows of all batches but the last together, and return where they are now.

    The last batch stays apart, as a stopped stream may replay it. Sums of landing days that
    were replayed become one, and of each product's two latest dates only the newest stay.
    """
    new = FeedState(st.root, state.new_merged_folder(spark, st.root))
    batch, done = F.col(state.BATCH_COL), replayed_through(spark, st)

    def merged(path: str, into: int) -> DataFrame | None:
        if not state.table_exists(spark, path):
            return None
        rows = spark.read.parquet(path)
        last = rows.agg(F.max(batch)).first()[0]
        return rows.withColumn(state.BATCH_COL, F.when(batch < last, F.lit(into)).otherwise(batch).cast("long"))

    def write(rows: DataFrame | None, path: str, *partitions: str) -> None:
        if rows is not None:
            rows.write.partitionBy(*partitions, state.BATCH_COL).parquet(path)

    history = merged(st.history, -1)
    write(history and history.hint("rebalance", "obs_date"), new.history, "obs_date")
    days = merged(st.seller_days, -1)
    if days is not None:
        landed = F.greatest("landed_day", F.lit(done).cast("date")).alias("landed_day")
        days = days.groupBy("obs_date", "product", "seller", landed, state.BATCH_COL).agg(
            F.sum("sum_cents").alias("sum_cents"), F.sum("n").alias("n"), F.min("min_cents").alias("min_cents"))
        write(days.repartitionByRange("obs_date", "product").sortWithinPartitions(state.BATCH_COL, "obs_date", "product"), new.seller_days)
    if done:
        sent, last = last_message(spark, st), done.toordinal()
        changes = spark.read.parquet(st.rank_changes).where((F.col("kind") == "change") | (batch == last))
        told = (F.col("kind") == "change") & (batch <= min(sent, last - 1))
        changes = changes.withColumn(state.BATCH_COL, F.when(told, F.lit(1)).otherwise(batch).cast("long"))
        write(changes.hint("rebalance", state.BATCH_COL), new.rank_changes)
    outbox = merged(st.outbox, 1)
    write(outbox and outbox.hint("rebalance", state.BATCH_COL), new.outbox)
    state.complete_folder(spark, new.merged)
    return new


def run_feed_stream(spark: SparkSession, landing_dir: str, state_dir: str, own: str = OWN_SELLER,
                    outputs=("history", "position", "rank_changes"), timeout_s: float | None = None,
                    max_files_per_trigger: int | None = None, last_day_complete: bool = False,
                    merge_after: int = MERGE_AFTER) -> FeedState:
    """Process every landed file not yet processed, then stop (``availableNow``).

    Rerunning with the same ``state_dir`` resumes from its checkpoint. Rank changes are
    logged for complete landing days, see :func:`log_rank_changes`. When more than
    ``merge_after`` batches are stored apart, they are merged.
    """
    st = current_state(spark, state_dir)
    query = (
        read_feed_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(FeedBatchHandler(st, own, outputs))
        .option("checkpointLocation", st.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    finished = query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if "rank_changes" in outputs and finished is not False:
        log_rank_changes(spark, st, own, last_day_complete)
    if finished is not False and state.table_exists(spark, st.history):
        if spark.read.parquet(st.history).select(state.BATCH_COL).distinct().count() > merge_after:
            st = merge_batches(spark, st)
    return st


def offer_history(spark: SparkSession, st: FeedState) -> DataFrame:
    """The history table: one row per observation with its landing day."""
    return spark.read.parquet(st.history).select(
        "obs_id", "product", "obs_date", "seller", "price", "landed_at", "landed_day"
    )


def stored_ranks(spark: SparkSession, st: FeedState, own: str = OWN_SELLER) -> DataFrame:
    """Our rank per product and day over all stored observations, in the shape the change operators take.

    The history holds each observation once, so no copies are removed here.
    """
    offers = offer_history(spark, st).where("price is not null and seller is not null").select(
        "product", "obs_date", "seller", price_cents("price").alias("price_cents"))
    return ranking.own_ranks(ranking.product_ranks(offers), own)


def position_table(spark: SparkSession, st: FeedState) -> DataFrame:
    """The maintained daily price position."""
    if not state.table_exists(spark, st.position):
        return spark.createDataFrame([], "obs_date date, min_market_price double, avg_market_price double, "
                                         "our_price double, our_rank int")
    return spark.read.parquet(st.position).select(
        "obs_date", "min_market_price", "avg_market_price", "our_price", "our_rank"
    )


def change_log(spark: SparkSession, st: FeedState, kind: str = "change", after: int = 0) -> DataFrame:
    """The rank-change log: each distinct change once, with its first landing day.

    ``after`` leaves out replays up to that number (the ordinal of their last landing
    day); kind ``state`` gives each product's two latest dates and ranks instead.
    """
    if not state.table_exists(spark, st.rank_changes):
        return spark.createDataFrame([], StructType(CHANGE_SCHEMA.fields))
    rows = spark.read.parquet(st.rank_changes).where((F.col(state.BATCH_COL) > after) & (F.col("kind") == kind))
    return rows.select(*CHANGE_SCHEMA.fieldNames())
