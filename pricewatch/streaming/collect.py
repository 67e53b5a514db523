"""Incremental collection: rebuild each run's raw offers as its responses land.

Per micro-batch of landed responses: append the responses not seen before to
a response history (partitioned by run date; an anti-join against earlier
batches of the same run dates drops repeated deliveries), then rebuild every
run date the batch touched from all responses landed so far, and replace
those runs' offers and quarantine rows. A later retry therefore replaces an
earlier attempt for the same key, and a replayed batch rewrites the same runs
with the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import OWN_SELLER, schemas
from pricewatch.operators import collection as col_ops
from pricewatch.sources import read_runs, replace_runs
from pricewatch.streaming import state

RESPONSE_COLUMNS = [f.name for f in schemas.RESPONSES.fields]


@dataclass(frozen=True)
class CollectState:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def responses(self) -> str:
        return f"{self.root}/responses"

    @property
    def offers(self) -> str:
        return f"{self.root}/offers"

    @property
    def failed(self) -> str:
        return f"{self.root}/failed_responses"


class CollectBatchHandler:
    """``foreachBatch`` body: append new responses, rebuild the touched runs."""

    def __init__(self, st: CollectState, catalog: DataFrame, urls: DataFrame, own: str = OWN_SELLER):
        self.st = st
        self.catalog = catalog
        self.urls = urls
        self.own = own

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*RESPONSE_COLUMNS).distinct()
        runs = state.distinct_values(rows, "fetch_date")
        if not runs:
            return
        run_filter = F.col("fetch_date").isin(runs)
        seen = state.earlier_batches(spark, self.st.responses, batch_id, run_filter)
        new = rows if seen is None else rows.join(seen.select("response_id", "fetch_date"),
                                                  ["response_id", "fetch_date"], "left_anti")
        state.write_batch(new.hint("rebalance", "fetch_date"), self.st.responses, batch_id, ["fetch_date"])

        landed = spark.read.parquet(self.st.responses).where(run_filter & (F.col(state.BATCH_COL) <= batch_id))
        landed = landed.select(*[f.name for f in schemas.RESPONSES.fields])
        reqs = col_ops.requests(self.catalog, self.urls)
        offers = col_ops.number_offers(col_ops.run_offers(reqs, landed, self.own))
        touched = landed.select(F.col("fetch_date").alias("run_date"))
        replace_runs(offers, self.st.offers, touched)
        replace_runs(col_ops.failed_requests(reqs, landed), self.st.failed, touched)


def read_response_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed response files as a stream with the declared responses schema."""
    reader = spark.readStream.schema(schemas.RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_collect_stream(spark: SparkSession, landing_dir: str, state_dir: str, catalog: DataFrame, urls: DataFrame,
                       own: str = OWN_SELLER, max_files_per_trigger: int | None = None,
                       timeout_s: float | None = None, processing_time: str | None = None) -> CollectState:
    """Process every landed response file not yet processed, then stop.

    With ``processing_time`` the query keeps running at that interval instead.
    """
    st = CollectState(state_dir)
    query = (
        read_response_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(CollectBatchHandler(st, catalog, urls, own))
        .option("checkpointLocation", st.checkpoint)
        .trigger(**({"processingTime": processing_time} if processing_time else {"availableNow": True}))
        .start()
    )
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    return st


def collected_offers(spark: SparkSession, st: CollectState) -> DataFrame:
    """The stored offers of every run built so far."""
    cols = [f.name for f in schemas.RAW_OFFERS.fields]
    if not state.table_exists(spark, st.offers):
        return spark.createDataFrame([], schemas.RAW_OFFERS).select("run_date", "offer_id", *[
            c for c in cols if c not in ("run_date", "offer_id")])
    return read_runs(spark, st.offers).select(
        "run_date", "offer_id", "product", "date_text", "seller", "price_text", "source_order", "input_seq", "row_order"
    )
