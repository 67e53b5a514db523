"""Gapless row numbers within groups, without a single-task window.

``row_number()`` over a window partitioned only by the group (say one run)
sends the whole group to one task. Instead rows are cut into ordered buckets
whose size has a known bound; each bucket is numbered by a window over the
bucket, the small table of bucket counts is turned into running offsets, and
the offsets are joined back. The result is exactly 1..N per group in the
requested order and does not depend on how the input was split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def number_rows(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    bucket: Column,
    out_col: str,
) -> DataFrame:
    """Add ``out_col`` = 1..N within each group, following ``order_cols``.

    ``bucket`` must be non-decreasing along ``order_cols`` within a group (for
    example a prefix of the order key with its last part integer-divided), so
    buckets are contiguous stretches of the order.
    """
    b = df.withColumn("_bucket", bucket)
    in_bucket = W.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    local = b.withColumn("_local", F.row_number().over(in_bucket))
    counts = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = W.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        local.join(offsets, [*group_cols, "_bucket"])
        .withColumn(out_col, (F.col("_local") + F.col("_offset")).cast("long"))
        .drop("_bucket", "_local", "_offset")
    )


def seq_bucket(source_col: str = "source_order", seq_col: str = "input_seq", width: int = 4096) -> Column:
    """Bucket of ``(source, seq)``: the source and the seq rounded down to ``width``.

    Within one run, an input row (catalog entry or listing URL) yields at most
    two offers, so a bucket holds at most ``2 * width`` rows however skewed
    products or sellers are.
    """
    seq = F.col(seq_col)
    return F.struct(F.col(source_col).alias("s"), (seq - F.pmod(seq, F.lit(width))).alias("q"))


def number_run_offers(raw: DataFrame) -> DataFrame:
    """Per run date, number the distinct stored offers 1..N in stored source order.

    Order: ``source_order``, ``input_seq``, ``row_order``, then ``offer_id``.
    """
    # One shuffle by run and bucket serves removing copies, numbering and counting.
    d = (
        raw.select("offer_id", "run_date", "source_order", "input_seq", "row_order", seq_bucket().alias("cut"))
        .repartition("run_date", "cut")
        .distinct()
    )
    numbered = number_rows(
        d,
        ["run_date"],
        ["source_order", "input_seq", "row_order", "offer_id"],
        F.col("cut"),
        "run_seq",
    )
    return numbered.select("run_date", "offer_id", "run_seq")
