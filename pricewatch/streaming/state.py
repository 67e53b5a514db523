"""Batch-keyed state tables shared by the streaming jobs.

Batches leave small files, so old ones are merged now and then. The merged tables go to a
new folder, which counts from the moment its last file, a marker, exists. A merge that
fails on the way changes nothing, and the folders it replaces are left for their owner.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COL = "batch_id"
MERGED, COMPLETE = "merged-", "_COMPLETE"


def _located(spark: SparkSession, path: str) -> tuple:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def merged_folder(spark: SparkSession, root: str) -> str | None:
    """The newest complete folder of merged tables under ``root``, if there is one."""
    fs, hpath = _located(spark, root)
    names = [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []
    complete = [n for n in names if n.startswith(MERGED) and fs.exists(_located(spark, f"{root}/{n}/{COMPLETE}")[1])]
    return f"{root}/{max(complete)}" if complete else None


def new_merged_folder(spark: SparkSession, root: str) -> str:
    """A folder name that sorts after all complete ones."""
    last = merged_folder(spark, root)
    number = int(last.rsplit(MERGED, 1)[1][:8]) + 1 if last else 1
    return f"{root}/{MERGED}{number:08}-{uuid.uuid4().hex[:8]}"


def complete_folder(spark: SparkSession, folder: str) -> None:
    """From now on ``folder`` is the newest."""
    fs, marker = _located(spark, f"{folder}/{COMPLETE}")
    fs.create(marker, False).close()


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds readable Parquet data."""
    fs, hpath = _located(spark, path)
    if not fs.exists(hpath):
        return False
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def earlier_batches(spark: SparkSession, path: str, batch_id: int, where: Column | None = None) -> DataFrame | None:
    """State rows written by batches before ``batch_id`` (None if the table is new)."""
    if not table_exists(spark, path):
        return None
    df = spark.read.parquet(path).where(F.col(BATCH_COL) < F.lit(batch_id))
    return df.where(where) if where is not None else df


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one batch's rows, replacing whatever an earlier attempt of it wrote.

    Partitions are ``partition_by + [batch_id]``; with dynamic overwrite only
    the partitions present in ``df`` are replaced.
    """
    cols = list(partition_by or []) + [BATCH_COL]
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def this_batch(spark: SparkSession, path: str, batch_id: int, schema: StructType | None = None) -> DataFrame:
    """Read back what batch ``batch_id`` wrote (cuts the lineage of the batch).

    When nothing was ever written (an empty first batch), ``schema`` gives the
    shape of the empty result.
    """
    if not table_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], StructType(schema.fields + [StructField(BATCH_COL, LongType())]))
    return spark.read.parquet(path).where(F.col(BATCH_COL) == F.lit(batch_id))


def distinct_values(df: DataFrame, col: str) -> list:
    """The distinct values of a low-cardinality column (used for partition pruning).

    Only ever applied to calendar columns of one micro-batch, so the list is
    bounded by the days a batch spans.
    """
    return [r[0] for r in df.select(col).distinct().collect()]
