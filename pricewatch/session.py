"""Spark session settings for the jobs.

Settings that matter at scale: adaptive query execution (runtime coalescing of
small shuffle partitions, runtime broadcast decisions based on measured sizes,
and skew-join splitting), a broadcast threshold that AQE checks against the
actual size of a join side, and ``files.maxPartitionBytes`` so scan tasks stay
small enough to fit executor memory. ``shuffle.partitions`` is the upper bound
AQE coalesces from; size it to the cluster (a few per core) for large inputs.

Sizing at scale: the largest shuffle of every feed job is the deduplication of
the filtered, projected feed (five narrow columns, roughly 60 bytes a row before
compression). For N rows, start from ``N * 60 B / 256 MB`` shuffle partitions
(about 22,000 for 10^11 rows) and let AQE merge the small ones; every later
shuffle carries partial aggregates and is orders of magnitude smaller. Scan
splits of 128 MB keep a task's input well inside executor memory, and the skew
join settings split a join partition that grows past five times the median.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app: str = "pricewatch", master: str | None = None, shuffle_partitions: int | None = None,
                extra: dict[str, str] | None = None) -> SparkSession:
    """Build or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
