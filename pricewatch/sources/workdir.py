"""Where jobs keep intermediate tables, stream checkpoints and state.

The location is the session's checkpoint folder (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``), which on a cluster is shared storage every
executor can reach. Only a local-mode session without one gets a fresh local
folder; a cluster session without one is an error rather than a silent write to
one machine's disk.

A job's result may still be read from its intermediate tables, so they stay until
:func:`remove_work_dirs` is called once results are stored.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="pricewatch-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


_handed_out: list[str] = []


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root, unique to this call."""
    path = f"{checkpoint_root(spark)}/pricewatch/{name}-{uuid.uuid4().hex[:12]}"
    _handed_out.append(path)
    return path


def remove_work_dirs(spark: SparkSession) -> int:
    """Remove all folders that :func:`new_work_dir` named in this process; returns how many there were.

    Call it when the results of all jobs so far are stored. DataFrames that read from these
    folders no longer work afterwards.
    """
    removed = 0
    while _handed_out:
        path = spark._jvm.org.apache.hadoop.fs.Path(_handed_out.pop())
        removed += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return removed
