"""Connected components of a graph stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.sources.workdir import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root``: every node of ``edges`` (long columns ``node, root``) with its component's least node.

    Large-star and small-star steps alternate until every component is a star around
    its least node. Each round is written to the shared folder, which cuts the lineage.
    """
    spark, folder = edges.sparkSession, new_work_dir(edges.sparkSession, "components")

    def stored(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{folder}/{name}")
        df = spark.read.parquet(f"{folder}/{name}")
        return df, tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum("root")).first())

    edges = edges.where("node != root").select(F.greatest("node", "root").alias("node"),
                                               F.least("node", "root").alias("root")).distinct()
    edges, state = stored(edges, "0")
    before, turn = None, 0
    while state != before:
        before, turn = state, turn + 1
        both = edges.union(edges.select("root", "node"))
        # Stored, so that the join can be split where one node has a large part of all edges.
        both.groupBy("node").agg(F.least(F.min("root"), "node").alias("least")).write.parquet(f"{folder}/least-{turn}")
        least = spark.read.parquet(f"{folder}/least-{turn}")
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), "least").distinct()
        down = larger.groupBy("node").agg(F.min("least").alias("least"))
        small = larger.withColumnRenamed("least", "other").join(down, "node")
        star = small.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("root"))
        edges, state = stored(star.union(down.select("node", F.col("least").alias("root"))).distinct(), str(turn))
    return edges.union(edges.select(F.col("root").alias("node"), "root").distinct())
