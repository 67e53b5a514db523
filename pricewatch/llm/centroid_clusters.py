"""Clusters of vectors around moving centroids, with exact distances from bit planes.

Each component becomes a whole number. Bit ``b`` of all 64 components of a vector is
packed into one unsigned 64-bit integer, the vector's plane ``b``. The dot product of two
vectors is the sum, over each pair of their planes, of the population count of both
planes' common bits times the planes' weights, so distances are exact integers.

Only the planes are stored and read again in every round. Tasks add up the components of
each cluster's vectors; a few rows per task are shuffled, and the centroids, whose number
is a parameter, are all that reaches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.sources.workdir import new_work_dir

WIDTH = 64
CLUSTERS, ROUNDS, SCALE, SEED = 16, 3, 64, 1
PLANES = 28  # two's complement; squared distances of 64 such components fit a long
ROWS = 4096


def to_planes(values: np.ndarray) -> np.ndarray:
    """``(n, 64)`` whole numbers to ``(n, PLANES)`` packed planes."""
    bits = (values[:, None, :] >> np.arange(PLANES)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def weights(planes: int) -> np.ndarray:
    """What a bit of each plane counts; the last plane holds the sign."""
    found = 1 << np.arange(planes, dtype=np.int64)
    found[-1] *= -1
    return found


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The whole numbers of packed planes."""
    bits = np.unpackbits(np.ascontiguousarray(planes)[:, :, None].view(np.uint8), axis=2, bitorder="little")
    found = np.zeros((len(planes), WIDTH), np.int64)
    for plane, weight in enumerate(weights(planes.shape[1]).tolist()):
        found += bits[:, plane] * np.int64(weight)
    return found


def used_planes(planes: np.ndarray) -> np.ndarray:
    """Without the upper planes that only repeat the sign."""
    n = planes.shape[1]
    while n > 1 and (planes[:, n - 1] == planes[:, n - 2]).all():
        n -= 1
    return planes[:, :n]


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The dot product of every vector of ``left`` with every one of ``right``, from their planes."""
    left, right = used_planes(left), used_planes(right)
    found = np.zeros((len(left), len(right)), np.int64)
    for a, one in enumerate(weights(left.shape[1]).tolist()):
        for b, other in enumerate(weights(right.shape[1]).tolist()):
            found += np.bitwise_count(left[:, a, None] & right[:, b]).astype(np.int64) * (one * other)
    return found


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first among equals, and the squared distance."""
    own = from_planes(planes)
    size, other = (own * own).sum(axis=1), from_planes(centroids)
    apart = size[:, None] + (other * other).sum(axis=1) - 2 * dot_products(planes, centroids)
    number = apart.argmin(axis=1)
    return number, apart[np.arange(len(apart)), number]


def packed_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, planes`` of every vector with 64 finite components."""
    limit = 1 << (PLANES - 1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                values = np.floor(SCALE * part.column(1).flatten().to_numpy().reshape(-1, WIDTH))
                if len(values) and not (-limit <= values.min() and values.max() < limit):
                    raise ValueError(f"components must lie between {-limit / SCALE} and {limit / SCALE}")
                planes = to_planes(values.astype(np.int64)).view(np.int64)
                held = pa.ListArray.from_arrays(np.arange(0, planes.size + 1, PLANES, dtype=np.int32), planes.ravel())
                yield pa.RecordBatch.from_arrays([part.column(0), held], ["vec_id", "planes"])

    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) == WIDTH) & finite)
    return kept.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")) \
        .mapInArrow(rows, "vec_id long, planes array<long>")


def _planes(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, PLANES).view(np.uint64)


def moved_centroids(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the rounded-down mean of its vectors; one without vectors stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((len(centroids), WIDTH), np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                planes = _planes(batch.column(0).slice(at, ROWS))
                number, values = nearest(planes, centroids)[0], from_planes(planes)
                for cluster in np.unique(number):
                    total[cluster] += values[number == cluster].sum(axis=0)
                count += np.bincount(number, minlength=len(centroids))
        yield pa.RecordBatch.from_pylist(
            [{"cluster": c, "n": n, "total": t} for c, (n, t) in enumerate(zip(count.tolist(), total.tolist())) if n],
            pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))]))

    parts = packed.select("planes").mapInArrow(sums, "cluster int, n long, total array<long>")
    exact = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(WIDTH)]
    values = from_planes(centroids)
    for cluster, n, *total in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *exact).collect():  # a row per centroid
        values[cluster] = [int(t) // n for t in total]
    return to_planes(values)


def centroid_clusters(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
                      id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector.

    Components are scaled by 64 and rounded down. The first centroids are the vectors whose
    ids, after ``seed:``, have the least SHA-256. In each round every vector goes to its
    nearest centroid (the lower number among equals) and the centroids move to the means.
    ``distance`` is squared; ``cluster_inertia`` and ``inertia`` are its sums.

    Vectors that are null, have not exactly 64 components, or have null or non-finite ones
    are left out, as are rows without an id. Repeated rows count each time; with fewer
    vectors than ``clusters`` each is a centroid; other columns are ignored; an empty table
    gives an empty result. A component of 2 ** 21 or more either way raises an error, as its
    squared distances would not fit a long.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "centroid-clusters")
    packed_vectors(vectors, id_col, vector_col).write.parquet(f"{folder}/planes")
    packed = spark.read.parquet(f"{folder}/planes")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.select(order.alias("order"), "planes").orderBy("order", "planes").limit(clusters).collect()
    centroids = np.array([r.planes for r in first], np.int64).reshape(-1, PLANES).view(np.uint64)
    for _ in range(rounds if first else 0):
        centroids = moved_centroids(packed, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                number, distance = nearest(_planes(part.column(1)), centroids)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(number, pa.int32()), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    packed.mapInArrow(assigned, "vec_id long, cluster int, distance long").write.parquet(f"{folder}/assigned")
    found = spark.read.parquet(f"{folder}/assigned")
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in from_planes(centroids).tolist()]
    named = spark.createDataFrame(list(enumerate(names)), "cluster int, centroid_sha256 string")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(named, "cluster")
    total = found.agg(F.sum("distance").alias("inertia"))
    # Both sides are bounded by the number of clusters.
    return found.join(F.broadcast(inertia.crossJoin(F.broadcast(total))), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every stored embedding, to balance or inspect what a corpus is about."""
    return centroid_clusters(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
