"""Near-duplicate documents: an n-gram Jaccard join with Bayesian candidate pruning.

1. A document is the set of its five-word shingles. Documents with equal sets are
   copies; one of them stands for all from here on.
2. MinHash values are cut into bands; documents that agree in a band meet in a bucket.
3. In a bucket, MinHash values are compared a few at a time. A pair is dropped as soon
   as the posterior probability that its similarity reaches the threshold falls below
   the tolerance. The remaining pairs join documents into groups.
4. Each group's shingle sets are brought together once and every pair is verified
   exactly. Only counts and the links of a spanning tree leave the task.

Buckets and groups above a fixed size are cut into blocks, and each pair of blocks is
a piece of work of its own, so no group is bound to one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.components import connected_components
from pricewatch.llm.documents import map_rows, read_documents
from pricewatch.llm.word_hashes import WordHashes, window_hashes
from pricewatch.sources.workdir import new_work_dir

SHINGLE = 5
THRESHOLD = 0.8
BANDS, BAND = 25, 5  # a pair at 0.8 misses every band with a probability of 5e-5
TOLERANCE = 1e-6
STEP = 10
BLOCK = 400


def shingles(words: np.ndarray, width: int = SHINGLE) -> np.ndarray:
    """The distinct shingle hashes, ascending; a shorter text is one shingle."""
    return np.unique(window_hashes(words, min(width, max(1, len(words)))))


def minhash_factors() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    return (rng.integers(1, 1 << 63, BANDS * BAND, np.uint64) * np.uint64(2) + np.uint64(1),
            rng.integers(0, 1 << 63, BANDS * BAND, np.uint64))


def signature(found: np.ndarray, factors: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One 32-bit MinHash value per hash function."""
    least = np.full(BANDS * BAND, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 512):
        part = found[at:at + 512, None] * factors[0] + factors[1]
        np.minimum(least, part.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def needed_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """After each number of compared values, the fewest matches with which a pair stays.

    With a uniform prior, the similarity after m matches in n values follows
    Beta(m + 1, n - m + 1); its mass above the threshold is summed on a fine grid.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    needed = {}
    for n in range(STEP, BANDS * BAND + 1, STEP):
        for m in range(n + 1):
            density = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(density - density.max())
            if density[grid >= threshold].sum() >= tolerance * density.sum():
                needed[n] = m
                break
    return needed


def in_blocks(df: DataFrame, group: str, node: str, size: str) -> DataFrame:
    """Deal each group's rows to its pairs of blocks: adds ``low, high`` and the row's own ``block``."""
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    df = df.withColumn("block", F.pmod(F.xxhash64(node), blocks).cast("int"))
    df = df.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    df = df.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other")
    return df.repartition(group, "low", "high").sortWithinPartitions(group, "low", "high", node)


def cells(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """The rows of each pair of blocks; the first three columns name it."""
    for _, held in groupby(rows, lambda r: r[:3]):
        yield list(held)


def surviving_links(values: np.ndarray, needed: dict[int, int]) -> np.ndarray:
    """For each row of MinHash values, the first row that it is joined with by pairs that are not dropped."""
    root = np.arange(len(values))
    rest = np.arange(1, len(values))
    queue, start = [0], 0
    while len(rest):
        if not queue:  # the group is complete; the next begins
            start, rest = int(rest[0]), rest[1:]
            queue = [start]
            continue
        one = values[queue.pop()]
        alive, matches = np.arange(len(rest)), np.zeros(len(rest), np.int32)
        for n, least in needed.items():
            matches = matches + (values[rest[alive], n - STEP:n] == one[n - STEP:n]).sum(axis=1)
            stays = matches >= least
            alive, matches = alive[stays], matches[stays]
        root[rest[alive]] = start
        queue.extend(rest[alive].tolist())
        rest = np.delete(rest, alive)
    return root


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of every pair of sets."""
    values, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = times[number] > 1
    column = (np.cumsum(times > 1) - 1)[number[shared]]
    owner, order = owner[shared], np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        common += part @ part.T
    return common


def verified_links(sets: list[np.ndarray], sides: np.ndarray | None, threshold: float) -> np.ndarray:
    """Which pairs reach the threshold; with ``sides``, only pairs of different sides."""
    size = np.array([len(s) for s in sets], np.float64)
    common = common_shingles(sets).astype(np.float64)
    linked = common * (1 + threshold) >= threshold * (size[:, None] + size) - 1e-6
    np.fill_diagonal(linked, False)
    return linked if sides is None else linked & (sides[:, None] != sides)


def first_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its component."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        new = np.array([start]) if root[start] < 0 else np.empty(0, int)
        while len(new):
            root[new] = start
            new = np.flatnonzero(linked[new].any(axis=0) & (root < 0))
    return root


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with an id: ``doc_id, class_id, n_links``.

    ``class_id`` is the least id among the documents that links connect. ``n_links`` is
    the number of other documents with a similarity of ``threshold`` or more, copies
    included. Words are lower-cased runs of letters, digits and underscores; a text of
    fewer than five words is one shingle. A text without words, or null, is a class of
    its own without links. Rows without an id are left out; repeated rows count as
    copies; other columns are ignored; an empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")

    def sketches(texts):
        hashes, factors = WordHashes(), minhash_factors()
        for doc_id, text in texts:
            found = shingles(hashes(text))
            if len(found):
                yield doc_id, xxhash.xxh3_128_digest(found.tobytes()), signature(found, factors).tobytes()
            else:
                yield doc_id, None, None

    map_rows(docs, sketches, "doc_id long, shingle_set binary, minhash binary").write.parquet(f"{folder}/sketches")
    sketched = spark.read.parquet(f"{folder}/sketches")
    first = F.min(F.struct("doc_id", "minhash"))
    sketched.where("minhash is not null").groupBy("shingle_set").agg(first.alias("first"), F.count("*").alias("copies")) \
        .select("shingle_set", "first.*", "copies").withColumnRenamed("doc_id", "node").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    surviving = _surviving_pairs(nodes, needed_matches(threshold, tolerance))
    groups = connected_components(surviving)
    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    grouped = groups.join(sizes, "root").join(nodes.select("node", "copies"), "node")
    _verified(docs, grouped, threshold).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    classes = connected_components(links.select("node", "root"))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = nodes.join(classes, "node", "left").join(counted, "node", "left").select(
        "shingle_set", F.coalesce("root", "node").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    worded = sketched.where("shingle_set is not null").join(nodes, "shingle_set").select("doc_id", "class_id", "n_links")
    alone = sketched.where("shingle_set is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long"))
    return worded.union(alone)


def _surviving_pairs(nodes: DataFrame, needed: dict[int, int]) -> DataFrame:
    """``node, root``: links that join what remains after pruning, bucket by bucket."""

    def band(i: Column) -> Column:
        return F.xxhash64(i, F.substring("minhash", i * (4 * BAND) + 1, F.lit(4 * BAND)))

    buckets = nodes.select("node", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("bucket"))
    met = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = buckets.join(met, "bucket").join(nodes.select("node", "minhash"), "node")

    def rows(members):
        for cell in cells(members):
            values = np.frombuffer(b"".join(r[4] for r in cell), np.uint32).reshape(len(cell), -1)
            for r, root in zip(cell, surviving_links(values, needed).tolist()):
                if cell[root][3] != r[3]:
                    yield r[3], cell[root][3]

    dealt = in_blocks(members, "bucket", "node", "size").select("bucket", "low", "high", "node", "minhash")
    return map_rows(dealt, rows, "node long, root long")


def _verified(docs: DataFrame, grouped: DataFrame, threshold: float) -> DataFrame:
    """``node, root, links``: exact links within each group, each document's set read once."""

    def sets(texts):
        hashes = WordHashes()
        for *group, text in texts:
            yield *group, shingles(hashes(text)).tobytes()

    texts = docs.withColumnRenamed("doc_id", "node").join(grouped, "node").select("root", "node", "size", "copies", "text")
    found = map_rows(texts, sets, "root long, node long, size long, copies long, shingles binary")

    def rows(members):
        for cell in cells(members):
            cell = list({r[3]: r for r in cell}.values())  # repeated rows bring an id twice
            found = [np.frombuffer(r[6], np.uint64) for r in cell]
            sides = np.array([r[4] for r in cell]) if cell[0][1] != cell[0][2] else None
            linked = verified_links(found, sides, threshold)
            links = linked @ np.array([r[5] for r in cell])
            for r, root, n in zip(cell, first_reachable(linked).tolist(), links.tolist()):
                if n:
                    yield r[3], cell[root][3], n

    dealt = in_blocks(found, "root", "node", "size").select("root", "low", "high", "node", "block", "copies", "shingles")
    return map_rows(dealt, rows, "node long, root long, links long")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every stored document, so that one of each class can be kept."""
    return near_duplicate_classes(read_documents(spark, tables_dir))
