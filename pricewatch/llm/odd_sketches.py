"""Near-duplicate documents by three-word shingles, with odd sketches to pick candidates.

1. A document is the set of its three-word shingles. Documents with equal sets are copies;
   one of them, the node, stands for all.
2. MinHash values are cut into bands, and nodes that agree in a band share a bucket. All
   values are also folded into an odd sketch: each flips one bit of a small bitmap. Where
   two sets agree their flips cancel out, so the number of ones in the XOR of two sketches
   tells how far they differ, and most precisely where they hardly do.
3. Each node is compared with the least node of its buckets: sketches first, then the full
   sets. That joins almost all of a large group at a cost that grows with its size.
4. Buckets that still hold different components are looked at again, without the pairs
   inside their largest component: first all sketches, then the full sets of what remains.

Large groups are cut into blocks, and each pair of blocks is a piece of work of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby
from math import comb

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.components import connected_components
from pricewatch.llm.documents import map_rows, read_documents
from pricewatch.llm.word_hashes import WordHashes, window_hashes
from pricewatch.sources.workdir import new_work_dir

SHINGLE = 3
THRESHOLD = 85  # percent
BANDS, BAND = 24, 6  # a pair at the threshold misses every band with a probability of 1e-5
SAMPLES = BANDS * BAND
BITS = 512
TOLERANCE = 1e-6
BLOCK = 400


class SpacedWords(WordHashes):
    """Text -> hashes of what stands between ASCII white space, with A-Z lower-cased."""

    def __call__(self, text: str | None) -> np.ndarray:
        if len(self) > 200_000:
            self.clear()
        words = (text or "").encode().lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(words: np.ndarray) -> np.ndarray:
    """The distinct shingle hashes, ascending; fewer words than a shingle has are one."""
    return np.unique(window_hashes(words, min(SHINGLE, max(1, len(words)))))


def random_numbers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    draw = np.random.default_rng(12)
    return (draw.integers(0, 1 << 31, SAMPLES, np.uint32) * np.uint32(2) + np.uint32(1),
            draw.integers(0, 1 << 32, SAMPLES, np.uint32), draw.integers(1, 1 << 63, SAMPLES, np.uint64) | np.uint64(1))


def min_hashes(found: np.ndarray, numbers: tuple[np.ndarray, ...]) -> np.ndarray:
    """One MinHash value per hash function."""
    folded = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(folded), 256):
        np.minimum(least, (folded[at:at + 256, None] * numbers[0] + numbers[1]).min(axis=0), out=least)
    return least


def bands_and_sketch(values: np.ndarray, numbers: tuple[np.ndarray, ...]) -> tuple[list[int], list[int]]:
    """A key for each band, and the parity of how often the values hit each bit."""
    mixed = (values + np.uint64(1)) * numbers[2]
    mixed ^= mixed >> np.uint64(31)
    keys = (mixed * numbers[2][::-1]).reshape(BANDS, BAND).sum(axis=1, dtype=np.uint64)
    hits = np.bincount((mixed >> np.uint64(20)).astype(np.int64) % BITS, minlength=BITS)
    return keys.view(np.int64).tolist(), np.packbits((hits & 1).astype(np.uint8)).view(np.int64).tolist()


@cache
def most_odd_bits(threshold: int = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """More ones than this in the XOR of two sketches has a chance below ``tolerance`` at the threshold."""
    odd, total, places, apart = np.eye(1, BITS + 1)[0], np.zeros(BITS + 1), np.arange(BITS + 1), 1 - threshold / 100
    for differ in range(SAMPLES + 1):
        total += comb(SAMPLES, differ) * apart ** differ * (1 - apart) ** (SAMPLES - differ) * odd
        for _ in range(2):  # a value that differs flips a bit of either sketch
            more, less = odd * (BITS - places) / BITS, odd * places / BITS
            odd = np.append(0, more[:-1]) + np.append(less[1:], 0)
    return int(np.flatnonzero(total[::-1].cumsum()[::-1] > tolerance)[-1])


def in_blocks(rows: DataFrame) -> DataFrame:
    """Deal ``group, node, root`` to pairs of blocks that can hold links between different roots.

    Each group's most frequent root has blocks of its own, before those of all others. A
    pair of blocks, ``low, high``, is made unless both belong to that root.
    """
    roots = rows.groupBy("group", "root").agg(F.count("*").alias("n"))
    groups = roots.groupBy("group").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.max("n").alias("most"),
                                        F.sum("n").alias("size"), F.count("*").alias("roots")).where("roots > 1")
    first, rest = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("most", "others"))
    groups = groups.withColumn("others", F.expr("size - most")).select("group", "main", first.alias("first"), rest.alias("rest"))
    main, place = F.col("root") == F.col("main"), F.xxhash64("node")
    dealt = rows.join(groups, "group").withColumn(
        "block", F.when(main, F.pmod(place, "first")).otherwise(F.col("first") + F.pmod(place, "rest")).cast("int"))
    other = F.explode(F.sequence(F.when(main, F.col("first")).otherwise(0), F.expr("first + rest - 1"))).alias("other")
    return dealt.select("group", "node", "root", "block", other).select(
        "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "root")


def links(rows: Iterator[tuple], alike: Callable[[list], Callable[[int], np.ndarray]]) -> Iterator[tuple]:
    """In each pair of blocks, links between nodes of different roots, as few as join all roots that belong together.

    ``alike`` prepares the last values of some rows for the question which of them fit one value.
    """
    for (_, low, high), held in groupby(rows, lambda r: r[:3]):
        held = list(held)
        asking = [r for r in held if r[3] == high]
        asked = asking if low == high else [r for r in held if r[3] == low]
        if not asked:
            continue
        fits, joined = alike([r[6] for r in asked]), {}
        roots = np.array([r[5] for r in asked])
        for r in asking:
            root = joined.get(r[5], r[5])
            if (roots == root).all():
                continue
            found = np.flatnonzero(fits(r[6]) & (roots != root))
            for i in np.unique(roots[found], return_index=True)[1].tolist():
                other = asked[found[i]]
                yield r[4], other[4], r[5], other[5]
            others = set(roots[found].tolist())
            if others:
                roots[np.isin(roots, list(others))] = root
                joined = {k: root if v in others else v for k, v in joined.items()} | dict.fromkeys(others, root)


def similar_sketches(sketches: list[list[int]]) -> Callable[[list[int]], np.ndarray]:
    held, most = np.array(sketches, np.int64).view(np.uint64), most_odd_bits()
    return lambda one: np.bitwise_count(held ^ np.array(one, np.int64).view(np.uint64)).sum(axis=1) <= most


def similar_sets(sets: list[bytes], threshold: int = THRESHOLD) -> Callable[[bytes], np.ndarray]:
    """Exact: intersections are counted through a sorted list of all shingles and their owners."""
    sizes = np.array([len(s) // 8 for s in sets])
    values = np.frombuffer(b"".join(sets), np.uint64)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], np.repeat(np.arange(len(sets)), sizes)[order]

    def fits(one: bytes) -> np.ndarray:
        found = np.frombuffer(one, np.uint64)
        start, end = np.searchsorted(values, found), np.searchsorted(values, found, side="right")
        n = end - start
        at = np.repeat(start - np.append(0, n.cumsum()[:-1]), n) + np.arange(n.sum())
        common = np.bincount(owners[at], minlength=len(sizes))
        return 100 * common >= threshold * (len(found) + sizes - common)

    return fits


def confirmed(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """``node, root``: the links in ``blocks`` whose full sets reach the threshold; each set is read from its text once."""

    def sets(texts):
        hashes = SpacedWords()
        for node, text in texts:
            yield node, shingles(hashes(text)).tobytes()

    texts = docs.withColumnRenamed("doc_id", "node").join(blocks.select("node").distinct(), "node", "left_semi")
    full = map_rows(texts, sets, "node long, shingles binary")
    dealt = blocks.join(full, "node").select("group", "low", "high", "block", "node", "root", "shingles")
    dealt = dealt.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
    return map_rows(dealt, lambda rows: (r[:2] for r in links(rows, similar_sets)), "node long, root long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs`` with an id.

    Documents are linked if their sets of three-word shingles have a similarity of 0.85 or
    more. ``component_id`` is the least id that links lead to, and ``kept`` marks the
    document with that id. Words stand between ASCII white space, A-Z lower-cased; a text of
    one or two words is one shingle. A null text, or one without words, has no shingles and
    no links. Rows without an id are left out; repeated rows count as copies, each with a
    result; other columns are ignored; an empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "odd-sketches")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def sketches(texts):
        hashes, numbers = SpacedWords(), random_numbers()
        for doc_id, text in texts:
            found = shingles(hashes(text))
            if len(found):
                yield (doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()),
                       *bands_and_sketch(min_hashes(found, numbers), numbers))
            else:
                yield doc_id, 0, None, None, None

    sketched = stored(map_rows(docs, sketches, "doc_id long, n long, shingle_set binary, bands array<long>, sketch array<long>"), "sketches")
    sets = stored(sketched.where("n > 0").groupBy("shingle_set").agg(F.min("doc_id").alias("node")), "sets")
    nodes = stored(sketched.withColumnRenamed("doc_id", "node").join(sets, ["shingle_set", "node"])
                   .select("node", "bands", "sketch").dropDuplicates(["node"]), "nodes")

    buckets = nodes.select("node", F.explode("bands").alias("group"))
    leaders = stored(buckets.groupBy("group").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1"), "leaders")
    buckets = stored(buckets.join(leaders, "group").select("group", "node", "leader"), "buckets")
    near = stored(_near_leaders(buckets, nodes), "near")
    first = confirmed(docs, stored(_with_leaders(near), "led"))
    joined = stored(connected_components(stored(first, "first")), "joined")

    rooted = buckets.join(joined, "node", "left").select("group", "node", F.coalesce("root", "node").alias("root"))
    open_blocks = stored(in_blocks(stored(rooted, "rooted")), "open")
    dealt = open_blocks.join(nodes.select("node", "sketch"), "node").select("group", "low", "high", "block", "node", "root", "sketch")
    dealt = dealt.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
    maybe = stored(map_rows(dealt, lambda rows: (r[2:] for r in links(rows, similar_sketches)), "node long, root long"), "maybe")
    groups = connected_components(maybe).select(F.col("node").alias("root"), F.col("root").alias("group"))
    members = open_blocks.select("node", "root").distinct().join(groups, "root").select("group", "node", "root")
    last = confirmed(docs, stored(in_blocks(stored(members, "members")), "rest"))

    roots = connected_components(stored(last, "last").union(joined.where("node != root")))
    found = sets.join(roots, "node", "left").select("shingle_set", F.coalesce("root", "node").alias("component_id"))
    return sketched.join(found, "shingle_set", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _near_leaders(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """``group, node``: each node with those leaders of its buckets whose sketches are similar."""
    sketch = nodes.select("node", "sketch")
    pairs = buckets.where("node != leader").select("node", "leader").distinct().join(sketch, "node") \
        .join(sketch.select(F.col("node").alias("leader"), F.col("sketch").alias("other")), "leader")
    ones = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other")[i])) for i in range(BITS // 64))
    return pairs.where(ones <= most_odd_bits()).select(F.col("leader").alias("group"), "node")


def _with_leaders(near: DataFrame) -> DataFrame:
    """Blocks in which each node meets its leaders."""
    sizes = near.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("high"))
    low = F.pmod(F.xxhash64("node"), "high").cast("int")
    followers = near.join(sizes, "group").select("group", low.alias("low"), "high", low.alias("block"), "node", F.col("node").alias("root"))
    leaders = sizes.select("group", F.explode(F.expr("sequence(0, high - 1)")).alias("low"), "high", F.col("high").alias("block"),
                           F.col("group").alias("node"), F.col("group").alias("root"))
    return followers.union(leaders)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near copies of every stored document, and which of each to keep."""
    return near_copies(read_documents(spark, tables_dir))
