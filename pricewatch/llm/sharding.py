"""Shards of nearly equal size, by histogram sort.

Rows are ordered by a 63-bit key: a hash of the text, then one of the id. Equal
texts are neighbours, and still a text that fills a third of the corpus can be cut
anywhere. Splitters are found by counting the exact bytes below candidate keys:
each round divides the intervals that hold an unsettled splitter into 256 bins and
adds up their bytes, until the boundary next to each target is close enough. Only
those sums reach the driver. Then the whole rows are exchanged once, sorted and written.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.llm.documents import read_documents
from pricewatch.sources.workdir import new_work_dir

SHARDS = 24
LEAST_PARTS, MOST_PARTS = 8, 256  # of a shard
PART_BYTES = 1 << 30
TOLERANCE = 0.0005
PART_TOLERANCE = 0.1
DIGIT = 8


def sort_key(text: Column, row_id: Column) -> Column:
    """31 bits of the text's hash, then 32 of the id's."""
    upper = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 33), 32)
    return upper.bitwiseOR(F.shiftrightunsigned(F.xxhash64(row_id), 32))


def parts_for(total: int, shards: int) -> int:
    """How many parts of about ``PART_BYTES`` a shard needs; beyond ``MOST_PARTS`` they grow instead."""
    return min(MOST_PARTS, max(LEAST_PARTS, -(-total // (shards * PART_BYTES))))


def find_splitters(rows: DataFrame, total: int, shards: int, parts: int, tolerance: float = TOLERANCE) -> list[int]:
    """The smallest keys of all parts but the first, for columns ``key, size`` with ``total`` bytes.

    Each of ``shards`` shards has ``parts`` parts. A boundary between shards is off by at most
    ``tolerance`` of a part's mean bytes, one within a shard by ``PART_TOLERANCE`` of them,
    or by less than the largest row where rows are too large for that.
    """
    mean = total / (shards * parts)
    targets = {i: mean * i for i in range(1, shards * parts)}
    open_at = {i: (0, 0) for i in targets}  # per splitter: its interval's number and the bytes below it
    found: dict[int, int] = {}
    for shift in range(64 - DIGIT, -1, -DIGIT):
        prefixes = sorted({p for p, _ in open_at.values()})
        bins = (
            rows.withColumn("bin", F.shiftright("key", shift))
            .where(F.shiftright("bin", DIGIT).isin(prefixes))
            .groupBy("bin").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
            .orderBy("bin").collect()
        )
        inside = {p: [b for b in bins if b.bin >> DIGIT == p] for p in prefixes}
        sums = {p: list(accumulate(b.size for b in held)) for p, held in inside.items()}
        for i, (prefix, below) in list(open_at.items()):
            held, upto = inside[prefix], sums[prefix]
            if not held:
                found[i] = 0
            else:
                at = min(bisect_left(upto, targets[i] - below), len(held) - 1)
                start, end = below + upto[at] - held[at].size, below + upto[at]
                off = min(targets[i] - start, end - targets[i])
                if off <= mean * (PART_TOLERANCE if i % parts else tolerance) or held[at].n == 1 or shift == 0:
                    found[i] = (held[at].bin + (end - targets[i] < targets[i] - start)) << shift
                else:
                    open_at[i] = (held[at].bin, start)
                    continue
            del open_at[i]
        if not open_at:
            break
    return [found[i] for i in range(1, shards * parts)]


def part_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at most ``key``, found by halving."""

    def within(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key < F.lit(splitters[middle]), within(low, middle)).otherwise(within(middle + 1, high))

    return within(0, len(splitters))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, parts: int | None = None, tolerance: float = TOLERANCE,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the rows of ``docs`` to a folder ``shard=N`` for each shard under ``path``, and return them as written.

    Columns: ``document``, the whole row; ``part``, of which a shard has ``parts`` (by default as
    many as its bytes need), each a file in key order; ``place``, the row's number in its part; and ``shard``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size, key = (F.octet_length(text) + 8).cast("long"), sort_key(text, F.col(id_col))
    keys = new_work_dir(docs.sparkSession, "shard-keys")
    docs.select(size.alias("size"), key.alias("key")).write.parquet(keys)
    sizes = docs.sparkSession.read.parquet(keys)
    total = sizes.agg(F.sum("size")).first()[0] or 0
    parts = parts or parts_for(total, shards)
    splitters = find_splitters(sizes, total, shards, parts, tolerance)
    rows = (
        docs.select(F.struct("*").alias("document"), key.alias("key"), F.col(id_col).alias("id"))
        .withColumn("part", part_of(F.col("key"), splitters))
        .withColumn("shard", F.floor(F.col("part") / parts).cast("int"))
        .repartitionById(shards * parts, "part")
        .sortWithinPartitions("shard", "key", "id")
        # The lower 33 bits count the rows of a partition, which holds one part.
        .select("document", "part", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place"), "shard")
    )
    rows.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def assign_shards(docs: DataFrame, shards: int = SHARDS, parts: int | None = None, tolerance: float = TOLERANCE,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write shards and return one row per written row: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes (null: none) plus 8 for the id. Shards hold nearly
    equal bytes. ``slot`` numbers a shard's rows from 0 without gaps, in key order. Each
    shard is sorted in ``parts`` parts, by default of about a gigabyte. ``grown_shard`` is
    null, since places depend on the other rows. Null ids and repeated rows have places of
    their own; other columns are stored with the row; an empty table gives an empty result.
    """
    rows = write_shards(docs, new_work_dir(docs.sparkSession, "shards"), shards, parts, tolerance, id_col, text_col)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    text = F.coalesce(F.col("document")[text_col], F.lit(""))
    return rows.join(F.broadcast(starts), "part").select(  # one row per part
        F.col("document")[id_col].alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
        (F.col("start") + F.col("place")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every stored document, for training jobs that read shards in parallel."""
    return assign_shards(read_documents(spark, tables_dir))
