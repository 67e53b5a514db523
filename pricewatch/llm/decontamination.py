"""Benchmark passages in documents, found by greedy string tiling.

Word windows of documents and benchmark texts are hashed in the manner of Karp and
Rabin and joined. The joined seeds of one document and one benchmark text lie on
diagonals, and neighbouring seeds form matches. The longest match that no earlier
tile overlaps is marked again and again, so a passage is found even if its sentences
were put in another order. A document is contaminated if tiles cover enough of a
benchmark text.

Common phrases would pair most documents with many benchmark texts. A match needs several
windows, so each benchmark text first looks for documents without its most common ones:
one fewer than a match needs at least.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.llm.documents import map_rows, read_documents
from pricewatch.llm.word_hashes import WordHashes, window_hashes
from pricewatch.sources.workdir import new_work_dir

SEED = 5
COVERAGE = 0.5
LEAST_WORDS = 12  # so many words must match, or the whole text if it is shorter
FILTER_BITS = 23


def greedy_tiles(seeds: list[tuple[int, int]], width: int = SEED) -> list[tuple[int, int, int]]:
    """Tiles ``(start in the document, start in the benchmark text, words)`` from matching windows.

    Longest first; among equals the earliest in the document, then in the benchmark text.
    """
    diagonals = defaultdict(list)
    for at, item_at in sorted(set(seeds)):
        diagonals[at - item_at].append(item_at)
    matches = []
    for shift, starts in diagonals.items():
        first = last = starts[0]
        for start in starts[1:] + [-1]:
            if start != last + 1:
                matches.append((-(last - first + width), first + shift, first))
                first = start
            last = start
    heapify(matches)
    marked, item_marked, tiles = set(), set(), []
    while matches:
        length, at, item_at = heappop(matches)
        free = [i for i in range(-length) if at + i not in marked and item_at + i not in item_marked]
        if len(free) == -length:
            tiles.append((at, item_at, -length))
            marked.update(range(at, at - length))
            item_marked.update(range(item_at, item_at - length))
            continue
        run = []
        for i in free + [-2]:  # what earlier tiles leave of the match
            if run and i != run[-1] + 1:
                if len(run) >= width:
                    heappush(matches, (-len(run), at + run[0], item_at + run[0]))
                run = []
            run.append(i)
    return tiles


def seed_filter(seeds: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit map of fixed size that has the upper bits of every seed set."""
    place = F.shiftrightunsigned("seed", 64 - bits)
    words = seeds.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
    found = np.zeros(1 << (bits - 6), np.int64)
    for word, held in words.collect():  # at most 2 ** (bits - 6) rows
        found[word] = held
    return np.unpackbits(found.view(np.uint8), bitorder="little").astype(bool)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, id_col: str = "doc_id",
                           text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``doc_id, item_ids, coverage, tiles`` for every document and benchmark text it holds.

    ``item_ids`` are the benchmark rows with that text, ``coverage`` the share of its words
    that tiles cover, at least ``coverage`` and twelve words, or all words of a shorter text.
    ``tiles`` are their places in words: ``start, item_start, length``. Words are lower-cased runs of letters, digits and
    underscores. Null texts, and benchmark texts under five words, match nothing. Rows of
    ``docs`` without an id are left out, and repeated rows give one result; benchmark rows
    without an id count with an empty ``item_ids``; other columns are ignored; an empty
    table on either side gives an empty result.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "benchmark-seeds")
    items = benchmark.where(F.col(text_col).isNotNull()).groupBy(F.col(text_col).alias("text")).agg(
        F.sort_array(F.collect_set(item_col)).alias("item_ids"))

    def item_seeds(texts):
        hashes = WordHashes()
        for text, item_ids in texts:
            words = hashes(text)
            for at, seed in enumerate(window_hashes(words, SEED).view(np.int64).tolist()):
                yield seed, item_ids, at, len(words), text

    map_rows(items, item_seeds, "seed long, item_ids array<long>, item_at int, item_words int, item string") \
        .withColumn("item", F.xxhash64("item")).write.parquet(path)
    items = spark.read.parquet(path)
    held = spark.sparkContext.broadcast(np.packbits(seed_filter(items.select("seed").distinct())))

    def doc_seeds(texts):
        hashes, known = WordHashes(), np.unpackbits(held.value).view(bool)
        for doc_id, text in texts:
            seeds = window_hashes(hashes(text), SEED)
            at = np.flatnonzero(known[seeds >> np.uint64(64 - FILTER_BITS)])
            for start, seed in zip(at.tolist(), seeds[at].view(np.int64).tolist()):
                yield doc_id, start, seed

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).where("doc_id is not null")
    map_rows(texts, doc_seeds, "doc_id long, at int, seed long").write.parquet(f"{path}-found")
    found = spark.read.parquet(f"{path}-found")
    pairs = _candidates(found, items, coverage).join(items, "item").join(found, ["doc_id", "seed"]).groupBy("doc_id", "item").agg(
        F.first("item_ids").alias("item_ids"), F.first("item_words").alias("item_words"),
        F.collect_set(F.struct("at", "item_at")).alias("seeds"))

    def tiled(pairs):
        for doc_id, item_ids, item_words, seeds in pairs:
            tiles = greedy_tiles([(s["at"], s["item_at"]) for s in seeds])
            matched = sum(length for *_, length in tiles)
            share = matched / item_words
            if share >= coverage and matched >= min(LEAST_WORDS, item_words):
                yield doc_id, item_ids, share, [dict(zip(("start", "item_start", "length"), t)) for t in sorted(tiles)]

    return map_rows(pairs.select("doc_id", "item_ids", "item_words", "seeds"), tiled,
                    "doc_id long, item_ids array<long>, coverage double, "
                    "tiles array<struct<start: int, item_start: int, length: int>>")


def _candidates(found: DataFrame, items: DataFrame, coverage: float) -> DataFrame:
    """``doc_id, item``: documents that hold one of a benchmark text's less common windows.

    Tiles begin at least one window for every ``SEED`` words that they cover, so a match has
    at least k windows, and one of them lies outside the k - 1 most common.
    """
    common = found.groupBy("seed").agg(F.count("*").alias("n"))
    most_first = Window.partitionBy("item").orderBy(F.desc("n"), "item_at")  # a row per word of a benchmark text
    needed = F.ceil(F.greatest(coverage * F.col("item_words"), F.least(F.lit(LEAST_WORDS), "item_words")) / SEED)
    ranked = items.select("item", "item_at", "item_words", "seed").join(common, "seed").withColumn("rank", F.row_number().over(most_first))
    rare = ranked.where(F.col("rank") >= needed).select("item", "seed").distinct()
    return found.select("doc_id", "seed").distinct().join(rare, "seed").select("doc_id", "item").distinct()


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents that hold benchmark texts, which must not be trained on."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return contaminated_documents(read_documents(spark, tables_dir), benchmark)
