"""Passages of fifty words or more that occur in several documents, by a sparse suffix array.

Of all word positions only minimisers are kept: the one in each window whose next
twelve words have the least hash. Equal passages keep equal positions, about one in
twenty words. Positions whose twelve words occur once are dropped. The suffixes at the
others are sorted across the cluster, neighbours are compared, and each match is
extended to the right and to the left. Where the twelve words stand in more contexts
than neighbours cover, as in a licence line, partners may sort far apart. There the
fifty-word windows around the position are compared by hash, all with all.

The sort key ends with the document's id, so suffixes that are equal in a third of all
documents spread over many partitions, which are compared in pieces of bounded size. For
the first and last twelve words of each piece, which others may hold too, windows that
could still extend a match are grouped by hash across the cluster. Windows that need no
more partners are handed over once per piece, with the least and greatest id of their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.documents import map_rows, read_documents
from pricewatch.llm.word_hashes import BASE, WordHashes, window_hashes
from pricewatch.sources.workdir import new_work_dir

PASSAGE = 50
SEED = 12
WINDOW = PASSAGE - SEED + 1  # seeds in a passage of the least length, so it holds a minimiser
BEFORE = WINDOW - 1
NEIGHBOURS = 4
PIECE = 1 << 17  # suffixes compared together
POWERS = np.cumprod(np.full(PASSAGE, BASE))


def minimisers(seeds: np.ndarray) -> np.ndarray:
    """The rightmost least seed of every window of ``WINDOW`` seeds, ascending and distinct."""
    if len(seeds) < WINDOW:
        return np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(seeds[::-1], WINDOW)[::-1]
    return np.unique(np.arange(len(windows)) + WINDOW - 1 - windows.argmin(axis=1))


def contexts(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Big-endian 32-bit hashes of the words from each position on, and of those before it, nearest first.

    Places outside the text hold zero.
    """
    short = np.concatenate([np.zeros(BEFORE, np.uint32), (words >> np.uint64(32)).astype(np.uint32),
                            np.zeros(PASSAGE, np.uint32)]).astype(">u4")
    after = short[(at + BEFORE)[:, None] + np.arange(PASSAGE)]
    before = short[(at + BEFORE)[:, None] - 1 - np.arange(BEFORE)]
    return after, before


def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each pair of rows; zeros, which lie outside a text, never match."""
    differs = (a != b) | (a == 0)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def window_keys(after: np.ndarray, before: np.ndarray, left: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the fifty words that begin ``left`` words before each position, and whether all lie in the text."""
    words = np.concatenate([before[:, :left], after[:, :PASSAGE - left]], axis=1)
    return words.astype(np.uint64) @ POWERS, (words != 0).all(axis=1)


def window_matches(low: np.ndarray, high: np.ndarray, after: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words to the left and right of each run that lie in windows which another document holds, too."""
    left, right = np.zeros(len(low), int), np.zeros(len(low), int)
    for words in range(WINDOW):
        keys, whole = window_keys(after, before, words)
        order = np.argsort(keys)
        first = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
        shared = np.minimum.reduceat(low[order], first) < np.maximum.reduceat(high[order], first)
        found = np.empty(len(low), bool)
        found[order] = np.repeat(shared, np.diff(np.append(first, len(low))))
        found &= whole
        left[found], right[found] = words, np.maximum(right[found], PASSAGE - words)
    return left, right


def run_matches(doc: np.ndarray, after: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sorted suffixes, the words matched to the left and right, and the number of each row's run.

    A run holds equal contexts. Its rows match in full if it has two documents; otherwise
    they get all that passages shared with runs of other documents cover.
    """
    both = np.concatenate([after, before], axis=1)
    run = np.concatenate([[0], np.cumsum((both[1:] != both[:-1]).any(axis=1))])
    first = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
    low, high = np.minimum.reduceat(doc, first), np.maximum.reduceat(doc, first)
    after, before = after[first], before[first]
    left, right = np.zeros(len(first), int), np.zeros(len(first), int)
    alone = low == high
    left[~alone], right[~alone] = common(before, before)[~alone], common(after, after)[~alone]
    for step in range(1, min(NEIGHBOURS, len(first) - 1) + 1):
        other = ~(alone[step:] & alone[:-step] & (low[step:] == low[:-step]))
        to_left, to_right = common(before[step:], before[:-step]), common(after[step:], after[:-step])
        passage = other & (to_left + to_right >= PASSAGE)
        for part in (slice(step, None), slice(None, -step)):
            left[part] = np.maximum(left[part], to_left * passage)
            right[part] = np.maximum(right[part], to_right * passage)
    seed = np.concatenate([[0], np.cumsum((after[1:, :SEED] != after[:-1, :SEED]).any(axis=1))])
    crowded = np.flatnonzero(np.bincount(seed)[seed] > NEIGHBOURS + 1)
    if len(crowded):
        to_left, to_right = window_matches(low[crowded], high[crowded], after[crowded], before[crowded])
        left[crowded], right[crowded] = np.maximum(left[crowded], to_left), np.maximum(right[crowded], to_right)
    return left[run], right[run], run


def matched_rows(rows: Iterator[tuple], size: int = PIECE) -> Iterator[tuple]:
    """The matches of a sorted partition, found in pieces of ``size`` rows, so that memory does not grow with it."""
    for piece in batched(rows, size):
        yield from matched_piece(piece)


def matched_piece(rows: tuple[tuple, ...]) -> Iterator[tuple]:
    """``doc_id, start, stop`` of each match, then the windows that other pieces may hold too.

    Those have ``window, left, high`` and, if a partner would extend the match at a
    position, that position ``at``. Without it, ``doc_id`` and ``high`` are the least and
    greatest id of the documents here that hold the window.
    """
    doc, at = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    after = np.frombuffer(b"".join(r[2] for r in rows), ">u4").reshape(len(rows), PASSAGE)
    before = np.frombuffer(b"".join(r[3] for r in rows), ">u4").reshape(len(rows), BEFORE)
    del rows
    left, right, run = run_matches(doc, after, before)
    for i in np.flatnonzero(left + right >= PASSAGE).tolist():
        yield int(doc[i]), int(at[i] - left[i]), int(at[i] + right[i]), None, None, None, None
    outer = (after[:, :SEED] == after[0, :SEED]).all(axis=1) | (after[:, :SEED] == after[-1, :SEED]).all(axis=1)
    doc, at, after, before, left, right = (x[outer] for x in (doc, at, after, before, left, right))
    for words in range(WINDOW):
        keys, whole = window_keys(after, before, words)
        keys = keys.view(np.int64)
        wanting = whole & ((words > left) | (PASSAGE - words > right))
        for i in np.flatnonzero(wanting).tolist():
            yield int(doc[i]), None, None, int(at[i]), words, int(keys[i]), int(doc[i])
        held = np.flatnonzero(whole & ~wanting)
        if len(held):
            held = held[np.argsort(keys[held])]
            first = np.flatnonzero(np.concatenate([[True], np.diff(keys[held]) != 0]))
            low, high = np.minimum.reduceat(doc[held], first), np.maximum.reduceat(doc[held], first)
            for a, key, b in zip(low.tolist(), keys[held[first]].tolist(), high.tolist()):
                yield a, None, None, None, words, key, b


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", piece: int = PIECE) -> DataFrame:
    """``doc_id, start_word, end_word, n_words``: where each document repeats a passage of another.

    Places count words, lower-cased runs of letters, digits and underscores; the end is
    exclusive. Overlapping passages are joined. Every occurrence is returned, so the
    caller decides which one stays. ``piece`` bounds memory and does not change the result. Repeats within one document do not count. Null
    texts and texts under fifty words have no passage; rows without an id are left out;
    rows that repeat an id count as one document; other columns are ignored; an empty
    table gives an empty result.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "repeated-passages")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")

    def kept_seeds(texts):
        hashes = WordHashes()
        for doc_id, text in texts:
            seeds = window_hashes(hashes(text), SEED)
            at = minimisers(seeds)
            yield from zip([doc_id] * len(at), at.tolist(), seeds[at].view(np.int64).tolist())

    map_rows(docs, kept_seeds, "doc_id long, at int, seed long").write.parquet(f"{folder}/seeds")
    seeds = spark.read.parquet(f"{folder}/seeds")
    # Stored, so that the join below may split a seed that many documents hold.
    seeds.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high") \
        .select("seed").write.parquet(f"{folder}/shared")
    places = seeds.join(spark.read.parquet(f"{folder}/shared"), "seed").groupBy("doc_id").agg(F.collect_set("at").alias("places"))

    def suffixes(texts):
        hashes = WordHashes()
        for doc_id, places, text in texts:
            at = np.sort(np.array(places))
            after, before = contexts(hashes(text), at)
            yield from zip([doc_id] * len(at), at.tolist(), map(bytes, after), map(bytes, before))

    kinds = "doc_id long, at int, after binary, before binary"
    map_rows(docs.join(places, "doc_id").select("doc_id", "places", "text"), suffixes, kinds) \
        .write.parquet(f"{folder}/suffixes")
    order = ["after", "before", "doc_id", "at"]
    # Short keys, as a sample of them goes to the driver. Equal contexts stay together; a seed that is cut
    # in two is matched by its windows.
    seed, context = F.substring("after", 1, 4 * SEED), F.xxhash64("after", "before")
    ranged = spark.read.parquet(f"{folder}/suffixes").repartitionByRange(seed, context, "doc_id", "at").sortWithinPartitions(*order)
    found = "doc_id long, start int, stop int, at int, left int, window long, high long"
    map_rows(ranged, lambda rows: matched_rows(rows, piece), found).write.parquet(f"{folder}/matches")
    matches = spark.read.parquet(f"{folder}/matches")
    windows = matches.where("window is not null").select("doc_id", "at", "left", "window", "high")
    windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("high").alias("high")).where("low < high") \
        .select("window").write.parquet(f"{folder}/shared-windows")
    late = windows.where("at is not null").join(spark.read.parquet(f"{folder}/shared-windows"), "window").select(
        "doc_id", (F.col("at") - F.col("left")).alias("start"), (F.col("at") - F.col("left") + PASSAGE).alias("stop"))
    spans = matches.where("start is not null").select("doc_id", "start", "stop").union(late).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    joined = F.aggregate(
        "spans", F.expr("cast(array() as array<struct<start: int, stop: int>>)"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["stop"] >= s["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                F.greatest(F.element_at(done, -1)["stop"], s["stop"]).alias("stop")))),
        ).otherwise(F.concat(done, F.array(s))))
    return spans.select("doc_id", F.inline(joined).alias("start_word", "end_word")).withColumn(
        "n_words", F.col("end_word") - F.col("start_word"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that stored documents share, to be cut from all but one of them."""
    return repeated_passages(read_documents(spark, tables_dir))
