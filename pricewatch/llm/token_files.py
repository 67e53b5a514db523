"""Token-id files: documents in ascending id order, coded in independent blocks, and their reader.

Files are Parquet, so that Spark commits them whole and any store can hold them. A row
is a segment of whole documents:

- ``part, before``: the number of the file's range of documents, and the ids before the
  segment within it
- ``doc_ids, sizes``: the documents and their numbers of ids, end id included
- ``blocks``: the segment's ids in blocks of at most 16,384, each with its number of ids,
  their CRC-32 as little-endian 32-bit integers, and the bytes of :mod:`id_coder`

A block can be read without any other, and damage is noticed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.llm.documents import map_rows, read_documents
from pricewatch.llm.id_coder import BLOCK, decode_blocks, encode_blocks
from pricewatch.llm.pretokens import PieceIds, read_tokenizer
from pricewatch.sources.workdir import new_work_dir

SEGMENT = 4 * BLOCK
TOGETHER = 1024  # blocks coded side by side
COLUMNS = ("part int, before long, doc_ids array<long>, sizes array<int>, "
           "blocks array<struct<size: int, crc32: long, coded: binary>>")


@lru_cache(1)  # a worker keeps what it remembers from task to task
def piece_ids(tokenizer_json: str) -> PieceIds:
    return PieceIds(tokenizer_json)


def segments(encoded: Iterator[tuple[int | None, np.ndarray]]) -> Iterator[tuple[list, list[int], np.ndarray]]:
    """Whole documents together, until a segment is long enough: their ids, sizes and joined token ids."""
    doc_ids, held, size = [], [], 0
    for doc_id, ids in encoded:
        doc_ids.append(doc_id)
        held.append(ids)
        size += len(ids)
        if size >= SEGMENT:
            yield doc_ids, list(map(len, held)), np.concatenate(held)
            doc_ids, held, size = [], [], 0
    if held:
        yield doc_ids, list(map(len, held)), np.concatenate(held)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text, append ``end_id``, and write all ids to ``path`` in ascending document order.

    Ids equal the tokenizer's own without added special tokens and must be below 65,536. A
    null or empty text has only the end id. Null document ids come first; rows that repeat an
    id are kept and ordered by text; other columns are ignored; an empty table gives files
    without rows.
    """

    def rows(texts):
        encode, part, before = piece_ids(tokenizer_json), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        encoded = ((doc_id, np.frombuffer(encode(text or "") + end, "<u4")) for doc_id, text in texts)
        for some in batched(segments(encoded), TOGETHER * BLOCK // (2 * SEGMENT)):
            blocks = [[ids[i:i + BLOCK] for i in range(0, len(ids), BLOCK)] for *_, ids in some]
            coded = iter(encode_blocks([b for held in blocks for b in held]))
            for (doc_ids, sizes, ids), held in zip(some, blocks):
                yield part, before, doc_ids, sizes, [
                    {"size": len(b), "crc32": zlib.crc32(b.astype("<u4").tobytes()), "coded": next(coded)} for b in held]
                before += len(ids)

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_rows(ordered, rows, COLUMNS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files; ``ids`` are little-endian 32-bit integers.

    ``start`` counts the ids of all documents before it. A block whose ids do not fit its
    checksum raises an error that names the segment.
    """
    files = spark.read.schema(COLUMNS).parquet(path)
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)).alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = sizes.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start"))

    def rows(stored):
        for some in batched(stored, TOGETHER * BLOCK // (2 * SEGMENT)):
            blocks = [b for *_, held in some for b in held]
            decoded = iter(decode_blocks([b["coded"] for b in blocks], [b["size"] for b in blocks]))
            for part, start, doc_ids, sizes, held in some:
                ids = b"".join(next(decoded).astype("<u4").tobytes() for _ in held)
                at = 0
                for b in held:
                    if zlib.crc32(memoryview(ids)[at:at + 4 * b["size"]]) != b["crc32"]:
                        raise ValueError(f"damaged token block in part {part}, segment at {start}")
                    at += 4 * b["size"]
                at = 0
                for doc_id, size in zip(doc_ids, sizes):
                    yield part, doc_id, start + at // 4, ids[at:at + 4 * size]
                    at += 4 * size

    found = map_rows(files, rows, "part int, doc_id long, start long, ids binary")
    return found.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("start") + F.col("part_start")).alias("start"), "ids")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the stored documents as token-id files, read them back and return each document's place and checksum."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_documents(spark, tables_dir), path, read_tokenizer("word_bpe_49k.json", tokenizers))
    return read_token_files(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
