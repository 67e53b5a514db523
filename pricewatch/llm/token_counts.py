"""Token counts per document, without encoding any document.

A BPE tokenizer merges each pre-token on its own, so a document's token count is
the sum over its distinct pre-tokens of frequency times piece count. Every
distinct pre-token of the corpus is encoded once. The most frequent ones, a table
of bounded size, are summed where the document is read; only the rest is joined to
the counted pre-tokens through a shuffle, and no such rare key is hot.
"""

from __future__ import annotations

from collections import Counter
from itertools import islice

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.documents import map_rows, read_documents
from pricewatch.llm.piece_counts import frequent_pieces, piece_counts
from pricewatch.llm.pretokens import Pieces, read_tokenizer
from pricewatch.sources.workdir import new_work_dir

FREQUENT_PIECES = 1 << 19
LONG_PIECE = 64  # longer ones are always joined, so that the collected table has a bounded size


def count_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 1024, frequent: int = FREQUENT_PIECES) -> DataFrame:
    """One row per row of ``docs``: its id as ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Counts equal the tokenizer's own without added special tokens; special strings
    inside a text count as one token. A null or empty text has no bytes and no
    tokens. Repeated rows are counted row by row, null ids are kept, other columns
    are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession

    def sizes(counted):
        split = Pieces(tokenizer_json)
        while part := list(islice(counted, 2_000)):
            for (piece, n), ids in zip(part, split.encode([p for p, _ in part])):
                yield piece, n, len(ids)

    path = new_work_dir(spark, "piece-sizes")
    map_rows(piece_counts(docs, tokenizer_json, text_col), sizes, "piece string, n long, size int").write.parquet(path)
    lexicon = spark.read.parquet(path)
    top = frequent_pieces(lexicon, frequent).where(F.length("piece") <= LONG_PIECE).select("piece", "size").collect()
    known = spark.sparkContext.broadcast(dict(map(tuple, top)))

    def frequencies(texts):
        """A row with what the frequent pieces sum to, and one for each rarer distinct piece."""
        split, size = Pieces(tokenizer_json), known.value
        row = TaskContext.get().partitionId() << 40
        for doc_id, text in texts:
            row, text, total = row + 1, text or "", 0
            for piece, n in Counter(split(text)).items():
                if piece in size:
                    total += n * size[piece]
                else:
                    yield row, None, None, None, piece, n
            # No piece mixes NUL with digits, so this key joins nothing and spreads these rows.
            yield row, doc_id, len(text.encode()), total, f"\0{row}", None

    parts = map_rows(docs.select(F.col(id_col).cast("long"), text_col), frequencies,
                     "row long, doc_id long, n_bytes long, known long, piece string, n long")
    total = F.sum(F.coalesce("known", F.col("n") * F.col("size")))
    return (
        parts.join(lexicon.select("piece", "size"), "piece", "left")
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), total.alias("n_tokens"))
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level token counts of every stored document, to plan context lengths and token budgets."""
    return count_tokens(read_documents(spark, tables_dir), read_tokenizer("byte_bpe_50k.json", tokenizers))
