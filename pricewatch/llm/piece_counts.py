"""How often each pre-token occurs in a corpus."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.documents import map_rows
from pricewatch.llm.pretokens import Pieces

HELD_PIECES = 100_000


def piece_counts(docs: DataFrame, tokenizer_json: str, text_col: str = "text", words: bool = False) -> DataFrame:
    """``piece, n``: every distinct pre-token of all texts, or every word between spaces, with its number of occurrences.

    Each task adds up its own pieces first, in a table of bounded size, so a piece
    that fills a third of the corpus reaches the shuffle as a few rows.
    """

    def rows(texts):
        pieces, held = Pieces(tokenizer_json), Counter()
        split = pieces.words if words else pieces
        for (text,) in texts:
            held.update(split(text))
            if len(held) > HELD_PIECES:
                yield from held.items()
                held.clear()
        yield from held.items()

    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    return map_rows(texts, rows, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))


def frequent_pieces(counts: DataFrame, most: int) -> DataFrame:
    """The rows of a stored ``piece, n`` table whose piece makes up at least one in ``most`` of all occurrences.

    There can be no more than ``most`` of them, whatever the corpus.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") * most >= total)
