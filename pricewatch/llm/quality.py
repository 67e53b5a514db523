"""Quality rules: counts of words, symbols and repeats, and compression bands.

Zstandard compresses repetitive text far better than prose and random text far
worse. The compressed share of the whole document and of its fixed chunks must lie
in a band. Short texts compress less, so limits depend on the length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from pricewatch.llm.documents import map_rows, read_documents

WINDOW = 8
CHUNK = 4096
LEVEL = 3
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
# Up to this many bytes: least and greatest compressed share of a piece of text. The greatest
# lies between prose and base64 of that length, nearer to base64, whose share hardly varies.
BANDS = ((128, 0.20, 1.05), (256, 0.20, 0.93), (512, 0.20, 0.82), (1024, 0.15, 0.77), (2048, 0.15, 0.74),
         (CHUNK, 0.12, 0.72), (1 << 62, 0.10, 0.70))


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of eight that the text has twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    width = 1
    while width < WINDOW:  # number the distinct windows of 2, 4 and 8 words
        _, ids = np.unique(ids[:-width] * (len(words) + 1) + ids[width:], return_inverse=True)
        width *= 2
    marks = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    marks[starts] += 1
    np.subtract.at(marks, starts + WINDOW, 1)
    return int(np.count_nonzero(np.cumsum(marks[:-1])))


def repeated_lines(text: str) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    return len(lines) - len(set(lines))


def in_band(size: int, compressed: int) -> bool:
    least, greatest = next((a, b) for most, a, b in BANDS if size <= most)
    return least * size <= compressed <= greatest * size


def judge_compression(data: bytes, compress) -> tuple[float, float, bool]:
    """Compressed share of the text, share of it in chunks outside their band, and the verdict.

    A text passes if it lies in the band of its length and at most half of its bytes lie
    in chunks outside theirs. The last chunk may be short.
    """
    if not data:
        return 0.0, 0.0, True
    whole = len(compress(data))
    chunks = [data[i:i + CHUNK] for i in range(0, len(data), CHUNK)] if len(data) >= CHUNK else []
    odd = sum(len(c) for c in chunks if not in_band(len(c), len(compress(c)))) / len(data)
    return whole / len(data), odd, in_band(len(data), whole) and odd <= 0.5


def judge_text(text: str | None, compress) -> tuple:
    """The columns of :func:`judge_quality` after the id."""
    text = text or ""
    data = text.encode()
    words = data.split()
    repeats = repeated_words(words)
    failed = len(words) < 20 or 100 * repeats > 30 * len(words)
    share, odd, passed = judge_compression(data, compress)
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), repeated_lines(text),
            repeats, failed, passed and not failed, share, odd)


@F.pandas_udf(BooleanType())
def passes_quality(texts: pd.Series) -> pd.Series:
    """Whether each text is ``kept`` by :func:`judge_quality`, to filter documents where they are read."""
    compress = zstandard.ZstdCompressor(level=LEVEL).compress
    return pd.Series([judge_text(text, compress)[6] for text in texts], dtype=bool)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its counts, compression figures and verdict ``kept``.

    Words are separated by ASCII white space. ``base_failed``: under 20 words, or over
    30 % of the words in repeated windows of eight. ``kept``: not failed, and the text
    lies in its compression band. A null or empty text has no words and fails. Repeated
    rows are judged row by row; other columns are ignored; an empty table gives an empty
    result.
    """

    def rows(texts):
        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        for doc_id, text in texts:
            yield doc_id, *judge_text(text, compress)

    return map_rows(
        docs.select(F.col(id_col).cast("long"), text_col), rows,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, compressed_share double, odd_chunks double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every stored document."""
    return judge_quality(read_documents(spark, tables_dir))
