"""Byte-level BPE encoding through a word transducer, and decoding.

The corpus's frequent words are compiled with their ids into a minimal acyclic
transducer (:mod:`word_transducer`), which every executor receives as a file and maps
into memory. The distinct words of some documents are looked up in it together; words
outside it are merged by the tokenizer. Documents are encoded where they are read;
nothing is shuffled.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.documents import map_rows, read_documents
from pricewatch.llm.piece_counts import frequent_pieces, piece_counts
from pricewatch.llm.pretokens import WordIds, byte_letters, read_tokenizer
from pricewatch.llm.word_transducer import WordTransducer, compile_words
from pricewatch.sources.workdir import new_work_dir

FREQUENT_WORDS = 1 << 21
LONG_WORD = 64
TOGETHER = 1 << 22  # characters of the documents whose words are looked up together
RARE_WORDS = 400_000


def token_bytes(tokenizer_json: str) -> dict[int, bytes]:
    """The bytes that each id stands for."""
    layout, letters = json.loads(tokenizer_json), byte_letters()
    found = {i: bytes(map(letters.get, token)) for token, i in layout["model"]["vocab"].items() if letters.keys() >= set(token)}
    return found | {t["id"]: t["content"].encode() for t in layout["added_tokens"]}


class WordCoder:
    """Encodes texts through a compiled transducer and decodes ids.

    Only words outside the transducer and their pieces are remembered, and a bounded number of them.
    """

    def __init__(self, tokenizer_json: str, transducer: str):
        self.rare, self.lexicon = WordIds(tokenizer_json, RARE_WORDS), WordTransducer(transducer)
        meaning = token_bytes(tokenizer_json)
        self.meaning = np.array([meaning.get(i, b"") for i in range(max(meaning) + 1)], object)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        split = list(map(self.rare.pieces.words, texts))
        words = list(dict.fromkeys(chain.from_iterable(split)))
        ids = dict(zip(words, self.lexicon([w.encode() for w in words])))
        for word in [w for w, found in ids.items() if found is None]:
            ids[word] = self.rare[word]
        for some in split:
            yield b"".join(map(ids.__getitem__, some))

    def decode(self, ids: bytes) -> str:
        return b"".join(self.meaning[np.frombuffer(ids, "<u4")].tolist()).decode("utf-8", "replace")


@lru_cache(1)  # a worker keeps its tables from task to task
def coder(tokenizer_json: str, transducer: str) -> WordCoder:
    """The coder over this executor's copy of the transducer."""
    return WordCoder(tokenizer_json, SparkFiles.get(transducer))


def together(rows: Iterable[tuple[int | None, str | None]]) -> Iterator[list[tuple[int | None, str]]]:
    """Rows in groups of some ``TOGETHER`` characters; null texts become empty."""
    held, size = [], 0
    for doc_id, text in rows:
        held.append((doc_id, text or ""))
        size += len(held[-1][1])
        if size >= TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


def share_transducer(docs: DataFrame, tokenizer_json: str, text_col: str = "text",
                     frequent: int = FREQUENT_WORDS) -> str:
    """Compile the corpus's frequent words, hand the file to every executor and return its name there."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "transducer")
    piece_counts(docs, tokenizer_json, text_col, words=True).write.parquet(f"{folder}/counts")
    top = frequent_pieces(spark.read.parquet(f"{folder}/counts"), frequent).where(F.length("piece") <= LONG_WORD).select("piece").collect()
    ids = WordIds(tokenizer_json)
    words = {r.piece.encode(): ids[r.piece] for r in top}
    name = f"words-{uuid.uuid4().hex}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(compile_words(words))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def encode_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id as ``doc_id``, its ``ids`` and the text ``decoded`` from them.

    ``ids`` are little-endian unsigned 32-bit integers in one byte string. They equal
    the tokenizer's own without added special tokens; special strings inside a text
    become their special id. A null or empty text gives no ids and an empty text.
    Repeated rows are encoded row by row, other columns are ignored, and an empty
    table gives an empty result.
    """
    name = share_transducer(docs, tokenizer_json, text_col)

    def rows(texts):
        words = coder(tokenizer_json, name)
        for some in together(texts):
            for (doc_id, _), ids in zip(some, words.encode([text for _, text in some])):
                yield doc_id, ids, words.decode(ids)

    return map_rows(docs.select(F.col(id_col).cast("long"), text_col), rows, "doc_id long, ids binary, decoded string")


def document_encodings(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every stored document's ids and decoded text, to compare two encoding runs."""
    return encoding_digests(encode_documents(read_documents(spark, tables_dir), read_tokenizer("byte_bpe_50k.json", tokenizers)))


def encoding_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
