import random
from array import array

import numpy as np
import pytest

from pricewatch.llm import id_coder
from pricewatch.llm.bpe import encode_documents
from pricewatch.llm.id_coder import BLOCK, decode_blocks, encode_blocks
from pricewatch.llm.pretokens import PieceIds, Pieces, WordIds, read_tokenizer
from pricewatch.llm.token_counts import count_tokens
from pricewatch.llm.token_files import read_token_files, write_token_files
from pricewatch.llm.word_transducer import WordTransducer, compile_words


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_the_whole_text(name):
    encode, draw = WordIds(read_tokenizer(name)), random.Random(5)
    letters = "ab'stdl ve re  \n\t\x85\xa0\x1c é×²½ßİſͰΣς中👍<|endoftext|>12٣“…— ﬁ"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(3000)]
    for text, whole in zip(texts, encode.pieces.tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert encode(text) == array("I", whole.ids).tobytes(), text


@pytest.mark.parametrize("letters", ["ab'stdl  \n.,é9", "ab'stdl re  \n\t\x85\xa0\x1c\0\u2003\u3000 é×²İΣς中👍<|endoftext|>12٣“…—́ ﬁ"])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_the_whole_text(name, letters):
    pieces, draw = Pieces(read_tokenizer(name)), random.Random(6)
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 25))) for _ in range(4000)] + ["a <|endoftext|> b", "a  <|endoftext|>  "]
    for text, whole in zip(texts, pieces.tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert [i for w in pieces.words(text) for ids in pieces.encode(pieces(w)) for i in ids] == whole.ids, text


def library_ids(name, texts, end=()):
    tokenizer = Pieces(read_tokenizer(name)).tokenizer
    return [np.array([*e.ids, *end], "<u4") for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(odd_docs, odd_texts, no_docs):
    tokenizer = read_tokenizer("byte_bpe_50k.json")
    for frequent in (1, 1 << 19):  # nearly every piece joined, or nearly none
        got = sorted(map(tuple, count_tokens(odd_docs, tokenizer, frequent=frequent).collect()))
        sizes = [len(ids) for ids in library_ids("byte_bpe_50k.json", [t for _, t in odd_texts])]
        assert got == sorted((i, len((t or "").encode()), n, n > 1024) for (i, t), n in zip(odd_texts, sizes))
    assert count_tokens(no_docs, tokenizer).count() == 0


def test_encoding_equals_the_library_and_decodes(odd_docs, odd_texts, no_docs):
    tokenizer = read_tokenizer("byte_bpe_50k.json")
    got = sorted((r.doc_id, bytes(r.ids), r.decoded) for r in encode_documents(odd_docs, tokenizer).collect())
    ids = library_ids("byte_bpe_50k.json", [t for _, t in odd_texts])
    assert got == sorted((i, n.tobytes(), t or "") for (i, t), n in zip(odd_texts, ids))
    assert encode_documents(no_docs, tokenizer).count() == 0


def test_transducer_finds_exactly_its_words(tmp_path):
    words = {w.encode(): array("I", [i, i * i]).tobytes()[: 4 + 4 * (i % 2)]
             for i, w in enumerate(["", "a", "ab", "nation", "station", "stations", "ration", "é", "éa"])}
    path = tmp_path / "words.bin"
    path.write_bytes(compile_words(words))
    find = WordTransducer(str(path))
    assert dict(zip(words, find(list(words)))) == words
    assert find([b"n", b"nations", b"ab", b"statio", b"z", "é".encode()[:1]]) == [None, None, words[b"ab"], None, None, None]
    assert find([]) == []
    path.write_bytes(compile_words({}))
    assert WordTransducer(str(path))([b"", b"a"]) == [None, None]


def test_transducer_holds_many_words(tmp_path):
    draw = random.Random(4)
    words = {"".join(draw.choices("abcdeé ", k=draw.randint(1, 9))).encode(): array("I", [i]).tobytes() for i in range(20_000)}
    path = tmp_path / "words.bin"
    path.write_bytes(compile_words(words))
    others = [w + b"a" for w in words]
    assert WordTransducer(str(path))([*words, *others]) == [*words.values(), *map(words.get, others)]


def test_coder_round_trip():
    rng = np.random.default_rng(1)
    blocks = [rng.integers(0, 65_536, n).astype(np.uint32) for n in (0, 1, 2, 777, BLOCK)]
    blocks += [np.zeros(BLOCK, np.uint32), np.arange(BLOCK, dtype=np.uint32), np.full(9, 65_535, np.uint32)]
    blocks += [(rng.zipf(1.3, 900) % 49_000).astype(np.uint32) for _ in range(40)]
    coded = encode_blocks(blocks)
    assert all(map(np.array_equal, decode_blocks(coded, list(map(len, blocks))), blocks))
    assert len(coded[5]) < 200  # a constant block costs next to nothing
    assert coded[3] == encode_blocks([blocks[3]])[0]  # a block does not depend on its neighbours


def test_coder_learns_at_intervals(monkeypatch):
    """Learning after every id would cost most of the time; files must not grow for it either."""
    calls, learn = [], id_coder._Models.learn
    monkeypatch.setattr(id_coder._Models, "learn", lambda *args: calls.append(1) or learn(*args))
    block = (np.random.default_rng(2).zipf(1.3, BLOCK) % 49_000).astype(np.uint32)
    coded = encode_blocks([block, block[:5000]])
    written = len(calls)
    assert np.array_equal(decode_blocks(coded, [BLOCK, 5000])[0], block)
    assert written == len(calls) - written <= 64


def test_remembered_pieces_encode_like_the_whole_text():
    encode, draw = PieceIds(read_tokenizer("word_bpe_49k.json"), most=50), random.Random(7)
    texts = ["".join(draw.choices("abC'stdl ve re  \n\t\xa0é²½İΣς中👍<|endoftext|>12٣“…—", k=draw.randint(0, 40))) for _ in range(2000)]
    for text, whole in zip(texts, encode.pieces.tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert encode(text) == array("I", whole.ids).tobytes(), text


def test_ids_that_the_coder_cannot_hold_are_refused():
    with pytest.raises(ValueError, match="below 65,536"):
        encode_blocks([np.array([5, 70_000], np.uint32)])


def test_token_files_round_trip(spark, odd_docs, odd_texts, no_docs, scratch):
    tokenizer = read_tokenizer("word_bpe_49k.json")
    write_token_files(odd_docs, f"{scratch}/ids", tokenizer)
    got = sorted((r.start, r.doc_id, bytes(r.ids)) for r in read_token_files(spark, f"{scratch}/ids").collect())
    rows = sorted(odd_texts, key=lambda r: (r[0], r[1] or ""))
    at, want = 0, []
    for (i, _), ids in zip(rows, library_ids("word_bpe_49k.json", [t for _, t in rows], [1])):
        want.append((at, i, ids.tobytes()))
        at += len(ids)
    assert got == want
    write_token_files(no_docs, f"{scratch}/none", tokenizer)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_damaged_token_file_is_noticed(spark, odd_docs, scratch):
    from pyspark.sql import functions as F

    write_token_files(odd_docs, f"{scratch}/ids", read_tokenizer("word_bpe_49k.json"))
    broken = F.transform("blocks", lambda b: b.withField("crc32", b["crc32"] + 1))
    spark.read.parquet(f"{scratch}/ids").withColumn("blocks", broken).write.parquet(f"{scratch}/broken")
    with pytest.raises(Exception, match="damaged token block"):
        read_token_files(spark, f"{scratch}/broken").collect()


