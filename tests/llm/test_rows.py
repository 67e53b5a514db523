import base64
import random
import re
import time
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from pricewatch.llm.personal_data import KINDS, PROPOSED, Selector, find_personal_data, fixed_formats, redact
from pricewatch.llm.personal_data_examples import examples, patterns
from pricewatch.llm.quality import judge_quality, repeated_words
from pricewatch.llm.sharding import assign_shards, parts_for, write_shards
from pricewatch.llm.url_filter import judge_urls
from tests.llm.conftest import prose


def test_urls(spark):
    urls = [None, "", "no scheme.net/", "http://A.Example.NET/en/1?x", "https://x.net", "http://x.net/", "http://notnet/",
            "http://b.org/fr/1", "http://b.org/en/1?utm_source=a&b=2&a=1#top", "https://www.b.org/en/1/?a=1&b=2", "http://c.org/1"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, listed string")
    listed = spark.createDataFrame([("http://b.org/en/1?a=1&b=2",), (None,), ("http://b.org/fr/1",)] * 2, "url string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, listed).collect()}
    assert [got[i] for i in range(len(urls))] == [
        ("", "", None, "allow", False), ("", "", None, "allow", False), ("", "", None, "allow", False),
        ("a.example.net", "/en/1", "example.net/en/", "allow", False), ("x.net", "", None, "allow", False),
        ("x.net", "/", "net/", "block", False), ("notnet", "/", None, "allow", False),
        ("b.org", "/fr/1", "org/fr/", "allow", True), ("b.org", "/en/1", None, "block", True),
        ("www.b.org", "/en/1/", None, "block", True), ("c.org", "/1", None, "allow", False)]
    # One block makes every lookup a possible hit; the join alone then decides.
    assert {r.page_id: tuple(r)[1:] for r in judge_urls(pages, listed, blocks=1).collect()} == got
    assert judge_urls(pages, listed.limit(0)).where("listed").count() == 0
    assert judge_urls(pages.limit(0), listed).count() == 0


def test_only_other_spellings_of_a_listed_url_are_blocked(spark):
    # Made-up URLs; the first of each pair is listed.
    pairs = [("http://g.io/x?ref=main", "http://g.io/x?ref=dev", False), ("http://g.io/a?x=1", "https://www.G.io:443/%61/?x=1&utm_id=3#t", True),
             ("http://g.io:80/b", "http://g.io/b", True), ("http://g.io:8080/c", "http://g.io/c", False),
             ("http://g.io/d%2fe", "http://g.io/d%2Fe", True), ("http://g.io/f%2Fg", "http://g.io/f/g", False),
             ("http://g.io/100%", "http://g.io/100%", True), ("http://g.io/?q=a&q=b", "http://g.io?q=b&q=a", True)]
    pages = spark.createDataFrame([(i, p) for i, (_, p, _) in enumerate(pairs)], "page_id long, url string")
    got = judge_urls(pages, spark.createDataFrame([(u,) for u, *_ in pairs], "url string")).collect()
    assert {r.page_id: r.listed for r in got} == {i: same for i, (*_, same) in enumerate(pairs)}


def test_many_numbers_in_one_text_take_little_time():
    # Made-up phone numbers.
    text, select = " ".join(f"tel. 0{i % 90 + 10} {1000000 + i}" for i in range(100_000)), Selector()
    start = time.monotonic()
    spans = sorted(select(text, fixed_formats(text)))
    assert time.monotonic() - start < 60
    assert len(spans) > 50_000 and all(a[2] <= b[0] for a, b in zip(spans, spans[1:]))


def test_shards_are_even_and_gapless(spark, odd_docs, odd_texts, no_docs):
    rows = [(i, "copy" * 20 if i % 3 == 0 else f"text {i}" * (i % 40)) for i in range(3000)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=6, parts=3).collect()
    size, slots = {}, {}
    for r in got:
        size[r.shard] = size.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
        assert (r.size, r.text_crc32) == (len(rows[r.doc_id][1]) + 8, zlib.crc32(rows[r.doc_id][1].encode()))
    assert len(size) == 6 and max(size.values()) - min(size.values()) <= 2 * 400
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(odd_docs).count() == len(odd_texts)
    assert assign_shards(no_docs).count() == 0


def test_parts_of_a_shard_grow_with_its_bytes():
    assert [parts_for(total, 24) for total in (0, 10 ** 9, 10 ** 12, 10 ** 14)] == [8, 8, 39, 256]


def test_many_parts_have_places_for_all_rows(spark):
    rows = spark.range(20_000).selectExpr("id doc_id", "if(id % 3 = 0, 'copy', repeat('x', int(id % 90))) text")
    got = assign_shards(rows, shards=4, parts=60).groupBy("shard").agg({"slot": "max", "size": "sum", "doc_id": "count"}).collect()
    assert len(got) == 4 and sum(r["count(doc_id)"] for r in got) == 20_000
    assert all(r["max(slot)"] == r["count(doc_id)"] - 1 for r in got)
    assert max(r["sum(size)"] for r in got) - min(r["sum(size)"] for r in got) <= 2 * 98


def test_shards_hold_the_whole_rows(spark, odd_docs, scratch):
    write_shards(odd_docs, f"{scratch}/shards", shards=3, parts=2)
    files = sorted(Path(scratch).glob("shards/shard=*/*.parquet"))
    tables = [pq.ParquetFile(f).read().to_pylist() for f in files]
    assert len({f.parent for f in files}) > 1
    assert all([r["place"] for r in t] == list(range(len(t))) and len({r["part"] for r in t}) == 1 for t in tables)
    stored = [tuple(r["document"].values()) for t in tables for r in t]
    assert sorted(stored, key=repr) == sorted(map(tuple, odd_docs.collect()), key=repr)


def test_quality(odd_docs, no_docs):
    got = {r.doc_id: r for r in judge_quality(odd_docs).collect()}
    assert [i for i in sorted(got) if got[i].kept] == [1, 2, 3, 4, 9, 12]
    assert got[8].n_words == got[8].n_repeat_words == 400 and got[5].n_words == 0 and got[11].word_chars == 30_000
    assert judge_quality(no_docs).count() == 0


def test_quality_rejects_incompressible_text(spark):
    # Made-up noise: base64 in lines, and random printable characters, in lines.
    draw, rows = random.Random(8), []
    for size in (1600, 3000, 5000, 8000, 20_000, 100_000):
        coded = base64.b64encode(draw.randbytes(size)).decode()[:size]
        letters = "".join(chr(draw.randrange(33, 127)) for _ in range(size))
        rows += [(size, "\n".join(noise[i:i + 60] for i in range(0, size, 60))) for noise in (coded, letters)]
    letters = "".join(chr(draw.randrange(33, 127)) for _ in range(4000))
    half = prose(13, 700)[:3500] + " " + " ".join(letters[i:i + 50] for i in range(0, 4000, 50))
    rows.append((0, half + letters[::-1]))  # most of it is noise, the end of it in a short last chunk
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 13 and not any(r.base_failed or r.kept for r in got)


def test_repeated_words_equal_brute_force():
    for text in ("a b c d e f g h " * 2, "a " * 9, "a b c", "x a b c d e f g h y a b c d e f g h z a b c d e f g"):
        w = text.encode().split()
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        assert repeated_words(w) == len({i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(8)})


def test_fixed_formats_equal_their_patterns():
    # Invented addresses and numbers.
    text = "a@b.c_x@y.z-1.q, @no.way me@host 1.2.3.4.5 300.1.1.1 card 4111 1111 1111 1111 +1 (555) 010-9999 +12 +1-2"
    want = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    start = text.index("1.2.3.4"), text.index("4111"), text.index("+1 (")
    want += [(start[0], 1, start[0] + 7), (start[1], 2, start[1] + 19), (start[2], 3, start[2] + 17)]
    assert fixed_formats(text) == sorted(want)
    assert fixed_formats("a" * 200_000 + "1" * 200_000 + "@") == []


def test_precision_and_recall_on_patterns_never_trained_on():
    trained = {(kind, before) for part in ("train", "tune") for kind, before, _ in patterns(part) if before}
    assert not trained & {(kind, before) for kind, before, _ in patterns("test")}
    select, right, false, missed = Selector(), Counter(), Counter(), Counter()
    for text, wanted in examples(seed=99, size=3000, part="test"):
        got = {(KINDS[k], a, b) for a, k, b in select(text, fixed_formats(text))}
        for counts, spans in ((right, got & wanted), (false, got - wanted), (missed, wanted - got)):
            counts.update(kind for kind, *_ in spans)
    assert set(right) == set(PROPOSED)
    for kind, n in right.items():
        assert n / (n + false[kind]) >= 0.97 and n / (n + missed[kind]) >= 0.9, kind


def test_personal_data_and_redaction(odd_docs, no_docs, odd_texts):
    assert find_personal_data(odd_docs).where("size(spans) > 0").count() == 0
    assert find_personal_data(odd_docs).count() == len(odd_texts) and find_personal_data(no_docs).count() == 0
    assert redact("mail a@b.example now", [("email", 5, 16)]) == "mail <EMAIL> now" and redact(None, []) is None
    assert redact("0123456789", [("ip", 2, 5), ("phone", 4, 8)]) == "01<IP>89"


def test_pipeline(spark, odd_docs, odd_texts, scratch):
    odd_docs.select("doc_id", "text", "lang").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, odd_texts[3][1])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet").selectExpr("*", "length(text) n_chars")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, scratch)
        if number < 4:
            assert found.columns == docs.columns
        docs = found
        ids = sorted(r.doc_id for r in docs.select("doc_id").collect())
        assert ids == [[1, 2, 3, 4, 4, 9, 12], [1, 4, 9, 12], [1, 9, 12], [1, 9, 12], [1, 9, 12]][number]


def test_pipeline_keeps_rows_with_missing_or_shared_ids(spark, scratch):
    spark.createDataFrame([(1, prose(24, 60))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, prose(20, 90)), (None, prose(20, 90)), (None, prose(21, 90)), (7, prose(21, 90)), (5, prose(22, 90)),
            (7, prose(22, 90)), (7, prose(23, 90)), (None, prose(24, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, scratch)
    want = [(None, prose(20, 90)), (7, prose(21, 90)), (5, prose(22, 90)), (7, prose(23, 90)), (None, prose(24, 60))]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(want, key=repr)
    clean = corpus_pipeline.drop_benchmark_texts(spark, kept, scratch)
    assert sorted(map(tuple, clean.collect()), key=repr) == sorted(want[:-1], key=repr)


def test_pipeline_stages_on_an_empty_table(spark, no_docs, scratch):
    spark.createDataFrame([(1, prose(24, 60))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = no_docs.selectExpr("doc_id", "text", "lang", "cast(size as long) n_chars")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, scratch)
        assert found.count() == 0 and (number == 4 or found.columns == docs.columns)
