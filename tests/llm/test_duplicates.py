import random
import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from pricewatch.llm import near_duplicates
from pricewatch.llm.components import connected_components
from pricewatch.llm.decontamination import contaminated_documents, greedy_tiles
from pricewatch.llm.near_duplicates import near_duplicate_classes
from pricewatch.llm.repeated_passages import contexts, matched_rows, repeated_passages
from pricewatch.llm.url_filter import judge_urls
from pricewatch.llm.word_hashes import WordHashes
from tests.llm.conftest import prose


def words(text):
    return re.findall(r"\w+", (text or "").lower())


def shingles(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force_classes(rows):
    sets, n = [shingles(t) for _, t in rows], len(rows)
    root, links = [i for i, _ in rows], [0] * n
    pairs = [(a, b) for a, b in combinations(range(n), 2)
             if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    return sorted((i, r, k) for (i, _), r, k in zip(rows, root, links))


def edited(text, edits, draw):
    w = text.split()
    for _ in range(edits):
        w[draw.randrange(len(w))] = f"new{draw.randrange(10 ** 6)}"
    return " ".join(w)


def test_near_duplicates_equal_brute_force(spark, odd_docs, odd_texts, no_docs, monkeypatch):
    got = sorted(map(tuple, near_duplicate_classes(odd_docs).collect()))
    assert got == brute_force_classes(odd_texts)
    assert near_duplicate_classes(no_docs).count() == 0
    draw = random.Random(3)
    rows = [(i, edited(prose(i % 3, 150), draw.randrange(7), draw)) for i in range(90)]
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)  # groups are cut into blocks
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == brute_force_classes(rows)


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "node long, root long")).collect()}
    assert got == {i: 1 for i in range(1, 21)} | {i: 100 for i in range(100, 120)}


def most_rows_in_a_task(spark, df):
    """The largest share of a frame's rows that one task makes, with nothing broadcast and small partitions kept apart."""
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_a_node_with_half_of_all_edges(spark):
    edges = [(0, i) for i in range(1, 3000)] + [(i, i + 1) for i in range(5000, 8000)]
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2"}
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        got = connected_components(spark.createDataFrame(edges, "node long, root long"))
        assert {(r.root, r["count"]) for r in got.groupBy("root").count().collect()} == {(0, 3000), (5000, 3001)}
        listed = spark.createDataFrame([("http://a.biz/x",)] + [(f"http://b.biz/{i}",) for i in range(900)], "url string")
        pages = spark.range(40_000).selectExpr("id page_id", "if(id % 2 = 0, 'http://a.biz/x', concat('http://b.biz/', id % 900)) url")
        judged = judge_urls(pages.repartition(8), listed).where("listed")
        assert judged.count() == 40_000 and most_rows_in_a_task(spark, judged) < 0.4
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_tiles_take_the_longest_match_first():
    item = list(range(20))
    doc = item[10:] + [99] + item[:12]  # reordered, with two words of overlap
    seeds = [(i, j) for i in range(len(doc) - 4) for j in range(len(item) - 4) if doc[i:i + 5] == item[j:j + 5]]
    assert greedy_tiles(seeds) == [(11, 0, 12), (2, 12, 8)]


def test_contamination(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame(
        [(1, prose(50, 40), 0), (2, prose(50, 40), 0), (3, "one two", 0), (4, None, 0), (None, prose(51, 30), 0)],
        "item_id long, text string, doc_id int")
    item = prose(50, 40).split()
    reordered = " ".join([*item[20:], "and", *item[:20]])
    docs = spark.createDataFrame([(1, f"{prose(60, 50)} {reordered}"), (2, " ".join(item[:15])), (3, None), (4, prose(51, 30)),
                                  (4, prose(51, 30)), (5, prose(61, 80))], "doc_id long, text string")
    got = {r.doc_id: (r.item_ids, r.coverage, len(r.tiles)) for r in contaminated_documents(docs, benchmark).collect()}
    assert got == {1: ([1, 2], 1.0, 2), 4: ([], 1.0, 1)}
    assert contaminated_documents(odd_docs, benchmark).count() == 0
    assert contaminated_documents(no_docs, benchmark).count() == 0
    assert contaminated_documents(docs, benchmark.limit(0)).count() == 0


def plain_tiles(doc, item):
    """Greedy string tiling word by word: the number of words of ``item`` that tiles cover."""
    marked, item_marked, covered = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for a in range(len(doc)):
            for b in range(len(item)):
                n = 0
                while (a + n < len(doc) and b + n < len(item) and doc[a + n] == item[b + n]
                       and a + n not in marked and b + n not in item_marked):
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < 5:
            return covered
        marked.update(range(a, a + n))
        item_marked.update(range(b, b + n))
        covered += n


def test_contamination_equals_plain_tiling(spark):
    # Made-up texts of few words, so that phrases repeat within and across them.
    draw = random.Random(11)
    common = "what is the name of the".split()

    def text(n):
        return [draw.choice("abcdefgh") for _ in range(n)]

    items = [text(draw.randint(5, 40)) for _ in range(12)] + [common + text(4), common + text(30)]
    docs = []
    for _ in range(60):
        item = draw.choice(items)
        cut, end = draw.randrange(len(item)), draw.randint(1, len(item))
        docs.append(text(10) + item[cut:end] + text(3) + item[:cut] + common * draw.randrange(2))
    want = {(i, k) for i, doc in enumerate(docs) for k, item in enumerate(items)
            for n in [plain_tiles(doc, item)] if n >= len(item) / 2 and n >= min(12, len(item))}
    got = contaminated_documents(spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string"),
                                 spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string"))
    found = {(r.doc_id, k) for r in got.collect() for k in r.item_ids}
    assert found == want and 20 < len(want) < 200


def repeated_words(rows):
    """The document and place of every word in a run of fifty that another document holds, too."""
    seen = {}
    for i, text in rows:
        w = words(text)
        for at in range(len(w) - 49):
            seen.setdefault(tuple(w[at:at + 50]), set()).add(i)
    found = set()
    for i, text in rows:
        w = words(text)
        found |= {(i, at + k) for at in range(len(w) - 49) if len(seen[tuple(w[at:at + 50])]) > 1 for k in range(50)}
    return found


def found_words(spark, rows, **options):
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), **options).collect()
    return {(r.doc_id, at) for r in found for at in range(r.start_word, r.end_word)}


def test_repeated_passages_equal_brute_force(spark, odd_docs, odd_texts, no_docs):
    shared = [prose(70 + i, 50 + 12 * i) for i in range(4)]
    rows = odd_texts + [(100 + i, f"{prose(200 + i, 40 + i)} {shared[i % 4]} {prose(300 + i, 90)}") for i in range(20)]
    assert found_words(spark, rows) == repeated_words(rows)
    assert sorted(r.doc_id for r in repeated_passages(odd_docs).collect()) == [1, 2, 3, 9]
    assert repeated_passages(no_docs).count() == 0


def test_passages_around_a_line_that_all_documents_hold(spark):
    draw = random.Random(4)

    def text(n):
        return " ".join(f"v{draw.randrange(10 ** 6)}" for _ in range(n))

    line, rows = text(30), []
    for pair in range(150):  # each pair shares 25 words before the line or after it, or some on both sides
        before, after = text((25, 0, 12)[pair % 3]), text((0, 25, 13)[pair % 3])
        rows += [(2 * pair + k, f"{text(60)} {before} {line} {after} {text(60)}") for k in range(2)]
    passage = text(55)
    rows += [(1000, " ".join(f"{passage} {text(9)}" for _ in range(40))), (1001, f"{text(60)} {passage} {text(60)}")]
    assert found_words(spark, rows) == repeated_words(rows)
    assert found_words(spark, rows, piece=37) == repeated_words(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # partners lie in several partitions
    try:
        assert found_words(spark, rows) == repeated_words(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_copies_hand_over_few_rows():
    after, before = contexts(WordHashes()(prose(5, 80)), np.array([3]))  # near the start of the text
    found = list(matched_rows((i, 3, bytes(after[0]), bytes(before[0])) for i in range(2000)))
    assert sum(r[1] is not None for r in found) == 2000
    assert sum(r[1] is None for r in found) < 50
