import random
from itertools import combinations

from pricewatch.llm import odd_sketches
from pricewatch.llm.odd_sketches import most_odd_bits, near_copies
from tests.llm.conftest import prose


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def expected(rows):
    sets, root = [shingles(t) for _, t in rows], [i for i, _ in rows]
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return sorted((i, len(s), r, i == r) for (i, _), s, r in zip(rows, sets, root))


def edited(text, edits, draw):
    w = text.split()
    for _ in range(edits):
        w[draw.randrange(len(w))] = f"new{draw.randrange(10 ** 6)}"
    return " ".join(w)


def test_components_equal_brute_force(spark, odd_docs, odd_texts, no_docs):
    assert sorted(map(tuple, near_copies(odd_docs).collect())) == expected(odd_texts)
    assert near_copies(no_docs).count() == 0


def test_large_groups_are_cut_into_blocks_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(odd_sketches, "BLOCK", 6)
    draw = random.Random(4)
    rows = [(i, edited(prose(i % 3, 150), draw.randrange(9), draw)) for i in range(120)]
    rows.append((500, prose(7, 200)))  # a chain: each links to its neighbours only
    for i in range(501, 520):
        rows.append((i, edited(rows[-1][1], 4, draw)))
    rows += [(600, "one"), (601, "ONE"), (602, "two words"), (603, "two words"), (604, " ")]
    draw.shuffle(rows)
    assert sorted(map(tuple, near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == expected(rows)


def test_sketches_tell_similar_from_different_sets():
    draw, numbers = random.Random(1), odd_sketches.random_numbers()
    hashes = odd_sketches.SpacedWords()

    def sketch(text):
        found = odd_sketches.shingles(hashes(text))
        return odd_sketches.bands_and_sketch(odd_sketches.min_hashes(found, numbers), numbers)[1]

    base = prose(1, 600)
    fits = odd_sketches.similar_sketches([sketch(edited(base, n, draw)) for n in (0, 5, 15, 20)] + [sketch(edited(base, 150, draw)), sketch(prose(2, 600))])
    assert fits(sketch(base)).tolist() == [True] * 4 + [False] * 2
    assert most_odd_bits(95) < most_odd_bits(85) < 100
