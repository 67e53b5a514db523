import hashlib
import math
import random

import numpy as np
import pytest

from pricewatch.llm.centroid_clusters import centroid_clusters, dot_products, from_planes, to_planes

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int, planes string"


def expected(rows, clusters=16, rounds=3):
    """The same clusters with plain whole numbers, one vector at a time."""
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v, *_ in rows
            if i is not None and v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in first[:clusters]]

    def apart(v, c):
        return sum((a - b) ** 2 for a, b in zip(v, c))

    def nearest(v):
        return min((apart(v, c), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        held = {}
        for _, v in kept:
            held.setdefault(nearest(v)[1], []).append(v)
        for number, vectors in held.items():
            centroids[number] = [sum(c) // len(vectors) for c in zip(*vectors)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = {n: sum(d for _, m, d in found if m == n) for _, n, _ in found}
    return sorted((i, n, d, inertia[n], sum(inertia.values()),
                   hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for i, n, d in found)


def test_dot_products_from_bit_planes():
    draw = np.random.default_rng(1)
    for top in (1, 70, 1 << 27):
        a, b = draw.integers(-top, top, (50, 64)), draw.integers(-top, top, (7, 64))
        assert (from_planes(to_planes(a)) == a).all()
        assert (dot_products(to_planes(a), to_planes(b)) == a @ b.T).all()


@pytest.mark.parametrize("count", [400, 9])
def test_clusters_equal_brute_force(spark, count):
    draw = random.Random(count)
    rows = [(i, [draw.gauss(i % 5, 0.7) for _ in range(64)]) for i in range(count)]
    rows += [(i, [0.5] * 64) for i in range(1000, 1000 + count)] + rows[:3]  # a third or more are equal
    rows += [(2000, None), (2001, [1.0] * 63), (2002, [None] + [1.0] * 63), (2003, [math.nan] * 64), (2004, []),
             (2005, [math.inf] + [0.0] * 63), (None, [0.0] * 64), (2006, [1.0] * 65), (2007, [-300.25] * 64)]
    df = spark.createDataFrame([(*r, "c", 1, "p") for r in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, centroid_clusters(df).collect())) == expected(rows)


def test_no_vectors(spark):
    assert centroid_clusters(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_too_large_for_exact_distances(spark):
    with pytest.raises(Exception, match="components must lie between"):
        centroid_clusters(spark.createDataFrame([(1, [3e30] * 64, "c", 1, "p")], SCHEMA))
