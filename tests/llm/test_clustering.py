import hashlib
import math
import random

import numpy as np
import pytest

from kinsight.llm.clustering import Bounds, Centroids, cluster_vectors, search, squared

SCHEMA = "vec_id long, embedding array<float>, cluster int, label int"


def brute(vectors, k, rounds, dim):
    """Plain k-means in Python integers."""
    points = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors
              if v and len(v) == dim and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(points, key=lambda p: hashlib.sha256(f"3:{p[0]}".encode()).hexdigest())[:k]
    centroids = [v for _, v in first]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    nearest = lambda v: min((apart(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in points:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    found = [(i, *nearest(v)[::-1]) for i, v in points]
    inertia = [sum(d for _, j, d in found if j == c) for c in range(len(centroids))]
    fit = lambda n: min(n, 2**63 - 1)
    return sorted((i, j, fit(d), fit(inertia[j]), fit(sum(inertia)), hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest())
                  for i, j, d in found)


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 9, 9) for i, v in vectors], SCHEMA).repartition(3)


def made_up(seed, dim, n, spread=1.0):
    r = random.Random(seed)
    middles = [[r.gauss(0, 2) for _ in range(dim)] for _ in range(6)]
    out = [(i, [round((m + r.gauss(0, spread)) * 8) / 8 for m in r.choice(middles)]) for i in range(n)]
    return out + [(n + i, out[3][1]) for i in range(n // 3)]  # a third are copies of one vector


@pytest.mark.parametrize(("dim", "k"), [(4, 8), (2, 13), (3, 1)])
def test_matches_plain_k_means(spark, dim, k):
    vectors = made_up(dim, dim, 400)
    vectors += [(900, None), (901, []), (902, [1.0]), (903, [math.nan] * dim), (904, [-math.inf] * dim), (905, [None] * dim)]
    got = cluster_vectors(table(spark, vectors), k, dim=dim, block_rows=70)
    assert sorted(map(tuple, got.collect())) == brute(vectors, k, 10, dim)


@pytest.mark.parametrize("outlier", [1e6, -3e38])
def test_huge_components_take_part(spark, outlier):
    vectors = [*made_up(5, 4, 60), (500, [outlier, 0.0, 0.0, 1.0])]
    got = cluster_vectors(table(spark, vectors), 5, dim=4)
    assert sorted(map(tuple, got.collect())) == brute([(i, [float(np.float32(x)) for x in v]) for i, v in vectors], 5, 10, 4)


def test_few_vectors_and_none(spark):
    vectors = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (2, [1.0, 2.5])]
    assert sorted(map(tuple, cluster_vectors(table(spark, vectors), 8, dim=2).collect())) == brute(vectors, 8, 10, 2)
    assert cluster_vectors(table(spark, []), 8, dim=2).count() == 0


def test_bounds_spare_most_distances():
    r = np.random.default_rng(1)
    middles = r.integers(-9000, 9000, (40, 8))
    points = middles[r.integers(0, 40, 3000)] + r.integers(-300, 300, (3000, 8))
    known, still = Bounds.unknown(len(points), 40), np.zeros(40)
    search(points, known, Centroids(middles, still))
    moved = middles + r.integers(-20, 20, middles.shape)
    computed = search(points, known, Centroids(moved, np.sqrt(squared(moved, middles))))
    assert (known.near == np.stack([squared(points, m) for m in moved]).argmin(0)).all()
    assert computed < 0.05 * 40 * len(points)
