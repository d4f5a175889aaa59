import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinsight.llm.vector_search import top_k


def brute(vectors, k):
    ok = {i: [math.floor(64 * x) for x in v] for i, v in vectors
          if v and all(x is not None and math.isfinite(x) for x in v)}
    out, largest = set(), 2**63 - 1
    for q in (i for i in ok if i % 5 == 0):
        scored = sorted((-min(max(sum(a * b for a, b in zip(ok[q], v, strict=True)), -largest - 1), largest), i) for i, v in ok.items()
                        if i != q and len(v) == len(ok[q]))
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])}
    return out


@pytest.mark.parametrize(("spread", "blocks"), [(1, (2048, 16_384)), (1, (7, 50)), (90, (7, 50))])
def test_matches_brute_force(spark, spread, blocks):
    r = random.Random(3)
    vectors = [(i, [r.gauss(0, spread) for _ in range(6)]) for i in range(200)]
    vectors = [(i, [round(x * 4) / 4 for x in v]) for i, v in vectors]
    vectors += [(200 + i, vectors[3][1]) for i in range(60)]  # one common vector
    vectors += [(300, None), (305, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (310, [math.nan] * 6), (315, [math.inf] * 6), (320, []),
                (325, [1.0, 2.0]), (326, [3.0, 2.0])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(4)
    got = top_k(df, F.col("vec_id") % 5 == 0, 10, query_rows=blocks[0], candidate_rows=blocks[1])
    assert {tuple(x) for x in got.collect()} == brute(vectors, 10)


def test_fewer_vectors_than_k_and_empty_table(spark):
    schema = "vec_id long, embedding array<float>"
    df = spark.createDataFrame([(0, [1.0]), (1, [-1.0]), (2, [0.5])], schema)
    assert [tuple(x) for x in top_k(df, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 2, 2048), (0, 2, 1, -4096)]
    assert top_k(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("outlier", [1e6, 3e38, -3e38])
def test_one_huge_component_leaves_the_others_comparable(spark, outlier):
    r = random.Random(5)
    vectors = [(i, [r.randint(-40, 40) / 8 for _ in range(6)]) for i in range(400)]
    vectors += [(1000, [outlier, 1.0, 1.0, 1.0, 1.0, 1.0]), (1001, [outlier, 0.0, 0.0, 0.0, 0.0, 0.0])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    exact = [(i, [float(np.float32(x)) for x in v]) for i, v in vectors]
    assert {tuple(x) for x in top_k(df, F.col("vec_id") % 5 == 0, 10).collect()} == brute(exact, 10)
