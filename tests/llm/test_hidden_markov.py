import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from kinsight.llm.hidden_markov import HiddenMarkov, estimated, score_texts

from .samples import SCHEMA, documents, odd_texts


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_forward_and_counts_match_all_paths():
    rng = np.random.default_rng(1)
    k, n = 3, 5
    share = lambda x, axis: (x / x.sum(axis, keepdims=True)).astype(np.float32)
    m = HiddenMarkov(share(rng.random(k), 0), share(rng.random((k, k)), 1), share(rng.random((n, k)), 0))
    sequences = [[0, 3, 1, 4], [2], [1, 1, 0, 2, 3, 4]]
    begin = np.r_[0, np.cumsum([len(s) for s in sequences])]
    first, moves, emits, likely = np.zeros(k), np.zeros((k, k)), np.zeros((n, k)), []
    for s in sequences:
        paths = {p: m.first[p[0]] * math.prod(m.emits[x, q] for x, q in zip(s, p, strict=True))
                 * math.prod(m.moves[a, b] for a, b in zip(p, p[1:])) for p in product(range(k), repeat=len(s))}
        total = sum(paths.values())
        likely.append(math.log10(total))
        for p, w in paths.items():
            first[p[0]] += w / total
            for a, b in zip(p, p[1:]):
                moves[a, b] += w / total
            for x, q in zip(s, p, strict=True):
                emits[x, q] += w / total
    symbols = np.array(sum(sequences, []), dtype=np.int32)
    assert np.allclose(m.log10(symbols, begin), likely, atol=1e-4)
    for got, want in zip(m.expected(symbols, begin), (first, moves, emits), strict=True):
        assert np.allclose(got, want, atol=1e-4)
    again = estimated(*m.expected(symbols, begin), np.full(n, 1 / n))
    assert np.allclose(again.emits.sum(0), 1, atol=1e-5)


@pytest.mark.parametrize("frequent", [5, 1000])
def test_counts_and_base_score(spark, frequent):
    texts = odd_texts()
    docs = documents(spark, texts)
    seen = Counter(w for i, t in enumerate(texts) if i % 3 for w in words_of(t))
    total = sum(seen.values())
    rows = score_texts(docs, docs.where("doc_id % 3 > 0"), frequent, rounds=1, shares=2).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        w = words_of(texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(w), sum(seen[x] > 0 for x in w), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[x] + 1) / (total + len(seen) + 1)) for x in w), rel=1e-9)
        assert r["score"] < 0


def test_unseen_texts_are_likelier_than_by_single_words(spark):
    """Made-up texts that stay with one of two vocabularies."""
    r = random.Random(3)
    sides = [["".join(r.choices(s, k=4)) for _ in range(60)] for s in ("abcdef", "uvwxyz")]
    docs = documents(spark, [" ".join(r.choices(sides[i % 2], k=r.randint(5, 60))) for i in range(400)])
    rows = score_texts(docs, docs.where("doc_id % 4 > 0")).where("doc_id % 4 = 0").collect()
    assert sum(x["score"] - x["base_score"] for x in rows) > 0.2 * sum(x["n_tokens"] for x in rows)


def test_empty_tables(spark):
    empty, docs = spark.createDataFrame([], SCHEMA), documents(spark, ["a b", None])
    assert score_texts(empty, empty).count() == 0
    assert {(r["n_tokens"], r["n_known"], r["base_score"]) for r in score_texts(docs, empty).collect()} == {(3, 0, 0.0), (1, 0, 0.0)}
