import random
import re

import numpy as np
import pytest

from kinsight.llm.components import connected_components
from kinsight.llm.near_dedup import (
    KEY_HASHES,
    KEYS,
    SKETCH_BYTES,
    _across_groups,
    drop_near_duplicates,
    near_duplicate_groups,
    odd_sketches,
)

from .samples import SCHEMA, documents, odd_texts


def components(edges, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def expected(texts, k):
    sets = []
    for t in texts:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set())
    edges = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    label = components(edges, range(len(texts)))
    return {i: (i, len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def near_copies(seed):
    """Made-up groups of edited copies, some of them only linked through others."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdefg", k=4)) for _ in range(500)]
    out = odd_texts(seed)
    common = r.choices(words, k=60)
    for size in (2, 3, 40):
        base = r.choices(words, k=120)
        for _ in range(size):
            out.append(" ".join(w if r.random() > .03 else r.choice(words) for w in base))
    out += [" ".join(common + r.choices(words, k=25)) for _ in range(60)]
    chain = r.choices(words, k=200)
    for i in range(12):
        chain[i * 12:i * 12 + 9] = r.choices(words, k=9)
        out.append(" ".join(chain))
    r.shuffle(out)
    return out


@pytest.mark.parametrize(("k", "seed"), [(2, 1), (5, 2)])
def test_groups_match_all_pairs(spark, k, seed):
    texts = near_copies(seed)
    got = {r["doc_id"]: tuple(r) for r in near_duplicate_groups(documents(spark, texts), k).collect()}
    assert got == expected(texts, k)


def test_sketches_never_overstate_how_much_sets_differ():
    r = np.random.default_rng(3)
    for size in (0, 1, 150, 9000):
        shared = r.integers(0, 2**50, size, dtype=np.uint64)
        sets = [np.unique(np.r_[shared, r.integers(0, 2**50, own, dtype=np.uint64)]) for own in (0, 7, 300)]
        rows = odd_sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
        for a, x in zip(sets, rows, strict=True):
            for b, y in zip(sets, rows, strict=True):
                assert int(np.bitwise_count(x ^ y).sum()) <= len(np.setxor1d(a, b))


def test_a_pair_is_found_once_though_signature_bytes_agree_where_short_keys_differ(spark):
    same, sketch = bytes(2 * KEYS * KEY_HASHES), bytes(SKETCH_BYTES)
    short = {1: list(range(2 * KEYS)), 2: [-1, *range(1, KEYS), -1, -1, *range(KEYS + 2, 2 * KEYS)]}
    met = [left * KEYS + right for left in range(1, KEYS) for right in range(2, KEYS)]
    rows = [(1000 + slot, slot, doc, doc, 100, same, sketch, short[doc]) for slot in met for doc in short]
    keyed = spark.createDataFrame(rows, "key long, slot int, doc long, component long, n long, "
                                        "signature binary, sketch binary, short array<long>")
    assert [tuple(r) for r in _across_groups(keyed, .6, 80).collect()] == [(2, 1)]


def test_a_large_table_key_is_searched_block_by_block(spark):
    r = random.Random(8)
    pick = lambda: bytes(r.choices([1, 2], [3, 1], k=60))
    rows = [(1, 0, d, r.randrange(20), 100, pick(), bytes(SKETCH_BYTES), [0] * 2 * KEYS) for d in range(70)]
    keyed = spark.createDataFrame(rows, "key long, slot int, doc long, component long, n long, "
                                        "signature binary, sketch binary, short array<long>")
    whole, blocks = (sorted(map(tuple, _across_groups(keyed, .6, 80, block).collect())) for block in (1000, 9))
    assert whole == blocks and len(whole) > 100


def test_dropping_keeps_one_of_each_group(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in expected(texts, 5).items() if r[3]}


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_random_graphs(spark):
    r = random.Random(4)
    edges = [(r.randrange(300), r.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    want = components(edges, {n for e in edges for n in e})
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {n: c for n, c in want.items() if any(a != b and n in (a, b) for a, b in edges)}
