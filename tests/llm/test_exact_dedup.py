import hashlib
import re
from collections import defaultdict

import pytest

from kinsight.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from kinsight.llm.near_dedup import drop_near_duplicates

from .samples import SCHEMA, documents, odd_texts


def expected(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append(i)
    out = {}
    for bare, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            out[i] = (i, keep, len(ids), i == keep, hashlib.sha256(bare.encode()).hexdigest())
    return out


@pytest.mark.parametrize("block_bytes", [7, 16_384])
def test_groups_match_brute_force(spark, block_bytes):
    texts = odd_texts()
    texts += [texts[8], texts[8][:-1], texts[8] + " a", "ab" * 7, "ab" * 14, "ab" * 14, "a b" * 14]
    got = {r["doc_id"]: tuple(r) for r in exact_duplicate_groups(documents(spark, texts), block_bytes).collect()}
    assert got == expected(texts)


def test_dropping_keeps_one_of_each_text(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in expected(texts).items() if r[3]}


def test_empty_table_null_ids_and_repeated_rows(spark):
    assert exact_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (3, "ab"), (3, "ab"), (None, "c")], "doc_id long, text string")
    got = sorted((r["doc_id"] is None, r["group_size"]) for r in exact_duplicate_groups(rows).collect())
    assert got == [(False, 3), (False, 3), (True, 1), (True, 3)]


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_dropping_tells_rows_apart_that_share_a_doc_id(spark, drop):
    long = " ".join(map(str, range(40)))
    rows = [(1, long), (1, long), (2, long), (2, "only here"), (None, "no id"), (None, long), (3, "only here too"), (3, "only here too")]
    kept = drop(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == [(1, long), (2, "only here"), (3, "only here too"), (None, "no id")]
