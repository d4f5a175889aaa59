"""Removal of repeated passages and strings, against brute force over all windows."""

import random

import numpy as np
import pytest

from kinsight.llm import suffix_dedup
from kinsight.llm.passage_dedup import remove_repeated_passages
from kinsight.llm.suffix_dedup import prefix_classes, remove_repeated_bytes

from .samples import SCHEMA, documents, odd_texts


def kept_parts(texts, window):
    """For each sequence: which symbols stay."""
    least = {}
    for i, t in enumerate(texts):
        for j in range(len(t) - window + 1):
            least.setdefault(tuple(t[j:j + window]), i)
    out = []
    for i, t in enumerate(texts):
        gone = [False] * len(t)
        for j in range(len(t) - window + 1):
            if least[tuple(t[j:j + window])] < i:
                gone[j:j + window] = [True] * window
        out.append(gone)
    return out


def repeated_texts():
    r = random.Random(7)
    texts = odd_texts(5) + ["ab " * 90, "ab " * 60, "x" * 200, "x" * 50, "x" * 49]
    words = " ".join(t for t in texts if t).split()
    for n in (9, 10, 11, 30, 49, 50, 51, 80):
        a = r.randrange(len(words) - 100)
        texts.append(" ".join(r.choices(words, k=20) + words[a:a + n] + r.choices(words, k=20)))
    return texts


@pytest.mark.parametrize("window", [50, 10])
def test_passages(spark, window):
    texts = repeated_texts()
    words = [(t or "").encode().split() for t in texts]
    got = {r["doc_id"]: tuple(r) for r in remove_repeated_passages(documents(spark, texts), window, 21).collect()}
    for i, gone in enumerate(kept_parts(words, window)):
        kept = b" ".join(w for w, g in zip(words[i], gone, strict=True) if not g).decode()
        assert got[i] == (i, len(words[i]), sum(gone), kept)


@pytest.mark.parametrize("task_rows", [20_000, 50])
def test_bytes(spark, task_rows):
    texts = repeated_texts()
    raw = [(t or "").encode() for t in texts]
    got = {r["doc_id"]: r for r in remove_repeated_bytes(documents(spark, texts), 50, 21, task_rows).collect()}
    for i, gone in enumerate(kept_parts(raw, 50)):
        spans = sum(g and (j == 0 or not gone[j - 1]) for j, g in enumerate(gone))
        kept = bytes(b for b, g in zip(raw[i], gone, strict=True) if not g)
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["kept_bytes"])) == (
            len(raw[i]), sum(gone), spans, kept)


def test_a_line_in_many_documents_is_spread_over_keys(spark):
    r = random.Random(3)
    own = lambda: "".join(r.choices("abcdefgh", k=60))
    texts = [own() + "-- one line that many pages have --" + own() for _ in range(300)]
    texts += [own() + texts[i][40:120] + own() for i in range(0, 300, 30)]
    rows = suffix_dedup._settled_and_open(documents(spark, texts), 50, 21, 100)[1]
    assert rows.groupBy("anchor").count().agg({"count": "max"}).first()[0] < 100
    got = {r["doc_id"]: bytes(r["kept_bytes"]) for r in remove_repeated_bytes(documents(spark, texts), 50, 21, 100).collect()}
    for i, gone in enumerate(kept_parts([t.encode() for t in texts], 50)):
        assert got[i].decode() == "".join(c for c, g in zip(texts[i], gone, strict=True) if not g)


@pytest.mark.parametrize("task_rows", [20_000, 5])
def test_a_passage_found_twice_in_one_document(spark, task_rows):
    """Parts of it are in an earlier document, between other bytes; both places go, in every later document."""
    r = random.Random(5)
    own = lambda: "".join(r.choices("abcdefgh", k=60))
    passage = "".join(r.choices("stuvwxyz", k=90))
    texts = [own() + passage[:a] + own() + passage[a - 20:] for a in (55, 70, 85)]
    texts += [own() + passage + own() + passage + own(), own() + passage[10:80] + own() + passage[10:80], passage * 3]
    got = {r["doc_id"]: r for r in remove_repeated_bytes(documents(spark, texts).coalesce(1), 50, 21, task_rows).collect()}
    for i, gone in enumerate(kept_parts([t.encode() for t in texts], 50)):
        assert got[i]["n_removed"] == sum(gone)
        assert bytes(got[i]["kept_bytes"]).decode() == "".join(c for c, g in zip(texts[i], gone, strict=True) if not g)


def test_prefix_classes_match_plain_grouping():
    r = random.Random(1)
    for depth in (1, 5, 8, 20, 50):
        text = np.array(r.choices(range(1, 4), k=300) * 2 + [0] + r.choices([1, 2], k=200) + [0], dtype=np.uint16)
        classes = prefix_classes(text, depth)
        padded = [*text.tolist(), *[0] * depth]
        inside = [i for i in range(len(text)) if 0 not in padded[i:i + depth]]
        pairs = {(classes[i], tuple(padded[i:i + depth])) for i in inside}
        assert len(pairs) == len({c for c, _ in pairs}) == len({p for _, p in pairs})


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(empty, row_bits=21).count() == remove_repeated_bytes(empty, row_bits=21).count() == 0
