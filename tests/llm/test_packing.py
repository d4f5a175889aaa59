import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kinsight.llm.packing import pack, pack_documents, plan_sequences

from .samples import SCHEMA, documents, odd_texts

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def assert_gapless(rows, limit):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= limit
    return len(by_sequence)


@pytest.mark.parametrize("limit", [64, 2048])
def test_pieces_rebuild_each_document(spark, limit):
    texts = odd_texts()
    rows = pack_documents(documents(spark, texts), BPE, limit).collect()
    assert_gapless(rows, limit)
    pieces = defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
    plain = Tokenizer.from_file(BPE)
    for i, t in enumerate(texts):
        ids, at = [*plain.encode(t or "", add_special_tokens=False).ids, 0], 0
        for n, r in enumerate(sorted(pieces[i], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (n, at)
            assert n == 0 or r["length"] == limit
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[at:at + r["length"]], "<u4").tobytes())
            at += r["length"]
        assert at == len(ids)


@pytest.mark.parametrize("seed", range(4))
def test_plan_seats_every_piece_once_and_tightly(seed):
    r = random.Random(seed)
    lengths = [min(100, int(r.expovariate(1 / 30)) + 1) for _ in range(3000)]
    counts = np.bincount(lengths, minlength=101)
    plan = plan_sequences(counts, 100)
    filled, seated = defaultdict(int), defaultdict(int)
    order = sorted(map(tuple, plan))
    for (n, first, repeats, sequence, _), after in zip(order, [*order[1:], None], strict=True):
        end = after[1] if after and after[0] == n else counts[n]
        seated[n] += end - first
        for s in range(sequence, sequence + repeats):
            filled[s] += n * (end - first) // repeats
    assert all(seated[n] == counts[n] for n in seated) and sum(seated.values()) == 3000
    assert max(filled.values()) <= 100
    assert len(filled) <= 1.01 * sum(lengths) / 100 + 1


def test_common_length_is_seated_whole(spark):
    pieces = spark.range(9000).selectExpr("id as doc_id", "0 as piece", "0L as start",
                                          "if(id % 3 > 0, 700L, id % 2048 + 1) as length", "id as ids_crc32")
    rows = pack(pieces, rows_per_group=50).collect()
    assert len(rows) == 9000
    assert_gapless(rows, 2048)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), BPE).count() == 0


def test_a_long_run_of_spaces_is_encoded(spark):
    text = "a" + " " * 1_000_000 + "b"
    rows = pack_documents(documents(spark, [text, "c"]), BPE).where("doc_id = 0").collect()
    assert sum(r["length"] for r in rows) == len(Tokenizer.from_file(BPE).encode(text, add_special_tokens=False).ids) + 1
