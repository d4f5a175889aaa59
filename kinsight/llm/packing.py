"""Packing tokenised documents into training sequences by best-two-fit.

Documents are tokenised where they lie; longer ones are cut into full
sequences.  What decides a packing is only how many pieces there are of each
length, so the plan is made from that histogram (at most one row per possible
length): fill a sequence greedily, then replace its smallest piece by two
unpacked ones that fill the widened gap more tightly, and repeat that pattern
as often as the counts allow.  Pieces then take their places by rank among
those of their length.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinsight.llm.storage import store

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


# How a byte-level BPE tokenizer splits text before merging, in tiktoken's notation.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def byte_level_encoder(definition: str):
    """A tiktoken encoder with the ids of a byte-level BPE ``tokenizer.json``.

    tiktoken gives the same ids as the tokenizers library about four times
    faster.  Its ranks are the vocabulary's ids, whose keys spell each byte as
    one printable character.
    """
    import tiktoken

    parsed = json.loads(definition)
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = printable + sorted(set(range(256)) - set(printable))
    byte_of = {chr(b if i < len(printable) else 256 + i - len(printable)): b for i, b in enumerate(spelled)}
    ranks = {bytes(map(byte_of.__getitem__, word)): i
             for word, i in parsed["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoder, definition: str, text: str) -> np.ndarray:
    """Ids of ``text``; the slower tokenizers library takes texts whose long runs of spaces tiktoken gives up on."""
    try:
        return encoder.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        from tokenizers import Tokenizer

        return np.array(Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048,
                     end_id: int = 0) -> DataFrame:
    """Cut each document's tokens (its ids, then ``end_id``) into pieces of at most ``sequence_length``.

    Only the first piece of a longer document may be shorter.  Null counts as
    an empty text, which still has its end token.  The driver reads the
    tokenizer's file and sends it along, so executors need not have it.
    """
    closing = np.array([end_id], dtype="<u4").tobytes()
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(definition.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = token_ids(encoder, definition.value, text.as_py() or "").astype("<u4").tobytes() + closing
                total, at = len(ids) // 4, 0
                end = (total - 1) % sequence_length + 1
                for piece in range((total + sequence_length - 1) // sequence_length):
                    rows.append((doc_id, piece, at, end - at, zlib.crc32(ids[4 * at:4 * end])))
                    at, end = end, end + sequence_length
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()),
                                                strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def plan_sequences(counts: np.ndarray, sequence_length: int) -> np.ndarray:
    """Places for ``counts[n]`` pieces of each length n.

    Returns rows (length, first rank, repeats, first sequence, offset): the
    pieces of that length from that rank on fill the slot at ``offset``, then
    the next one of equal length, in ``repeats`` consecutive sequences.  Each
    pattern uses up most of what is left of some length, so the number of rows
    depends on ``sequence_length`` alone, not on the number of pieces.
    """
    left = counts.astype(np.int64).copy()
    used = np.zeros_like(left)
    plan, sequence = [], 0
    lengths = np.arange(len(left))

    def largest(limit: int) -> int:
        found = np.flatnonzero(left[:limit + 1])
        return int(found[-1]) if len(found) else 0

    while (first := largest(sequence_length)) > 0:
        chosen: dict[int, int] = {}
        gap, n = sequence_length, first
        while n:
            times = min(gap // n, int(left[n]))
            chosen[n] = chosen.get(n, 0) + times
            left[n] -= times
            gap -= times * n
            n = largest(gap)
        smallest = min(chosen)
        if gap and sum(chosen.values()) > 1:
            room = gap + smallest
            below = np.where(left[:room + 1] > 0, lengths[:room + 1], 0)
            fitting = np.maximum.accumulate(below)
            one = np.flatnonzero(below)
            other = fitting[room - one]
            other = np.where((other == one) & (left[one] < 2), fitting[np.maximum(one - 1, 0)], other)
            both = np.where(other > 0, one + other, 0)
            if len(both) and both.max() > smallest:
                best = int(both.argmax())
                left[smallest] += 1
                chosen[smallest] -= 1
                for n in (int(one[best]), int(other[best])):
                    chosen[n] = chosen.get(n, 0) + 1
                    left[n] -= 1
        chosen = {n: k for n, k in chosen.items() if k}
        repeats = 1 + min(int(left[n]) // k for n, k in chosen.items())
        offset = 0
        for n, k in sorted(chosen.items(), reverse=True):
            plan.append((n, int(used[n]), repeats, sequence, offset))
            left[n] -= (repeats - 1) * k
            used[n] += repeats * k
            offset += n * k
        sequence += repeats
    return np.array(plan, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, sequence_length: int = 2048, rows_per_group: int = 10_000) -> DataFrame:
    """``pieces`` (stored or cheap to recompute) with sequence_id and offset.

    Pieces of one length are ranked in groups dealt by hash, so a length that a
    third of all pieces share is not ranked by one task.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    histogram = np.zeros(sequence_length + 1, dtype=np.int64)
    for n, k in counts.items():
        histogram[n] = k
    plan = plan_sequences(histogram, sequence_length)
    order = np.lexsort((plan[:, 1], plan[:, 0]))
    length, first, repeats, sequence, offset = plan[order].T.copy()

    groups = max(64, int(histogram.max()) // rows_per_group)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    sizes = dealt.groupBy("length", "_group").count()
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece"))
    ranked = dealt.withColumn("_place", place).join(starts, ["length", "_group"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("_before") + F.col("_place") - 1).alias("_rank"))

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = int(first.max(initial=0)) + 1
        keys = length * span + first
        for batch in batches:
            n, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (3, 5))
            slot = np.searchsorted(keys, n * span + np.minimum(rank, span - 1), side="right") - 1
            nth = rank - first[slot]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[slot] + nth % repeats[slot]),
                 pa.array(offset[slot] + nth // repeats[slot] * n)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(seat, f"{PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048) -> DataFrame:
    """Tokenise, cut and pack ``docs``: one row per piece with its place in a sequence."""
    return pack(store(tokenised_pieces(docs, tokenizer_path, sequence_length)), sequence_length)
