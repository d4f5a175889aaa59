"""Shared parts of the operators that remove passages repeated across documents.

A window is a run of fixed length of words or bytes.  Its anchor is the run of
half that length inside it whose hash is smallest; equal windows have equal
anchors, and neighbouring windows mostly share one.  So windows can be counted
and brought together by a few anchors instead of one by one.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinsight.llm.text_arrays import equal_span_hashes, mix, text_blocks

PART_BITS = 20
_PLACE = np.uint64((1 << 32) - 1)  # a text has fewer bytes than that

#: Turns a block's (bytes, offsets) into a 64-bit value per symbol and each text's first symbol.
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass
class AnchorRuns:
    """Runs of neighbouring windows with one anchor: text, anchor hash, anchor place, first window, windows."""

    doc: np.ndarray
    anchor: np.ndarray
    place: np.ndarray
    start: np.ndarray
    count: np.ndarray


def anchor_runs(values: np.ndarray, first: np.ndarray, window: int) -> AnchorRuns:
    """The anchors of all windows that lie within one text."""
    core = window // 2
    has_windows = np.diff(first) >= window
    if not has_windows.any():
        none = np.zeros(0, np.int64)
        return AnchorRuns(none, none.astype(np.uint64), none, none, none)
    hashes = equal_span_hashes(values, core)
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    span, wanted = 1, window - core + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    new = np.zeros(len(least) + 1, dtype=bool)
    np.not_equal(least[1:], least[:-1], out=new[1:-1])
    new[first[:-1][has_windows]] = True
    new[first[1:][has_windows] - window + 1] = True  # from here on windows reach into the next text
    new[-1] = True
    heads = np.flatnonzero(new)
    start, count = heads[:-1], np.diff(heads)
    doc = np.searchsorted(first, start, side="right") - 1
    within = start + window <= first[doc + 1]
    doc, start, count = doc[within], start[within], count[within]
    place = (least[start] & _PLACE).astype(np.int64)
    return AnchorRuns(doc, hashes[place], place, start, count)


def _cells(anchors: np.ndarray, row_bits: int) -> np.ndarray:
    """Cells of the two sketch rows for each anchor."""
    shift = np.uint64(64 - row_bits)
    return np.concatenate([mix(anchors ^ np.uint64(77)) >> shift, (mix(anchors ^ np.uint64(1234)) >> shift) + np.uint64(1 << row_bits)])


class RepeatSketch:
    """A merged count-min sketch, reduced to whether each cell counts two or more."""

    def __init__(self, bits: np.ndarray, row_bits: int):
        self.bits, self.row_bits = bits, row_bits

    def repeated(self, anchors: np.ndarray) -> np.ndarray:
        """False only for anchors that occur once in the whole corpus."""
        cells = _cells(anchors, self.row_bits)
        hit = (self.bits[cells >> np.uint64(3)] >> (np.uint64(7) - (cells & np.uint64(7))).astype(np.uint8)) & 1
        return hit.reshape(2, -1).all(0)


def count_anchors(docs: DataFrame, symbols: Symbols, window: int, row_bits: int, block_bytes: int) -> Broadcast:
    """Count-min sketch of all anchors: one per partition, merged part by part.

    Partitions send only their filled cells.  The merged sketch has 2 rows of
    2**row_bits cells, one bit each after merging, whatever the corpus: that is
    what is broadcast.  In a corpus too large for it more anchors look
    repeated, which costs time in the exact step and changes no result.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(found: list[np.ndarray]) -> pa.RecordBatch:
            cells = np.sort(np.concatenate(found))
            cells = cells[np.r_[True, True, cells[2:] != cells[:-2]]] if len(cells) > 2 else cells  # two of a kind are enough
            part = cells >> np.uint64(PART_BITS)
            cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
            low = (cells & np.uint64((1 << PART_BITS) - 1)).astype(np.int32)
            steps = [zlib.compress(np.diff(low[a:b], prepend=0).astype("<i4").tobytes(), 1) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]].astype(np.int32)), pa.array(steps, pa.binary())], ["part", "cells"])

        held, size = [], 0
        for batch in batches:
            for _, offsets, data in text_blocks(batch.column(0), block_bytes):
                anchors = anchor_runs(*symbols(data, offsets), window).anchor
                if len(anchors):
                    held.append(_cells(anchors, row_bits))
                    size += len(held[-1])
                if size > 4_000_000:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([last], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())], ["part", "repeated"])

        last = None
        for batch in batches:
            for part, steps in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if part != last:
                    if last is not None:
                        yield packed()
                    last, (once, twice) = part, np.zeros((2, 1 << PART_BITS), dtype=bool)
                cells = np.cumsum(np.frombuffer(zlib.decompress(steps.as_buffer()), "<i4"))
                again = np.r_[False, cells[1:] == cells[:-1]]
                twice[cells[again]] = True
                cells = cells[~again]
                twice[cells] |= once[cells]
                once[cells] = True
        if last is not None:
            yield packed()

    parts = docs.select("text").mapInArrow(sketch, "part int, cells binary").repartition("part").sortWithinPartitions(
        "part").mapInArrow(merge, "part int, repeated binary")
    bits = np.zeros(2 << row_bits >> 3, dtype=np.uint8)
    each = 1 << PART_BITS >> 3
    for row in parts.toLocalIterator():
        bits[row["part"] * each:(row["part"] + 1) * each] = np.frombuffer(row["repeated"], np.uint8)
    return docs.sparkSession.sparkContext.broadcast(RepeatSketch(bits, row_bits))


class HashBits:
    """Whether a 64-bit hash may be in a set: one bit for each value of its first ``bits`` bits.

    The size is fixed.  A full table says yes to hashes that are not in the set,
    never no to one that is.
    """

    def __init__(self, found: DataFrame, bits: int):
        cell = F.shiftrightunsigned(found[found.columns[0]], 64 - bits)
        words = found.select(F.shiftright(cell, 6).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (cell % 64).cast("int")).alias("bit")).groupBy(
            "word").agg(F.bit_or("bit").alias("bits")).toArrow()
        self.bits = bits
        self.words = np.zeros(1 << bits - 6, dtype=np.uint64)
        self.words[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        cell = hashes >> np.uint64(64 - self.bits)
        return (self.words[cell >> np.uint64(6)] >> (cell & np.uint64(63)) & np.uint64(1)).astype(bool)


def ids_or_last(column: pa.Array) -> np.ndarray:
    """Document ids; a missing one counts as the largest, so that it decides nothing."""
    return column.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)


def smallest_in_group(group: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each item the smallest ``doc`` among items of the same ``group``."""
    order = np.argsort(group)
    ordered = group[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(group) else order
    out = np.empty_like(doc)
    if len(group):
        out[order] = np.repeat(np.minimum.reduceat(doc[order], first), np.diff(np.r_[first, len(group)]))
    return out


def with_marks(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """(doc_id, text, starts, counts): each document with its runs of repeated windows from ``marks`` (doc, start, count)."""
    runs = marks.groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    return docs.select("doc_id", "text").join(runs.hint("shuffle_hash"), F.col("doc_id") == F.col("doc"), "left").select(
        "doc_id", "text", F.col("runs.start").alias("starts"), F.col("runs.count").alias("counts"))


def covered(size: int, starts: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Which of ``size`` symbols some marked window covers."""
    change = np.zeros(size + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts + window - 1, -1)
    return np.cumsum(change[:size]) > 0
