"""Removal of word passages that an earlier document already has.

First pass: each partition counts its windows in a count-min sketch and the
sketches are merged; they never count too little.  Second pass: only windows
that look repeated are grouped exactly, so none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinsight.llm.repeats import anchor_runs, count_anchors, covered, ids_or_last, smallest_in_group, with_marks
from kinsight.llm.text_arrays import mix, span_hashes, text_blocks, word_hashes, word_spans

BLOCK = 2 << 20


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_spans(data, offsets)
    return word_hashes(data, starts, ends), first


def _windows(docs: DataFrame, window: int, row_bits: int, held_windows: int = 1_500_000) -> DataFrame:
    """(doc, start, count, anchor, content, settled): windows that look repeated.

    A window that a smaller doc_id of the same task also has is settled at
    once; neighbouring ones share a row.  So a passage is sent about once by
    each task, however many documents have it.  A task looks back over about
    ``held_windows`` windows.
    """
    sketch = count_anchors(docs, _words, window, row_bits, BLOCK)

    def looked_at(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows of document, start, anchor, content for the windows of a block."""
        values, first = _words(data, offsets)
        runs = anchor_runs(values, first, window)
        hit = np.flatnonzero(sketch.value.repeated(runs.anchor))
        count = runs.count[hit]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(runs.start[hit], count) + step
        local = np.repeat(runs.doc[hit], count)
        return np.stack([ids[local], at - first[local], np.repeat(runs.anchor[hit], count).view(np.int64),
                         span_hashes(values, at, at + window).view(np.int64)])

    def settle(held: list[np.ndarray]) -> pa.RecordBatch:
        doc, start, anchor, content = np.concatenate(held, axis=1)
        known = doc > smallest_in_group(content ^ mix(anchor.view(np.uint64)).view(np.int64), doc)
        goes_on = np.r_[False, known[:-1] & known[1:] & (start[1:] == start[:-1] + 1) & (doc[1:] == doc[:-1])]
        head = np.flatnonzero(~goes_on)
        count = np.diff(np.r_[head, len(doc)])
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[head]), pa.array(start[head].astype(np.int32)), pa.array(count.astype(np.int32)),
             pa.array(anchor[head]), pa.array(content[head]), pa.array(known[head])],
            ["doc", "start", "count", "anchor", "content", "settled"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = ids_or_last(batch.column(0))
            for row, offsets, data in text_blocks(batch.column(1), BLOCK):
                held.append(looked_at(ids[row:], data, offsets))
                size += held[-1].shape[1]
                if size >= held_windows:
                    yield settle(held)
                    held, size = [], 0
        if size:
            yield settle(held)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc long, start int, count int, anchor long, content long, settled boolean")


def remove_repeated_passages(docs: DataFrame, window: int = 50, row_bits: int = 27) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for each row of ``docs``.

    A word goes if a window of ``window`` words over it also starts in a
    document with a smaller doc_id.  Kept words are joined by single spaces.
    Null counts as an empty text; rows without a doc_id lose nothing; doc_id
    must be unique, though identical rows may repeat and are judged alike.
    """
    # A settled row stands for other windows too, so it is kept apart from the group of its first one.
    group = Window.partitionBy("anchor", "content", F.when(F.col("settled"), F.struct("doc", "start")))
    marks = (_windows(docs, window, row_bits).withColumn("least", F.min("doc").over(group))
             .where("settled or doc > least").select("doc", "start", "count"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, starts, counts in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if starts.is_valid:
                    gone = covered(len(words), starts.values.to_numpy(), counts.values.to_numpy(), window)
                    words = [words[i] for i in np.flatnonzero(~gone)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept_text"])

    return with_marks(docs, marks).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")
