"""Quality classifier: ordinal regression with cumulative links on graded ratings.

A text's score is the sum of the learned weights of its distinct features:
hashed words, their last three bytes, and whether words repeat.  All grades
share these weights; ordered thresholds divide the score into grades, which
gives an expected grade and the probability of reaching any grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinsight.llm.sampling import bounded_sample
from kinsight.llm.text_arrays import LOWER, text_blocks, word_hashes, word_spans

BITS = 18


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text, and where each text's features begin."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    words = word_hashes(data, starts, ends)
    tails = word_hashes(data, np.maximum(starts, ends - 3), ends) ^ np.uint64(0x5851F42D4C957F2D)
    again = np.flatnonzero((words[1:] == words[:-1]) & (doc[1:] == doc[:-1]))
    bucket = np.concatenate([(words >> np.uint64(64 - BITS)).astype(np.int64), (tails >> np.uint64(64 - BITS)).astype(np.int64),
                             np.full(len(again), 1)])
    found = np.unique(np.concatenate([doc, doc, doc[again]]) << BITS | bucket)
    return found & ((1 << BITS) - 1), np.searchsorted(found, np.arange(len(offsets)) << BITS)


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of reaching grade 1, 2, ... for each text."""
        bucket, first = features(data, offsets)
        sums = np.r_[0.0, np.cumsum(self.weights[bucket], dtype=np.float64)]
        return _sigmoid((sums[first[1:]] - sums[first[:-1]])[:, None] - self.thresholds[None])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(graded: DataFrame, sample_rows: int = 12_000, epochs: int = 6, rate: float = 0.1,
          shrink: float = 1e-3, least_pull: float = 4.0, seed: int = 9) -> GradeModel | None:
    """Fit on at most about ``sample_rows`` rows of (doc_id, text, grade); None without any.

    Grades are 0, 1, 2, ...  Rows without a grade are left out.  Only
    features whose texts' mean grade lies ``least_pull`` standard errors or
    more off the overall mean get a weight; the rest would be learned by heart.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, offsets, data in text_blocks(batch.column(1)):
                bucket, first = features(data, offsets)
                found += [bucket[a:b].astype(np.int32).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["grade", "buckets"])

    usable = graded.where(F.col("grade").isNotNull()).select("doc_id", "text", F.col("grade").cast("int").alias("grade"))
    rows = sorted(bounded_sample(usable, sample_rows).select("grade", "text").mapInArrow(
        collect, "grade int, buckets binary").collect())
    if not rows:
        return None
    y = np.array([r["grade"] for r in rows])
    top = max(1, int(y.max()))
    x = [np.frombuffer(r["buckets"], np.int32) for r in rows]
    at, off = np.concatenate([np.zeros(0, np.int32), *x]), np.repeat(y - y.mean(), [len(b) for b in x])
    seen = np.bincount(at, minlength=1 << BITS)
    pull = np.abs(np.bincount(at, off, minlength=1 << BITS)) / (np.sqrt(np.maximum(seen, 1)) * (y.std() + 1e-9))
    telling = (seen >= 3) & (pull > least_pull)
    x = [b[telling[b]] for b in x]
    weights, squares = np.zeros(1 << BITS), np.full(1 << BITS, 1e-3)
    share = np.array([np.clip((y >= k).mean(), 0.01, 0.99) for k in range(1, top + 1)])
    thresholds = np.maximum.accumulate(np.log((1 - share) / share))
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(rows)), len(rows) // 32 + 1):
            if not len(batch):
                continue
            sizes = np.array([len(x[i]) for i in batch])
            at, doc = np.concatenate([x[i] for i in batch]), np.repeat(np.arange(len(batch)), sizes)
            score = np.bincount(doc, weights[at], minlength=len(batch))
            edges = np.r_[-np.inf, thresholds, np.inf]
            above, below = (_sigmoid(score - edges[y[batch] + k]) for k in (0, 1))
            # d(-log P(grade)) / d score, with P(grade) = above - below
            slope = above + below - 1
            gradient = np.bincount(at, slope[doc], minlength=len(weights)) if len(at) else np.zeros_like(weights)
            hit = np.unique(at)
            g = gradient[hit] + shrink * len(batch) * weights[hit]
            squares[hit] += g * g
            weights[hit] -= rate * g / np.sqrt(squares[hit])
            likely = np.maximum(above - below, 1e-9)
            for k in range(top):
                move = (np.where(y[batch] == k + 1, above * (1 - above), 0) - np.where(
                    y[batch] == k, below * (1 - below), 0)) / likely
                thresholds[k] -= 0.02 * move.mean()
            thresholds = np.maximum.accumulate(thresholds)
    return GradeModel(weights.astype(np.float32), thresholds)


def grade(docs: DataFrame, model: GradeModel | None, wanted: int = 2, least: float = 0.5) -> DataFrame:
    """Each row of ``docs`` with expected_grade, tail_probability and kept.

    ``tail_probability`` is that of reaching grade ``wanted``, and a document is
    kept if it is at least ``least``.  Without a model everything is kept, with
    null figures.  Null counts as an empty text, which is judged by the
    thresholds alone.
    """
    schema = "doc_id long, expected_grade double, tail_probability double, kept boolean"
    if model is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("expected_grade"),
                           F.lit(None).cast("double").alias("tail_probability"), F.lit(True).alias("kept"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = [np.zeros((0, len(model.thresholds)))]
            tails += [model.tails(data, offsets) for _, offsets, data in text_blocks(batch.column(1))]
            tails = np.concatenate(tails)
            reach = tails[:, min(wanted, tails.shape[1]) - 1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tails.sum(1)), pa.array(reach), pa.array(reach >= least)],
                                             ["doc_id", "expected_grade", "tail_probability", "kept"])

    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def keep_good(docs: DataFrame, model: GradeModel | None, wanted: int = 2, least: float = 0.5) -> DataFrame:
    """``docs`` without the rows that ``grade`` does not keep, judged where they lie."""
    if model is None:
        return docs

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [np.zeros(0, dtype=bool)]
            for _, offsets, data in text_blocks(batch.column("text")):
                tails = model.tails(data, offsets)
                kept.append(tails[:, min(wanted, tails.shape[1]) - 1] >= least)
            yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(judge, docs.schema)
