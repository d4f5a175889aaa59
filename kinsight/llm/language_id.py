"""Language identification from averaged hashed subword embeddings.

Every run of three and of four bytes of a text is hashed to a row of an
embedding table; the rows' average goes through a linear softmax.  Table and
softmax are trained together by stochastic gradient descent on a bounded
sample of labelled documents.  Both being linear, prediction needs only one
small number per subword and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinsight.llm.sampling import bounded_sample
from kinsight.llm.text_arrays import LOWER, text_blocks

BITS = 15


def subwords(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of the 3 and of the 4 bytes that begin at each place, ASCII letters in lower case.

    Bytes beyond the end of the text they are read from count as zero; ``ends``
    are the ends of all texts in ``data``.
    """
    b = np.zeros(len(data) + 3, dtype=np.uint32)
    b[:len(data)] = LOWER[data]
    n = len(data)
    second, third, fourth = after = [b[k:n + k].copy() for k in (1, 2, 3)]
    for back in (1, 2, 3):
        at = ends[ends >= back] - back
        for following in after[back - 1:]:
            following[at] = 0
    three = b[:n] | second << 8 | third << 16
    four = three | fourth << 24
    return ((three * np.uint32(2_654_435_761)) >> np.uint32(32 - BITS),
            (four * np.uint32(2_246_822_519) ^ np.uint32(0x9E3779B9)) >> np.uint32(32 - BITS))


@dataclass
class LanguageModel:
    """``scores[bucket, language]``: embeddings times softmax weights."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    least: float

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Most likely language and its calibrated probability for each text."""
        size = np.diff(offsets)
        logits = np.tile(self.bias.astype(np.float64), (len(size), 1))
        full = np.flatnonzero(size)
        if len(full):
            three, four = subwords(data, offsets[1:])
            for k in range(len(self.languages)):
                column = np.ascontiguousarray(self.scores[:, k])
                total = np.add.reduceat(column[three] + column[four], offsets[full], dtype=np.float64)
                logits[full, k] += total / (2 * size[full])
        p = _softmax(logits / self.temperature)
        return p.argmax(1), p.max(1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _histograms(labelled: DataFrame) -> DataFrame:
    """(lang, buckets, counts): the subwords of each text, packed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, offsets, data in text_blocks(batch.column(1)):
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    n = np.bincount(np.concatenate(subwords(data[a:b], np.array([b - a]))), minlength=1)
                    at = np.flatnonzero(n)
                    found.append((at.astype(np.uint16).tobytes(), (n[at] / max(1, n.sum())).astype(np.float32).tobytes()))
            buckets, shares = zip(*found, strict=True) if found else ([], [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())],
                                             ["lang", "buckets", "shares"])

    return labelled.select("lang", "text").mapInArrow(count, "lang string, buckets binary, shares binary")


def train(labelled: DataFrame, sample_rows: int = 3000, dimension: int = 16, epochs: int = 4,
          rate: float = 2.0, seed: int = 3) -> LanguageModel | None:
    """Fit on at most about ``sample_rows`` rows of (doc_id, text, lang); None without any.

    A fifth of the sample sets the temperature that calibrates the
    probabilities, and the least probability to trust: 99 of 100 right answers
    reach it.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    rows = sorted(r for r in _histograms(bounded_sample(usable, sample_rows)).collect() if r["buckets"])
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    rng = np.random.default_rng(seed)
    y = np.array([languages.index(r["lang"]) for r in rows])
    x = [(np.frombuffer(r["buckets"], np.uint16).astype(np.int64), np.frombuffer(r["shares"], np.float32)) for r in rows]
    order = rng.permutation(len(rows))
    held, fit = order[:len(rows) // 5], order[len(rows) // 5:]
    table = rng.normal(0, 0.1, (1 << BITS, dimension)).astype(np.float32)
    weights = rng.normal(0, 0.5, (dimension, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)

    def averages(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(x[i][0]) for i in batch])
        at, share = np.concatenate([x[i][0] for i in batch]), np.concatenate([x[i][1] for i in batch])
        mean = np.add.reduceat(table[at] * share[:, None], np.r_[0, np.cumsum(sizes)[:-1]])
        return at, share, sizes, mean

    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(fit), len(fit) // 16 + 1):
            if not len(batch):
                continue
            at, share, sizes, mean = averages(batch)
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(batch)), y[batch]] -= 1
            back = np.repeat(error @ weights.T, sizes, axis=0) * share[:, None]
            weights -= step / len(batch) * mean.T @ error
            bias -= 0.1 * step / len(batch) * error.sum(0)
            np.add.at(table, at, (-20 * step / len(batch)) * back)
    check = held if len(held) >= 20 else order
    logits = (np.concatenate([averages(b)[3] for b in np.array_split(check, len(check) // 64 + 1) if len(b)])
              @ weights + bias).astype(np.float64)
    picked = np.arange(len(check)), y[check]
    doubt = 1 / (len(check) + 2)  # a faultless check still leaves room for one mistake

    def surprise(t: float) -> float:
        p = np.clip(_softmax(logits / t)[picked], 1e-12, 1 - 1e-12)
        return -((1 - doubt) * np.log(p) + doubt * np.log(1 - p)).sum()

    temperature = min(np.geomspace(0.05, 20, 80), key=surprise)
    p = _softmax(logits / temperature)
    right = p.max(1)[p.argmax(1) == y[check]]
    return LanguageModel(languages, table @ weights, bias, float(temperature),
                         float(np.quantile(right, 0.01)) if len(right) else 0.0)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score, trusted) for each row, from its whole text.

    Null texts and texts without a letter get ``und`` with score 0, as does
    everything if there was nothing to learn from.  ``trusted`` is false where
    the calibrated probability is too low to rely on.
    """
    if model is None:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("trusted"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages, dtype=object)
        for batch in batches:
            language, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for _, offsets, data in text_blocks(batch.column(1), 1 << 20):
                best, p = model.predict(data, offsets)
                language.append(best)
                score.append(p)
            worded = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            p = np.where(worded, np.concatenate(score), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.where(worded, names[np.concatenate(language)], "und"), pa.string()),
                 pa.array(p), pa.array(worded & (p >= model.least))], ["doc_id", "lang_pred", "score", "trusted"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", has_letter.alias("has_letter")).mapInArrow(
        label, "doc_id long, lang_pred string, score double, trusted boolean")
