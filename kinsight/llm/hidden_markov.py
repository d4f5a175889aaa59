"""Language-model scores from a hidden Markov model trained on the corpus itself.

Every training token is counted.  The most frequent words are symbols of the
model; every other word is emitted as the class of its last two letters and then
drawn within the class by its own smoothed count.  So the model in memory has a
fixed size, while each known word keeps its own probability.

The first Baum-Welch rounds each read another share of the training documents, so
that together they cover all of them; the last rounds each read all.  Counts are
summed across partitions.
The scaled forward recursion gives the exact likelihood of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinsight.llm.storage import discard, store
from kinsight.llm.text_arrays import LOWER, text_blocks, word_hashes, word_spans

CLASS_BITS = 10
END = 0x1F3D5B79
_SLICE = 8192
_BLOCK = 3 << 20


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of every token, each text closed by END, and where each text begins."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    begin = first + np.arange(len(first))
    word = np.full(begin[-1], END, dtype=np.int64)
    ending = np.zeros(begin[-1], dtype=np.int32)
    is_word = np.ones(begin[-1], dtype=bool)
    is_word[begin[1:] - 1] = False
    word[is_word] = word_hashes(data, starts, ends).view(np.int64)
    ending[is_word] = word_hashes(data, np.maximum(starts, ends - 2), ends) >> np.uint64(64 - CLASS_BITS)
    return word, ending, begin


def count_words(docs: DataFrame) -> DataFrame:
    """(word, ending, count) over all texts; each task adds up before it sends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            word, at, count = np.unique(np.concatenate([h[0] for h in held]), return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(word), pa.array(np.concatenate([h[1] for h in held])[at]), pa.array(count)],
                                              ["word", "ending", "count"])

        held, size = [], 0
        for batch in batches:
            for _, offsets, data in text_blocks(batch.column(0), 2 << 20):
                held.append(tokens(data, offsets)[:2])
                size += len(held[-1][0])
                if size > 5_000_000:
                    yield summed(held)
                    held, size = [], 0
        if held:
            yield summed(held)

    return docs.select("text").mapInArrow(run, "word long, ending int, count long").groupBy("word").agg(
        F.first("ending").alias("ending"), F.sum("count").alias("count"))


@dataclass
class Vocabulary:
    """The frequent words in order of hash with their counts, and the totals of everything else by class."""

    words: np.ndarray
    counts: np.ndarray
    end_count: int
    class_sizes: np.ndarray
    total: int
    distinct: int

    @property
    def prior(self) -> np.ndarray:
        """Smoothed share of each symbol: frequent words, then classes, then END."""
        mass = np.r_[self.counts + 1, self.class_sizes, self.end_count + 1].astype(np.float64)
        return mass / mass.sum()

    def symbols(self, word: np.ndarray, ending: np.ndarray) -> np.ndarray:
        out = len(self.words) + ending
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
            out = np.where(self.words[at] == word, at, out)
        out[word == END] = len(self.words) + (1 << CLASS_BITS)
        return out.astype(np.int32)


def vocabulary(counted: DataFrame, frequent: int) -> Vocabulary:
    """About ``frequent`` words, those with the highest counts; a hash of the word decides between equal ones.

    How many words there are at each level of counts tells the driver where to cut.
    """
    words = counted.where(F.col("word") != END)
    level = F.floor(F.log(F.col("count").cast("double")) * 64)  # steps of 1.6 %, so there are few levels
    sizes = sorted(((r["level"], r["n"]) for r in words.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n")).collect()), reverse=True)
    taken, cut, share = 0, 0, 1.0
    for cut, n in sizes:
        if taken + n > frequent:
            share = (frequent - taken) / n
            break
        taken += n
    chance = F.pmod(F.xxhash64("word"), F.lit(2**40)) / F.lit(float(2**40))
    chosen = words.where((level > cut) | ((level == cut) & (chance < share)))
    top = sorted(tuple(r) for r in chosen.select("word", "count", "ending").collect())
    sizes = np.ones(1 << CLASS_BITS, dtype=np.int64)
    for r in words.groupBy("ending").agg(F.sum("count").alias("c"), F.count(F.lit(1)).alias("v")).collect():
        sizes[r["ending"]] += r["c"] + r["v"]
    word, count, ending = np.array(top, dtype=np.int64).reshape(-1, 3).T.copy()
    np.subtract.at(sizes, ending, count + 1)
    total, distinct, ends = counted.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1)), F.coalesce(
        F.sum(F.when(F.col("word") == END, F.col("count"))), F.lit(0))).first()
    return Vocabulary(word, count, ends, sizes, total, distinct)


class SideBySide:
    """Texts laid side by side, the longest first, so that all their tokens at one step lie together.

    ``going`` says how many texts reach each step; ``rank`` and ``step`` say to
    which text, in ``order``, and to which step each place belongs.
    """

    def __init__(self, begin: np.ndarray) -> None:
        size = np.diff(begin)
        self.order = np.argsort(-size, kind="stable")
        self.starts = begin[self.order]
        self.going = np.searchsorted(-size[self.order], -np.arange(size.max(initial=0)), side="left")

    def places(self, first: int = 0, last: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        going = self.going[first:last]
        step = np.repeat(np.arange(len(going)), going)
        return np.arange(len(step)) - (np.cumsum(going) - going)[step], step + first


@dataclass
class HiddenMarkov:
    first: np.ndarray      # state
    moves: np.ndarray      # state, next state
    emits: np.ndarray      # symbol, state

    def _forward(self, seen: np.ndarray, going: np.ndarray, alpha: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Scaled state probabilities and scales at each place, from the emissions ``seen`` there.

        ``alpha`` holds the probabilities at the step before, None at the start.
        """
        alphas, scales, ones, lo = np.empty_like(seen), np.empty((len(seen), 1), np.float32), np.ones((len(self.first), 1), np.float32), 0
        for n in going.tolist():
            now, scale = alphas[lo:lo + n], scales[lo:lo + n]
            if alpha is None:
                now[:] = self.first
            else:
                np.matmul(alpha[:n], self.moves, out=now)
            now *= seen[lo:lo + n]
            np.matmul(now, ones, out=scale)
            now /= scale
            alpha = now
            lo += n
        return alphas, scales

    def log10(self, symbols: np.ndarray, begin: np.ndarray, steps: int = 4096) -> np.ndarray:
        """log10 likelihood of each sequence, by the scaled forward recursion; ``steps`` are held at a time."""
        texts = SideBySide(begin)
        total, alpha = np.zeros(len(texts.order)), None
        for t in range(0, len(texts.going), steps):
            rank, step = texts.places(t, t + steps)
            going = texts.going[t:t + steps]
            alphas, scales = self._forward(self.emits[symbols[texts.starts[rank] + step]], going, alpha)
            total[:going[0]] += np.bincount(rank, np.log10(scales[:, 0]))
            alpha = alphas[len(alphas) - going[-1]:]
        out = np.empty(len(total))
        out[texts.order] = total
        return out

    def expected(self, symbols: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts: first states, moves, and (symbol, state)."""
        texts = SideBySide(begin)
        rank, step = texts.places()
        symbols = symbols[texts.starts[rank] + step]
        after = self.emits[symbols]
        share, scales = self._forward(after, texts.going, None)
        after /= scales
        beta, back, hi, later = np.ones_like(after), np.ascontiguousarray(self.moves.T), len(after), after[:0]
        for n in texts.going[::-1].tolist():
            now = beta[hi - n:hi]
            if len(later):
                np.matmul(later, back, out=now[:len(later)])
            later = after[hi - n:hi]
            later *= now
            hi -= n
        n = texts.going[0]
        before = np.arange(n, len(after)) - texts.going[step[n:] - 1]
        moves = (share[before].T @ after[n:]).astype(np.float64) * self.moves
        share *= beta
        emits = np.stack([np.bincount(symbols, share[:, i], minlength=len(self.emits)) for i in range(len(self.first))], axis=1)
        return share[:n].sum(0, dtype=np.float64), moves, emits


def estimated(first: np.ndarray, moves: np.ndarray, emits: np.ndarray, prior: np.ndarray) -> HiddenMarkov:
    """A model from expected counts.

    A state's emissions are blended with the symbols' overall shares, the more
    so the more different symbols it has for its size (Witten-Bell smoothing).
    """
    kinds = (emits > 0.5).sum(0) + 1.0
    blend = kinds / (emits.sum(0) + kinds)
    share = lambda x, axis: x / x.sum(axis, keepdims=True)
    return HiddenMarkov(share(first + 1, 0).astype(np.float32), share(moves + 1, 1).astype(np.float32),
                        ((1 - blend) * share(emits + prior[:, None], 0) + blend * prior[:, None]).astype(np.float32))


def _coded(docs: DataFrame, words: Broadcast, share: Column) -> DataFrame:
    """(share, symbols): each text as 32-bit symbols, so that later rounds need not read words again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column(1), 1 << 20):
                word, ending, begin = tokens(data, offsets)
                s = words.value.symbols(word, ending)
                coded = pa.array([s[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(coded)), coded], ["share", "symbols"])

    return docs.select(share.cast("int"), "text").mapInArrow(run, "share int, symbols binary")


def _counted(coded: DataFrame, model: HiddenMarkov) -> np.ndarray | None:
    """Baum-Welch counts of ``model`` over texts of ``_coded`` in one row of numbers; None without texts."""
    current = coded.sparkSession.sparkContext.broadcast(model)

    def together(batches: Iterator[pa.RecordBatch], long: int = 1000, most: int = 600_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of texts.  Long ones wait for others, because a block takes as many steps as its longest text."""
        held, held_sizes = [], []
        for batch in batches:
            for _, offsets, data in text_blocks(batch.column(0), 4 * most):
                symbols, sizes = data.view(np.int32), np.diff(offsets) // 4
                waits = np.repeat(sizes > long, sizes)
                if not waits.all():
                    yield symbols[~waits], np.r_[0, np.cumsum(sizes[sizes <= long])]
                held.append(symbols[waits])
                held_sizes.append(sizes[sizes > long])
                if sum(map(len, held)) > most:
                    yield np.concatenate(held), np.r_[0, np.cumsum(np.concatenate(held_sizes))]
                    held, held_sizes = [], []
        if any(map(len, held)):
            yield np.concatenate(held), np.r_[0, np.cumsum(np.concatenate(held_sizes))]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for symbols, begin in together(batches):
            found = current.value.expected(symbols, begin)
            sums = found if sums is None else tuple(a + b for a, b in zip(sums, found, strict=True))
        if sums is not None:
            flat = np.concatenate([x.ravel() for x in sums]).astype(np.float32)
            parts = [flat[i:i + _SLICE].tobytes() for i in range(0, len(flat), _SLICE)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(values, np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
                                         ["part", "sums"])

    schema = "part int, sums binary"
    added = coded.select("symbols").mapInArrow(expect, schema).repartition("part").mapInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(r["sums"], np.float64) for r in sorted(added)]) if added else None


def train(docs: DataFrame, words: Vocabulary, states: int = 8, shares: int = 16, rounds: int = 2, seed: int = 11) -> HiddenMarkov:
    """Baum-Welch from a random start: a round over each of ``shares`` parts of ``docs``, then ``rounds`` over all.

    The parts are dealt by a hash of doc_id.  Counts of earlier parts fade by half
    with each round.
    """
    prior = words.prior
    rng = np.random.default_rng(seed)
    model = estimated(np.ones(states), np.eye(states) * 50 + 1, prior[:, None] * rng.uniform(0.2, 1.8, (len(prior), states)) * 1e6, prior)
    share = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(shares)).alias("share")
    coded = store(_coded(docs, docs.sparkSession.sparkContext.broadcast(words), share))
    sums = 0
    for i in range(shares + rounds):
        found = _counted(coded.where(F.col("share") == i) if i < shares else coded, model)
        if found is None:
            continue
        sums = found + sums / 2 if i < shares else found
        first, moves, emits = np.split(sums, [states, states + states * states])
        model = estimated(first, moves.reshape(states, states), emits.reshape(-1, states), prior)
    discard(coded)
    return model


def score_texts(docs: DataFrame, training: DataFrame, frequent: int = 1 << 17, **options) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs``.

    Scores are log10 probabilities of the whole text and its end, null counting
    as empty: ``base_score`` from add-one smoothed counts of single words,
    ``score`` from the hidden Markov model learned from ``training``.  Without
    training texts, ``score`` is that of a model that knows no word.
    """
    counted = store(count_words(training))
    words = vocabulary(counted, frequent)
    context = docs.sparkSession.sparkContext
    shared, model = context.broadcast(words), context.broadcast(train(training, words, **options))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        gain = np.r_[np.log10(v.counts + 1), np.zeros(1 << CLASS_BITS), np.log10(v.end_count + 1)]
        within = np.r_[np.zeros(len(v.counts)), -np.log10(v.class_sizes), 0]
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column(2), _BLOCK):
                word, ending, begin = tokens(data, offsets)
                s = v.symbols(word, ending)
                rare = (s >= len(v.counts)) & (word != END)
                add = lambda x, begin=begin: np.add.reduceat(x, begin[:-1])
                edges = np.r_[0, np.cumsum(add(rare.astype(np.int64)))].astype(np.int32)
                n = len(begin) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), batch.column(1).slice(row, n), pa.array(np.diff(begin)),
                     pa.array(add((~rare).astype(np.int64)) - int(v.end_count == 0)), pa.array(add(gain[s])),
                     pa.array(model.value.log10(s, begin) + add(within[s])),
                     pa.ListArray.from_arrays(pa.array(edges), pa.array(word[rare]))],
                    ["row", "doc_id", "n_tokens", "n_frequent", "gain", "likelihood", "rare"])

    scored = store(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        run, "row long, doc_id long, n_tokens long, n_frequent long, gain double, likelihood double, rare array<long>"))
    looked_up = (scored.select("row", F.explode("rare").alias("word")).join(counted.select("word", "count"), "word")
                 .groupBy("row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("count") + 1)).alias("rare_gain")))
    rare_gain = F.coalesce("rare_gain", F.lit(0.0))
    return scored.drop("rare").join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("gain") + rare_gain - F.col("n_tokens") * float(np.log10(words.total + words.distinct + 1))).alias("base_score"),
        (F.col("likelihood") + rare_gain).alias("score"))
