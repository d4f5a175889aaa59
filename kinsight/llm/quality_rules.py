"""Quality of texts by weak supervision: rules that vote, weighed by how they agree.

Each rule looks at one measure of a text and votes "good" or "poor", or abstains.
Nobody says which rules are right.  Expectation-maximisation over the counts of
vote patterns estimates how often good and poor texts get each vote; a text's
probability of being good then follows from all its votes together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinsight.llm.storage import store
from kinsight.llm.text_arrays import SPACE, byte_values, mix, span_hashes, text_blocks, word_hashes, word_spans

#: Counts of ``measure`` in the order of its columns.
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_lettered",
            "n_mark_runs"]


def _bytes_of(characters: str) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[list(characters.encode())] = True
    return found


_CAPITAL = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _CAPITAL | _bytes_of("abcdefghijklmnopqrstuvwxyz")
_SYMBOL = _bytes_of("#*$%&|<>")
_MARK = _bytes_of("""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~""")
_START = np.arange(256) & 0xC0 != 0x80  # bytes that begin a character


def _between(mask: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How often ``mask`` is true in each span."""
    total = np.r_[0, np.cumsum(mask)]
    return total[ends] - total[starts]


def _in_text(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that agree only for equal values within one text."""
    return mix(values ^ mix(text.astype(np.uint64) + np.uint64(1)))


def counts(data: np.ndarray, offsets: np.ndarray, window: int = 3) -> np.ndarray:
    """The measures of each text, one row for each of ``MEASURES``."""
    texts, begin, end = len(offsets) - 1, offsets[:-1], offsets[1:]
    starts, ends, first = word_spans(data, offsets)
    n_words = np.diff(first)
    each = lambda mask: _between(mask, begin, end)
    per_word = lambda found: _between(found, first[:-1], first[1:])

    breaks = np.flatnonzero(data == 10)
    owner = np.searchsorted(offsets, breaks, side="right") - 1
    line_start = np.sort(np.r_[begin, breaks + 1], kind="stable")
    line_end = np.sort(np.r_[end, breaks], kind="stable")
    line_text = np.sort(np.r_[np.arange(texts), owner], kind="stable")
    worded = _between(~SPACE[data], line_start, line_end) > 0
    line_start, line_end, line_text = line_start[worded], line_end[worded], line_text[worded]
    n_lines = np.bincount(line_text, minlength=texts)
    new = np.unique(_in_text(span_hashes(byte_values(data), line_start, line_end), line_text), return_index=True)[1]
    n_dup_lines = n_lines - np.bincount(line_text[new], minlength=texts)

    word_text = np.repeat(np.arange(texts), n_words)
    at = np.flatnonzero(np.arange(len(starts)) + window <= np.repeat(first[1:], n_words))
    windows = _in_text(span_hashes(word_hashes(data, starts, ends), at, at + window), word_text[at])
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    change = np.bincount(again, minlength=len(starts) + 1) - np.bincount(again + window, minlength=len(starts) + 1)
    repeated = np.cumsum(change)[:len(starts)] > 0

    mark = _MARK[data]
    run = np.r_[mark[1:] & mark[:-1], np.zeros(min(1, len(data)), bool)]
    return np.stack([
        n_words, each(_START[data] & ~SPACE[data]), each(_SYMBOL[data]), n_dup_lines, per_word(repeated), n_lines, each(_LETTER[data]),
        each(_CAPITAL[data]), per_word(_between(_LETTER[data] | (data > 127), starts, ends) > 0),
        per_word(_between(run, starts, np.maximum(ends - 1, starts)) > 0)])


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, *MEASURES) for each row of ``docs``.  Words are runs without white space; null has none.

    * word_chars: characters in words; n_symbols: characters of ``#*$%&|<>``
    * n_lines: lines with a word; n_dup_lines: those equal to an earlier one
    * n_repeat_words: words in runs of three that occur twice or more in the text
    * n_letters, n_capitals: ASCII letters, and those in upper case
    * n_lettered: words with a letter; n_mark_runs: words with two punctuation marks side by side
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column(1)):
                found = counts(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, found.shape[1]), *[pa.array(f, pa.int64()) for f in found]], ["doc_id", *MEASURES])

    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{c} long" for c in ["doc_id", *MEASURES]))


@dataclass(frozen=True)
class Rule:
    """Votes "good" up to one bound of a ratio of two measures, "poor" from the other on, and abstains between and without words."""

    part: str
    whole: str
    good: float
    poor: float


#: Bounds as used for web text: few symbols, capitals, repeated lines and passages, most words with letters.
RULES = (
    Rule("n_symbols", "n_words", 0.02, 0.1),
    Rule("n_mark_runs", "n_words", 0.05, 0.2),
    Rule("n_capitals", "n_letters", 0.25, 0.5),
    Rule("n_words - n_lettered", "n_words", 0.1, 0.2),
    Rule("n_dup_lines", "n_lines", 0.35, 0.6),
    Rule("n_repeat_words", "n_words", 0.2, 0.5),
    Rule("abs(word_chars - 6 * n_words)", "n_words", 2.5, 4.0),
)


def with_votes(measures: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``measures`` with ``votes``: a digit of base 3 for each rule, 0 abstains, 1 poor, 2 good."""
    votes = F.lit(0)
    for i, rule in enumerate(rules):
        share = F.expr(f"try_divide({rule.part}, {rule.whole})")
        votes = votes + F.when(share >= rule.poor, 1).when(share <= rule.good, 2).otherwise(0) * 3**i
    return measures.withColumn("votes", votes.cast("int"))


@dataclass
class VoteModel:
    """Share of good texts, and how often poor and good texts get each vote of each rule."""

    good: float
    table: np.ndarray    # rule, vote, poor or good

    def probability(self, patterns: np.ndarray) -> np.ndarray:
        """Probability of "good" for each row of votes."""
        log = np.log([1 - self.good, self.good]) + np.log(self.table)[np.arange(patterns.shape[1]), patterns].sum(1)
        return 1 / (1 + np.exp(log[:, 0] - log[:, 1]))


def _digits(votes: np.ndarray, rules: int) -> np.ndarray:
    return votes[:, None] // 3 ** np.arange(rules) % 3


def fit_votes(votes: np.ndarray, times: np.ndarray, rules: int, rounds: int = 100, held: float = 0.01) -> VoteModel:
    """Expectation-maximisation over vote patterns and how many texts have each.

    It starts from rules that are mostly right, and that belief keeps the weight of
    a share ``held`` of all texts, so that the two classes cannot change places.
    """
    patterns, total = _digits(votes, rules), max(1, times.sum())
    start = np.array([[0.1, 0.04], [0.3, 0.01], [0.6, 0.95]])  # a poor text breaks only some rules
    belief, prior = held * total * start, held * total * np.array([0.1, 0.9])
    model = VoteModel(0.9, np.repeat(start[None], rules, axis=0))
    hit = (patterns[:, :, None] == np.arange(3)).astype(np.float64)
    for _ in range(rounds):
        good = model.probability(patterns)
        weight = np.stack([1 - good, good], axis=1) * times[:, None]
        table = np.einsum("prv,pc->rvc", hit, weight) + belief
        size = weight.sum(0) + prior
        model = VoteModel(size[1] / size.sum(), table / table.sum(1, keepdims=True))
    return model


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(doc_id, *MEASURES, probability) for each row of ``docs``: the probability that its text is good.

    All texts take part in the estimate.  Only counts of vote patterns reach the
    driver, at most 3 to the number of rules.  A text without any vote, such as one
    without words, tells nothing and has the probability of any text.  Repeated rows
    count and are judged one by one.
    """
    voted = store(with_votes(measure(docs), rules))
    found = np.array([tuple(r) for r in voted.groupBy("votes").count().orderBy("votes").collect()], dtype=np.int64).reshape(-1, 2)
    model = fit_votes(found[:, 0], np.where(found[:, 0] > 0, found[:, 1], 0), len(rules))
    good = np.where(found[:, 0] > 0, model.probability(_digits(found[:, 0], len(rules))), model.good)
    chances = docs.sparkSession.createDataFrame(list(zip(found[:, 0].tolist(), good.tolist(), strict=True)), "votes int, probability double")
    return voted.join(F.broadcast(chances), "votes").select("doc_id", *MEASURES, "probability")
