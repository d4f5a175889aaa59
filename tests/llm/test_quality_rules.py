import random
import re

import numpy as np

from kinsight.llm.quality_rules import MEASURES, fit_votes, judge, measure

from .samples import documents, odd_texts

SPACES = " \t\n\x0b\x0c\r"
MARKS = """!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"""


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    letters = re.findall("[A-Za-z]", text)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again), len(lines),
            len(letters), sum(c.isupper() for c in letters), sum(bool(re.search(r"[A-Za-z]|[^\x00-\x7F]", w)) for w in words),
            sum(any(a in MARKS and b in MARKS for a, b in zip(w, w[1:])) for w in words))


def test_measures_match_a_plain_count(spark):
    texts = [*odd_texts()[:45], "a b c\na b c\na b c", "x x x x", "a b c a b", "\n\n a\n a\na\r\na\r", "|| #é<> A!! b\n", "\na", "a\n"]
    got = {r[0]: tuple(r)[1:] for r in measure(documents(spark, texts)).collect()}
    assert got == {i: brute(t) for i, t in enumerate(texts)}


def made_up_texts():
    """Made-up plain texts, and the same kind shouted or full of symbols."""
    r = random.Random(4)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 8))) for _ in range(500)]
    plain = lambda: " ".join(r.choices(words, k=r.randint(60, 150))) + "."
    return [plain() for _ in range(300)], [plain().upper().replace(" ", "!! ") for _ in range(15)] + [plain().replace(" ", "### ") for _ in range(15)]


def test_poor_texts_are_found_without_labels(spark):
    good, poor = made_up_texts()
    found = {r["doc_id"]: r["probability"] for r in judge(documents(spark, good + poor)).collect()}
    assert min(found[i] for i in range(len(good))) > 0.9
    assert max(found[len(good) + i] for i in range(len(poor))) < 0.1


def test_clean_corpus_is_left_alone_and_odd_rows_have_a_result(spark):
    good = made_up_texts()[0]
    df = documents(spark, [*good, None, "", "one"])
    found = judge(df.unionByName(df)).collect()
    assert len(found) == 2 * (len(good) + 3)
    assert min(r["probability"] for r in found) > 0.5
    assert judge(df.where("false")).columns == ["doc_id", *MEASURES, "probability"]
    assert judge(df.where("false")).count() == 0


def test_accuracies_of_simulated_rules_are_recovered():
    r = np.random.default_rng(2)
    good = r.random(40_000) < 0.8
    right = np.array([0.95, 0.9, 0.85, 0.8, 0.9])
    votes = np.where(r.random((len(good), 5)) < right, good[:, None] + 1, 2 - good[:, None])
    votes[r.random(votes.shape) < 0.2] = 0
    patterns, times = np.unique(votes @ 3 ** np.arange(5), return_counts=True)
    model = fit_votes(patterns, times, 5)
    assert abs(model.good - 0.8) < 0.03
    assert np.abs(model.table[:, 2, 1] - 0.8 * right).max() < 0.03
    assert np.abs(model.table[:, 1, 0] - 0.8 * right).max() < 0.06
