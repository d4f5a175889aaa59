"""Small document tables for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string, count long, block string"


def documents(spark, texts, sources=("a", None, "b", "é", "B"), langs=("en",)):
    """Documents with ids 0, 1, ... and extra columns whose names operators also use."""
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], len(t or ""), "x", 1, "y")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts(seed=1, n=40):
    """Null, empty and blank texts, exact and near copies, odd characters, one long text."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdéß", k=r.randint(1, 6))) for _ in range(300)]
    plain = [" ".join(r.choices(words, k=r.randint(1, 150))) for _ in range(n)]
    passage = " ".join(r.choices(words, k=70))
    near = [" ".join(w if r.random() > .02 else "zz" for w in plain[0].split()) for _ in range(6)]
    return [None, "", " \t\n", "one", "One", *plain, *plain[:5], "  " + plain[1].replace(" ", "\n ") + " ", *near,
            *[f"{p} {passage} {q}" for p, q in zip(plain[5:10], plain[10:15])], " x y  z\x1cq \x0b",
            " ".join(r.choices(words, k=6000)), None, "one", "<|endoftext|> end", "日本語 テキスト", passage]
