"""Held-out accuracy of the two classifiers on made-up words, and their odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from kinsight.llm import language_id, quality

from .samples import SCHEMA, documents, odd_texts


def test_languages_of_unseen_texts(spark):
    r = random.Random(1)
    letters = {"aa": "abcdeo", "bb": "xyzwéo", "cc": "fghijo"}
    vocabulary = {k: ["".join(r.choices(v, k=5)) for _ in range(400)] for k, v in letters.items()}
    rows = [(i, " ".join(r.choices(vocabulary[k], k=r.randint(3, 60))), k) for i, k in enumerate(r.choices(["aa", "bb", "cc"], k=600))]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(df.where("doc_id % 4 > 0"))
    found = language_id.identify(df, model).join(df, "doc_id").where("doc_id % 4 = 0")
    assert found.where("lang = lang_pred and score between 0.4 and 1").count() >= 0.97 * found.count()
    odd = language_id.identify(documents(spark, odd_texts()), model)
    assert {r["doc_id"] for r in odd.where("lang_pred = 'und'").collect()} == {
        i for i, t in enumerate(odd_texts()) if not any(c.isalpha() for c in t or "")}
    assert language_id.identify(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_a_language_does_not_depend_on_the_texts_beside():
    r = np.random.default_rng(1)
    model = language_id.LanguageModel(["aa", "bb"], r.normal(0, 1, (1 << language_id.BITS, 2)), np.zeros(2), 1.0, 0.0)
    texts = [b"", b"a", b"", b"bc", b"d", b"efg", b"hijk", b"l", b"a", b"bc"]
    one = lambda parts: model.predict(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))[1]
    assert np.allclose(one(texts), np.concatenate([one([t]) for t in texts]))


def test_no_labels_to_learn_from(spark):
    docs = documents(spark, ["a b", None], langs=(None,))
    assert language_id.train(docs) is None
    assert {tuple(r)[1:] for r in language_id.identify(docs, None).collect()} == {("und", 0.0, False)}
    assert quality.train(docs.withColumn("grade", F.lit(None).cast("int"))) is None
    assert quality.grade(docs, None).where("kept").count() == quality.keep_good(docs, None).count() == 2


def test_grades_of_unseen_texts(spark):
    r = random.Random(2)
    words = ["".join(r.choices("abcdefgh", k=5)) for _ in range(800)]

    def text(grade):
        t = r.choices(words, k=r.randint(10, 80))
        if grade < 2:
            t[::7] = ["nasty" if grade == 0 else "|"] * len(t[::7])
        return " ".join(t)

    rows = [(i, text(g), g) for i, g in enumerate(r.choices([0, 1, 2, 2, 2], k=1500))]
    df = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.train(df.where("doc_id % 4 > 0"))
    found = quality.grade(df, model).join(df, "doc_id").where("doc_id % 4 = 0")
    assert found.where("kept = (grade = 2)").count() >= 0.97 * found.count()
    means = [m[0] for m in found.groupBy("grade").agg(F.avg("expected_grade").alias("m")).orderBy("grade").select("m").collect()]
    assert means[0] < means[1] < means[2]
    docs = documents(spark, odd_texts())
    kept = quality.keep_good(docs, model)
    assert kept.schema == docs.schema
    assert kept.count() == quality.grade(docs, model).where("kept").count()
    assert quality.grade(spark.createDataFrame([], SCHEMA), model).count() == 0
