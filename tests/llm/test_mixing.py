import re
from collections import defaultdict

from kinsight.llm.mixing import mix_documents, repetition_plan

from .samples import SCHEMA, documents, odd_texts


def filled_targets(sizes):
    """Water filling, step by step."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, capped = 1.5 * sum(sizes.values()), set()
    while True:
        rest = total - sum(2 * sizes[s] for s in capped)
        open_ = [s for s in order if s not in capped]
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not over:
            return share | {s: 2 * sizes[s] for s in capped}
        capped |= over


def test_plan_matches_step_by_step_filling(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r for r in repetition_plan(docs).collect()}
    assert len(rows) == len(texts)
    sizes = defaultdict(int)
    for i, t in enumerate(texts):
        assert rows[i]["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
        sizes[rows[i]["source"]] += rows[i]["size"]
    targets = filled_targets(sizes)
    for r in rows.values():
        assert r["source_size"] == sizes[r["source"]]
        assert abs(r["target"] - targets[r["source"]]) < 1e-6 * (1 + targets[r["source"]])
        rate = r["target"] / r["source_size"]
        assert int(rate) <= r["copies"] <= min(2, int(rate) + 1)
    assert rows == {r["doc_id"]: r for r in repetition_plan(docs.repartition(5)).collect()}


def test_taken_words_come_near_the_targets(spark):
    docs = documents(spark, ["w " * (1 + i % 7) for i in range(6000)])
    taken, target = defaultdict(int), {}
    for r in repetition_plan(docs).collect():
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) < 0.08 * target[s] for s in target)


def test_mixed_rows_follow_the_plan(spark):
    docs = documents(spark, odd_texts())
    copies = {r["doc_id"]: r["copies"] for r in repetition_plan(docs).collect()}
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    seen = {r["doc_id"]: r["count"] for r in mixed.select("doc_id").groupBy("doc_id").count().collect()}
    assert seen == {d: n for d, n in copies.items() if n}


def test_empty_table_and_sources_without_words(spark):
    assert repetition_plan(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mix_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    assert {r["copies"] for r in repetition_plan(documents(spark, [None, "", " "])).collect()} == {0}
