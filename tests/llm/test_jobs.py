"""The runnable jobs and the corpus pipeline on odd tables: columns, rows, held-out folds."""

import os
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from kinsight.llm import jobs

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")

COLUMNS = {
    jobs.mixed_words: ["doc_id", "size", "source_size", "target", "taken"],
    jobs.graded_documents: ["doc_id"],
    jobs.document_languages: ["doc_id", "held_out", "lang_pred", "score"],
    jobs.near_duplicates: ["doc_id", "n_shingles", "component_id", "kept"],
    jobs.language_model_scores: ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
    jobs.repeated_bytes: ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    jobs.exact_duplicates: ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
    jobs.repeated_passages: ["doc_id", "n_words", "n_removed", "kept_sha256"],
    jobs.rule_verdicts: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
}
FOLDS = {jobs.document_languages: 4, jobs.language_model_scores: 7}


@pytest.fixture(scope="module")
def doc_ids(spark):
    return Counter(r["doc_id"] for r in spark.read.parquet(f"{ODD}/documents.parquet").select("doc_id").collect())


@pytest.mark.parametrize("job", COLUMNS, ids=lambda j: j.__name__)
def test_each_document_has_its_row(spark, doc_ids, job):
    df = job(spark, ODD)
    assert df.columns[:len(COLUMNS[job])] == COLUMNS[job]
    found = df.collect()
    assert Counter(r["doc_id"] for r in found) == doc_ids
    if job in FOLDS:
        assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % FOLDS[job] == 2) for r in found)


def test_pipeline_keeps_columns_and_packs_what_is_left(spark):
    docs = spark.read.parquet(f"{ODD}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left.count(), stage(spark, left, ODD)
        assert left.columns == docs.columns
        assert 0 < left.count() and (name == "source mix" or left.count() <= before)
    packed = corpus_pipeline.run(spark, ODD).collect()
    assert {r["doc_id"] for r in packed} <= {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert max(r["offset"] + r["length"] for r in packed) <= 2048


def test_pipeline_on_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{ODD}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
