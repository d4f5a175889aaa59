"""Runnable jobs of the corpus operators: each takes (spark, data_dir) and returns a DataFrame.

A data folder holds Parquet tables ``documents`` (doc_id, text, lang, source),
``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinsight.llm import (
    clustering,
    exact_dedup,
    hidden_markov,
    language_id,
    mixing,
    near_dedup,
    packing,
    passage_dedup,
    quality,
    quality_rules,
    suffix_dedup,
    vector_search,
)
from kinsight.llm.sampling import bounded_sample
from kinsight.llm.storage import store


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the weighted mix takes of each document, beside its source's size and target."""
    plan = mixing.repetition_plan(_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       "source", "copies")


def grade_model(spark: SparkSession, data_dir: str, sample_rows: int = 12_000) -> quality.GradeModel | None:
    """Grades learned from ``labels``: 0 toxic, 1 poor, 2 good.

    At most about ``sample_rows`` labels are drawn before their texts are read.
    """
    grade = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1)
    labels = _table(spark, data_dir, "labels").select("doc_id", grade.alias("grade")).where("grade is not null")
    sample = store(bounded_sample(labels, sample_rows).dropDuplicates(["doc_id"]))
    return quality.train(_table(spark, data_dir, "documents").select("doc_id", "text").join(sample, "doc_id"), sample_rows)


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of each document, the probability that it is good, and whether it is kept."""
    return quality.grade(_table(spark, data_dir, "documents"), grade_model(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three of four folds of doc_id; the fourth is held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language_id.identify(docs, language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "trusted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their two-word shingles."""
    return near_dedup.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=2)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of each document, learned from six of seven folds of doc_id; the seventh is held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = hidden_markov.score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to 50-byte strings of earlier documents, and a digest of what stays."""
    cut = suffix_dedup.remove_repeated_bytes(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to 50-word passages of earlier documents, and a digest of what stays."""
    cut = passage_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the equal text that stays, and the size of its group."""
    return exact_dedup.exact_duplicate_groups(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents cut into pieces and packed into sequences of at most 2048 tokens.

    The tokenizer file lies in ``tokenizer_dir``, by default the folder named
    by the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.pack_documents(_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products for every vector whose id is divisible by 20."""
    return vector_search.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight exact k-means clusters of the 64-component vectors, after ten rounds."""
    return clustering.cluster_vectors(_table(spark, data_dir, "embeddings"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document, whether it fails outright, and whether it is kept.

    Documents under 50 words, or with over half of their words in repeated runs
    of three, fail; of the others those stay that the rules find likely good.
    """
    judged = quality_rules.judge(_table(spark, data_dir, "documents"))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & (F.col("probability") >= 0.5)).alias("kept"), "probability")
