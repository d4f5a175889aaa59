"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and
returns a DataFrame, which is written as Parquet and read again before the
next step; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kinsight.llm.exact_dedup import drop_exact_duplicates
from kinsight.llm.jobs import grade_model
from kinsight.llm.mixing import mix_documents
from kinsight.llm.near_dedup import drop_near_duplicates
from kinsight.llm.packing import pack_documents
from kinsight.llm.quality import keep_good
from kinsight.llm.storage import store


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects as toxic or poor."""
    return keep_good(docs, grade_model(spark, data_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with equal text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin documents so that sources reach their target weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of at most 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", drop_poor),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
