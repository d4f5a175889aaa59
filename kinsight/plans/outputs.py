"""Publishing job results as tab-separated folders."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from kinsight.session import fresh_output_dir
from kinsight.sources.tsv import write_tsv


def publish(spark: SparkSession, df: DataFrame, job_name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as tab-separated text and return it, computed once.

    The result is persisted (memory and disk) before the write, so the caller
    collecting it afterwards reuses the written rows instead of re-running the
    plan.  A lost cache block is recomputed from lineage.  Callers that keep
    a session alive for many jobs can ``unpersist()`` the result when done.
    """
    path = out_dir or fresh_output_dir(spark, job_name)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    write_tsv(kept, path)
    return kept
