"""Intermediate tables of the corpus operators, kept in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kinsight.session import shared_dir

_made: dict[str, DataFrame] = {}


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into a fresh shared folder and read it back.

    This cuts the lineage: later stages, and retries after a lost executor,
    read the files instead of repeating the work.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    _made[path] = spark.read.schema(df.schema).parquet(path)
    return _made[path]


def release(spark: SparkSession) -> int:
    """Delete the tables that ``store`` wrote in this process; returns how many.

    Call it once the results built on them are written or no longer needed.
    """
    done = len(_made)
    while _made:
        _delete(spark, _made.popitem()[0])
    return done


def discard(table: DataFrame) -> None:
    """Delete a table that ``store`` returned, once nothing reads it any more."""
    path = next(p for p, t in _made.items() if t is table)
    del _made[path]
    _delete(table.sparkSession, path)


def _delete(spark: SparkSession, path: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
