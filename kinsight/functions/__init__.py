"""Column expressions and small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame


UNSORTED_PARTS = 200  # Spark deals rows into at most so many partitions without holding them in memory to sort them


def spread_on(df: DataFrame, keys: list[str], parts_per_split: int = 16, least_per_split: int = 4) -> DataFrame:
    """``df``, read straight from files, dealt by ``keys`` into a number of partitions that grows with the files.

    A task that holds its rows in memory then holds about as many in a large table as in a small one.
    More than ``UNSORTED_PARTS`` partitions would make the reading tasks hold all rows of their split instead,
    so that number is passed only once there would be fewer than ``least_per_split`` partitions a split.
    """
    splits = df.rdd.getNumPartitions()
    return df.repartition(max(min(splits * parts_per_split, UNSORTED_PARTS), splits * least_per_split), *keys)


def dedupe_on(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` value, for keys that are nearly unique.

    Hash-partitioning on the keys first lets the de-duplication run in the
    shuffled tasks only: a map-side partial aggregate over almost unique keys
    would build a large hash table per task and remove next to nothing.
    """
    return df.repartition(*keys).dropDuplicates(keys)
