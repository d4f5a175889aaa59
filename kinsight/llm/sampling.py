"""Bounded, repeatable samples of rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, most: int, seed: int = 5) -> DataFrame:
    """About ``most`` rows at the most, chosen by a hash of doc_id; all rows if there are fewer."""
    there = rows.count()
    if there <= most:
        return rows
    share = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**40)) / F.lit(float(2**40))
    return rows.where(share < 0.97 * most / there)
