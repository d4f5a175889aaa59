"""Running totals inside groups of any size.

A window over a group is computed by one task.  Here rows are dealt out by
ranges of (group, order), so a large group lies in several ranges; each range
adds up its own rows, and what lies before it is one row per range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinsight.llm.storage import store


def dealt(rows: DataFrame, group: str, order: str) -> DataFrame:
    """``rows`` stored by ranges of (group, order), numbered in column ``part``; equal pairs share a range."""
    return store(rows.repartitionByRange(F.col(group), F.col(order)).withColumn("part", F.spark_partition_id()))


def running(rows: DataFrame, group: str, order: list[str], totals: dict[str, Column], function: Callable = F.sum,
            backwards: bool = False) -> DataFrame:
    """``rows`` of ``dealt`` with each of ``totals`` added up from the start of the group to the row itself.

    ``function`` is ``sum`` or ``bit_xor``.  ``backwards`` adds up from the end of the group.
    """
    turn = (lambda c: F.desc_nulls_last(c)) if backwards else (lambda c: F.asc_nulls_first(c))
    joined = (lambda a, b: a + b) if function is F.sum else (lambda a, b: a.bitwiseXOR(b))
    zero = F.lit(0).cast("long")
    parts = rows.groupBy(group, "part").agg(*[function(c).alias(f"_{name}") for name, c in totals.items()])
    others = Window.partitionBy(group).orderBy(turn("part")).rowsBetween(Window.unboundedPreceding, -1)
    # A range boundary splits one group at most, so there are fewer such rows than ranges.
    carried = parts.withColumn("_nth", F.row_number().over(Window.partitionBy(group).orderBy(turn("part")))).select(
        group, "part", "_nth", *[function(f"_{name}").over(others).alias(f"_{name}") for name in totals]).where("_nth > 1").drop("_nth")
    so_far = Window.partitionBy(group, "part").orderBy(*map(turn, order)).rowsBetween(Window.unboundedPreceding, 0)
    inside = rows.select("*", *[function(c).over(so_far).alias(name) for name, c in totals.items()])
    return inside.join(F.broadcast(carried), [group, "part"], "left").select(
        *rows.columns, *[joined(F.col(name), F.coalesce(f"_{name}", zero)).alias(name) for name in totals])
