"""Leaving one row of each group of documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinsight.llm.storage import store


def keep_one(docs: DataFrame, grouped: Callable[[DataFrame], DataFrame], first: Column | None = None) -> DataFrame:
    """``docs`` with one row left of each group: the one with the least ``first``, then the smallest doc_id.

    ``grouped`` turns (doc_id, text) into (doc_id, group).  It sees row numbers as
    doc_ids, so that repeated rows leave one, and a doc_id that two texts share
    costs neither of them.
    """
    rows = store(docs.withColumn("_row", F.monotonically_increasing_id()))
    members = store(grouped(rows.select(F.col("_row").alias("doc_id"), "text")).toDF("_row", "_group"))
    order = F.struct((F.lit(0) if first is None else first).alias("first"), F.col("doc_id").isNull().alias("last"), "doc_id", "_row")
    kept = rows.select("_row", order.alias("_order")).join(members, "_row").groupBy("_group").agg(F.min("_order")["_row"].alias("_row"))
    return rows.join(store(members.join(kept, "_row", "left_anti").select("_row")), "_row", "left_anti").drop("_row")
