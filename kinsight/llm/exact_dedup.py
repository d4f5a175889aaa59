"""Exact de-duplication by naming blocks with integers.

A text without its white space is cut into fixed-size blocks.  Equal blocks get
one integer, their place in sorted order; then adjacent pairs of integers are
named the same way, level by level, until each text has one integer.  Two texts
get the same integer exactly when they are equal: no hash decides that.

Only texts whose 64-bit fingerprint occurs more than once can be equal, so only
those are cut and named; all others are their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinsight.llm.keeping import keep_one
from kinsight.llm.storage import store

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the distinct values of ``keys`` replaced by an integer ``name``.

    They are sorted by a hash first, so that the ranges are set by samples of
    short hashes, not of text.  The names are stored before use, so a retried
    task cannot number anew.
    """
    names = store(rows.select(*keys).distinct().withColumn("_hash", F.xxhash64(*keys)).repartitionByRange("_hash")
                  .sortWithinPartitions("_hash", *keys).drop("_hash").withColumn("name", F.monotonically_increasing_id()))
    return rows.join(names, keys).drop(*keys)


def _name_texts(suspects: DataFrame, block_bytes: int) -> DataFrame:
    """(doc_id, print, name): one integer for each suspected text."""
    count = F.greatest(F.ceil(F.length("bare") / block_bytes), F.lit(1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), count - 1),
                      lambda i: F.substring(F.col("bare"), i * block_bytes + 1, F.lit(block_bytes)))
    blocks = store(suspects.select("doc_id", "print", F.posexplode(cut).alias("place", "block")))
    last = blocks.agg(F.max("place")).first()[0] or 0
    named = _named(blocks, ["block"])
    while last:
        half = F.col("place") % 2
        pairs = store(named.groupBy("doc_id", "print", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            F.max(F.when(half == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(half == 1, F.col("name"))), F.lit(-1)).alias("right")))
        named, last = _named(pairs, ["left", "right"]), last // 2
    return named.select("doc_id", "print", "name").distinct()


def exact_duplicate_groups(docs: DataFrame, block_bytes: int = 16_384) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they agree after white space is deleted; null counts
    as empty.  Of equal texts the longest original (in code points) stays, then
    the smallest doc_id.  Rows that repeat a doc_id with an equal text share
    its fate, and count one by one in group_size.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = docs.select("doc_id", F.length(text).alias("n_points"),
                       F.regexp_replace(text, WHITE_SPACE, "").cast("binary").alias("bare"))
    prints = store(bare.select("doc_id", "n_points", F.sha2("bare", 256).alias("text_sha256"),
                               F.xxhash64("bare").alias("print")))
    repeated = store(prints.groupBy("print").count().where("count > 1").select("print"))
    suspects = bare.select("doc_id", "bare", F.xxhash64("bare").alias("print")).join(repeated, "print", "left_semi")
    names = store(_name_texts(suspects, block_bytes).select(
        F.col("doc_id").alias("named_id"), F.col("print").alias("named_print"), "name"))

    once = prints.join(repeated, "print", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    members = prints.join(names, (F.col("print") == F.col("named_print"))
                          & F.col("doc_id").eqNullSafe(F.col("named_id")))
    groups = members.groupBy("name").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct((-F.col("n_points")).alias("shorter"), "doc_id"))["doc_id"].alias("keep_id"))
    shared = members.join(groups, "name").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return once.unionByName(shared)


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 16_384) -> DataFrame:
    """``docs`` with one row left of each group with equal text: the longest original, then the smallest doc_id."""
    shared = lambda rows: exact_duplicate_groups(rows, block_bytes).where("group_size > 1").select("doc_id", "keep_id")
    return keep_one(docs, shared, -F.length(F.coalesce("text", F.lit(""))))
