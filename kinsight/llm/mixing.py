"""Mixing sources to target weights.

Words are summed per source, each source gets a target share of the mix, and a
document of a source with repetition rate r = target / source size is emitted
floor(r) times plus once more with probability r - floor(r).  The extra copy is
drawn from a hash of the document's id, so reruns and retried tasks agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of runs without white space; 0 for null."""
    parts = F.split(F.coalesce(text, F.lit("")), WORD_GAP)
    blank_ends = (F.element_at(parts, 1) == "").cast("long") + (
        (F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("long")
    return F.size(parts).cast("long") - blank_ends


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   max_repeats: float = 2.0) -> DataFrame:
    """Target words for each row of (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and divide
    ``share`` times the total size by weight.  No target exceeds
    ``max_repeats`` times its source; the excess goes to the others by weight.
    The fill level that settles all of this is found in one ordered pass over
    the sources, the table having one row per source.
    """
    if share > max_repeats:
        raise ValueError("share must not exceed max_repeats: the sources could never fill the mix")
    everything = Window.partitionBy(F.lit(1))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    by_limit = everything.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (sizes.withColumn("weight", weight)
              .withColumn("ceiling", F.lit(float(max_repeats)) * F.col("source_size"))
              .withColumn("limit_per_weight", F.col("ceiling") / F.col("weight")))
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(
        F.sum("ceiling").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / open_weight).withColumn("place", F.row_number().over(by_limit))
    fits = F.when(F.col("level") <= F.col("limit_per_weight"), F.col("place"))
    settled = F.min_by("level", fits).over(everything)
    return level.select("source", "source_size", F.least(
        "ceiling", F.coalesce(settled, F.col("limit_per_weight")) * F.col("weight")).alias("target"))


def repetition_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                    max_repeats: float = 2.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size, source_size, target, copies.  Null or blank
    texts have size 0.  Rows repeating a doc_id draw alike.  A source without
    words has target 0 and its documents no copies.
    """
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, max_repeats).select(
        F.col("source").alias("of_source"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**52)) / F.lit(float(2**52))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return sized.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every column of ``docs``, each row as often as its plan says.

    Only per-source figures are joined to the texts, so texts are not shuffled
    while the sources' table is small enough for Spark to broadcast.
    """
    sized = docs.select("source", count_words(F.col("text")).alias("size"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             *[options[k] for k in ("weights", "share", "max_repeats") if k in options])
    rates = targets.select(F.col("source").alias("_mix_source"), F.when(
        F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("_mix_rate"))
    draw = F.pmod(F.xxhash64(F.lit(options.get("seed", 17)), "doc_id"), F.lit(2**52)) / F.lit(float(2**52))
    rate = F.col("_mix_rate")
    copies = (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int")
    return (docs.join(rates, docs["source"].eqNullSafe(F.col("_mix_source")))
            .withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(0), copies)))
            .select(*[docs[c] for c in docs.columns]))
