"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinsight.llm.storage import store


def _lowest(links: DataFrame) -> DataFrame:
    """For each node the smallest node among itself and its neighbours."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes of ``links`` (a, b); component is the smallest node reachable.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest it knows.  Each step is
    one aggregate and one join, so a node with very many links is combined
    before the shuffle and split in the join.
    """
    edges = store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a != b").distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
            F.struct("a", F.col("low").alias("b")))).alias("e")).select("e.*")
        edges = store(smaller.where("a != b").distinct())
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
