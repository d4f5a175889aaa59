"""The trie of conversation prefixes, built from whole sequences.

Conversations that are identical from the first to the last turn collapse into
one sequence with a weight and a list of those that end there.  A sequence that
is a proper prefix of another ends inside the trie; the others are its leaves.
Then only the prefixes of distinct sequences are added up, by weight.

A prefix is known by 128 bits: the combined hashes of its turns at their places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinsight.llm.running import dealt, running
from kinsight.llm.storage import store

NODE = ["depth", "id1", "id2"]


def number_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): turns numbered from 1 in each conversation.

    They are ordered by ``turn`` (null first), then role and text.  A missing
    role or text is empty; rows without a conv_id belong to no conversation.
    """
    clean = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = running(dealt(clean, "conv_id", "turn"), "conv_id", ["turn", "role", "text"], {"place": F.lit(1).cast("long")})
    return placed.select("conv_id", "place", "role", "text")


def _end_lists(whole: DataFrame) -> DataFrame:
    """(depth, id1, id2, ends_sha256): digest of the sorted conv_ids that end at each node.

    The lists are written by ranges of 4096 ids and read one range at a time,
    so a node where very many conversations end needs no more memory.
    """
    lists = whole.groupBy(*NODE, F.shiftright("conv_id", 12).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha, done = None, None, []

        def finished() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) or [[]] * 4
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                [*NODE, "ends_sha256"])

        for batch in batches:
            for *at, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 4)), strict=True):
                if at == node:
                    sha.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, sha.hexdigest()))
                node, sha = at, hashlib.sha256(ids.encode())
            yield finished()
            done = []
        if node:
            done.append((*node, sha.hexdigest()))
            yield finished()

    return lists.repartition(*NODE).sortWithinPartitions(*NODE, "range").mapInArrow(
        digest, "depth long, id1 long, id2 long, ends_sha256 string")


def _parents(nodes: DataFrame, children: DataFrame, share: int = 1000) -> DataFrame:
    """(depth, id1, id2, parent_conv_id) of each node below the root.

    Parents with 1 / ``share`` of all nodes below them are at most ``share``
    rows, which are broadcast; no other parent has enough children to matter.
    """
    below = nodes.where("depth > 0").select(*NODE, (F.col("depth") - 1).alias("up_depth"), "up1", "up2")
    above = nodes.join(children, NODE).select(
        F.col("depth").alias("up_depth"), F.col("id1").alias("up1"), F.col("id2").alias("up2"),
        F.col("conv_id").alias("parent_conv_id"), "n_children")
    keys = ["up_depth", "up1", "up2"]
    large = F.broadcast(store(above.where(F.col("n_children") * share >= nodes.count())))
    return below.join(large, keys).unionByName(below.join(large, keys, "left_anti").join(above, keys)).select(*NODE, "parent_conv_id")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node, that is per distinct sequence of the first ``depth`` turns of any conversation.

    ``turns``: conv_id, place (1, 2, ... without gaps), role, text, as from
    ``number_turns``.  ``conversations`` may add conv_ids without any turn; they
    end at the root.  The members of a node are the conversations that begin
    with it; its subtree includes itself.  Columns:

    * conv_id: smallest member; depth; parent_conv_id: that of the parent, null for the root
    * n_convs: members; n_children; n_leaves: nodes without children in the subtree
    * saved_tokens: over the subtree, (n_convs - 1) times the UTF-8 bytes of the node's last text
    * ends_sha256: SHA-256 of the ascending conv_ids that end here, joined by commas

    Without any conversation there is no row.
    """
    content = lambda seed: F.xxhash64("place", F.xxhash64(F.lit(seed), "role", "text"))
    rows = dealt(turns.select("conv_id", F.col("place").cast("long").alias("depth"), content(1).alias("key1"), content(2).alias("key2"),
                              F.octet_length("text").cast("long").alias("size")), "conv_id", "depth")
    whole = rows.groupBy("conv_id").agg(F.count(F.lit(1)).alias("depth"), F.bit_xor("key1").alias("id1"), F.bit_xor("key2").alias("id2"))
    zero = F.lit(0).cast("long")
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(whole, "conv_id", "left_anti")
        whole = whole.unionByName(silent.select("conv_id", *[zero.alias(c) for c in NODE]))
    whole = store(whole)
    sequences = store(whole.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight")))

    paths = running(rows.join(sequences.select("conv_id", "weight", F.col("depth").alias("length")), "conv_id"), "conv_id", ["depth"],
                    {"id1": F.col("key1"), "id2": F.col("key2")}, F.bit_xor)
    roots = sequences.select("conv_id", F.lit(-1).alias("part"), zero.alias("depth"), zero.alias("id1"), zero.alias("id2"),
                             zero.alias("up1"), zero.alias("up2"), zero.alias("size"), "weight", F.col("depth").alias("length"))
    paths = store(roots.unionByName(paths.withColumn("up1", F.col("id1").bitwiseXOR(F.col("key1")))
                                    .withColumn("up2", F.col("id2").bitwiseXOR(F.col("key2"))).drop("key1", "key2")))
    leaves = sequences.join(paths.where("depth < length").select(*NODE).distinct(), NODE, "left_anti")
    nodes = store(paths.join(leaves.select("conv_id", F.lit(1).alias("leaf")), "conv_id", "left").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.first("up1").alias("up1"), F.first("up2").alias("up2"), F.first("size").alias("size")))

    # A node's own saving is booked on its smallest member, whose path leads through all nodes above.
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("own"))
    booked = paths.join(own, ["conv_id", "depth"], "left").select("conv_id", "part", *NODE, F.coalesce("own", zero).alias("own"))
    saved = running(booked, "conv_id", ["depth"], {"below": F.col("own")}, backwards=True).groupBy(*NODE).agg(
        F.sum("below").alias("saved_tokens"))
    children = store(nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up1").alias("id1"), F.col("up2").alias("id2"))
                     .agg(F.count(F.lit(1)).alias("n_children")))
    return (nodes.join(saved, NODE).join(children, NODE, "left").join(_parents(nodes, children), NODE, "left").join(_end_lists(whole), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
