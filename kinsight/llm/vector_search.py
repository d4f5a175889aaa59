"""Exact top-k search by inner product with vector-approximation files.

Every component is quantised to one of 256 cells between the smallest and the
largest component of its own vector.  A first pass scans only these one-byte
approximations and bounds each score from below and above; a pair stays only
while its upper bound reaches the k-th best lower bound of its query.  Exact
vectors are then read in the order of the bounds: first the k most promising of
each query, then only those that could still beat the k-th exact score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinsight.llm.storage import store

_LARGEST = 2**63 - 1


def scaled_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, v, dim): components as floor(scale * x), whole numbers in doubles; unusable vectors are left out.

    A vector is unusable if it is null or holds a null, NaN or infinite component.
    """
    x = F.col("embedding")
    sound = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < 1e100), F.lit(False)))
    whole = lambda y: F.when(F.abs(y) < 2.0**52, F.floor(y).cast("double")).otherwise(y)  # larger ones have no fraction
    return vectors.where(x.isNotNull() & sound & (F.size(x) > 0)).select(
        "vec_id", F.transform(x, lambda c: whole(F.lit(float(scale)) * c.cast("double"))).alias("v"), F.size(x).alias("dim"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The middles of the cells of each vector, and half their width."""
    codes = np.frombuffer(b"".join(table.column("code").to_pylist()), dtype=np.uint8).reshape(table.num_rows, -1)
    low, width = (table.column(c).to_numpy() for c in ("low", "width"))
    return low[:, None] + (codes + 0.5) * width[:, None], width / 2


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(query_id, vec_id, score) from (query_id, vec_id, q, v), exact however large the components are."""
    for batch in batches:
        scores = []
        for q, v in zip(batch.column(2), batch.column(3), strict=True):
            q, v = q.values.to_numpy(), v.values.to_numpy()
            score = q @ v
            if np.abs(q) @ np.abs(v) >= 2**53:
                score = sum(int(a) * int(b) for a, b in zip(q, v, strict=True))
            scores.append(min(max(int(score), -_LARGEST - 1), _LARGEST))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores, pa.int64())], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, query_rows: int = 2048,
          candidate_rows: int = 16_384) -> DataFrame:
    """The ``k`` best other vectors for each query: query_id, rank, vec_id, score.

    Equal scores go to the smaller vec_id.  Scores that no long can hold count as
    the nearest long.  vec_id should be unique: vectors that share one are all
    compared, under that id, but not with each other.  Vectors of different length are not
    compared.  Queries and candidates meet in blocks of about ``query_rows`` by
    ``candidate_rows``.  Of equal vectors only the k + 1 smallest ids can be in
    any result, so no more of them are compared.
    """
    exact = store(scaled_vectors(vectors, scale))
    n = exact.count()
    low = F.array_min("v")
    width = F.greatest((F.array_max("v") - low) / 255.999, F.lit(1e-3))
    code = F.unhex(F.array_join(F.transform("v", lambda c: F.lpad(F.hex(F.floor((c - low) / width)), 2, "0")), ""))
    cells = [code.alias("code"), low.alias("low"), width.alias("width")]
    queries = exact.where(is_query)
    n_query = queries.count()
    groups, chunks = n_query // query_rows + 1, n // candidate_rows + 1

    same = Window.partitionBy("v").orderBy("vec_id")
    candidates = exact.withColumn("_same", F.row_number().over(same)).where(F.col("_same") <= k + 1)
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    ask = queries.select("vec_id", "dim", *cells, block(groups).alias("g"), every(chunks).alias("c"))
    have = candidates.select("vec_id", "dim", *cells, block(chunks).alias("c"), every(groups).alias("g"))

    def bound(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = [[], [], []]
        if asked.num_rows and held.num_rows:
            ids, others = (t.column("vec_id").to_numpy() for t in (asked, held))
            (q0, q_half), (c0, c_half) = _matrix(asked), _matrix(held)
            c_sum, c_norm = np.abs(c0).sum(1), np.sqrt((c0 * c0).sum(1))
            for i in range(0, len(ids), 256):
                # Score of the cells' middles, and how far it can move within the cells.
                q, half = q0[i:i + 256], q_half[i:i + 256, None]
                middle = q @ c0.T
                reach = (np.abs(q).sum(1)[:, None] * c_half + c_sum * half + q.shape[1] * half * c_half
                         + 1e-12 * np.sqrt((q * q).sum(1))[:, None] * c_norm)
                own = ids[i:i + 256, None] == others[None]
                upper = np.clip(middle + reach, -2.0**63, 2.0**63)
                lower = np.where(own, -np.inf, np.clip(middle - reach, -2.0**63, 2.0**63))
                at = max(0, lower.shape[1] - k)
                kth = np.partition(lower, at, axis=1)[:, at]
                r, c = np.nonzero((upper >= kth[:, None]) & ~own)
                for o, x in zip(out, (ids[i + r], others[c], upper[r, c]), strict=True):
                    o.append(x)
        types = (np.int64, np.int64, np.float64)
        return pa.table([np.concatenate(o) if o else np.zeros(0, t) for o, t in zip(out, types, strict=True)],
                        ["query_id", "vec_id", "upper"])

    near = store(ask.groupBy("dim", "g", "c").cogroup(have.groupBy("dim", "g", "c")).applyInArrow(
        bound, "query_id long, vec_id long, upper double"))
    by_id = Window.partitionBy("query_id")
    of_query = exact.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"), "dim")

    def read(pairs: DataFrame) -> DataFrame:
        both = pairs.select("query_id", "vec_id").distinct().join(of_query, "query_id").join(exact.select("vec_id", "v", "dim"), ["vec_id", "dim"])
        return store(both.select("query_id", "vec_id", "q", "v").mapInArrow(_products, "query_id long, vec_id long, score long"))

    ranked = store(near.withColumn("place", F.row_number().over(by_id.orderBy(F.desc("upper"), "vec_id"))))
    first = read(ranked.where(F.col("place") <= k))
    certain = (first.withColumn("n", F.row_number().over(by_id.orderBy(F.desc("score"), "vec_id"))).where(F.col("n") == k)
               .select("query_id", F.col("score").alias("kth")))
    rest = ranked.where(F.col("place") > k).join(certain, "query_id").where(F.col("upper") >= F.col("kth"))
    order = by_id.orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(read(rest)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
