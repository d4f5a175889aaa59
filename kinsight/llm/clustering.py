"""Exact k-means clustering of vectors by Shallot search.

Every vector remembers its nearest and its second-nearest centroid, an upper
bound of its distance to the first and a lower bound of its distance to all
others.  Most vectors keep their centroid by these bounds alone.  For the rest the
search starts from the closer of the two remembered centroids and looks at that
one's neighbours in order of distance.  It ends where they leave a ball whose
radius shrinks with every closer centroid found.  Bounds are floating-point
numbers with room for rounding; the centroids that survive them are compared by
squared distances in integers, so ties are real ties.

Vectors lie in blocks.  A pass over them reads one table of blocks and writes the
next, with the new bounds and the sums that the next centroids need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinsight.llm.storage import discard, store

_LARGEST = 2**63 - 1
_SMALL = 2**27       # squared distances of smaller components fit 64 bits
_ROOM = 1e-9         # allowance for rounding in bounds, relative to their size
_BLOCKS = """ids array<long>, vectors binary, near binary, second binary, upper binary, lower binary,
             sums array<decimal(38,0)>"""


def integers(values: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x), as 64-bit integers where they are small and as Python integers otherwise."""
    scaled = np.floor(values.astype(np.float64) * scale)
    if np.abs(scaled).max(initial=0) < _SMALL:
        return scaled.astype(np.int64)
    return np.array([int(x) for x in scaled.ravel()], dtype=object).reshape(scaled.shape)


def squared(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to ``centroid``."""
    apart = points - centroid
    return (apart * apart).sum(-1)


def _roots(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(np.float64))


@dataclass
class Centroids:
    """Centroids of one round, what a search needs of them, and how far each came from the last round."""

    points: np.ndarray
    moved: np.ndarray

    def __post_init__(self) -> None:
        self.apart = np.stack([_roots(squared(self.points, p)) for p in self.points])
        self.order = np.argsort(self.apart + np.diag(np.full(len(self.points), -1.0)), axis=1, kind="stable")
        others = np.sort(self.apart + np.diag(np.full(len(self.points), np.inf)), axis=1)
        self.half = others[:, 0] / 2 * (1 - _ROOM)
        top = np.argsort(-self.moved, kind="stable")
        self.others_moved = np.full(len(self.moved), self.moved[top[0]])
        self.others_moved[top[0]] = self.moved[top[1]] if len(top) > 1 else 0.0


@dataclass
class Bounds:
    """For each vector its nearest and second-nearest centroid and the bounds on its distances."""

    near: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def unknown(cls, n: int, centroids: int) -> Bounds:
        return cls(np.zeros(n, np.int32), np.full(n, min(1, centroids - 1), np.int32), np.full(n, np.inf), np.zeros(n))


def search(points: np.ndarray, known: Bounds, c: Centroids) -> int:
    """Move ``known`` on to the centroids ``c``; returns how many distances were computed."""
    near, second, upper, lower = known.near, known.second, known.upper, known.lower
    upper[:] = (upper + c.moved[near]) * (1 + _ROOM)
    lower[:] = lower - c.others_moved[near] - _ROOM * (lower + c.others_moved[near])
    rows = np.flatnonzero(upper >= np.maximum(lower, c.half[near]))
    first = squared(points[rows], c.points[near[rows]])
    computed = len(rows)
    upper[rows] = _roots(first) * (1 + _ROOM)
    still = upper[rows] >= np.maximum(lower[rows], c.half[near[rows]])
    rows, d1 = rows[still], first[still]
    if not len(rows) or len(c.points) < 2:
        return computed

    one, two = near[rows], second[rows]
    d2 = squared(points[rows], c.points[two])
    swap = (d2 < d1) | ((d2 == d1) & (two < one))
    one, two = np.where(swap, two, one), np.where(swap, one, two)
    d1, d2 = np.where(swap, d2, d1), np.where(swap, d1, d2)
    start, skip, reach = one.copy(), two.copy(), _roots(d1)
    computed += len(rows)
    live = np.arange(len(rows))
    for step in range(1, len(c.points)):
        other = c.order[start[live], step]
        inside = c.apart[start[live], other] * (1 - _ROOM) <= (reach[live] + _roots(d2[live])) * (1 + _ROOM)
        live, other = live[inside], other[inside]
        if not len(live):
            break
        fresh = other != skip[live]
        at, j = live[fresh], other[fresh].astype(np.int32)
        d = squared(points[rows[at]], c.points[j])
        computed += len(at)
        best = (d < d1[at]) | ((d == d1[at]) & (j < one[at]))
        next_best = ~best & ((d < d2[at]) | ((d == d2[at]) & (j < two[at])))
        first, after = at[best], at[next_best]
        two[first], d2[first] = one[first], d1[first]
        one[first], d1[first] = j[best], d[best]
        two[after], d2[after] = j[next_best], d[next_best]
    near[rows], second[rows] = one, two
    upper[rows], lower[rows] = _roots(d1) * (1 + _ROOM), _roots(d2) * (1 - _ROOM)
    return computed


def _sums(points: np.ndarray, near: np.ndarray, k: int) -> list[Decimal]:
    """Members of each cluster, then the sums of their components as multiples of 2**64 and remainders."""
    totals = [int(x) for j in range(k) for x in points[near == j].sum(0)]
    return [Decimal(int(x)) for x in [*np.bincount(near, minlength=k), *[t >> 64 for t in totals], *[t & (2**64 - 1) for t in totals]]]


def _passed(blocks: DataFrame, centroids: Centroids, scale: int, kind: str) -> DataFrame:
    """The blocks with bounds for ``centroids`` and the sums of the new clusters."""
    k, dim = centroids.points.shape
    shared = blocks.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors, *state, _ = batch.columns
            for row in range(batch.num_rows):
                points = integers(np.frombuffer(vectors[row].as_buffer(), kind).reshape(-1, dim), scale)
                if state[0][row].is_valid:
                    known = Bounds(*[np.frombuffer(s[row].as_buffer(), t).copy() for s, t in zip(state, ("i4", "i4", "f8", "f8"), strict=True)])
                else:
                    known = Bounds.unknown(len(points), k)
                search(points, known, shared.value)
                arrays = [pa.array([x.tobytes()], pa.binary()) for x in (known.near, known.second, known.upper, known.lower)]
                sums = pa.array([_sums(points, known.near, k)], pa.list_(pa.decimal128(38, 0)))
                yield pa.RecordBatch.from_arrays([ids.slice(row, 1), vectors.slice(row, 1), *arrays, sums], batch.schema.names)

    return blocks.mapInArrow(run, _BLOCKS)


def _moved_on(blocks: DataFrame, centroids: Centroids) -> Centroids:
    """The means of the clusters, rounded down; an empty cluster keeps its centroid."""
    k, dim = centroids.points.shape
    added = blocks.select(F.posexplode("sums").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).collect()
    flat = [int(r["x"]) for r in sorted(added)]
    sizes, high, low = flat[:k], flat[k:k + k * dim], flat[k + k * dim:]
    means = [[((high[j * dim + i] << 64) + low[j * dim + i]) // sizes[j] if sizes[j] else centroids.points[j][i] for i in range(dim)]
             for j in range(k)]
    points = np.array([[int(x) for x in row] for row in means], dtype=object)
    if max(abs(x) for x in points.ravel()) < _SMALL:
        points = points.astype(np.int64)
    return Centroids(points, _roots(((points - centroids.points) ** 2).sum(1)) * (1 + _ROOM))


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dim: int = 64, scale: int = 1024, seed: str = "3",
                    block_rows: int = 2048) -> DataFrame:
    """One row per usable vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    ``vectors``: vec_id, embedding.  Unusable are null vectors, those without
    exactly ``dim`` components, and those with a null or non-finite one.  A
    component x counts as the integer floor(scale * x).  The first centroids are
    the ``clusters`` vectors with the smallest SHA-256 of "seed:vec_id" (fewer if
    there are fewer vectors; rows without vec_id come last).  Each round assigns
    every vector to its nearest centroid, the smaller number on a tie, and moves
    the centroids to the means, rounded down; then vectors are assigned once more.

    ``distance`` is squared; the inertias add it up over the cluster and over all
    vectors.  Values that no long can hold are given as the largest long.  Rows
    that repeat a vec_id are vectors of their own.
    """
    x = F.col("embedding")
    sound = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < 1e100), F.lit(False)))
    usable = vectors.where(x.isNotNull() & (F.size(x) == dim) & sound).select("vec_id", "embedding")
    kind = {"float": "f4"}.get(usable.schema["embedding"].dataType.elementType.typeName(), "f8")
    first = usable.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "embedding").limit(clusters).collect()
    if not first:
        return usable.select("vec_id", F.lit(0).alias("cluster"), *[F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")],
                             F.lit("").alias("centroid_sha256")).where(F.lit(False))
    centroids = Centroids(integers(np.array([r["embedding"] for r in first]), scale), np.zeros(len(first)))

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                ids, values = (c.slice(at, block_rows) for c in batch.columns)
                held = pa.array([np.ascontiguousarray(values.flatten().to_numpy(), kind).tobytes()], pa.binary())
                offsets = pa.array([0, len(ids)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(offsets, ids), held, *[pa.nulls(1, pa.binary())] * 4, pa.nulls(1, pa.list_(pa.decimal128(38, 0)))],
                    ["ids", "vectors", "near", "second", "upper", "lower", "sums"])

    blocks = store(usable.mapInArrow(block, _BLOCKS))
    for _ in range(rounds):
        after = store(_passed(blocks, centroids, scale, kind))
        discard(blocks)
        blocks, moved = after, _moved_on(after, centroids)
        if not moved.moved.any():  # every later round would repeat this one
            break
        centroids = moved
    return _described(_passed(blocks, centroids, scale, kind), centroids, scale, kind)


def _described(blocks: DataFrame, centroids: Centroids, scale: int, kind: str) -> DataFrame:
    k, dim = centroids.points.shape
    points = blocks.sparkSession.sparkContext.broadcast(centroids.points)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors, near in zip(batch.column(0), batch.column(1), batch.column(2), strict=True):
                near = np.frombuffer(near.as_buffer(), np.int32)
                apart = squared(integers(np.frombuffer(vectors.as_buffer(), kind).reshape(-1, dim), scale), points.value[near])
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(near), pa.array([min(int(d), _LARGEST) for d in apart], pa.int64())],
                                                 ["vec_id", "cluster", "distance"])

    found = store(blocks.mapInArrow(run, "vec_id long, cluster int, distance long"))
    sums = {r["cluster"]: int(r["d"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    about = [(j, min(d, _LARGEST), min(sum(sums.values()), _LARGEST),
              hashlib.sha256(",".join(str(int(x)) for x in centroids.points[j]).encode()).hexdigest()) for j, d in sums.items()]
    about = blocks.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
