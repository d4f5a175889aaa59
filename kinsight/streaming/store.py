"""Tables kept as committed snapshots and append-only parts in a shared folder.

Layout under the store's root::

    _log/<version>/          one JSON row per commit: version, batch key, paths
    <table>/<version>-<id>/  full snapshot of a table written at that version
    <table>/<version>-<id>/  or one appended part of an append-only table
    <table>/_version=<version>-<id>/_bucket=<n>/  or the buckets rewritten at that version

A version becomes visible only when its log row is written, after all of its
data folders; data folders of an interrupted version are never referenced and
simply stay unread.  Append-only tables are compacted into one folder once
their parts pile up, so a long-running stream does not read ever more small
folders.  A bucketed table deals its rows by a hash of one column; a commit
rewrites only the buckets it names, and the others stay where they are.  Every write goes to a new folder, so nothing is ever
overwritten in place and a reader always sees one consistent version.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from kinsight.functions import dedupe_on

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("batch_key", T.StringType()),
    T.StructField("snapshots", T.StringType()),
    T.StructField("parts", T.StringType()),
    T.StructField("buckets", T.StringType()),
])
CODEC = "zstd"  # a quarter smaller than Spark's default, and as fast to write


class Rewrite(NamedTuple):
    """New rows of the buckets ``changed`` of a table dealt by ``key`` into ``of`` buckets.

    Rows with a column ``_bucket`` already lie together by bucket and are written as they lie.
    """

    rows: DataFrame
    key: str
    of: int
    changed: list[int]


def bucket(key: str, of: int) -> Column:
    """The bucket, from 0 to ``of`` - 1, in which rows with this ``key`` lie."""
    return F.pmod(F.xxhash64(key), F.lit(of)).cast("int")


class SnapshotStore:
    """A small set of tables versioned together in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log_rows: list | None = None

    # -- commit log ---------------------------------------------------------
    def _log(self) -> list:
        if self._log_rows is None:
            try:
                rows = self.spark.read.schema(_LOG_SCHEMA).json(f"{self.root}/_log/*").collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._log_rows = sorted(rows, key=lambda r: r["version"])
        return self._log_rows

    def version(self) -> int:
        """Latest committed version, -1 when nothing is committed."""
        log = self._log()
        return log[-1]["version"] if log else -1

    def snapshot_path(self, table: str) -> str | None:
        for row in reversed(self._log()):
            paths = json.loads(row["snapshots"] or "{}")
            if table in paths:
                return paths[table]
        return None

    def part_paths(self, table: str) -> list[str]:
        """Folders holding ``table``'s rows: the last compacted copy, then later parts."""
        out: list[str] = []
        for row in self._log():
            compacted = json.loads(row["snapshots"] or "{}").get(_compacted(table))
            if compacted is not None:
                out = [compacted]
            out.extend(json.loads(row["parts"] or "{}").get(table, []))
        return out

    def bucket_paths(self, table: str) -> tuple[int, dict[int, str]]:
        """Into how many buckets ``table`` is dealt (0 if it isn't), and the folder that holds each one written."""
        of, live = 0, {}
        for row in self._log():
            entry = json.loads(row["buckets"] or "{}").get(table)
            if entry:
                kept = live if entry["of"] == of else {}
                of, live = entry["of"], kept | dict.fromkeys(entry["changed"], entry["path"])
        return of, live

    def compact(self, table: str, schema: T.StructType, every: int = 16) -> bool:
        """Rewrite ``table``'s parts as one folder once ``every`` parts have piled up.

        The copy is published as its own version, so readers switch to it
        atomically; the old part folders are simply no longer read.
        """
        if len(self.part_paths(table)) <= every:
            return False
        self.commit(f"compact-{table}-{self.version() + 1}",
                    snapshots={_compacted(table): self.appended(table, schema)})
        return True

    # -- reading ------------------------------------------------------------
    def _empty(self, schema: T.StructType) -> DataFrame:
        """No rows; the limit lets Spark drop joins and unions with them from a plan."""
        return self.spark.createDataFrame([], schema).limit(0)

    def snapshot(self, table: str, schema: T.StructType) -> DataFrame:
        """Current snapshot of ``table`` (empty with ``schema`` if never written)."""
        path = self.snapshot_path(table)
        if path is None:
            return self._empty(schema)
        return self.spark.read.schema(schema).parquet(path)

    def appended(self, table: str, schema: T.StructType) -> DataFrame:
        """All committed parts of an append-only ``table``."""
        paths = self.part_paths(table)
        if not paths:
            return self._empty(schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def bucketed(self, table: str, schema: T.StructType, only: list[int] | None = None) -> DataFrame:
        """Current rows of a bucketed ``table``, or those of the buckets ``only``.

        A table last written as one snapshot is read whole.
        """
        of, live = self.bucket_paths(table)
        if not of:
            return self.snapshot(table, schema)
        folders: dict[str, list[int]] = {}
        for n in live if only is None else live.keys() & set(only):
            folders.setdefault(live[n], []).append(n)
        if not folders:
            return self._empty(schema)
        dealt = T.StructType([*schema, T.StructField("_version", T.StringType()), T.StructField("_bucket", T.IntegerType())])
        current = reduce(or_, ((F.col("_version") == path.rsplit("=", 1)[1]) & F.col("_bucket").isin(sorted(held))
                               for path, held in folders.items()))
        return (self.spark.read.schema(dealt).option("basePath", f"{self.root}/{table}").parquet(*folders)
                .where(current).select(*schema.names))

    # -- writing ------------------------------------------------------------
    def new_path(self, table: str) -> str:
        return f"{self.root}/{table}/{self.version() + 1:010d}-{uuid.uuid4().hex[:8]}"

    def commit(self, batch_key: str, snapshots: dict[str, DataFrame] | None = None,
               parts: dict[str, DataFrame] | None = None, buckets: dict[str, Rewrite] | None = None) -> int:
        """Write the given snapshots, parts and buckets, then publish them as one new version.

        A table dealt into another number of buckets than before must come whole.
        """
        snap_paths, part_paths, bucket_paths = {}, {}, {}
        for table, df in (snapshots or {}).items():
            path = self.new_path(table)
            df.write.parquet(path, compression=CODEC)
            snap_paths[table] = path
        for table, df in (parts or {}).items():
            path = self.new_path(table)
            df.write.parquet(path, compression=CODEC)
            part_paths[table] = [path]
        for table, new in (buckets or {}).items():
            path = f"{self.root}/{table}/_version={self.version() + 1:010d}-{uuid.uuid4().hex[:8]}"
            rows = new.rows
            if "_bucket" not in rows.columns:  # one file for a small bucket, several for a large one
                rows = rows.withColumn("_bucket", bucket(new.key, new.of)).hint("rebalance", "_bucket")
            rows.write.partitionBy("_bucket").parquet(path, compression=CODEC)
            bucket_paths[table] = {"path": path, "of": new.of, "changed": new.changed}
        version = self.version() + 1
        row = (version, batch_key, json.dumps(snap_paths), json.dumps(part_paths), json.dumps(bucket_paths))
        (self.spark.createDataFrame([row], _LOG_SCHEMA).coalesce(1)
         .write.json(f"{self.root}/_log/{version:010d}"))
        # our own commit is now durable; extend the cached log instead of re-listing it
        self._log_rows = self._log() + [T.Row(**dict(zip(_LOG_SCHEMA.names, row)))]
        return version


def _compacted(table: str) -> str:
    return f"{table}__compacted"


def keys_not_seen(batch: DataFrame, seen: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is not in ``seen``, one per key.

    The batch is hash-partitioned on ``key`` once; de-duplication and the
    anti-join against ``seen`` both run on that partitioning.
    """
    return dedupe_on(batch, key).join(seen.select(*key), key, "left_anti")


__all__ = ["Rewrite", "SnapshotStore", "bucket", "keys_not_seen"]
