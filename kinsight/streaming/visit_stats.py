"""Visit statistics kept up to date as log files arrive.

:class:`VisitStatsStore` merges batches of visit rows into stored tables:

* ``user_page_stats``: visits and total time per user and page;
* ``page_stats``: visits and exact distinct users per page;
* ``pages_per_user``: exact distinct pages per user;
* ``top_page_per_user``: each user's top page among repeat pages;
* ``top_user``: the user with the most distinct pages;
* ``most_visited_pages``: most visited pages among pages with enough users;

plus an append-only ledger of the ``(log_file, line_no)`` already merged, so a
line delivered again later is never counted twice.  Exact distinct counts
stay exact under merging because a pair (user, page) that is new to the
stored table adds exactly one user to its page and one page to its user.

The tables with a row per user or page are dealt into buckets by a hash of their
first column.  A merge reads and rewrites only the buckets that hold a user or
page of the batch, lines delivered again included.  The two tables with a single answer are written anew.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kinsight.operators import visits as V
from kinsight.sources.tables import PAGE_VISITS
from kinsight.streaming.store import Rewrite, SnapshotStore, bucket, keys_not_seen

KEY = ["log_file", "line_no"]
PAIR = ["user_id", "page_id"]

_L = T.LongType()
SCHEMAS = {
    "user_page_stats": T.StructType([T.StructField(c, _L) for c in
                                     ("user_id", "page_id", "n_visits", "total_dwell")]),
    "page_stats": T.StructType([T.StructField(c, _L) for c in ("page_id", "n_visits", "n_users")]),
    "pages_per_user": T.StructType([T.StructField(c, _L) for c in ("user_id", "n_pages")]),
    "top_page_per_user": T.StructType([T.StructField(c, _L) for c in
                                       ("user_id", "page_id", "n_visits", "total_dwell")]),
    "top_user": T.StructType([T.StructField(c, _L) for c in ("user_id", "n_pages")]),
    "most_visited_pages": T.StructType([T.StructField(c, _L) for c in ("page_id", "n_visits", "n_users")]),
}
BUCKET_KEYS = {"user_page_stats": "user_id", "page_stats": "page_id", "pages_per_user": "user_id", "top_page_per_user": "user_id"}
PIECES = 3  # a large bucket is merged and written by up to so many tasks
FILE_GROUPS = 2 ** 14  # files are told apart by so many groups when copies are looked for
LEDGER = T.StructType([T.StructField("log_file", T.StringType()), T.StructField("line_no", T.IntegerType())])


class VisitStatsStore(SnapshotStore):
    """Stored visit statistics, merged batch by batch.

    More ``buckets`` let a small batch rewrite less, but make more files.  If a
    store is opened with another number, the next merge deals its tables anew.
    """

    def __init__(self, spark: SparkSession, root: str, more_than: int = 1, min_users: int = 6,
                 tables: tuple[str, ...] = tuple(SCHEMAS), buckets: int = 64):
        super().__init__(spark, root)
        self.buckets = buckets
        self.more_than = more_than
        self.min_users = min_users
        unknown = set(tables) - set(SCHEMAS)
        if unknown or "user_page_stats" not in tables:
            raise ValueError(f"tables must include user_page_stats and come from {sorted(SCHEMAS)}")
        needs = {"top_user": "pages_per_user", "most_visited_pages": "page_stats"}
        missing = [f"{t} needs {n}" for t, n in needs.items() if t in tables and n not in tables]
        if missing:
            raise ValueError("; ".join(missing))
        self.tables = tuple(tables)

    def table(self, name: str) -> DataFrame:
        read = self.bucketed if name in BUCKET_KEYS else self.snapshot
        return read(name, SCHEMAS[name])

    def merge(self, batch_key: str, visits: DataFrame) -> bool:
        """Merge one batch of visit rows, read straight from files; returns False if it holds no line that is new.

        Only the ledger of merged lines decides what is new.  ``batch_key`` is a
        label in the commit log and may repeat.
        """
        lines = visits.select("user_id", "page_id", "dwell", *KEY)
        met = lines.agg(F.min("log_file"), F.max("log_file"), *(F.collect_set(bucket(c, self.buckets)).alias(c) for c in PAIR)).first()
        new, checked = self._not_merged(lines, met[0], met[1])
        if new.isEmpty():
            checked.unpersist()
            return False
        alike = {name: self.bucket_paths(name)[0] == self.buckets for name in BUCKET_KEYS}
        by_user = [name for name in self.tables if BUCKET_KEYS.get(name) == "user_id"]
        every = list(range(self.buckets))
        users_met = sorted(met["user_id"]) if all(alike[name] for name in by_user) else every
        changed = dict.fromkeys(by_user, users_met) | {"page_stats": sorted(met["page_id"]) if alike["page_stats"] else every}

        def old(name: str) -> DataFrame:
            """Stored rows of the buckets to rewrite."""
            return self.bucketed(name, SCHEMAS[name], changed[name] if alike[name] else None)

        merged = self._merged_pairs(old("user_page_stats"), new, _groups_with_copies(lines), visits.rdd.getNumPartitions())
        kept = [checked]

        def keep(rows: DataFrame, uses: int) -> DataFrame:
            if uses > 1:
                kept.append(rows.persist(StorageLevel.MEMORY_AND_DISK))
            return rows

        merged = keep(merged, len(self.tables))
        pairs = merged.select(*SCHEMAS["user_page_stats"].names)
        rewritten = {"user_page_stats": pairs.withColumn("_bucket", bucket("user_id", self.buckets)).sortWithinPartitions("_bucket", *PAIR)}  # packs better
        answers = {}
        # the pairs of a user's bucket are all at hand, those of a page's bucket are not
        if "top_page_per_user" in self.tables:
            rewritten["top_page_per_user"] = V.top_page_per_user(pairs, self.more_than)
        if "pages_per_user" in self.tables:
            users = rewritten["pages_per_user"] = keep(V.pages_per_user_from_stats(pairs), 1 + ("top_user" in self.tables))
            if "top_user" in self.tables:
                answers["top_user"] = V.top_user_by_distinct_pages(users.unionByName(self._others("pages_per_user", users_met)))
        if "page_stats" in self.tables:
            fresh = (merged.where("_added > 0").groupBy("page_id")
                     .agg(F.sum("_added").alias("n_visits"), F.count_if(F.col("_added") == F.col("n_visits")).alias("n_users")))
            pages = rewritten["page_stats"] = keep(
                old("page_stats").unionByName(fresh).groupBy("page_id").agg(F.sum("n_visits").alias("n_visits"), F.sum("n_users").alias("n_users")),
                1 + ("most_visited_pages" in self.tables))
            if "most_visited_pages" in self.tables:
                answers["most_visited_pages"] = V.most_visited_pages(pages.unionByName(self._others("page_stats", changed["page_stats"])), self.min_users)
        try:
            self.commit(batch_key, snapshots=answers, parts={"ledger": new.select(*KEY)},
                        buckets={name: Rewrite(rows, BUCKET_KEYS[name], self.buckets, changed[name]) for name, rows in rewritten.items()})
        finally:
            for df in kept:
                df.unpersist()
        self.compact("ledger", LEDGER)
        return True

    def _not_merged(self, lines: DataFrame, first: str | None, last: str | None) -> tuple[DataFrame, DataFrame]:
        """``lines`` without those merged before, and the part of them that had to be looked up, persisted.

        Only lines of files that the ledger names are looked up; the others stay where they are.  Copies may remain.
        """
        seen = self.appended("ledger", LEDGER).where(F.col("log_file").between(first, last))
        names = F.broadcast(seen.select("log_file").distinct())  # one row a file
        checked = keys_not_seen(lines.join(names, "log_file", "left_semi"), seen, KEY).persist(StorageLevel.MEMORY_AND_DISK)
        return lines.join(names, "log_file", "left_anti").unionByName(checked), checked

    def _merged_pairs(self, stored: DataFrame, new: DataFrame, copied: list[int], splits: int) -> DataFrame:
        """Stored pairs with the new lines added, each line once; ``_added`` counts a pair's new lines.

        Copies of a line name the same user and page, so one shuffle brings together copies, pairs and the rows
        of a bucket.  Only lines of the file groups ``copied`` take their file name and number along, which are
        most of a line's bytes.  The number of tasks grows with the file splits, up to ``PIECES`` a bucket.
        """
        cells = self.buckets * PIECES
        tasks = min(cells, 8 * (splits + stored.rdd.getNumPartitions()))
        cell = bucket("user_id", self.buckets) * PIECES + bucket("page_id", PIECES)
        one = F.lit(1).cast("long")
        line = (new.withColumn("_copied", bucket("log_file", FILE_GROUPS).isin(copied))
                .select(*PAIR, F.col("dwell").alias("total_dwell"), one.alias("n_visits"), one.alias("_added"), "_copied",
                        *(F.when(F.col("_copied"), F.col(c)).alias(c) for c in KEY)))
        sums = ["n_visits", "total_dwell", "_added"]
        return (stored.select(*PAIR, "total_dwell", "n_visits", F.lit(0).cast("long").alias("_added"), F.lit(False).alias("_copied"))
                .unionByName(line, allowMissingColumns=True)
                .withColumn("_task", F.floor(cell * tasks / cells).cast("int")).repartitionById(tasks, "_task")
                .groupBy("_task", *PAIR, "_copied", *KEY)
                .agg(*(F.when(F.col("_copied"), F.max(c)).otherwise(F.sum(c)).alias(c) for c in sums))
                .groupBy("_task", *PAIR).agg(*(F.sum(c).alias(c) for c in sums)))

    def _others(self, name: str, changed: list[int]) -> DataFrame:
        """Stored rows of the buckets that are not ``changed``."""
        others = sorted(set(range(self.buckets)) - set(changed))
        return self.bucketed(name, SCHEMAS[name], others) if others else self._empty(SCHEMAS[name])


def _groups_with_copies(lines: DataFrame) -> list[int]:
    """The groups of files, of ``FILE_GROUPS``, in which ``lines`` may hold a line more than once; no other group does.

    Each number ticks off 64 lines of a file, so few rows are shuffled.  Files whose names hash alike only look copied.
    """
    ticks = (lines.groupBy(F.xxhash64("log_file").alias("_file"), F.shiftright("line_no", 6).alias("_lines"))
             .agg(F.count(F.lit(1)).alias("n"), F.bit_or(F.expr("shiftleft(1L, line_no & 63)")).alias("ticked")))
    copied = ticks.where(F.col("n") > F.coalesce(F.bit_count("ticked"), F.lit(0)))
    return [r[0] for r in copied.select(F.pmod("_file", F.lit(FILE_GROUPS)).cast("int")).distinct().collect()]


def merge_in_landing_order(spark: SparkSession, visits: DataFrame, store: VisitStatsStore,
                           days_per_batch: int = 1) -> VisitStatsStore:
    """Merge ``visits`` into ``store`` in landing order, ``days_per_batch`` days at a time.

    All rows of a log file land at the same instant, so every batch holds whole
    files.  Batches are contiguous ``landed_at`` ranges: each runs from the
    start of its first landing day to the start of the next batch, the first
    and last are open-ended, so every row falls in exactly one batch whatever
    the session time zone.  Lines merged before are not
    merged again, and files that land later on a day already merged are added.  The list of landing days is small (one entry per
    calendar day) and is the only thing brought to the driver.
    """
    day = F.to_date("landed_at")
    days = [r[0] for r in visits.select(day.alias("d")).distinct().orderBy("d").collect()]
    groups = [days[i:i + days_per_batch] for i in range(0, len(days), days_per_batch)]
    landed = F.col("landed_at")
    for i, group in enumerate(groups):
        key = f"days-{group[0].isoformat()}-{group[-1].isoformat()}"
        # day boundaries in the session's own time zone, as to_date used them
        lower = F.to_timestamp(F.lit(group[0].isoformat())) if i > 0 else None
        upper = F.to_timestamp(F.lit(groups[i + 1][0].isoformat())) if i + 1 < len(groups) else None
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (landed >= lower)
        if upper is not None:
            cond = cond & (landed < upper)
        store.merge(key, visits.where(cond))
    return store


def start_visit_stats_stream(spark: SparkSession, source_dir: str, store: VisitStatsStore,
                             checkpoint_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream visit files from ``source_dir`` into ``store`` until no file is left.

    The files hold ``page_visits`` rows; they are read with the declared schema
    in arrival order.  Runs as ``availableNow``: every file present is
    processed (in bounded micro-batches when ``max_files_per_trigger`` is set)
    and the query then stops; run it again to pick up later files.
    """
    reader = spark.readStream.schema(PAGE_VISITS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(f"stream-{batch_id}", batch)

    return (stream.writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint_dir or f"{store.root}/_stream")
            .trigger(availableNow=True).start())
