"""Incremental merges and file streams: whole results, no line counted twice.

The log files here are made up for the test: a few rows per file, one file
delivered twice, and one file arriving after a restart.
"""

import datetime

import pytest

from kinsight.operators import kinship as K
from kinsight.operators import visits as V
from kinsight.sources.tables import KIN_QUESTIONS, PAGE_VISITS, PEOPLE, VISIT_LOG_LINES
from kinsight.streaming.ingest_stream import VisitIngestStore, start_visit_ingest_stream
from kinsight.streaming.kin_stream import KinAnswerStore, start_kin_answer_stream
from kinsight.streaming.store import bucket
from kinsight.streaming.visit_stats import FILE_GROUPS, VisitStatsStore, merge_in_landing_order, start_visit_stats_stream
from tests.conftest import rows


def _at(day, hour=0):
    return datetime.datetime(2026, 3, day, hour)


FILES = {
    "f1": [(1, 10, 5), (1, 10, 7), (2, 10, None)],
    "f2": [(1, 11, 3), (3, 10, 1), (3, 10, 1)],
    "f3": [(2, 11, 4), (1, 10, 0)],
}


def _file_rows(name, day):
    return [(u, p, d, name, i + 1, _at(day)) for i, (u, p, d) in enumerate(FILES[name])]


@pytest.fixture
def visits(spark):
    data = _file_rows("f1", 1) + _file_rows("f2", 2) + _file_rows("f2", 2) + _file_rows("f3", 9)
    return spark.createDataFrame(data, PAGE_VISITS)


def test_incremental_merge_equals_batch(spark, visits, tmp_path):
    store = VisitStatsStore(spark, str(tmp_path / "store"))
    merge_in_landing_order(spark, visits, store, days_per_batch=1)
    assert rows(store.table("user_page_stats")) == rows(V.user_page_stats(visits))
    assert rows(store.table("page_stats")) == rows(V.page_stats(visits))
    assert rows(store.table("pages_per_user")) == rows(V.distinct_pages_per_user(visits))
    assert rows(store.table("top_page_per_user")) == rows(V.top_page_per_user(V.user_page_stats(visits)))
    assert rows(store.table("top_user")) == rows(V.top_user_by_distinct_pages(V.distinct_pages_per_user(visits)))
    assert rows(store.table("most_visited_pages")) == rows(V.most_visited_pages(V.page_stats(visits), 6))


def test_rerun_and_late_copy_do_not_double_count(spark, visits, tmp_path):
    root = str(tmp_path / "store")
    store = VisitStatsStore(spark, root, tables=("user_page_stats",))
    merge_in_landing_order(spark, visits, store, days_per_batch=1)
    # a restarted run over the same data merges nothing again
    merge_in_landing_order(spark, visits, VisitStatsStore(spark, root, tables=("user_page_stats",)))
    # a copy of f1 delivered again a week later is ignored
    late = spark.createDataFrame([(u, p, d, f, n, _at(20)) for u, p, d, f, n, _ in _file_rows("f1", 1)],
                                 PAGE_VISITS)
    again = VisitStatsStore(spark, root, tables=("user_page_stats",))
    merge_in_landing_order(spark, late, again)
    assert rows(again.table("user_page_stats")) == rows(V.user_page_stats(visits))


def test_visit_stats_stream_with_restart(spark, visits, tmp_path):
    landing = str(tmp_path / "landing")
    store = VisitStatsStore(spark, str(tmp_path / "store"), min_users=1)
    visits.where("landed_at < '2026-03-05'").coalesce(1).write.parquet(landing, mode="append")
    start_visit_stats_stream(spark, landing, store, max_files_per_trigger=1).awaitTermination()
    visits.where("landed_at >= '2026-03-05'").coalesce(1).write.parquet(landing, mode="append")
    start_visit_stats_stream(spark, landing, store, max_files_per_trigger=1).awaitTermination()
    assert rows(store.table("user_page_stats")) == rows(V.user_page_stats(visits))
    assert rows(store.table("most_visited_pages")) == rows(V.most_visited_pages(V.page_stats(visits), 1))


def test_visit_ingest_stream_stores_each_line_once(spark, tmp_path):
    # raw lines made up for the test; file a.tsv is delivered twice
    lines = [("a.tsv", 1, "1\t10\t5\r", _at(1)), ("a.tsv", 2, "bad\r", _at(1)),
             ("b.tsv", 1, "2\t10\t3", _at(2))]
    landing = str(tmp_path / "landing")
    store = VisitIngestStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        spark.createDataFrame(lines[:2], VISIT_LOG_LINES).coalesce(1).write.parquet(landing, mode="append")
        start_visit_ingest_stream(spark, landing, store).awaitTermination()
    spark.createDataFrame(lines[2:], VISIT_LOG_LINES).coalesce(1).write.parquet(landing, mode="append")
    start_visit_ingest_stream(spark, landing, store).awaitTermination()
    assert rows(store.visits()) == [("a.tsv", 1, 1, 10, 5, _at(1)), ("b.tsv", 1, 2, 10, 3, _at(2))]
    assert rows(store.quarantine()) == [("a.tsv", 2, "bad\r", "wrong_field_count")]


def test_kin_answer_stream_answers_each_question_once(spark, tmp_path):
    people = spark.createDataFrame([("Ana", 1, None), ("Bea", 2, 1), ("Cleo", 3, 1), ("Dora", 4, 2),
                                    ("Fay", 6, 3)], PEOPLE)
    questions = [(1, 4, 6, _at(1)), (2, 1, 4, _at(1)), (1, 4, 6, _at(1)), (3, 6, 1, _at(3))]
    landing = str(tmp_path / "landing")
    store = KinAnswerStore(spark, str(tmp_path / "store"))
    spark.createDataFrame(questions[:3], KIN_QUESTIONS).write.parquet(landing, mode="append")
    start_kin_answer_stream(spark, landing, people, store).awaitTermination()
    spark.createDataFrame(questions, KIN_QUESTIONS).write.parquet(landing, mode="append")
    start_kin_answer_stream(spark, landing, people, store).awaitTermination()
    expected = rows(K.kinship_answers(people, spark.createDataFrame(questions, KIN_QUESTIONS)))
    assert rows(store.answers()) == expected
    assert [r[0] for r in expected] == [1, 2, 3]


def test_batches_cover_every_row_in_any_time_zone(spark, visits, tmp_path):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        store = VisitStatsStore(spark, str(tmp_path / "store"), tables=("user_page_stats",))
        merge_in_landing_order(spark, visits, store, days_per_batch=1)
        assert rows(store.table("user_page_stats")) == rows(V.user_page_stats(visits))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_uncommitted_writes_are_ignored_after_a_crash(spark, visits, tmp_path):
    root = str(tmp_path / "store")
    first = VisitStatsStore(spark, root, tables=("user_page_stats",))
    merge_in_landing_order(spark, visits.where("landed_at < '2026-03-05'"), first)
    # a crashed merge: data folders written, commit never logged
    crashed = VisitStatsStore(spark, root, tables=("user_page_stats",))
    visits.write.parquet(crashed.new_path("user_page_stats"))
    visits.select("log_file", "line_no").write.parquet(crashed.new_path("ledger"))
    restarted = VisitStatsStore(spark, root, tables=("user_page_stats",))
    assert restarted.version() == first.version()
    merge_in_landing_order(spark, visits, restarted)
    assert rows(restarted.table("user_page_stats")) == rows(V.user_page_stats(visits))


def test_parts_are_compacted_without_changing_rows(spark, tmp_path):
    from pyspark.sql import types as T

    from kinsight.streaming.store import SnapshotStore

    schema = T.StructType([T.StructField("n", T.LongType())])
    store = SnapshotStore(spark, str(tmp_path / "store"))
    for i in range(5):
        store.commit(f"b{i}", parts={"t": spark.createDataFrame([(i,), (i + 10,)], schema)})
    assert len(store.part_paths("t")) == 5
    assert store.compact("t", schema, every=3)
    assert len(store.part_paths("t")) == 1
    store.commit("b5", parts={"t": spark.createDataFrame([(5,)], schema)})
    reopened = SnapshotStore(spark, str(tmp_path / "store"))
    assert len(reopened.part_paths("t")) == 2
    assert sorted(r[0] for r in reopened.appended("t", schema).collect()) == [0, 1, 2, 3, 4, 5, 10, 11, 12, 13, 14]


def test_later_files_of_a_merged_day_are_added(spark, visits, tmp_path):
    root = str(tmp_path / "store")
    merge_in_landing_order(spark, visits, VisitStatsStore(spark, root, tables=("user_page_stats",)))
    late = spark.createDataFrame([(7, 12, 5, "f9", 1, _at(1, 18))], PAGE_VISITS)
    store = VisitStatsStore(spark, root, tables=("user_page_stats",))
    merge_in_landing_order(spark, visits.unionByName(late), store)
    assert rows(store.table("user_page_stats")) == rows(V.user_page_stats(visits.unionByName(late)))


def test_second_source_with_its_own_checkpoint_is_added(spark, visits, tmp_path):
    store = VisitStatsStore(spark, str(tmp_path / "visits"), tables=("user_page_stats",))
    lines = VisitIngestStore(spark, str(tmp_path / "lines"))  # raw lines made up for the test
    for i, part in enumerate(["landed_at < '2026-03-05'", "landed_at >= '2026-03-05'"]):
        source, raw = str(tmp_path / f"in{i}"), str(tmp_path / f"raw{i}")
        visits.where(part).write.parquet(source)
        start_visit_stats_stream(spark, source, store, str(tmp_path / f"c{i}")).awaitTermination()
        spark.createDataFrame([(f"{i}.tsv", 1, "1\t10\t5", _at(1))], VISIT_LOG_LINES).write.parquet(raw)
        start_visit_ingest_stream(spark, raw, lines, str(tmp_path / f"r{i}")).awaitTermination()
    assert rows(store.table("user_page_stats")) == rows(V.user_page_stats(visits))
    assert lines.visits().count() == 2


def test_small_batch_leaves_other_buckets_alone(spark, tmp_path):
    """Many users at first, then one line of one user: only that user's and that page's bucket are written again."""
    log = [(u, 100 + u % 7, u % 5, "f1", u, _at(1)) for u in range(200)]
    more = [(3, 103, 9, "f2", 1, _at(2))]
    store = VisitStatsStore(spark, str(tmp_path / "store"), min_users=1, buckets=8)
    assert store.merge("first", spark.createDataFrame(log, PAGE_VISITS))
    before = {t: store.bucket_paths(t)[1] for t in ("user_page_stats", "page_stats", "pages_per_user")}
    assert store.merge("second", spark.createDataFrame(more, PAGE_VISITS))
    for table, held in before.items():
        now = store.bucket_paths(table)[1]
        assert len(held) == len(now) == 8
        assert sum(now[n] != path for n, path in held.items()) == 1
    visits = spark.createDataFrame(log + more, PAGE_VISITS)
    assert rows(store.table("user_page_stats")) == rows(V.user_page_stats(visits))
    assert rows(store.table("page_stats")) == rows(V.page_stats(visits))
    assert rows(store.table("top_page_per_user")) == rows(V.top_page_per_user(V.user_page_stats(visits)))


def test_store_opened_with_other_buckets_deals_its_tables_anew(spark, visits, tmp_path):
    root = str(tmp_path / "store")
    early, late = visits.where("landed_at < '2026-03-05'"), visits.where("landed_at >= '2026-03-05'")
    VisitStatsStore(spark, root, buckets=3).merge("early", early)
    store = VisitStatsStore(spark, root, buckets=5)
    assert rows(store.table("user_page_stats")) == rows(V.user_page_stats(early))
    store.merge("late", late)
    assert store.bucket_paths("user_page_stats")[0] == 5
    assert rows(store.table("user_page_stats")) == rows(V.user_page_stats(visits))
    assert rows(store.table("pages_per_user")) == rows(V.distinct_pages_per_user(visits))


def test_table_stored_as_one_snapshot_is_dealt_into_buckets(spark, visits, tmp_path):
    root = str(tmp_path / "store")
    early, late = visits.where("landed_at < '2026-03-05'"), visits.where("landed_at >= '2026-03-05'")
    store = VisitStatsStore(spark, root, tables=("user_page_stats",))
    store.commit("early", snapshots={"user_page_stats": V.user_page_stats(early)}, parts={"ledger": early.select("log_file", "line_no").distinct()})
    merge_in_landing_order(spark, late, store)
    assert rows(store.table("user_page_stats")) == rows(V.user_page_stats(visits))


def test_merge_deals_stored_pairs_once(spark, visits, tmp_path, monkeypatch, capsys):
    """The shuffle that adds new visits to stored pairs also brings each bucket's rows together for writing."""
    store = VisitStatsStore(spark, str(tmp_path / "store"), tables=("user_page_stats",))
    commit, written = store.commit, []

    def looked_at(key, **what):
        rewrite = what["buckets"]["user_page_stats"]
        rewrite.rows.explain()
        written.append("_bucket" in rewrite.rows.columns)
        return commit(key, **what)

    monkeypatch.setattr(store, "commit", looked_at)
    merge_in_landing_order(spark, visits, store)
    assert written == [True] * 3
    assert "Exchange hashpartitioning(user_id" not in capsys.readouterr().out
    assert rows(store.table("user_page_stats")) == rows(V.user_page_stats(visits))


@pytest.mark.parametrize("tables", [
    ("pages_per_user", "top_user"),
    ("page_stats", "most_visited_pages"),
    ("pages_per_user",),
    ("top_page_per_user",),
])
def test_lines_of_new_files_are_shuffled_once(spark, visits, tmp_path, monkeypatch, capsys, tables):
    """Copies, pairs and buckets come together in one shuffle, with no look-up of lines or users beside it."""
    store = VisitStatsStore(spark, str(tmp_path / "store"), min_users=1, tables=("user_page_stats", *tables))
    commit = store.commit

    def looked_at(key, **what):
        for df in [*what["snapshots"].values(), *(rewrite.rows for rewrite in what["buckets"].values())]:
            df.explain()
        return commit(key, **what)

    monkeypatch.setattr(store, "commit", looked_at)
    assert store.merge("all", visits)
    plans = capsys.readouterr().out
    assert "shufflepartitionidpassthrough" in plans
    assert "hashpartitioning(log_file" not in plans
    assert "LeftAnti" not in plans


def test_table_added_to_a_store_counts_earlier_visits(spark, visits, tmp_path):
    root = str(tmp_path / "store")
    early, late = visits.where("landed_at < '2026-03-05'"), visits.where("landed_at >= '2026-03-05'")
    VisitStatsStore(spark, root, tables=("user_page_stats",)).merge("early", early)
    store = VisitStatsStore(spark, root, tables=("user_page_stats", "pages_per_user", "top_page_per_user"))
    store.merge("late", late)
    assert rows(store.table("pages_per_user")) == rows(V.distinct_pages_per_user(visits))
    assert rows(store.table("top_page_per_user")) == rows(V.top_page_per_user(V.user_page_stats(visits)))


def test_only_lines_of_files_with_copies_take_their_name_along(spark, tmp_path, monkeypatch):
    """One line of g2 comes twice, as the last of its 64; g1 and g3 hold no copy, only visits that look alike."""
    log = [(1, 10, 5, name, n, _at(1)) for name in ("g1", "g2", "g3") for n in range(1, 201)]
    visits = spark.createDataFrame([*log, (1, 10, 5, "g2", 127, _at(4))], PAGE_VISITS)
    store = VisitStatsStore(spark, str(tmp_path / "store"), min_users=1)
    merged_pairs, copied = store._merged_pairs, []

    def looked_at(stored, new, groups, splits):
        copied.extend(groups)
        return merged_pairs(stored, new, groups, splits)

    monkeypatch.setattr(store, "_merged_pairs", looked_at)
    assert store.merge("all", visits)
    assert copied == [r[0] for r in visits.where("log_file = 'g2'").select(bucket("log_file", FILE_GROUPS)).distinct().collect()]
    assert rows(store.table("user_page_stats")) == [(1, 10, 600, 3000)]


def test_stored_tables_are_packed_tightly(spark, visits, tmp_path):
    store = VisitStatsStore(spark, str(tmp_path / "store"), min_users=1)
    merge_in_landing_order(spark, visits, store)
    files = list((tmp_path / "store").rglob("*.parquet"))
    assert files and all(".zstd." in f.name for f in files if f.is_file())
