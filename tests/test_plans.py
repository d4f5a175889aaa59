"""Physical plans stay JVM-side and distributed, and scans read only what they need."""

import contextlib
import io
import os

import pytest

from kinsight.plans import kin_jobs, raw_jobs, visit_jobs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]

JOBS = [(m.__name__.rsplit(".", 1)[-1], n) for m in (visit_jobs, raw_jobs, kin_jobs)
        for n in sorted(dir(m)) if n.endswith("_job")]


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("module,name", JOBS)
def test_no_python_or_cartesian_operators(spark, module, name):
    job = getattr({"visit_jobs": visit_jobs, "raw_jobs": raw_jobs, "kin_jobs": kin_jobs}[module], name)
    plan = _plan(job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node}"


def test_visit_stats_prune_columns_and_combine_map_side(spark):
    plan = _plan(visit_jobs.user_page_stats_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and all("landed_at" not in line for line in read_schema)
    assert "partial_count" in plan or "partial_first" in plan


def test_top_page_per_user_limits_both_sides_of_the_shuffle(spark):
    plan = _plan(visit_jobs.top_page_per_user_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2


def test_thresholds_are_pushed_to_the_scan(spark):
    from kinsight.operators import lineage as L
    from kinsight.sources.tables import read_table

    people = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "people")
    plan = _plan(L.roots(people))
    assert "PushedFilters: [IsNull(mother_id)]" in plan


def test_pairs_are_shuffled_before_they_collapse(spark):
    plan = _plan(visit_jobs.distinct_pages_per_user_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
    tree = plan.split("\n\n")[0]
    assert "Exchange" in tree and tree.rindex("Exchange") > tree.rindex("HashAggregate")


def test_summaries_of_more_file_splits_take_more_tasks(spark):
    from kinsight.operators.dwell import daily_dwell

    for splits in (2, 5):
        visits = spark.range(0, 100, 1, splits).selectExpr("'f' as log_file", "int(id) as line_no", "id % 3 as page_id", "id as dwell",
                                                           "timestamp_seconds(id) as landed_at")
        assert f"{16 * splits}), REPARTITION_BY_NUM" in _plan(daily_dwell(visits))


def test_reading_tasks_need_not_sort_the_rows_they_deal(spark):
    """Many splits share 200 partitions, which Spark writes without holding a split in memory; very many take 4 each."""
    from kinsight.functions import spread_on

    assert [spread_on(spark.range(0, 100, 1, splits), ["id"]).rdd.getNumPartitions() for splits in (5, 13, 30, 60)] == [80, 200, 200, 240]
