"""Dwell percentiles from daily summaries against exact ranks."""

import os
from datetime import date, datetime, timezone

import duckdb
import pytest

from kinsight.operators.dwell import daily_dwell, dwell_percentiles
from kinsight.plans.visit_jobs import page_dwell_percentiles_job

VISITS = "(SELECT DISTINCT ON (log_file, line_no) * FROM '{}/page_visits.parquet')"


@pytest.mark.parametrize(("dataset", "days"), [("sf0.01", (None, None)), ("sf0.001", (date(2026, 3, 5), date(2026, 3, 9))), ("odd", (None, None))])
def test_percentiles_are_within_a_point(spark, dataset, days):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    within = f"landed_at::TIMESTAMPTZ::DATE BETWEEN '{days[0] or '1900-01-01'}' AND '{days[1] or '2999-01-01'}'"
    exact = dict(con.execute(f"SELECT page_id, list(dwell) FILTER (dwell IS NOT NULL) FROM {VISITS.format(data_dir)} WHERE {within} GROUP BY 1").fetchall())
    got = page_dwell_percentiles_job(spark, data_dir, *days).collect()
    assert sorted(r["page_id"] for r in got) == sorted(exact)
    far = 0
    for page, n, *found in got:
        dwells = exact[page] or []
        assert n == len(dwells)
        if not n:
            assert found == [None] * 3
            continue
        assert found == sorted(found) and set(found) <= set(dwells)
        off = [max(100 * sum(d < x for d in dwells) / n - q, q - 100 * sum(d <= x for d in dwells) / n) for q, x in zip((50, 90, 99), found)]
        assert max(off) < 3
        far += max(off) > 1
    assert far <= 0.01 * len(got)


def test_days_are_those_of_utc_in_any_session(spark):
    at = datetime(2026, 3, 5, 23, 30, tzinfo=timezone.utc)
    visits = spark.createDataFrame([("a", 1, 7, 5, at)], "log_file string, line_no int, page_id long, dwell long, landed_at timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert daily_dwell(visits).first()["day"] == date(2026, 3, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert dwell_percentiles(daily_dwell(visits), date(2026, 3, 6)).count() == 0
