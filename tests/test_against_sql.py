"""Every job with reference SQL returns what DuckDB returns for that SQL.

Runs on the smallest scale and on the odd tables (nulls, repeated rows,
repeated keys).
"""

import datetime
import os

import duckdb
import pytest

from kinsight.plans import kin_jobs, raw_jobs, visit_jobs
from kinsight.plans.sql import available, reference_sql

TABLES = ["page_visits", "visit_log_lines", "people", "register_lines", "kin_questions"]
MODULES = [visit_jobs, raw_jobs, kin_jobs]
DATASETS = ["sf0.001", "odd"]


def _job(name):
    for module in MODULES:
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    return None


JOBS = [n for n in available() if _job(n) is not None]


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, name, dataset):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    got = _sorted(_job(name)(spark, data_dir).collect())
    want = _sorted(_duck(data_dir, reference_sql(name)))
    assert got == want
