"""Estimated distinct counts against the exact ones, on real-sized tables."""

import os

import pytest
from pyspark.sql import functions as F

from kinsight.operators import visits as V
from kinsight.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def visits(spark, request):
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param), "page_visits")


def _error_profile(df, est, exact):
    err = F.abs(F.col(est) - F.col(exact)) / F.col(exact)
    return df.agg(F.count(F.lit(1)).alias("n"), F.count(est).alias("n_est"),
                  F.avg((err <= 0.05).cast("double")).alias("within5"), F.max(err).alias("worst")).first()


def test_pages_per_user_estimates(visits):
    joined = V.distinct_pages_per_user(visits).join(V.approx_distinct_pages_per_user(visits), "user_id", "full")
    p = _error_profile(joined, "n_pages_est", "n_pages")
    assert p["n"] == p["n_est"]
    assert p["within5"] >= 0.99 and p["worst"] <= 0.15


def test_users_per_page_estimates(visits):
    approx = V.approx_page_stats(visits).withColumnRenamed("n_visits", "n_visits_a")
    joined = V.page_stats(visits).join(approx, "page_id", "full")
    assert joined.where(F.col("n_visits") != F.col("n_visits_a")).count() == 0
    p = _error_profile(joined, "n_users_est", "n_users")
    assert p["within5"] >= 0.99 and p["worst"] <= 0.15


def test_estimated_top_user(visits):
    exact = {r[0]: r[1] for r in V.distinct_pages_per_user(visits).collect()}
    (user, est), = V.approx_top_user_by_distinct_pages(visits).collect()
    assert abs(est - exact[user]) <= 0.05 * exact[user]
    assert exact[user] >= 0.9 * max(exact.values())


def test_estimated_top_of_many_equal_users(spark):
    visits = spark.range(1500 * 2000).selectExpr("id % 1500 AS user_id", "id AS page_id")
    (_, est), = V.approx_top_user_by_distinct_pages(visits).collect()
    assert abs(est - 2000) <= 0.025 * 2000
