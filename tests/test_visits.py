"""Visit statistics and the three visit questions on a small hand-made log."""

import pytest
from pyspark.sql import types as T

from kinsight.operators import visits as V
from kinsight.sources.tables import PAGE_VISITS
from tests.conftest import rows

# (user, page, dwell); the line number is the position in the list.
LOG = [
    (1, 10, 5), (1, 10, 7), (1, 11, 12), (1, 11, 0), (1, 12, 30),
    (2, 10, 4), (2, 11, 4), (2, 12, 1),
    (3, 10, 0), (3, 10, 0), (3, 11, 9),
    (4, 13, 1), (4, 13, 1), (4, 13, 1), (4, 13, 1), (4, 13, 1), (4, 13, 1), (4, 14, 5),
    (5, 11, 2),
]


@pytest.fixture(scope="module")
def visits(spark):
    data = [(u, p, d, "a.tsv", i + 1, None) for i, (u, p, d) in enumerate(LOG)]
    # the whole of file b.tsv delivered twice, with a null dwell and a repeat visit
    redelivered = [(6, 15, None, "b.tsv", 1, None), (6, 15, 3, "b.tsv", 2, None), (6, 15, 3, "b.tsv", 3, None)]
    data += redelivered + redelivered
    return spark.createDataFrame(data, PAGE_VISITS).repartition(3)


def test_user_page_stats_counts_copies_once(visits):
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows(V.user_page_stats(visits))}
    assert got[(1, 10)] == (2, 12)
    assert got[(4, 13)] == (6, 6)
    assert got[(6, 15)] == (3, 6)
    assert sum(v[0] for v in got.values()) == len(LOG) + 3


def test_null_dwell_only_pair_has_null_total(spark):
    df = spark.createDataFrame([(1, 1, None, "f", 1, None), (1, 1, None, "f", 2, None)], PAGE_VISITS)
    assert rows(V.user_page_stats(df)) == [(1, 1, 2, None)]


def test_distinct_pages_per_user(visits):
    assert rows(V.distinct_pages_per_user(visits)) == [(1, 3), (2, 3), (3, 2), (4, 2), (5, 1), (6, 1)]


def test_page_stats(visits):
    assert rows(V.page_stats(visits)) == [
        (10, 5, 3), (11, 5, 4), (12, 2, 2), (13, 6, 1), (14, 1, 1), (15, 3, 1)]


def test_top_user_tie_goes_to_smallest_id(visits):
    assert rows(V.top_user_by_distinct_pages(V.distinct_pages_per_user(visits))) == [(1, 3)]


def test_top_page_per_user_every_pair(visits):
    got = rows(V.top_page_per_user(V.user_page_stats(visits), 0))
    assert got == [(1, 12, 1, 30), (2, 10, 1, 4), (3, 11, 1, 9), (4, 13, 6, 6), (5, 11, 1, 2), (6, 15, 3, 6)]


def test_top_page_per_user_repeat_pages(visits):
    got = rows(V.top_page_per_user(V.user_page_stats(visits), 1))
    assert got == [(1, 10, 2, 12), (3, 10, 2, 0), (4, 13, 6, 6), (6, 15, 3, 6)]


def test_top_page_per_user_threshold_is_exclusive(visits):
    assert rows(V.top_page_per_user(V.user_page_stats(visits), 6)) == []


def test_top_page_null_total_ranks_lowest(spark):
    df = spark.createDataFrame([
        (1, 1, None, "f", 1, None), (1, 1, None, "f", 2, None),
        (1, 2, 0, "f", 3, None), (1, 2, 0, "f", 4, None)], PAGE_VISITS)
    assert rows(V.top_page_per_user(V.user_page_stats(df), 1)) == [(1, 2, 2, 0)]


@pytest.mark.parametrize("min_users,expected", [
    (1, [(13, 6, 1)]),
    (3, [(10, 5, 3), (11, 5, 4)]),
    (4, [(11, 5, 4)]),
    (5, []),
])
def test_most_visited_pages(visits, min_users, expected):
    assert rows(V.most_visited_pages(V.page_stats(visits), min_users)) == expected


def test_empty_input_gives_empty_results(spark):
    empty = spark.createDataFrame([], PAGE_VISITS)
    assert rows(V.top_user_by_distinct_pages(V.distinct_pages_per_user(empty))) == []
    assert rows(V.most_visited_pages(V.page_stats(empty))) == []


def test_repartitioning_does_not_change_results(visits):
    a = rows(V.page_stats(visits.repartition(1)))
    b = rows(V.page_stats(visits.repartition(7, "page_id")))
    assert a == b


def test_estimates_are_close_on_small_groups(visits):
    exact = dict(rows(V.distinct_pages_per_user(visits)))
    est = dict(rows(V.approx_distinct_pages_per_user(visits)))
    assert est.keys() == exact.keys()
    assert all(abs(est[u] - exact[u]) <= 0.05 * exact[u] for u in exact)
    pages = {r[0]: r for r in rows(V.approx_page_stats(visits))}
    for page, n_visits, n_users in rows(V.page_stats(visits)):
        assert pages[page][1] == n_visits
        assert abs(pages[page][2] - n_users) <= 0.05 * n_users


def test_schema_of_stats(visits):
    schema = V.user_page_stats(visits).schema
    assert [f.name for f in schema] == ["user_id", "page_id", "n_visits", "total_dwell"]
    assert all(isinstance(f.dataType, T.LongType) for f in schema)
