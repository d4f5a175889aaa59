"""Jobs over the parsed visit table ``page_visits``.

Defaults: a pair "repeats" with more than ``V = 1`` visits, and a page
needs ``U = 6`` distinct users to compete for "most visited".
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kinsight.operators import dwell
from kinsight.operators import visits as V
from kinsight.plans.outputs import publish
from kinsight.session import fresh_output_dir
from kinsight.sources.tables import read_table
from kinsight.sources.tsv import read_tsv, write_tsv

DEFAULT_MORE_THAN = 1
DEFAULT_MIN_USERS = 6

USER_PAGE_STATS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("n_visits", T.LongType()),
    T.StructField("total_dwell", T.LongType()),
])


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_visits")


def dedupe_redelivered_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered log line once, all columns as stored."""
    return V.dedupe_redelivered(_visits(spark, data_dir))


def user_page_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit count and total time for every user and page."""
    return V.user_page_stats(_visits(spark, data_dir))


def repeat_visits_job(spark: SparkSession, data_dir: str, more_than: int = DEFAULT_MORE_THAN) -> DataFrame:
    """User-page pairs with strictly more than ``more_than`` visits."""
    return V.repeat_visits(V.user_page_stats(_visits(spark, data_dir)), more_than)


def distinct_pages_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct pages per user."""
    return V.distinct_pages_per_user(_visits(spark, data_dir))


def page_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and exact distinct visitors per page."""
    return V.page_stats(_visits(spark, data_dir))


def pages_with_min_users_job(spark: SparkSession, data_dir: str,
                             min_users: int = DEFAULT_MIN_USERS) -> DataFrame:
    """Pages with at least ``min_users`` distinct users."""
    return V.pages_with_min_users(V.page_stats(_visits(spark, data_dir)), min_users)


def top_user_by_distinct_pages_job(spark: SparkSession, data_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Question 1: the user with the most distinct pages, written as TSV."""
    result = V.top_user_by_distinct_pages(V.distinct_pages_per_user(_visits(spark, data_dir)))
    return publish(spark, result, "top_user_by_distinct_pages", out_dir)


def top_page_per_user_job(spark: SparkSession, data_dir: str, more_than: int = DEFAULT_MORE_THAN,
                          out_dir: str | None = None) -> DataFrame:
    """Question 2: each user's page with the most time among repeat pages, as TSV."""
    result = V.top_page_per_user(V.user_page_stats(_visits(spark, data_dir)), more_than)
    return publish(spark, result, "top_page_per_user", out_dir)


def most_visited_pages_job(spark: SparkSession, data_dir: str, min_users: int = DEFAULT_MIN_USERS,
                           out_dir: str | None = None) -> DataFrame:
    """Question 3: most visited pages among pages with enough users, ties kept, as TSV."""
    result = V.most_visited_pages(V.page_stats(_visits(spark, data_dir)), min_users)
    return publish(spark, result, "most_visited_pages", out_dir)


def result_tsv_round_trip_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``user_page_stats`` as TSV and return the rows read back from it."""
    path = out_dir or fresh_output_dir(spark, "user_page_stats_tsv")
    write_tsv(V.user_page_stats(_visits(spark, data_dir)), path)
    return read_tsv(spark, path, USER_PAGE_STATS_SCHEMA)


def visit_questions_report_job(spark: SparkSession, data_dir: str, more_than: int = DEFAULT_MORE_THAN,
                               min_users: int = DEFAULT_MIN_USERS, out_dir: str | None = None) -> DataFrame:
    """Answer the three visit questions from one read of the log.

    The per-user-page statistics are the only stage that touches the visit
    table; they are persisted and all three answers derive from them (a
    user's distinct pages are its pair rows, a page's distinct users are its
    pair rows).  Each answer goes to its own folder, an empty one included.
    Returns one row per question with the number of rows written.
    """
    root = out_dir or fresh_output_dir(spark, "visit_questions")
    stats = V.user_page_stats(_visits(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        answers = {
            "top_user": V.top_user_by_distinct_pages(V.pages_per_user_from_stats(stats)),
            "top_page_per_user": V.top_page_per_user(stats, more_than),
            "most_visited_pages": V.most_visited_pages(V.page_stats_from_stats(stats), min_users),
        }
        counts = [(question, write_tsv(df, f"{root}/{question}")) for question, df in answers.items()]
    finally:
        stats.unpersist()
    schema = T.StructType([T.StructField("question", T.StringType()),
                           T.StructField("n_rows", T.LongType())])
    return spark.createDataFrame(counts, schema)


def approx_distinct_pages_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct pages per user."""
    return V.approx_distinct_pages_per_user(_visits(spark, data_dir))


def approx_page_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact visits and estimated distinct visitors per page."""
    return V.approx_page_stats(_visits(spark, data_dir))


def approx_top_user_by_distinct_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user with nearly the most distinct pages, from estimates."""
    return V.approx_top_user_by_distinct_pages(_visits(spark, data_dir))


def approx_most_visited_pages_job(spark: SparkSession, data_dir: str,
                                  min_users: int = DEFAULT_MIN_USERS) -> DataFrame:
    """Most visited pages among pages with enough estimated visitors."""
    return V.approx_most_visited_pages(_visits(spark, data_dir), min_users)





def incremental_user_page_stats_job(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                                    more_than: int = DEFAULT_MORE_THAN,
                                    min_users: int = DEFAULT_MIN_USERS,
                                    days_per_batch: int = 7) -> DataFrame:
    """Merge the log into a stored per-user-page table, a week of landings at a time.

    Batches are whole landing days in landed_at order (``days_per_batch`` = 1
    gives a daily load).  Re-running with the same ``store_dir`` resumes after
    the last merged batch and never merges a ``(log_file, line_no)`` twice.
    Returns the stored table.
    """
    from kinsight.streaming.visit_stats import VisitStatsStore, merge_in_landing_order

    store = VisitStatsStore(spark, store_dir or fresh_output_dir(spark, "user_page_stats_store"),
                            more_than, min_users, tables=("user_page_stats",))
    merge_in_landing_order(spark, _visits(spark, data_dir), store, days_per_batch)
    return store.table("user_page_stats")


def page_dwell_percentiles_job(spark: SparkSession, data_dir: str, first_day: date | None = None, last_day: date | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Typical and long reading times of every page over a span of arrival days.

    A summary per page and day is stored in ``out_dir`` and the answer comes from it
    alone; ``dwell.dwell_percentiles`` answers other spans from the same table.
    """
    path = out_dir or fresh_output_dir(spark, "daily_dwell")
    dwell.daily_dwell(_visits(spark, data_dir)).write.parquet(path)
    return dwell.dwell_percentiles(spark.read.parquet(path), first_day, last_day)
