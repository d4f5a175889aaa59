"""Visit-log statistics and the three visit questions.

Input is a visits DataFrame with ``user_id, page_id, dwell`` and the delivery
key ``log_file, line_no``.  A log file delivered twice repeats all its rows
identically, so one visit is one distinct ``(log_file, line_no)``; two distinct
lines with equal values are two genuine visits.

Plan shape, chosen for skewed logs (one crawler account or one landing page can
hold a large share of all rows):

* de-duplication hashes on ``(log_file, line_no)``, which spreads even one huge
  file over all partitions;
* every later grouping is a partial (map-side) plus final hash aggregate, so a
  hot user or page is reduced before the shuffle;
* the per-user arg-max is a ``row_number`` window limited to 1, which Spark
  runs as a partial group limit on both sides of the shuffle;
* the "all ties of the maximum" step joins a one-row aggregate, whose size is
  fixed, so it can be broadcast safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinsight.functions import dedupe_on, spread_on

DELIVERY_KEY = ["log_file", "line_no"]

# Size (log2 of the bucket count) of the HyperLogLog sketches behind the
# estimated distinct counts.  The sketches keep exact coupon lists while a
# group is small and switch to 2^k buckets only when it grows, so the many
# small users cost little and stay near-exact; relative error about
# 1.04 / sqrt(2^k) for large groups.
USER_PAGES_LG_K = 12
TOP_USER_LG_K = 15
PAGE_USERS_LG_K = 14


def dedupe_redelivered(visits: DataFrame) -> DataFrame:
    """One row per delivered line ``(log_file, line_no)``; copies collapse."""
    return dedupe_on(visits, DELIVERY_KEY)


def user_page_stats(visits: DataFrame) -> DataFrame:
    """Visit count and total time per user and page (the shared first stage).

    ``n_visits`` counts visits, null dwell included; ``total_dwell`` sums the
    non-null dwell and is null when none is known.
    """
    return (dedupe_redelivered(visits.select("user_id", "page_id", "dwell", *DELIVERY_KEY))
            .groupBy("user_id", "page_id")
            .agg(F.count(F.lit(1)).alias("n_visits"), F.sum("dwell").alias("total_dwell")))


def repeat_visits(stats: DataFrame, more_than: int = 1) -> DataFrame:
    """Pairs of ``user_page_stats`` with strictly more than ``more_than`` visits.

    "At least N visits" is ``more_than = N - 1``; ``more_than = 0`` keeps all.
    """
    return stats.where(F.col("n_visits") > F.lit(int(more_than)))


def distinct_pages_per_user(visits: DataFrame) -> DataFrame:
    """Exact number of distinct pages per user.

    Copies and repeat visits cannot change a distinct count, so no
    de-duplication by delivery is needed.  Most pairs occur once, so they are
    shuffled first: collapsing them before would hold nearly all rows of a
    file split in memory.
    """
    pairs = spread_on(visits.select("user_id", "page_id"), ["user_id", "page_id"]).distinct()
    return pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_pages"))


def pages_per_user_from_stats(stats: DataFrame) -> DataFrame:
    """Distinct pages per user from ``user_page_stats`` (one row per pair)."""
    return stats.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_pages"))


def page_stats_from_stats(stats: DataFrame) -> DataFrame:
    """Visits and distinct visitors per page from ``user_page_stats``."""
    return (stats.groupBy("page_id")
            .agg(F.sum("n_visits").alias("n_visits"), F.count(F.lit(1)).alias("n_users")))


def page_stats(visits: DataFrame) -> DataFrame:
    """Total visits (copies once) and exact distinct visitors per page."""
    return page_stats_from_stats(user_page_stats(visits))


def pages_with_min_users(pages: DataFrame, min_users: int = 6) -> DataFrame:
    """Pages of ``page_stats`` seen by at least ``min_users`` distinct users."""
    return pages.where(F.col("n_users") >= F.lit(int(min_users)))


def top_user_by_distinct_pages(pages_per_user: DataFrame) -> DataFrame:
    """The user with the most distinct pages; ties go to the smallest id.

    ``orderBy(...).limit(1)`` becomes a ``TakeOrderedAndProject``: every task
    keeps its local best row and only those reach the final merge.
    """
    return (pages_per_user.orderBy(F.col("n_pages").desc(), F.col("user_id").asc()).limit(1))


def top_page_per_user(stats: DataFrame, more_than: int = 1) -> DataFrame:
    """Per user, the qualifying page with the greatest total time.

    Pairs qualify with strictly more than ``more_than`` visits.  Null totals
    rank below every number (zero is an ordinary value); ties go to the
    smallest page id.  Users with no qualifying page give no row.
    """
    ranked = Window.partitionBy("user_id").orderBy(
        F.col("total_dwell").desc_nulls_last(), F.col("page_id").asc())
    return (repeat_visits(stats, more_than)
            .withColumn("_rank", F.row_number().over(ranked))
            .where(F.col("_rank") == 1)
            .select("user_id", "page_id", "n_visits", "total_dwell"))


def rows_at_maximum(df: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals its maximum, every tie kept.

    The maximum is a one-row aggregate, so broadcasting it is always safe; the
    join keeps the plan distributed (no single-partition window).
    """
    top = df.agg(F.max(column).alias("_top"))
    return (df.join(F.broadcast(top), F.col(column) == F.col("_top"), "left_semi"))


def most_visited_pages(pages: DataFrame, min_users: int = 6) -> DataFrame:
    """Among pages with at least ``min_users`` users, those with the most visits.

    The threshold is tested on whole-table counts; zero, one or many rows.
    """
    return rows_at_maximum(pages_with_min_users(pages, min_users), "n_visits")


# --- estimated counts, for logs too large for exact distinct counting --------

def _estimate(column: str, lg_k: int) -> F.Column:
    return F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)), F.lit(1))


def approx_distinct_pages_per_user(visits: DataFrame, lg_k: int = USER_PAGES_LG_K) -> DataFrame:
    """HyperLogLog estimate of distinct pages per user (at least 1).

    Sketches merge map-side, so a hot user costs one bounded sketch per task
    and nothing per distinct page is shuffled.
    """
    return visits.groupBy("user_id").agg(_estimate("page_id", lg_k).alias("n_pages_est"))


def approx_page_stats(visits: DataFrame, lg_k: int = PAGE_USERS_LG_K) -> DataFrame:
    """Exact visits (copies once) and estimated distinct visitors per page."""
    one_per_line = dedupe_redelivered(visits.select("user_id", "page_id", *DELIVERY_KEY))
    return (one_per_line.groupBy("page_id")
            .agg(F.count(F.lit(1)).alias("n_visits"), _estimate("user_id", lg_k).alias("n_users_est")))


def approx_top_user_by_distinct_pages(visits: DataFrame, lg_k: int = TOP_USER_LG_K) -> DataFrame:
    """A user with (nearly) the most distinct pages, from the estimates.

    The largest of many estimates tends to be too high, so this uses finer
    sketches than the estimate per user.
    """
    return (approx_distinct_pages_per_user(visits, lg_k)
            .orderBy(F.col("n_pages_est").desc(), F.col("user_id").asc()).limit(1))


def approx_most_visited_pages(visits: DataFrame, min_users: int = 6,
                              lg_k: int = PAGE_USERS_LG_K) -> DataFrame:
    """Most visited pages among pages whose estimated visitors reach ``min_users``."""
    est = approx_page_stats(visits, lg_k).where(F.col("n_users_est") >= F.lit(int(min_users)))
    return rows_at_maximum(est, "n_visits")
