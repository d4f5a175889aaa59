"""Reading times of pages, from summaries that can be added up over any span of days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinsight.functions import spread_on

SKETCH_SIZE = 1000  # ranks are off by about 0.35 points at the most in 99 of 100 pages; up to about this many visits count exactly


def daily_dwell(visits: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """``page_id, day, n_dwell, dwell_sketch``: a quantile sketch (KLL) for each page and UTC day of arrival.

    A line delivered twice counts once.  Visits without a dwell leave the page
    in the table, with 0 in ``n_dwell`` if it has no others.
    """
    day = F.to_date(F.from_utc_timestamp(F.to_utc_timestamp("landed_at", F.current_timezone()), "UTC"))
    key = ["log_file", "line_no"]
    once = spread_on(visits.select(*key, "page_id", "dwell", "landed_at"), key).dropDuplicates(key)
    return once.groupBy("page_id", day.alias("day")).agg(
        F.count("dwell").alias("n_dwell"), F.kll_sketch_agg_bigint("dwell", F.lit(sketch_size)).alias("dwell_sketch"))


def dwell_percentiles(daily: DataFrame, first_day: date | None = None, last_day: date | None = None,
                      sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """``page_id, n_dwell, p50, p90, p99`` of each page with a visit from ``first_day`` to ``last_day``, both included.

    ``daily`` is a table of ``daily_dwell``; no visit is read again.  Percentiles
    are dwells that the page has, and null for a page without any.
    """
    span = daily
    if first_day:
        span = span.where(F.col("day") >= F.lit(first_day))
    if last_day:
        span = span.where(F.col("day") <= F.lit(last_day))
    merged = span.groupBy("page_id").agg(F.sum("n_dwell").alias("n_dwell"), F.kll_merge_agg_bigint("dwell_sketch", F.lit(sketch_size)).alias("_all"))
    at = lambda share: F.when(F.col("n_dwell") > 0, F.kll_sketch_get_quantile_bigint("_all", F.lit(share)))
    return merged.select("page_id", "n_dwell", at(0.5).alias("p50"), at(0.9).alias("p90"), at(0.99).alias("p99"))
