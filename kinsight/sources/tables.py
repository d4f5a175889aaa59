"""Declared schemas for the input tables and a reader that enforces them.

Reading with an explicit schema keeps the scan from inferring types, lets
Catalyst prune columns down to what a plan uses (``ReadSchema``) and push
filters into the Parquet reader (``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAGE_VISITS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("dwell", T.LongType()),
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
])

VISIT_LOG_LINES = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

PEOPLE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("mother_id", T.LongType()),
])

REGISTER_LINES = T.StructType([
    T.StructField("register_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

KIN_QUESTIONS = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("id1", T.LongType()),
    T.StructField("id2", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
])

SCHEMAS = {
    "page_visits": PAGE_VISITS,
    "visit_log_lines": VISIT_LOG_LINES,
    "people": PEOPLE,
    "register_lines": REGISTER_LINES,
    "kin_questions": KIN_QUESTIONS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
