"""Jobs that start from raw text lines: visit log files and register extracts.

Each sets the bad lines aside in a quarantine folder with a reason, and then
answers its question from the good ones.  Parsing is a cheap map-side
projection, so the lines are scanned again for each output, with the columns it
needs, rather than kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinsight.operators import ingest as I
from kinsight.operators import lineage as L
from kinsight.operators import visits as V
from kinsight.plans.outputs import publish
from kinsight.session import fresh_output_dir
from kinsight.sources.tables import read_table
from kinsight.sources.text_files import read_visit_log_folder
from kinsight.sources.tsv import read_tsv, write_tsv

DEFAULT_MORE_THAN = 1
DEFAULT_MIN_USERS = 6


def _parsed_visit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.parse_visit_lines(read_table(spark, data_dir, "visit_log_lines"))


def _parsed_register_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.parse_register_lines(read_table(spark, data_dir, "register_lines"))


def ingest_visit_logs_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw visit lines into a visits table and a quarantine table (Parquet).

    Returns the stored visits table, one row per good delivered line.
    """
    root = out_dir or fresh_output_dir(spark, "ingest_visit_logs")
    parsed = _parsed_visit_lines(spark, data_dir)
    I.good_visits(parsed).write.parquet(f"{root}/visits")
    I.visit_quarantine(parsed).write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/visits")


def visit_log_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw visit lines that are not valid visits, with a reason."""
    return I.visit_quarantine(_parsed_visit_lines(spark, data_dir))


def log_file_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw log file: lines, good, bad, deliveries, first and last arrival."""
    return I.log_file_audit(_parsed_visit_lines(spark, data_dir))


def _visits_from_raw(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Good visits from the raw lines; the quarantine is written under ``root``."""
    parsed = _parsed_visit_lines(spark, data_dir)
    I.visit_quarantine(parsed).write.parquet(f"{root}/quarantine")
    return I.good_visits(parsed)


def top_user_from_raw_logs_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Question 1 from raw log lines: the user with the most distinct pages."""
    root = out_dir or fresh_output_dir(spark, "top_user_from_raw_logs")
    visits = _visits_from_raw(spark, data_dir, root)
    result = V.top_user_by_distinct_pages(V.distinct_pages_per_user(visits))
    return publish(spark, result, "top_user", f"{root}/result")


def top_page_per_user_from_raw_logs_job(spark: SparkSession, data_dir: str,
                                        more_than: int = DEFAULT_MORE_THAN,
                                        out_dir: str | None = None) -> DataFrame:
    """Question 2 from raw log lines: each user's top page among repeat pages."""
    root = out_dir or fresh_output_dir(spark, "top_page_per_user_from_raw_logs")
    visits = _visits_from_raw(spark, data_dir, root)
    result = V.top_page_per_user(V.user_page_stats(visits), more_than)
    return publish(spark, result, "top_page_per_user", f"{root}/result")


def most_visited_pages_from_raw_logs_job(spark: SparkSession, data_dir: str,
                                         min_users: int = DEFAULT_MIN_USERS,
                                         out_dir: str | None = None) -> DataFrame:
    """Question 3 from raw log lines: most visited pages with enough users, ties kept."""
    root = out_dir or fresh_output_dir(spark, "most_visited_pages_from_raw_logs")
    visits = _visits_from_raw(spark, data_dir, root)
    result = V.most_visited_pages(V.page_stats(visits), min_users)
    return publish(spark, result, "most_visited_pages", f"{root}/result")


def visit_questions_from_log_folder_job(spark: SparkSession, log_folder: str,
                                        more_than: int = DEFAULT_MORE_THAN, min_users: int = DEFAULT_MIN_USERS,
                                        out_dir: str | None = None) -> DataFrame:
    """All three visit questions from a folder of raw log files, subfolders included.

    Under ``out_dir`` each answer goes to its own folder as tab-separated text,
    and bad lines to ``quarantine`` (Parquet) with file, line number and reason.
    Returns the rows of all answers, told apart by ``question``; columns that an
    answer lacks are null.
    """
    root = out_dir or fresh_output_dir(spark, "visit_questions_from_log_folder")
    parsed = I.parse_visit_lines(read_visit_log_folder(spark, log_folder))
    I.visit_quarantine(parsed).write.parquet(f"{root}/quarantine")
    V.user_page_stats(I.good_visits(parsed)).write.parquet(f"{root}/user_page_stats")
    stats = spark.read.parquet(f"{root}/user_page_stats")
    answers = {
        "top_user": V.top_user_by_distinct_pages(V.pages_per_user_from_stats(stats)),
        "top_page_per_user": V.top_page_per_user(stats, more_than),
        "most_visited_pages": V.most_visited_pages(V.page_stats_from_stats(stats), min_users),
    }
    columns = ["user_id", "page_id", "n_pages", "n_visits", "n_users", "total_dwell"]
    rows = []
    for question, answer in answers.items():
        write_tsv(answer, f"{root}/{question}")
        written = read_tsv(spark, f"{root}/{question}", answer.schema)
        rows.append(written.select(F.lit(question).alias("question"), *[
            F.col(c) if c in written.columns else F.lit(None).cast("long").alias(c) for c in columns]))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def ingest_register_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse register extracts into a person table (one row per id) and a quarantine.

    After writing, the stored table is checked for a repeated person id with
    one aggregate; the job fails if it finds one.
    """
    root = out_dir or fresh_output_dir(spark, "ingest_register")
    parsed = _parsed_register_lines(spark, data_dir)
    I.register_people(parsed).write.parquet(f"{root}/people")
    I.register_quarantine(parsed).write.parquet(f"{root}/quarantine")
    people = spark.read.parquet(f"{root}/people")
    check = people.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("person_id").alias("ids")).first()
    if check["n"] != check["ids"]:
        raise ValueError("the written person table repeats a person_id")
    return people


def register_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register lines that give no person row, with a reason."""
    return I.register_quarantine(_parsed_register_lines(spark, data_dir))


def register_file_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per register extract: lines, good, bad, conflicting and persons."""
    return I.register_file_audit(_parsed_register_lines(spark, data_dir))


def _people_from_register(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    parsed = _parsed_register_lines(spark, data_dir)
    I.register_quarantine(parsed).write.parquet(f"{root}/quarantine")
    return I.register_people(parsed)


def top_root_by_deepest_generation_from_register_job(spark: SparkSession, data_dir: str,
                                                     out_dir: str | None = None) -> DataFrame:
    """Top root name by deepest generation, from raw register lines."""
    root = out_dir or fresh_output_dir(spark, "top_root_by_deepest_generation_from_register")
    people = _people_from_register(spark, data_dir, root)
    return publish(spark, L.top_root_by_deepest_generation(people), "top_root", f"{root}/result")


def top_root_by_descendants_from_register_job(spark: SparkSession, data_dir: str,
                                              out_dir: str | None = None) -> DataFrame:
    """Root with the most descendants, from raw register lines."""
    root = out_dir or fresh_output_dir(spark, "top_root_by_descendants_from_register")
    people = _people_from_register(spark, data_dir, root)
    return publish(spark, L.top_root_by_descendants(people), "top_root", f"{root}/result")
