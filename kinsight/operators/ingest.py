"""Parsing raw log and register lines into typed tables, with a quarantine.

Both parsers are single projections of built-in string functions, so they run
inside whole-stage code generation, map-side, before any shuffle.  A line
delivered twice (same file and line number) is stored once; the shuffles that
remove such copies hash on ``(file, line_no)`` and so spread even one huge
file evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinsight.functions import dedupe_on
from kinsight.functions.text import (digits_to_bigint, field, is_ascii_digits, strip_leading_bom,
                                     strip_one_trailing_cr, tab_fields)

VISIT_KEY = ["log_file", "line_no"]
REGISTER_KEY = ["register_file", "line_no"]
NO_MOTHER = "None"
# Nothing but spaces and tabs.
BLANK = r"\A[ \t]*\z"


# --- visit log lines -------------------------------------------------------------

def parse_visit_lines(lines: DataFrame) -> DataFrame:
    """Classify each raw visit line and type the good ones.

    Input ``log_file, line_no, line, landed_at``.  After one trailing carriage
    return is removed, a good line is exactly three tab-separated fields of
    ASCII digits, each fitting a signed 64-bit integer (leading zeros allowed).
    Adds ``user_id, page_id, dwell`` (null on bad lines) and ``reason`` (null on
    good lines, else the first problem found).
    """
    body = strip_one_trailing_cr(F.col("line"))
    fields = tab_fields(body)
    parts = [field(fields, i) for i in (1, 2, 3)]
    values = [digits_to_bigint(p) for p in parts]
    reason = (F.when(body == F.lit(""), F.lit("empty_line"))
              .when(body.rlike(BLANK), F.lit("blank_line"))
              .when(F.size(fields) != F.lit(3), F.lit("wrong_field_count"))
              .when((parts[0] == "") | (parts[1] == "") | (parts[2] == ""), F.lit("empty_field"))
              .when(~(is_ascii_digits(parts[0]) & is_ascii_digits(parts[1]) & is_ascii_digits(parts[2])),
                    F.lit("not_a_number"))
              .when(values[0].isNull() | values[1].isNull() | values[2].isNull(), F.lit("out_of_range")))
    good = reason.isNull()
    return lines.select(
        "log_file", "line_no", "line", "landed_at",
        F.when(good, values[0]).alias("user_id"),
        F.when(good, values[1]).alias("page_id"),
        F.when(good, values[2]).alias("dwell"),
        reason.alias("reason"))


def good_visits(parsed: DataFrame) -> DataFrame:
    """Typed visits, one per delivered line: ``log_file, line_no, user_id, page_id, dwell, landed_at``."""
    return (parsed.where(F.col("reason").isNull())
            .select("log_file", "line_no", "user_id", "page_id", "dwell", "landed_at")
            .transform(lambda df: dedupe_on(df, VISIT_KEY)))


def visit_quarantine(parsed: DataFrame) -> DataFrame:
    """Bad lines, one per delivered line: ``log_file, line_no, line, reason``."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("log_file", "line_no", "line", "reason")
            .transform(lambda df: dedupe_on(df, VISIT_KEY)))


def log_file_audit(parsed: DataFrame) -> DataFrame:
    """Per log file: lines, good and bad lines, deliveries, first and last arrival."""
    per_line = (parsed.groupBy(*VISIT_KEY)
                .agg(F.count(F.lit(1)).alias("_copies"),
                     F.max(F.col("reason").isNull().cast("int")).alias("_good"),
                     F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last")))
    return (per_line.groupBy("log_file")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("_good").cast("bigint").alias("n_good"),
                 F.max("_copies").alias("n_deliveries"),
                 F.min("_first").alias("first_landed_at"),
                 F.max("_last").alias("last_landed_at"))
            .select("log_file", "n_lines", "n_good", (F.col("n_lines") - F.col("n_good")).alias("n_bad"),
                    "n_deliveries", "first_landed_at", "last_landed_at"))


# --- family register lines ----------------------------------------------------------

def parse_register_lines(lines: DataFrame) -> DataFrame:
    """Classify each raw register line and type the good ones.

    Input ``register_file, line_no, line``.  A byte order mark at the start and
    one trailing carriage return are removed; a good line is exactly three
    tab-separated fields: a name (any text, kept as written), an ASCII-digit
    person id, and a mother id that is ASCII digits or the text ``None``.
    Adds ``name, person_id, mother_id`` and ``reason`` (null on good lines).
    """
    body = strip_one_trailing_cr(strip_leading_bom(F.col("line")))
    fields = tab_fields(body)
    name, pid, mid = (field(fields, i) for i in (1, 2, 3))
    pid_value, mid_value = digits_to_bigint(pid), digits_to_bigint(mid)
    no_mother = mid == F.lit(NO_MOTHER)
    reason = (F.when(body == F.lit(""), F.lit("empty_line"))
              .when(F.size(fields) != F.lit(3), F.lit("wrong_field_count"))
              .when(~is_ascii_digits(pid), F.lit("bad_person_id"))
              .when(pid_value.isNull(), F.lit("person_id_out_of_range"))
              .when(~no_mother & ~is_ascii_digits(mid), F.lit("bad_mother_id"))
              .when(~no_mother & mid_value.isNull(), F.lit("mother_id_out_of_range")))
    good = reason.isNull()
    return lines.select(
        "register_file", "line_no", "line",
        F.when(good, name).alias("name"),
        F.when(good, pid_value).alias("person_id"),
        F.when(good & ~no_mother, mid_value).alias("mother_id"),
        reason.alias("reason"))


def register_versions(parsed: DataFrame) -> DataFrame:
    """Per person id on good lines: how many different (name, mother) it is given.

    ``person_id, n_versions, name, mother_id``; name and mother are only
    meaningful when ``n_versions = 1``.  Identical copies are one version.
    """
    versions = (parsed.where(F.col("reason").isNull())
                .groupBy("person_id", "name", "mother_id").agg(F.count(F.lit(1)).alias("_n")))
    return (versions.groupBy("person_id")
            .agg(F.count(F.lit(1)).alias("n_versions"),
                 F.first("name").alias("name"), F.first("mother_id").alias("mother_id")))


def register_people(parsed: DataFrame) -> DataFrame:
    """One person row per id whose good lines all agree: ``name, person_id, mother_id``."""
    return (register_versions(parsed).where(F.col("n_versions") == 1)
            .select("name", "person_id", "mother_id"))


def _with_conflicts(parsed: DataFrame) -> DataFrame:
    """``parsed`` with ``_conflict``.  Bad lines have no person id to join on and stay where they are."""
    good, bad = parsed.where(F.col("reason").isNull()), parsed.where(F.col("reason").isNotNull())
    conflicting = (register_versions(parsed).where(F.col("n_versions") > 1)
                   .select("person_id", F.lit(True).alias("_conflict")))
    return (good.join(conflicting, "person_id", "left")
            .withColumn("_conflict", F.coalesce("_conflict", F.lit(False)))
            .unionByName(bad.withColumn("_conflict", F.lit(False))))


def register_quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that give no person row: ``register_file, line_no, line, reason``.

    Bad lines keep their parse reason; good lines whose person id other good
    lines give with another name or mother are ``conflicting_person_id``.
    """
    flagged = _with_conflicts(parsed)
    reason = F.coalesce(F.col("reason"), F.when(F.col("_conflict"), F.lit("conflicting_person_id")))
    return (flagged.select("register_file", "line_no", "line", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def register_file_audit(parsed: DataFrame) -> DataFrame:
    """Per extract: lines, good, bad, conflicting lines and persons it contributes."""
    flagged = _with_conflicts(parsed)
    good = F.col("reason").isNull()
    clean_id = F.when(good & ~F.col("_conflict"), F.col("person_id"))
    per_id = (flagged.groupBy("register_file", clean_id.alias("_clean_id"))
              .agg(F.count(F.lit(1)).alias("_lines"),
                   F.sum((~good).cast("int")).alias("_bad"),
                   F.sum((good & F.col("_conflict")).cast("int")).alias("_conflicting")))
    return (per_id.groupBy("register_file")
            .agg(F.sum("_lines").cast("bigint").alias("n_lines"),
                 F.sum("_bad").cast("bigint").alias("n_bad"),
                 F.sum("_conflicting").cast("bigint").alias("n_conflicting"),
                 F.count("_clean_id").alias("n_persons"))
            .select("register_file", "n_lines", (F.col("n_lines") - F.col("n_bad")).alias("n_good"),
                    "n_bad", "n_conflicting", "n_persons"))
