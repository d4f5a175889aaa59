"""Raw visit lines and register lines: what is good, what is set aside and why."""

import pytest
from pyspark.sql import functions as F

from kinsight.operators import ingest as I
from kinsight.sources.tables import REGISTER_LINES, VISIT_LOG_LINES
from tests.conftest import rows

TAB, CR = "\t", "\r"

# Log lines made up for the test, one per rule.
VISIT_CASES = [
    ("1\t2\t3", (1, 2, 3)),
    ("1\t2\t3\r", (1, 2, 3)),
    ("0007\t2\t3\r", (7, 2, 3)),
    ("1\t2\t3\r\r", "not_a_number"),
    ("", "empty_line"),
    ("\r", "empty_line"),
    ("   \t \r", "blank_line"),
    ("user_id\tpage_id\tdwell", "not_a_number"),
    ("1\t2", "wrong_field_count"),
    ("1\t2\t3\t4", "wrong_field_count"),
    ("1 2 3", "wrong_field_count"),
    ("1\t\t3", "empty_field"),
    ("1\t2\t3.5", "not_a_number"),
    ("1\t2\t-3", "not_a_number"),
    ("1\t2\t+3", "not_a_number"),
    ("1\t2\t２", "not_a_number"),
    (" 1\t2\t3", "not_a_number"),
    ("1\tn/a\t3", "not_a_number"),
    ("1\t2\t99999999999999999999", "out_of_range"),
    ("9223372036854775807\t2\t3", (9223372036854775807, 2, 3)),
    ("9223372036854775808\t2\t3", "out_of_range"),
    ("00000000000000000000001\t2\t3", (1, 2, 3)),
]


@pytest.fixture(scope="module")
def parsed_visits(spark):
    data = [("f.tsv", i + 1, line, None) for i, (line, _) in enumerate(VISIT_CASES)]
    return I.parse_visit_lines(spark.createDataFrame(data, VISIT_LOG_LINES))


def test_visit_line_rules(parsed_visits):
    got = {r["line_no"]: r for r in parsed_visits.collect()}
    for i, (line, expected) in enumerate(VISIT_CASES):
        r = got[i + 1]
        if isinstance(expected, tuple):
            assert r["reason"] is None, line
            assert (r["user_id"], r["page_id"], r["dwell"]) == expected
        else:
            assert r["reason"] == expected, line
            assert r["user_id"] is None


def test_visit_ingest_dedupes_deliveries(spark):
    lines = [("a", 1, "1\t2\t3", None), ("a", 1, "1\t2\t3", None), ("a", 2, "1\t2\t3", None),
             ("a", 3, "x", None), ("a", 3, "x", None)]
    parsed = I.parse_visit_lines(spark.createDataFrame(lines, VISIT_LOG_LINES))
    assert rows(I.good_visits(parsed)) == [("a", 1, 1, 2, 3, None), ("a", 2, 1, 2, 3, None)]
    assert rows(I.visit_quarantine(parsed)) == [("a", 3, "x", "wrong_field_count")]
    audit = rows(I.log_file_audit(parsed))
    assert audit == [("a", 3, 2, 1, 2, None, None)]


# Register lines made up for the test; the names are invented.
REGISTER_CASES = [
    ("﻿Ana\t1\tNone\r", ("Ana", 1, None)),
    ("Bea\t2\t1", ("Bea", 2, 1)),
    ('"Cleo\t3\t0001\r', ('"Cleo', 3, 1)),
    ("None\t4\tNone", ("None", 4, None)),
    ("\t5\tNone", ("", 5, None)),
    (" Eva \t6\t1", (" Eva ", 6, 1)),
    ("Fay\t7\t", "bad_mother_id"),
    ("Gia\t8\tnull", "bad_mother_id"),
    ("Hana\t9.5\t1", "bad_person_id"),
    ("Ines 10 1", "wrong_field_count"),
    ("Jo\t11", "wrong_field_count"),
    ("Kim\t12\t1\t1990", "wrong_field_count"),
    ("", "empty_line"),
    ("Lia\t99999999999999999999\t1", "person_id_out_of_range"),
]


def test_register_line_rules(spark):
    data = [("r.tsv", i + 1, line) for i, (line, _) in enumerate(REGISTER_CASES)]
    parsed = {r["line_no"]: r for r in I.parse_register_lines(spark.createDataFrame(data, REGISTER_LINES)).collect()}
    for i, (line, expected) in enumerate(REGISTER_CASES):
        r = parsed[i + 1]
        if isinstance(expected, tuple):
            assert r["reason"] is None, line
            assert (r["name"], r["person_id"], r["mother_id"]) == expected
        else:
            assert r["reason"] == expected, line


def test_register_conflicts_and_copies(spark):
    data = [
        ("a.tsv", 1, "Ana\t1\tNone"), ("a.tsv", 2, "Ana\t1\tNone"),  # identical copy: one row
        ("a.tsv", 3, "Bea\t2\t1"), ("b.tsv", 1, "Bee\t2\t1"),        # same id, other name
        ("b.tsv", 2, "Cleo\t3\t1"), ("b.tsv", 3, "Cleo\t3\tNone"),   # same id, other mother
        ("b.tsv", 4, "bad line"),
    ]
    parsed = I.parse_register_lines(spark.createDataFrame(data, REGISTER_LINES))
    assert rows(I.register_people(parsed)) == [("Ana", 1, None)]
    quarantine = rows(I.register_quarantine(parsed))
    assert [(f, n, r) for f, n, _, r in quarantine] == [
        ("a.tsv", 3, "conflicting_person_id"), ("b.tsv", 1, "conflicting_person_id"),
        ("b.tsv", 2, "conflicting_person_id"), ("b.tsv", 3, "conflicting_person_id"),
        ("b.tsv", 4, "wrong_field_count")]
    assert rows(I.register_file_audit(parsed)) == [("a.tsv", 3, 3, 0, 1, 1), ("b.tsv", 4, 3, 1, 3, 0)]


def test_bad_register_lines_stay_spread(spark):
    lines = spark.range(0, 4000, 1, 8).select(
        F.lit("r.tsv").alias("register_file"), F.col("id").cast("int").alias("line_no"),
        F.when(F.col("id") % 100 == 0, F.concat(F.lit("Ana\t"), F.col("id"), F.lit("\tNone"))).otherwise("bad").alias("line"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = I.register_quarantine(I.parse_register_lines(lines)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(r["count"] for r in found) == 3960
    assert max(r["count"] for r in found) <= 500
