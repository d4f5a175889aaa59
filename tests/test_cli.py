"""The command line lists and runs jobs."""

import os

import pytest

from kinsight.__main__ import jobs, main


def test_every_plan_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(jobs())
    assert {"top_page_per_user", "kinship_answers", "ingest_register"} <= listed


def test_runs_a_job_to_tsv(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "top")
    assert main(["top_user_by_distinct_pages", data_dir, "--out", out, "--format", "tsv"]) == 0
    text = "".join(p.read_text() for p in (tmp_path / "top").glob("part-*"))
    assert len(text.strip().splitlines()) == 1


def test_thresholds_reach_the_job(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    counts = []
    for least in ("1", "20"):
        out = str(tmp_path / least)
        assert main(["pages_with_min_users", data_dir, "--out", out, "--min-users", least]) == 0
        pages = spark.read.parquet(out)
        assert pages.where(f"n_users < {least}").isEmpty()
        counts.append(pages.count())
    assert counts[0] > counts[1]


def test_threshold_of_another_job_is_refused(capsys):
    with pytest.raises(SystemExit):
        main(["user_page_stats", "data", "--out", "out", "--more-than", "2"])
    assert "does not take --more-than" in capsys.readouterr().err
