"""Reading raw visit log folders and person files."""

import pytest

from kinsight.plans.raw_jobs import visit_questions_from_log_folder_job
from kinsight.sources.text_files import read_people_file, read_visit_log_folder
from tests.conftest import rows


def _write(path, text, newline):
    path.write_bytes(text.replace("\n", newline).encode("utf-8"))


def test_visit_log_folder_numbers_every_line_as_written(spark, tmp_path):
    # made-up log files with odd names, line ends, bad and empty lines
    files = {"a.txt": "1\t10\t5\r\n\n \t\r\n2\t11\t0\r\n", "day=1/b c+d%20.txt": '"3\t12\t9\n3\t12\t9', "day=1/deep/é.txt": "x" * 70_000 + "\n"}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        _write(tmp_path / name, text, "\n")
    lines = read_visit_log_folder(spark, str(tmp_path) + "/")
    expected = [(name, i, line) for name, text in files.items() for i, line in enumerate(text.removesuffix("\n").split("\n"), 1)]
    assert rows(lines.select("log_file", "line_no", "line")) == sorted(expected, key=repr)
    assert lines.where("landed_at is null").isEmpty()


@pytest.mark.parametrize("text", ["\ufeff1\t2\t3\n4\t5\t6\n", "\ufeff1\t2\t3\n4\t5\t6", "\ufeff\n", "\n\n", "\n\nx"])
def test_byte_order_mark_stays(spark, tmp_path, text):
    _write(tmp_path / "a.txt", text, "\n")
    lines = read_visit_log_folder(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [r["line"] for r in lines] == text.removesuffix("\n").split("\n")


@pytest.mark.parametrize("name", ["_z.txt", ".h.txt", "_old/y.txt", "deep/er/_x"])
def test_names_that_spark_would_leave_out_are_refused(spark, tmp_path, name):
    _write(tmp_path / "a.txt", "1\t2\t3\n", "\n")
    (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
    _write(tmp_path / name, "1\t2\t3\n", "\n")
    with pytest.raises(ValueError, match=name.split("/")[0] if name[0] in "_." else "_x"):
        read_visit_log_folder(spark, str(tmp_path))


def test_lines_are_numbered_across_blocks_of_a_large_file(spark, tmp_path):
    _write(tmp_path / "a.txt", "".join(f"{i}\t1\t1\n" for i in range(1, 5001)), "\n")
    _write(tmp_path / "b.txt", "1\t1\t1\n" * 3, "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_visit_log_folder(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert lines.where("log_file = 'a.txt' and line = concat(line_no, '\t1\t1')").count() == 5000
    assert lines.count() == 5003


@pytest.mark.parametrize("bad", ["1\t10\tx", "1\t10\t5\t6", "1\t\t5"])
def test_questions_from_log_folder_set_bad_lines_aside(spark, tmp_path, bad):
    (tmp_path / "logs" / "sub").mkdir(parents=True)
    _write(tmp_path / "logs" / "a.txt", f"1\t10\t5\n{bad}\n1\t10\t7\n", "\r\n")
    _write(tmp_path / "logs" / "sub" / "b.txt", "2\t10\t1\n1\t11\t0\n", "\n")
    out = tmp_path / "out"
    got = visit_questions_from_log_folder_job(spark, str(tmp_path / "logs"), min_users=2, out_dir=str(out))
    assert rows(got) == [("most_visited_pages", None, 10, None, 3, 2, None), ("top_page_per_user", 1, 10, None, 2, None, 12),
                         ("top_user", 1, None, 2, None, None, None)]
    assert [r[:3] for r in rows(spark.read.parquet(str(out / "quarantine")))] == [("a.txt", 2, bad + "\r")]
    assert "".join(p.read_text() for p in (out / "top_user").glob("part-*")) == "1\t2\n"


def test_people_file_keeps_names_and_reads_none(spark, tmp_path):
    # a made-up register; one person is really named None, one name starts with a quote
    _write(tmp_path / "people.tsv", 'Ana\t1\tNone\nNone\t2\t1\n"Bea\t3\t99\n', "\r\n")
    assert rows(read_people_file(spark, str(tmp_path / "people.tsv"))) == [
        ('"Bea', 3, 99), ("Ana", 1, None), ("None", 2, 1)]


def test_people_file_rejects_repeated_ids(spark, tmp_path):
    _write(tmp_path / "people.tsv", "Ana\t1\tNone\nAnn\t1\tNone\n", "\n")
    with pytest.raises(ValueError):
        read_people_file(spark, str(tmp_path / "people.tsv"))
