"""Tab-separated results read back exactly, nulls included."""

import pytest
from pyspark.sql import types as T

from kinsight.sources.tsv import read_tsv, write_tsv
from tests.conftest import rows

SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("user_id", "page_id", "n_visits", "total_dwell")])


def test_round_trip_with_nulls(spark, out_dir):
    data = [(1, 2, 3, None), (9223372036854775807, 0, 1, -5), (4, 5, 6, 7)]
    write_tsv(spark.createDataFrame(data, SCHEMA), out_dir)
    assert rows(read_tsv(spark, out_dir, SCHEMA)) == rows(spark.createDataFrame(data, SCHEMA))
    text = "".join(p.read_text() for p in __import__("pathlib").Path(out_dir).glob("part-*"))
    assert "1\t2\t3\tNone\n" in text


def test_empty_result_still_writes_folder(spark, out_dir):
    write_tsv(spark.createDataFrame([], SCHEMA), out_dir)
    assert rows(read_tsv(spark, out_dir, SCHEMA)) == []


def test_texts_come_back_exactly(spark, out_dir):
    texts = [" Eva ", "None", "", '"Bea', "a\\b", "#x", "é", None]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "name string, n long")
    assert write_tsv(df, out_dir) == len(texts)
    assert rows(read_tsv(spark, out_dir, df.schema)) == rows(df)


@pytest.mark.parametrize("text", ["a\tb", "a\nb", "\\N"])
def test_texts_that_do_not_fit_are_refused(spark, out_dir, text):
    with pytest.raises(Exception, match="cannot carry"):
        write_tsv(spark.createDataFrame([(text,)], "name string"), out_dir)
