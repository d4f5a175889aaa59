"""Headerless tab-separated text: the result format of the visit and kinship jobs.

Fields are written exactly as they are, without quotes or escapes.  A missing
number or time is the text ``None``, a missing text ``\\N``.  Texts that hold a
tab or a line break, or are ``\\N`` themselves, are refused, so a result folder
always reads back with the values it was written with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_VALUE = "None"
NULL_TEXT = r"\N"


def _written(field: T.StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        unfit = value.rlike("[\t\n\r]") | (value == NULL_TEXT)
        refused = F.raise_error(F.lit(f"column {field.name} holds a text that tab-separated lines cannot carry"))
        return F.when(value.isNull(), F.lit(NULL_TEXT)).when(unfit, refused).otherwise(value)
    if isinstance(field.dataType, T.TimestampType):
        value = F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return F.coalesce(value.cast("string"), F.lit(NULL_VALUE))


def write_tsv(df: DataFrame, path: str) -> int:
    """Write ``df`` as a folder of headerless tab-separated part files; return the row count.

    The count is observed during the write itself (no second pass).  An empty
    DataFrame still produces the folder (with a success marker), so a reader
    can tell "no rows" from "not run".
    """
    written = Observation()
    (df.observe(written, F.count(F.lit(1)).alias("rows"))
     .select(F.concat_ws("\t", *[_written(f) for f in df.schema.fields]).alias("value"))
     .write.mode("errorifexists").text(path, lineSep="\n"))
    return written.get["rows"] or 0


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_tsv` back with a declared schema.

    A malformed value, or a line with another number of fields, fails instead
    of turning into a silent null.
    """
    parts = F.split("value", "\t", -1)
    sound = F.when(F.size(parts) == len(schema.fields), parts).otherwise(
        F.raise_error(F.lit(f"a line does not have {len(schema.fields)} fields")))
    cols = []
    for i, field in enumerate(schema.fields):
        text = isinstance(field.dataType, T.StringType)
        c = F.nullif(F.col("parts")[i], F.lit(NULL_TEXT if text else NULL_VALUE))
        cols.append((c if text else c.cast(field.dataType)).alias(field.name))
    return spark.read.text(path, lineSep="\n").select(sound.alias("parts")).select(*cols)
