"""Readers for plain text inputs: visit log folders and person files.

Visit logs are headerless, tab-separated ``user_id, page_id, dwell`` lines,
one file per delivery, with LF or CRLF line ends.  They are read as numbered
lines, good or bad, for the ingest jobs to sort out.  A person file holds
``name, person_id, mother_id`` lines where the text ``None`` means "no
mother"; its reader fails on the first bad line, for inputs that must be clean.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinsight.operators.ingest import parse_register_lines
from kinsight.session import fresh_output_dir


def _path_below(spark: SparkSession, folder: str) -> F.Column:
    """Each file's path below ``folder``, as its name is spelled."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath().rstrip("/")
    # url_decode would turn a plus sign into a space
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(full, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.substring(path, F.lit(len(root) + 2), F.length(path))


def _fail_on_hidden(spark: SparkSession, folder: str) -> None:
    """Fail if ``folder`` holds names that Spark's file sources pass over: those that begin with ``_`` or ``.``."""
    plain = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder.rstrip("/"))
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    while files.globStatus(path(plain + "/*")):
        if hidden := files.globStatus(path(plain + "/[_.]*")):
            raise ValueError(f"{len(hidden)} files or folders of the log folder have names that Spark cannot read, such as "
                             f"{hidden[0].getPath()}: rename them, as names must not begin with _ or .")
        plain += "/*"


def read_visit_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder``: ``log_file, line_no, line, landed_at``.

    ``log_file`` is the path below the folder, ``line_no`` counts from 1 in each
    file, ``landed_at`` is the file's modification time.  Only a line feed ends
    a line; the rest of the text stays as it is.  Fails if the name of a file or
    folder begins with ``_`` or ``.``, because Spark would leave it out.

    Large files are read in blocks by many tasks.  The lines are written once to
    the shared folder with their place in the block, and numbered by adding the
    lines of the file's earlier blocks, of which there is one row each.  Spark
    drops a byte order mark at the start of a file.  It is put back where the file
    is two or more bytes longer than its lines (not in compressed files, whose
    size tells nothing).
    """
    _fail_on_hidden(spark, folder)
    landed = fresh_output_dir(spark, "log_lines")
    (spark.read.option("recursiveFileLookup", "true").text(folder, lineSep="\n")
     .select(_path_below(spark, folder).alias("log_file"), F.col("_metadata.file_block_start").alias("block"),
             F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
             F.col("_metadata.file_modification_time").alias("landed_at"), F.col("_metadata.file_size").alias("file_size"))
     .write.parquet(landed))
    lines = spark.read.parquet(landed)
    per_file = Window.partitionBy("log_file")
    earlier = per_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("log_file", "block").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("line") + 1).alias("bytes"), F.max("file_size").alias("size"))
    unread = F.col("size") - F.sum("bytes").over(per_file)
    marked = ~F.lower("log_file").rlike(r"\.(gz|bz2|deflate|lz4|snappy|zst|zstd)$") & (unread >= 2)
    blocks = blocks.select("log_file", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), marked.alias("marked"))
    line_no = (F.col("before") + F.col("place") - F.col("first") + 1).cast("int")
    return lines.join(blocks, ["log_file", "block"]).select(
        "log_file", line_no.alias("line_no"), F.when(F.col("marked") & (line_no == 1), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"),
        "landed_at")


def _fail_on_bad(parsed: DataFrame, what: str) -> F.Column:
    return F.when(F.col("reason").isNotNull(), F.raise_error(
        F.concat(F.lit(f"bad {what} line ("), F.col("reason"), F.lit("): "), F.col("line"))))


def read_people_file(spark: SparkSession, path: str) -> DataFrame:
    """People from tab-separated text: ``name, person_id, mother_id``.

    Names are kept exactly as written (quotes and the text ``None`` included);
    ``None`` in the mother field means no mother.  Fails on a malformed line
    and on a person id given twice (checked with one aggregate).
    """
    parsed = parse_register_lines(spark.read.text(path).select(
        F.col("_metadata.file_path").alias("register_file"), F.lit(0).alias("line_no"), F.col("value").alias("line")))
    people = parsed.select(
        "name",
        F.coalesce(_fail_on_bad(parsed, "person").cast("bigint"), F.col("person_id")).alias("person_id"),
        "mother_id")
    check = people.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("person_id").alias("ids")).first()
    if check["n"] != check["ids"]:
        raise ValueError("the person file gives a person_id more than once")
    return people
