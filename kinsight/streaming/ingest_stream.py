"""Raw visit lines parsed continuously into a visits table and a quarantine.

Each micro-batch is parsed with the same rules as the batch ingest, copies of
a ``(log_file, line_no)`` already stored (as a visit or in the quarantine)
are dropped, and the rest is appended as one committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kinsight.operators import ingest as I
from kinsight.sources.tables import VISIT_LOG_LINES
from kinsight.streaming.store import SnapshotStore, keys_not_seen

KEY = ["log_file", "line_no"]
VISITS = T.StructType([
    T.StructField("log_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("user_id", T.LongType()), T.StructField("page_id", T.LongType()),
    T.StructField("dwell", T.LongType()), T.StructField("landed_at", T.TimestampType()),
])
QUARANTINE = T.StructType([
    T.StructField("log_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
])


class VisitIngestStore(SnapshotStore):
    """Append-only visits and quarantine tables with one row per delivered line."""

    def visits(self) -> DataFrame:
        return self.appended("visits", VISITS)

    def quarantine(self) -> DataFrame:
        return self.appended("quarantine", QUARANTINE)

    def append_lines(self, batch_key: str, lines: DataFrame) -> bool:
        """Add the lines not stored yet; returns False if there are none."""
        seen = self.visits().select(*KEY).unionByName(self.quarantine().select(*KEY))
        parsed = keys_not_seen(I.parse_visit_lines(lines), seen, KEY).persist()
        try:
            if parsed.isEmpty():
                return False
            self.commit(batch_key, parts={
                "visits": parsed.where(F.col("reason").isNull()).select(*VISITS.names),
                "quarantine": parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE.names),
            })
        finally:
            parsed.unpersist()
        self.compact("visits", VISITS)
        self.compact("quarantine", QUARANTINE)
        return True


def start_visit_ingest_stream(spark: SparkSession, source_dir: str, store: VisitIngestStore,
                              checkpoint_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream raw visit-line files (``visit_log_lines`` rows) into ``store``."""
    reader = spark.readStream.schema(VISIT_LOG_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def append(batch: DataFrame, batch_id: int) -> None:
        store.append_lines(f"stream-{batch_id}", batch)

    return (reader.parquet(source_dir).writeStream.foreachBatch(append)
            .option("checkpointLocation", checkpoint_dir or f"{store.root}/_stream")
            .trigger(availableNow=True).start())
