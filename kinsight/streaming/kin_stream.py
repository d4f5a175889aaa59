"""Kinship questions answered as they arrive, against a fixed person table.

The per-person index (mother, grandmother, end and depth of the maternal
chain) and its jump tables are built once from the person table and stored;
every micro-batch of questions is then answered with joins against them.  A question id already answered
is skipped, so a question logged twice, or re-read after a restart, is
answered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kinsight.operators import kinship as K
from kinsight.sources.tables import KIN_QUESTIONS
from kinsight.streaming.store import SnapshotStore, keys_not_seen

INDEX = T.StructType([
    T.StructField("person_id", T.LongType()), T.StructField("mother_id", T.LongType()),
    T.StructField("grandmother_id", T.LongType()), T.StructField("top_id", T.LongType()),
    T.StructField("depth", T.IntegerType()), T.StructField("dangling", T.BooleanType()),
    T.StructField("chain_ok", T.BooleanType()),
])
JUMP = T.StructType([T.StructField("person_id", T.LongType()), T.StructField("ancestor_id", T.LongType())])
ANSWERS = T.StructType([
    T.StructField("question_id", T.LongType()), T.StructField("id1", T.LongType()),
    T.StructField("id2", T.LongType()), T.StructField("asked_at", T.TimestampType()),
    T.StructField("are_cousins", T.BooleanType()), T.StructField("relation", T.StringType()),
    T.StructField("id1_is_ancestor", T.BooleanType()), T.StructField("id2_is_ancestor", T.BooleanType()),
])


class KinAnswerStore(SnapshotStore):
    """Stored person index with jump tables, and an append-only answers table."""

    def ensure_index(self, people: DataFrame) -> K.KinIndex:
        if self.snapshot_path("kin_index") is None:
            built = K.KinIndex.build(people)
            tables = {"kin_index": built.people}
            tables.update({f"jump_{k:02d}": j for k, j in enumerate(built.jumps)})
            self.commit("kin_index", snapshots=tables)
        return self.index()

    def index(self) -> K.KinIndex:
        jumps = []
        while self.snapshot_path(f"jump_{len(jumps):02d}") is not None:
            jumps.append(self.snapshot(f"jump_{len(jumps):02d}", JUMP))
        return K.KinIndex(self.snapshot("kin_index", INDEX), jumps)

    def answers(self) -> DataFrame:
        return self.appended("answers", ANSWERS)

    def answer(self, batch_key: str, questions: DataFrame) -> bool:
        """Answer the questions not answered yet; returns False if there are none."""
        fresh = keys_not_seen(questions, self.answers(), ["question_id"])
        if fresh.isEmpty():
            return False
        self.commit(batch_key, parts={"answers": K.answer_questions(fresh, self.index())})
        self.compact("answers", ANSWERS)
        return True


def start_kin_answer_stream(spark: SparkSession, source_dir: str, people: DataFrame,
                            store: KinAnswerStore, checkpoint_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream question files (``kin_questions`` rows) into answers in ``store``."""
    store.ensure_index(people)
    reader = spark.readStream.schema(KIN_QUESTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def answer(batch: DataFrame, batch_id: int) -> None:
        store.answer(f"stream-{batch_id}", batch)

    return (reader.parquet(source_dir).writeStream.foreachBatch(answer)
            .option("checkpointLocation", checkpoint_dir or f"{store.root}/_stream")
            .trigger(availableNow=True).start())
