"""Jobs over the family register ``people`` and the question log ``kin_questions``."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinsight.operators import family_trees, register_repair
from kinsight.operators import kinship as K
from kinsight.operators import lineage as L
from kinsight.session import fresh_output_dir
from kinsight.sources.tables import read_table
from kinsight.sources.tsv import write_tsv


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")


def _questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kin_questions")


def _asked(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.asked_ids(_questions(spark, data_dir))


def mother_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded mother of every asked person, and whether the person is registered."""
    return K.mother_of(_people(spark, data_dir), _asked(spark, data_dir))


def grandmother_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mother and maternal grandmother of every asked person."""
    return K.grandmother_of(_people(spark, data_dir), _asked(spark, data_dir))


def children_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded children of every asked id."""
    return K.children_of(_people(spark, data_dir), _asked(spark, data_dir))


def siblings_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maternal siblings of every asked person."""
    return K.siblings_of(_people(spark, data_dir), _asked(spark, data_dir))


def cousins_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cousins of every asked person: same maternal grandmother, another mother."""
    return K.cousins_of(_people(spark, data_dir), _asked(spark, data_dir))


def roots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root ancestors: people with no recorded mother."""
    return L.roots(_people(spark, data_dir))


def classify_cousins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cousin class of every logged question."""
    return K.classify_cousins(_people(spark, data_dir), _questions(spark, data_dir))


def is_ancestor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is id1 a maternal ancestor of id2, for every logged question."""
    return K.is_ancestor(_people(spark, data_dir), _questions(spark, data_dir))


def kinship_answers_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All answers to every logged question, stored as a Parquet table and read back."""
    path = out_dir or fresh_output_dir(spark, "kinship_answers")
    K.kinship_answers(_people(spark, data_dir), _questions(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def ancestors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maternal chain of every person asked about as ``id2``."""
    seeds = _questions(spark, data_dir).select(F.col("id2").alias("person_id"))
    return L.ancestors(_people(spark, data_dir), seeds)


def descendants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone below every person asked about as ``id1``."""
    seeds = _questions(spark, data_dir).select(F.col("id1").alias("person_id"))
    return L.descendants(_people(spark, data_dir), seeds)


def ancestor_closure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person with every maternal ancestor."""
    return L.ancestor_closure(_people(spark, data_dir))


def lineage_roots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top of every person's maternal chain and its distance."""
    return L.lineage_roots(_people(spark, data_dir))


def root_descendants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone under each root, with depth."""
    return L.root_descendants(_people(spark, data_dir))


def descendant_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descendants of every root over all generations."""
    return L.descendant_counts(_people(spark, data_dir))


def generation_counts_per_root_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per generation under each root."""
    return L.generation_counts_per_root(_people(spark, data_dir))


def deepest_lineages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root-to-person paths of the deepest generation."""
    return L.deepest_lineages(_people(spark, data_dir))


def deepest_generation_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest-generation people per root name."""
    return L.deepest_generation_counts(_people(spark, data_dir))


def top_root_by_deepest_generation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root name with the most people in the deepest generation."""
    return L.top_root_by_deepest_generation(_people(spark, data_dir))


def top_root_by_descendants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root with the most descendants."""
    return L.top_root_by_descendants(_people(spark, data_dir))


def validate_people_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """People with a dangling, looping or too deep mother chain."""
    return L.validate_people(_people(spark, data_dir))


def closest_common_ancestor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest person that both people of each question descend from, and how far up."""
    return family_trees.closest_common_ancestor(_people(spark, data_dir), _questions(spark, data_dir))


def asked_family_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest family trees that join everybody asked about."""
    return family_trees.asked_family_trees(_people(spark, data_dir), _questions(spark, data_dir))


def dangling_mother_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whose id is one wrong digit away from a mother id without a row."""
    return register_repair.dangling_mother_candidates(_people(spark, data_dir))


def merge_duplicate_people_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which rows of the register are one person; the merged register is written as a Parquet table."""
    people = _people(spark, data_dir)
    merged = register_repair.merge_duplicate_people(people).checkpoint(eager=True)
    register_repair.merged_people(people, merged).write.parquet(out_dir or fresh_output_dir(spark, "merged_people"))
    return merged


def kinship_questions_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer the cousin, ancestor and two top-root questions; write each answer set.

    The person table is read once and persisted, and its maternal chains are
    resolved once (following loops to the end) and shared by the ancestor
    and both top-root answers.  Returns one row per question
    with the number of rows written.
    """
    root = out_dir or fresh_output_dir(spark, "kinship_questions")
    people = _people(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    questions = _questions(spark, data_dir)
    try:
        jumps: list = []
        chains = L.resolve_chains(people, exhaustive=True, jumps=jumps)
        index = K.KinIndex.from_state(chains, jumps)
        answers = {
            "cousins": lambda: K.classify_cousins(people, questions),
            "ancestor": lambda: K.is_ancestor(people, questions, index=index),
            "top_root_deepest": lambda: L.top_root_by_deepest_generation(people, state=chains),
            "top_root_descendants": lambda: L.top_root_by_descendants(people, state=chains),
        }
        counts = [(question, write_tsv(build(), f"{root}/{question}")) for question, build in answers.items()]
    finally:
        people.unpersist()
    schema = T.StructType([T.StructField("question", T.StringType()),
                           T.StructField("n_rows", T.LongType())])
    return spark.createDataFrame(counts, schema)
