"""Kinship questions over a maternal register: mothers, grandmothers, cousins, ancestry.

All operators answer a whole table of questions at once with a fixed number
of equi-joins, so the cost does not grow with the number of questions asked
one by one.  ``people`` has ``name, person_id, mother_id`` (unique ids);
question tables have ``question_id, id1, id2`` and may log a question twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinsight.functions import dedupe_on
from kinsight.operators.lineage import DANGLING, MAX_LINKS, OPEN, lift, resolve_chains

UNKNOWN, NEITHER, SIBLINGS, COUSINS = "unknown", "neither", "siblings", "cousins"


def distinct_questions(questions: DataFrame) -> DataFrame:
    """One row per ``question_id``; a question logged twice is identical."""
    return dedupe_on(questions, ["question_id"])


def asked_ids(questions: DataFrame) -> DataFrame:
    """Distinct non-null ids named in ``id1`` or ``id2``, as ``person_id``."""
    both = questions.select(F.explode(F.array("id1", "id2")).alias("person_id"))
    return both.where(F.col("person_id").isNotNull()).distinct()


def mother_of(people: DataFrame, ids: DataFrame) -> DataFrame:
    """``person_id, mother_id, registered`` for each distinct asked id."""
    reg = people.select("person_id", "mother_id", F.lit(True).alias("_reg"))
    return (ids.select("person_id").distinct().join(reg, "person_id", "left")
            .select("person_id", "mother_id", F.coalesce("_reg", F.lit(False)).alias("registered")))


def grandmother_of(people: DataFrame, ids: DataFrame) -> DataFrame:
    """``person_id, mother_id, grandmother_id`` for each distinct asked id.

    A link is null when it is not recorded or leads to an id without a row.
    """
    links = people.select("person_id", "mother_id")
    mothers = links.select(F.col("person_id").alias("_m"), F.col("mother_id").alias("grandmother_id"))
    return (ids.select("person_id").distinct().join(links, "person_id", "left")
            .join(mothers, F.col("mother_id") == F.col("_m"), "left")
            .select("person_id", "mother_id", "grandmother_id"))


def children_of(people: DataFrame, ids: DataFrame) -> DataFrame:
    """``person_id, child_id``: people whose mother is an asked id (row or not)."""
    kids = people.where(F.col("mother_id").isNotNull()).select(
        F.col("mother_id").alias("person_id"), F.col("person_id").alias("child_id"))
    return kids.join(ids.select("person_id").distinct(), "person_id", "left_semi")


def siblings_of(people: DataFrame, ids: DataFrame) -> DataFrame:
    """``person_id, sibling_id, mother_id``: other people with the mother of an asked id (her row is not needed)."""
    born = people.where(F.col("mother_id").isNotNull()).select("person_id", "mother_id")
    asked = born.join(ids.select("person_id").distinct(), "person_id", "left_semi")
    others = born.select(F.col("person_id").alias("sibling_id"), "mother_id")
    return (asked.join(others, "mother_id").where(F.col("person_id") != F.col("sibling_id"))
            .select("person_id", "sibling_id", "mother_id"))


def cousins_of(people: DataFrame, ids: DataFrame) -> DataFrame:
    """``person_id, cousin_id, grandmother_id``: people with an asked id's maternal grandmother but another mother."""
    born = people.where(F.col("mother_id").isNotNull()).select("person_id", "mother_id")
    mothers = born.toDF("mother_id", "grandmother_id")
    asked = born.join(ids.select("person_id").distinct(), "person_id", "left_semi").join(mothers, "mother_id")
    others = born.join(mothers, "mother_id").select(
        F.col("person_id").alias("cousin_id"), F.col("mother_id").alias("_aunt"), "grandmother_id")
    return (asked.join(others, "grandmother_id").where(F.col("mother_id") != F.col("_aunt"))
            .select("person_id", "cousin_id", "grandmother_id"))


def relation(m1: F.Column, m2: F.Column, g1: F.Column, g2: F.Column) -> F.Column:
    """Cousin class from both mothers and both maternal grandmothers.

    The first rule that holds decides (null means "not known"):
    both mothers unknown -> unknown; one mother unknown and the other
    grandmother unknown -> unknown; one mother unknown -> neither; same
    mother -> siblings; both grandmothers unknown -> unknown; same
    grandmother -> cousins; anything else -> neither.
    """
    return (F.when(m1.isNull() & m2.isNull(), F.lit(UNKNOWN))
            .when((m1.isNull() & g2.isNull()) | (m2.isNull() & g1.isNull()), F.lit(UNKNOWN))
            .when(m1.isNull() | m2.isNull(), F.lit(NEITHER))
            .when(m1 == m2, F.lit(SIBLINGS))
            .when(g1.isNull() & g2.isNull(), F.lit(UNKNOWN))
            .when(g1 == g2, F.lit(COUSINS))
            .otherwise(F.lit(NEITHER)))


def are_cousins(rel: F.Column) -> F.Column:
    return F.when(rel == F.lit(UNKNOWN), F.lit(None).cast("boolean")).otherwise(rel == F.lit(COUSINS))


def _side(lookup: DataFrame, suffix: str, cols: list[str]) -> DataFrame:
    return lookup.select(*[F.col(c).alias(f"{c}{suffix}") for c in cols])


def classify_cousins(people: DataFrame, questions: DataFrame) -> DataFrame:
    """``question_id, id1, id2, are_cousins, relation`` per distinct question.

    Mother and grandmother are looked up once per distinct asked id (two
    joins), then attached to each side of every question (two more joins).
    """
    q = distinct_questions(questions.select("question_id", "id1", "id2"))
    family = grandmother_of(people, asked_ids(q))
    cols = ["person_id", "mother_id", "grandmother_id"]
    joined = (q.join(_side(family, "_1", cols), F.col("id1") == F.col("person_id_1"), "left")
              .join(_side(family, "_2", cols), F.col("id2") == F.col("person_id_2"), "left"))
    rel = relation(F.col("mother_id_1"), F.col("mother_id_2"),
                   F.col("grandmother_id_1"), F.col("grandmother_id_2"))
    return joined.select("question_id", "id1", "id2", are_cousins(rel).alias("are_cousins"),
                         rel.alias("relation"))


class KinIndex:
    """Everything kinship answers need about every person, resolved once.

    ``people``: ``person_id, mother_id, grandmother_id, top_id, depth,
    dangling, chain_ok`` -- mother and grandmother through rows of the
    register, the end of the maternal chain and its distance, whether that
    end is a mother id without a row, and whether the chain is usable (ends
    within the link limit).  ``jumps[k]`` maps a person to the ancestor 2**k
    links up.  Together they answer "is x on y's chain" with at most one
    join per bit of the depth difference, without materialising any chain.
    """

    def __init__(self, people: DataFrame, jumps: list[DataFrame]):
        self.people = people
        self.jumps = jumps

    @classmethod
    def build(cls, people: DataFrame, max_links: int = MAX_LINKS) -> "KinIndex":
        jumps: list[DataFrame] = []
        state = resolve_chains(people, max_links, jumps=jumps)
        return cls.from_state(state, jumps, max_links)

    @classmethod
    def from_state(cls, state: DataFrame, jumps: list[DataFrame], max_links: int = MAX_LINKS) -> "KinIndex":
        """Index from a ``resolve_chains`` result and the jump tables it produced."""
        ok = (F.col("status") != F.lit(OPEN)) & (F.col("dist") <= F.lit(max_links))
        base = state.select("person_id", F.col("ptr").alias("top_id"), F.col("dist").alias("depth"),
                            (F.col("status") == F.lit(DANGLING)).alias("dangling"), ok.alias("chain_ok"))
        mothers = jumps[0].withColumnRenamed("ancestor_id", "mother_id")
        grandmothers = (jumps[1].withColumnRenamed("ancestor_id", "grandmother_id") if len(jumps) > 1
                        else mothers.select("person_id", F.lit(None).cast("bigint").alias("grandmother_id")))
        index = (base.join(mothers, "person_id", "left").join(grandmothers, "person_id", "left")
                 .select("person_id", "mother_id", "grandmother_id", "top_id", "depth", "dangling", "chain_ok"))
        return cls(index, jumps)


def _needed_chain_error(max_links: int) -> F.Column:
    return F.raise_error(F.lit(f"a needed maternal chain exceeds {max_links} links or loops"))


def answer_questions(questions: DataFrame, index: KinIndex, max_links: int = MAX_LINKS) -> DataFrame:
    """Cousin class and ancestry in both directions for each question row.

    ``questions`` must already hold one row per question.  Output:
    ``question_id, id1, id2, asked_at, are_cousins, relation,
    id1_is_ancestor, id2_is_ancestor``.  ``x`` is on ``y``'s chain when both
    chains end at the same id, ``x`` is nearer that end, and lifting ``y`` by
    the depth difference lands on ``x``; an id without a row can only be the
    dangling end itself.  Fails when a chain that an answer needs is too long
    or loops.
    """
    cols = ["person_id", "mother_id", "grandmother_id", "top_id", "depth", "dangling", "chain_ok"]
    q = (questions.join(_side(index.people, "_1", cols), F.col("id1") == F.col("person_id_1"), "left")
         .join(_side(index.people, "_2", cols), F.col("id2") == F.col("person_id_2"), "left"))
    has1, has2 = F.col("person_id_1").isNotNull(), F.col("person_id_2").isNotNull()
    ok1, ok2 = F.col("chain_ok_1"), F.col("chain_ok_2")
    d1, d2 = F.col("depth_1"), F.col("depth_2")
    comparable = has1 & has2 & ok1 & ok2 & (F.col("top_id_1") == F.col("top_id_2")) & (d1 != d2)
    q = (q.withColumn("_deeper", F.when(comparable, F.when(d2 > d1, F.col("id2")).otherwise(F.col("id1"))))
         .withColumn("_steps", F.when(comparable, F.abs(d2 - d1)).otherwise(F.lit(0))))
    q = lift(q, "_deeper", "_steps", index.jumps, "_lifted")
    id1_anc = (F.when(F.col("id1").isNull() | ~has2, F.lit(False))
               .when(~ok2, _needed_chain_error(max_links))
               .when(~has1, F.col("dangling_2") & (F.col("top_id_2") == F.col("id1")))
               .otherwise(F.coalesce(comparable & (d2 > d1) & (F.col("_lifted") == F.col("id1")), F.lit(False))))
    id2_anc = (F.when(F.col("id2").isNull() | ~has1, F.lit(False))
               .when(~ok1, _needed_chain_error(max_links))
               .when(~has2, F.col("dangling_1") & (F.col("top_id_1") == F.col("id2")))
               .otherwise(F.coalesce(comparable & (d1 > d2) & (F.col("_lifted") == F.col("id2")), F.lit(False))))
    rel = relation(F.col("mother_id_1"), F.col("mother_id_2"),
                   F.col("grandmother_id_1"), F.col("grandmother_id_2"))
    return q.select("question_id", "id1", "id2", "asked_at",
                    are_cousins(rel).alias("are_cousins"), rel.alias("relation"),
                    id1_anc.alias("id1_is_ancestor"), id2_anc.alias("id2_is_ancestor"))


def is_ancestor(people: DataFrame, questions: DataFrame, max_links: int = MAX_LINKS,
                index: KinIndex | None = None) -> DataFrame:
    """``question_id, id1, id2, is_ancestor``: is ``id1`` on the maternal chain of ``id2``?

    The chain's last id counts even when it has no row.  A null ``id1`` or an
    unregistered ``id2`` gives false.  Fails when a needed chain (that of
    ``id2``) is too long or loops.
    """
    q = distinct_questions(questions.select("question_id", "id1", "id2", F.lit(None).cast("timestamp")
                                            .alias("asked_at")))
    answers = answer_questions(q, index or KinIndex.build(people, max_links), max_links)
    return answers.select("question_id", "id1", "id2", F.col("id1_is_ancestor").alias("is_ancestor"))


def kinship_answers(people: DataFrame, questions: DataFrame, max_links: int = MAX_LINKS,
                    index: KinIndex | None = None) -> DataFrame:
    """Every distinct question answered: cousin class and ancestry both ways."""
    return answer_questions(distinct_questions(questions), index or KinIndex.build(people, max_links), max_links)
