"""Where maternal lines meet: closest common ancestors and the trees that join given people.

The line of an id starts with the id itself, goes on with its mother and ends at
a person without a recorded mother or at an id that has no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinsight.operators.kinship import KinIndex, _needed_chain_error, _side, asked_ids, distinct_questions
from kinsight.operators.lineage import MAX_LINKS, lift, resolve_chains


def _lifted_together(pairs: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """Move ``_at1`` and ``_at2``, different ids equally far below their common top, up to just below where they meet.

    The longest jumps come first.  A jump that would bring both to one id may
    overshoot and is left out, so both end as children of the closest common id.
    """
    for k in reversed(range(len(jumps))):
        for side in ("1", "2"):
            step = jumps[k].select(F.col("person_id").alias("_from"), F.col("ancestor_id").alias(f"_to{side}"))
            pairs = pairs.join(step, F.col(f"_at{side}") == F.col("_from"), "left").drop("_from")
        apart = F.coalesce(F.col("_to1") != F.col("_to2"), F.lit(False))
        pairs = (pairs.withColumn("_up", F.col("_up") + F.when(apart, 1 << k).otherwise(0))
                 .withColumn("_at1", F.when(apart, F.col("_to1")).otherwise(F.col("_at1")))
                 .withColumn("_at2", F.when(apart, F.col("_to2")).otherwise(F.col("_at2"))).drop("_to1", "_to2"))
    return pairs


def closest_common_ancestor(people: DataFrame, questions: DataFrame, max_links: int = MAX_LINKS,
                            index: KinIndex | None = None) -> DataFrame:
    """``question_id, id1, id2, common_id, distance1, distance2`` for each distinct question.

    ``common_id`` is the first id on the line of ``id1`` that is also on the line
    of ``id2``.  It and the distances are null when the lines do not meet or
    an id is null.  Fails when the line of an id that is compared is longer than
    ``max_links`` or loops.

    The deeper person is lifted to the level of the other, then both go up the
    jump tables together.
    """
    index = index or KinIndex.build(people, max_links)
    q = distinct_questions(questions).select("question_id", "id1", "id2")
    for side in ("1", "2"):
        known = _side(index.people, f"_{side}", ["person_id", "top_id", "depth", "chain_ok"])
        q = (q.join(known, F.col(f"id{side}") == F.col(f"person_id_{side}"), "left")
             .withColumn(f"top_id_{side}", F.coalesce(f"top_id_{side}", f"id{side}"))
             .withColumn(f"depth_{side}", F.coalesce(f"depth_{side}", F.lit(0))))
    both = F.col("id1").isNotNull() & F.col("id2").isNotNull()
    usable = F.coalesce("chain_ok_1", F.lit(True)) & F.coalesce("chain_ok_2", F.lit(True))
    q = q.withColumn("_meet", F.when(~both, False).when(~usable, _needed_chain_error(max_links)).otherwise(F.col("top_id_1") == F.col("top_id_2")))
    q = q.select("question_id", "id1", "id2", "_meet", *[F.greatest(F.col(f"depth_{a}") - F.col(f"depth_{b}"), F.lit(0)).alias(f"_lead{a}")
                                                         for a, b in ("12", "21")])

    met = q.where("_meet").withColumn("_deeper", F.when(F.col("_lead1") > 0, F.col("id1")).otherwise(F.col("id2")))
    level = lift(met.withColumn("_steps", F.col("_lead1") + F.col("_lead2")), "_deeper", "_steps", index.jumps, "_lifted")
    level = (level.withColumn("_at1", F.when(F.col("_lead1") > 0, F.col("_lifted")).otherwise(F.col("id1")))
             .withColumn("_at2", F.when(F.col("_lead2") > 0, F.col("_lifted")).otherwise(F.col("id2")))
             .withColumn("_up", F.lit(0)).checkpoint(eager=True))
    below = _lifted_together(level.where("_at1 != _at2"), index.jumps)
    mothers = index.jumps[0].select(F.col("person_id").alias("_at1"), F.col("ancestor_id").alias("common_id"))
    answer = lambda rows, up: rows.select("question_id", "id1", "id2", "common_id", *[
        (F.col(f"_lead{side}") + up).cast("int").alias(f"distance{side}") for side in ("1", "2")])
    nothing = q.where(~F.col("_meet")).select("question_id", "id1", "id2", F.lit(None).cast("long").alias("common_id"),
                                              *[F.lit(None).cast("int").alias(f"distance{side}") for side in ("1", "2")])
    return (answer(below.join(mothers, "_at1"), F.col("_up") + 1)
            .unionByName(answer(level.where("_at1 = _at2").withColumn("common_id", F.col("_at1")), F.lit(0)))
            .unionByName(nothing))


def asked_family_trees(people: DataFrame, questions: DataFrame, max_links: int = MAX_LINKS) -> DataFrame:
    """The smallest family trees that join all ids asked about: ``person_id, is_asked, above_id, generations``.

    A row is an asked id, registered or not, or an id where lines of asked ids
    meet.  ``above_id`` is the next such id up the line and ``generations`` the
    links to it; both are null at the top of a tree.  Fails when a needed line is
    longer than ``max_links`` or loops.

    The ids on any asked line are found by doubling the distance each round.
    Among them, those with several children are where lines meet.  With lines cut
    at the rows kept, the next row above is the end of the mother's line.
    """
    index = KinIndex.build(people, max_links)
    asked = asked_ids(questions)
    checked = asked.join(index.people.select("person_id", "chain_ok"), "person_id", "left").select(
        "person_id", F.when(F.coalesce("chain_ok", F.lit(True)), True).otherwise(_needed_chain_error(max_links)).alias("is_asked"))
    asked = checked.where("is_asked").checkpoint(eager=True)
    lines = asked.select("person_id")
    for table in index.jumps:
        lines = lines.unionByName(table.join(lines, "person_id", "left_semi").select(F.col("ancestor_id").alias("person_id"))).distinct().checkpoint(eager=True)
    mothers = index.jumps[0].withColumnRenamed("ancestor_id", "mother_id").join(lines, "person_id", "left_semi").checkpoint(eager=True)
    meeting = mothers.groupBy(F.col("mother_id").alias("person_id")).count().where("count > 1").select("person_id", F.lit(False).alias("is_asked"))
    kept = asked.unionByName(meeting).groupBy("person_id").agg(F.max("is_asked").alias("is_asked")).checkpoint(eager=True)

    cut = lines.join(mothers.join(kept, "person_id", "left_anti"), "person_id", "left").select(F.lit("").alias("name"), "person_id", "mother_id")
    ends = resolve_chains(cut, max_links).select(F.col("person_id").alias("mother_id"), F.col("ptr").alias("above_id"), "dist")
    above = (mothers.join(ends, "mother_id").join(kept.select(F.col("person_id").alias("above_id")), "above_id", "left_semi")
             .select("person_id", "above_id", (F.col("dist") + 1).cast("int").alias("generations")))
    return kept.join(above, "person_id", "left").select("person_id", "is_asked", "above_id", "generations")
