"""Mending the family register: people entered twice, and mother ids with a typing error."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinsight.operators.lineage import DANGLING, MAX_LINKS, _fail_if_any, _overflow, resolve_chains


def matching_name(name: Column) -> Column:
    """Names as they are compared: lower case, composed accents, single spaces inside and none at the ends."""
    def plain(names: pd.Series) -> pd.Series:
        return names.map(lambda n: None if n is None else unicodedata.normalize("NFC", " ".join(n.split()).lower()))

    return F.pandas_udf(plain, T.StringType())(name)


def merge_duplicate_people(people: DataFrame, max_links: int = MAX_LINKS) -> DataFrame:
    """``person_id, kept_id, kept_mother_id`` for each row of ``people``.

    Two rows are one person when their names match and their mothers are known
    and are the same id or, by this rule, one person.  ``kept_id`` is the smallest
    id of the person, ``kept_mother_id`` that of the mother (her id if she has no
    row).  Blank names match nothing.  Fails on a chain longer than ``max_links``
    or a loop.

    So two people are one exactly when their lines end at the same id, equally far
    up, with matching names all the way.  A line's names are combined into two
    64-bit hashes by doubling: each round a person takes over what the person at
    the other end of its pointer has seen.
    """
    chains = resolve_chains(people, max_links)
    _fail_if_any(chains, _overflow(max_links), f"a maternal chain exceeds {max_links} links or loops")
    name = matching_name(F.col("name"))
    own = F.when((F.col("mother_id").isNull()) | (name == ""), F.concat(F.lit("\n"), F.col("person_id").cast("string"))).otherwise(name)
    hashes = lambda seed: F.xxhash64(F.lit(seed), "depth", "own")
    ends = chains.select("person_id", F.col("ptr").alias("top_id"), F.col("dist").alias("depth"))
    state = (people.select("person_id", "mother_id", own.alias("own")).join(ends, "person_id")
             .select("person_id", "mother_id", "top_id", "depth", F.col("mother_id").alias("up"), hashes(1).alias("line1"), hashes(2).alias("line2"))
             .checkpoint(eager=True))
    while True:
        above = state.select(F.col("person_id").alias("_id"), F.col("up").alias("_up"), F.col("line1").alias("_line1"), F.col("line2").alias("_line2"))
        seen, zero = Observation(), F.lit(0).cast("long")
        state = (state.join(above, F.col("up") == F.col("_id"), "left")
                 .select("person_id", "mother_id", "top_id", "depth", F.col("_up").alias("up"),
                         *[F.col(c).bitwiseXOR(F.coalesce(f"_{c}", zero)).alias(c) for c in ("line1", "line2")])
                 .observe(seen, F.count("up").alias("moving")).checkpoint(eager=True))
        if not seen.get["moving"]:
            break
    same = ["top_id", "depth", "line1", "line2"]
    kept = state.join(state.groupBy(*same).agg(F.min("person_id").alias("kept_id")), same).select("person_id", "mother_id", "kept_id")
    mothers = kept.select(F.col("person_id").alias("mother_id"), F.col("kept_id").alias("_kept_mother"))
    return kept.join(mothers, "mother_id", "left").select("person_id", "kept_id", F.coalesce("_kept_mother", "mother_id").alias("kept_mother_id"))


def merged_people(people: DataFrame, merged: DataFrame) -> DataFrame:
    """``people`` with one row for each ``kept_id``: name, person_id, mother_id, the mother being the one kept."""
    kept = merged.where("person_id = kept_id").select("person_id", F.col("kept_mother_id").alias("mother_id"))
    return people.select("name", "person_id").join(kept, "person_id").select("name", "person_id", "mother_id")


def dangling_mother_candidates(people: DataFrame) -> DataFrame:
    """People whose id is one wrong digit away from a mother id without a row.

    ``dangling_id, candidate_id, candidate_name, n_children``; the last counts the
    people with that mother id.  A candidate's id has the same sign and length.
    Descendants of the dangling id are no candidates; loops and long chains
    elsewhere do no harm.

    Every id one digit away is written out (nine for each digit) and looked up, so
    no two people are compared.
    """
    ids = people.select(F.col("person_id").alias("dangling_id"))
    dangling = (people.where("mother_id is not null").groupBy(F.col("mother_id").alias("dangling_id")).agg(F.count(F.lit(1)).alias("n_children"))
                .join(ids, "dangling_id", "left_anti"))
    text = F.abs("dangling_id").cast("string")
    places = dangling.select("*", F.posexplode(F.split(text, "")).alias("place", "digit"), text.alias("text"))
    other = places.select("*", F.explode(F.array(*map(F.lit, "0123456789"))).alias("new")).where(
        "digit != '' and new != digit and (place > 0 or new != '0' or (length(text) = 1 and dangling_id > 0))")
    written = F.concat(F.when(F.col("dangling_id") < 0, "-").otherwise(""), F.expr("left(text, place)"), "new", F.expr("substring(text, place + 2)"))
    near = other.select("dangling_id", "n_children", written.try_cast("long").alias("candidate_id"))
    found = near.join(people.select(F.col("person_id").alias("candidate_id"), F.col("name").alias("candidate_name")), "candidate_id")
    below = resolve_chains(people, exhaustive=True).where(F.col("status") == F.lit(DANGLING)).select(
        F.col("person_id").alias("candidate_id"), F.col("ptr").alias("dangling_id"))
    return found.join(below, ["candidate_id", "dangling_id"], "left_anti").select("dangling_id", "candidate_id", "candidate_name", "n_children")
