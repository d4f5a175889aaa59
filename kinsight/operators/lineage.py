"""Maternal chains: ancestors, descendants, roots and generations.

Every traversal here rests on one distributed *pointer-jumping* pass
(:func:`resolve_chains`).  Each person starts with a pointer to their mother
at distance 1.  In every round a person whose pointer is still open joins the
row of the person it points at and takes over that row's pointer, distance and
status, so the distance covered doubles.  A chain of D links resolves in about
log2(D) rounds, instead of D rounds for a generation-by-generation walk; each
round is one equi-join of the open rows against the state and one checkpoint
of the rows that moved to the session's shared checkpoint folder, which cuts
the lineage; rows that finished earlier stay in their earlier checkpoints, so
late rounds, where few chains are still open, write little.  The number of
rows still open is observed while the checkpoint is written.

A chain ends at a person with no recorded mother (a *root*) or at a mother id
that has no row (*dangling*).  Chains longer than the allowed number of links,
or that loop, stay *open*; the operators below turn those into a failure, or,
when asked, keep jumping until loops are certain.

Skew: one ancestor can be the pointer of a large share of all moving rows
(a root above a third of the register).  The target side of every round has
exactly one row per id, so adaptive execution's skew-join handling can split
that hot key's partition of the moving side into many tasks, each joined to
the single target row; no group is ever gathered in one task.

Questions about some people start from those people and walk the jump tables
that the rounds leave behind (:func:`_walk`), so nothing is built for the rest.

Optionally every row also carries its chain as an array (mother first, the end
of the chain last), which gives every person's ancestor list.  Arrays are capped at ``max_links + 1`` entries, so a row never holds more than
that many ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_LINKS = 100

OPEN, ROOT, DANGLING = 0, 1, 2

_ID_ARRAY = T.ArrayType(T.LongType())


class ChainTooDeepError(ValueError):
    """A maternal chain is longer than allowed, or loops."""


def _cut_and_count(df: DataFrame, still_moving: F.Column) -> tuple[DataFrame, int, int, int]:
    """Checkpoint one round; count rows still moving and still open, and the deepest end, in one job.

    The checkpoint goes to the session's shared checkpoint folder and cuts the
    lineage, so a lost executor never forces earlier rounds to be recomputed;
    the counts are an ``Observation`` collected while the checkpoint is written.
    """
    from kinsight.session import shared_dir

    shared_dir(df.sparkSession)
    seen = Observation()
    is_open = F.col("status") == F.lit(OPEN)
    counted = df.observe(seen, F.sum(still_moving.cast("long")).alias("moving"),
                         F.sum(is_open.cast("long")).alias("open"),
                         F.max(F.when(~is_open, F.col("dist"))).alias("deepest"))
    cut = counted.checkpoint(eager=True)
    return cut, seen.get["moving"] or 0, seen.get["open"] or 0, seen.get["deepest"] or 0


def initial_state(people: DataFrame, with_chain: bool) -> DataFrame:
    mother = F.col("mother_id")
    is_root = mother.isNull()
    cols = [
        F.col("person_id"),
        F.when(is_root, F.col("person_id")).otherwise(mother).alias("ptr"),
        F.when(is_root, F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(is_root, F.lit(ROOT)).otherwise(F.lit(OPEN)).alias("status"),
        F.when(is_root, F.col("name")).alias("top_name"),
    ]
    if with_chain:
        cols.append(F.when(is_root, F.array().cast(_ID_ARRAY))
                    .otherwise(F.array(mother)).alias("chain"))
    return people.select(*cols)


def _step(moving: DataFrame, everyone: DataFrame, with_chain: bool, max_links: int) -> DataFrame:
    """One round: moving rows take over the pointer of the row they point at."""
    right_cols = [F.col("person_id").alias("_r_id"), F.col("ptr").alias("_r_ptr"),
                  F.col("dist").alias("_r_dist"), F.col("status").alias("_r_status"),
                  F.col("top_name").alias("_r_name")]
    if with_chain:
        right_cols.append(F.col("chain").alias("_r_chain"))
    right = everyone.select(*right_cols)
    missing = F.col("_r_id").isNull()
    cols = [
        F.col("person_id"),
        F.when(missing, F.col("ptr")).otherwise(F.col("_r_ptr")).alias("ptr"),
        F.when(missing, F.col("dist")).otherwise(F.col("dist") + F.col("_r_dist")).alias("dist"),
        F.when(missing, F.lit(DANGLING)).otherwise(F.col("_r_status")).alias("status"),
        F.col("_r_name").alias("top_name"),
    ]
    if with_chain:
        joined = F.when(missing, F.col("chain")).otherwise(F.concat("chain", "_r_chain"))
        cols.append(F.slice(joined, 1, max_links + 1).alias("chain"))
    return moving.join(right, F.col("ptr") == F.col("_r_id"), "left").select(*cols)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def resolve_chains(people: DataFrame, max_links: int = MAX_LINKS, with_chain: bool = False,
                   exhaustive: bool = False, jumps: list | None = None) -> DataFrame:
    """Follow every person's mother links to the end of their chain.

    ``people`` needs ``name, person_id, mother_id`` with unique ``person_id``.
    Returns ``person_id, ptr, dist, status, top_name`` (+ ``chain``):

    * ``status = ROOT``: the chain ends at ``ptr``, a person with no mother,
      ``dist`` links up (0 for a root itself); ``top_name`` is its name;
    * ``status = DANGLING``: the chain ends at ``ptr``, a mother id with no row;
    * ``status = OPEN``: the chain is longer than ``max_links`` (or loops).

    With ``exhaustive=True`` open rows keep jumping until their distance
    exceeds the number of open rows; whatever is still open then lies in a
    loop or leads into one, and its ``ptr`` is a member of that loop.

    When a list is passed as ``jumps`` it receives the jump tables the rounds
    produce for free: ``jumps[k]`` has ``person_id, ancestor_id`` for every
    person whose chain reaches 2**k links, ``ancestor_id`` being the id
    exactly 2**k links up (``jumps[0]`` is the mother, ``jumps[1]`` the
    maternal grandmother).  Any distance is then a few joins away.
    """
    initial = initial_state(people, with_chain)
    if jumps is not None:
        jumps.append(_jump_table(initial, 1))
    limit = max_links

    def active() -> F.Column:
        return (F.col("status") == F.lit(OPEN)) & (F.col("dist") <= F.lit(limit))

    # Rows that stop moving are kept as read-only parts (views of earlier
    # checkpoints); each round checkpoints only the rows that moved.  The
    # first round also writes the rows that never move, so the input plan
    # is evaluated once.
    parts: list[DataFrame] = []
    moving_rows = initial
    first = True
    extended = False
    n_moving = 1
    deepest = 0
    while True:
        if n_moving == 0:
            state = _union_all(parts)
            if not exhaustive or extended or n_open <= limit:
                if jumps is not None and not n_open:
                    # nobody needs more links than the deepest chain; loops need them all
                    del jumps[max(2, deepest.bit_length()):]
                return state
            # every open chain consists of open rows only, so one that has
            # covered more links than there are open rows must repeat a row
            extended = True
            limit = n_open
            parts, moving_rows = [state.where(~active())], state.where(active())
        everyone = _union_all(parts + [moving_rows])
        stepped = _step(moving_rows.where(active()), everyone, with_chain, max_links)
        if first:
            stepped = moving_rows.where(~active()).unionByName(stepped)
            first = False
        stepped, n_moving, n_open, deep = _cut_and_count(stepped, active())
        deepest = max(deepest, deep)
        if jumps is not None:
            jumps.append(_jump_table(stepped, 1 << len(jumps)))
        parts.append(stepped.where(~active()))
        moving_rows = stepped.where(active())


def _jump_table(state: DataFrame, distance: int) -> DataFrame:
    """People whose pointer lies exactly ``distance`` links up, with that ancestor."""
    return state.where(F.col("dist") == F.lit(distance)).select(
        "person_id", F.col("ptr").alias("ancestor_id"))


def lift(df: DataFrame, id_col: str, steps_col: str, jumps: list, out_col: str) -> DataFrame:
    """Add ``out_col``: the id ``steps_col`` links above ``id_col`` (binary lifting).

    Rows with a positive step count go through one left equi-join per jump
    table, moving up where the matching bit of the step count is set; the
    other rows bypass the joins.  Null when the chain is shorter than the
    step count.
    """
    steps = F.col(steps_col)
    moving = df.where(steps > 0).withColumn(out_col, F.col(id_col))
    staying = df.where(steps.isNull() | (steps <= 0)).withColumn(out_col, F.col(id_col))
    for k, table in enumerate(jumps):
        bit = F.shiftright(steps, k).bitwiseAND(F.lit(1)) == F.lit(1)
        step = table.select(F.col("person_id").alias("_from"), F.col("ancestor_id").alias("_to"))
        moving = (moving.join(step, (F.col(out_col) == F.col("_from")) & bit, "left")
                  .withColumn(out_col, F.when(bit, F.col("_to")).otherwise(F.col(out_col)))
                  .drop("_from", "_to"))
    too_far = steps >= F.lit(1 << len(jumps))
    moving = moving.withColumn(out_col, F.when(too_far, F.lit(None).cast("bigint")).otherwise(F.col(out_col)))
    return moving.unionByName(staying)


def _overflow(max_links: int) -> F.Column:
    return (F.col("status") == F.lit(OPEN)) | (F.col("dist") > F.lit(max_links))


def _fail_if_any(state: DataFrame, condition: F.Column, what: str) -> None:
    if not state.where(condition).isEmpty():
        raise ChainTooDeepError(what)


# --- whole-table views ---------------------------------------------------------

def lineage_roots(people: DataFrame, max_links: int = MAX_LINKS) -> DataFrame:
    """Top of every person's chain: ``person_id, top_id, depth, is_root``.

    ``top_id`` is the person when they have no mother, else a root or a
    dangling mother id; ``is_root`` tells which.  Fails on a chain longer than
    ``max_links`` or a loop.
    """
    state = resolve_chains(people, max_links)
    _fail_if_any(state, _overflow(max_links), f"a maternal chain exceeds {max_links} links or loops")
    return state.select("person_id", F.col("ptr").alias("top_id"), F.col("dist").alias("depth"),
                        (F.col("status") == F.lit(ROOT)).alias("is_root"))


def ancestor_closure(people: DataFrame, max_links: int = MAX_LINKS) -> DataFrame:
    """Every person with every maternal ancestor: ``person_id, ancestor_id, distance``.

    The end of a chain is listed even when it is a dangling mother id.  Fails
    on a chain longer than ``max_links`` or a loop.
    """
    state = resolve_chains(people, max_links, with_chain=True)
    _fail_if_any(state, _overflow(max_links), f"a maternal chain exceeds {max_links} links or loops")
    return state.select("person_id", F.posexplode("chain").alias("_pos", "ancestor_id")).select(
        "person_id", "ancestor_id", (F.col("_pos") + 1).cast("int").alias("distance"))


def _root_rows(state: DataFrame, max_links: int) -> DataFrame:
    _fail_if_any(state, (F.col("status") == F.lit(ROOT)) & (F.col("dist") > F.lit(max_links)),
                 f"a chain under a root exceeds {max_links} generations")
    return state.where(F.col("status") == F.lit(ROOT))


def root_descendants(people: DataFrame, max_links: int = MAX_LINKS,
                     state: DataFrame | None = None) -> DataFrame:
    """Everyone under each root with their depth: ``root_id, root_name, person_id, depth``.

    Roots appear at depth 0.  People under a dangling mother id, or in a loop,
    belong to no root.  Fails when a chain under a root is longer than
    ``max_links``.  ``state`` may be a result of ``resolve_chains(...,
    exhaustive=True)`` computed once and shared by several operators.
    """
    if state is None:
        state = resolve_chains(people, max_links, exhaustive=True)
    return _root_rows(state, max_links).select(
        F.col("ptr").alias("root_id"), F.col("top_name").alias("root_name"),
        "person_id", F.col("dist").alias("depth"))


def roots(people: DataFrame) -> DataFrame:
    """People with no recorded mother: ``root_id, root_name``."""
    return people.where(F.col("mother_id").isNull()).select(
        F.col("person_id").alias("root_id"), F.col("name").alias("root_name"))


def descendant_counts(people: DataFrame, max_links: int = MAX_LINKS,
                      state: DataFrame | None = None) -> DataFrame:
    """Descendants of every root over all generations: ``root_id, root_name, n_descendants``."""
    return (root_descendants(people, max_links, state)
            .groupBy("root_id", "root_name")
            .agg((F.count(F.lit(1)) - 1).alias("n_descendants")))


def generation_counts_per_root(people: DataFrame, max_links: int = MAX_LINKS,
                               state: DataFrame | None = None) -> DataFrame:
    """People per generation under each root: ``root_id, depth, n_people``."""
    return (root_descendants(people, max_links, state)
            .groupBy("root_id", "depth").agg(F.count(F.lit(1)).alias("n_people")))


def _at_greatest_depth(rows: DataFrame) -> DataFrame:
    """Rows at the greatest ``depth``; the maximum is a one-row broadcast."""
    top = rows.agg(F.max("depth").alias("_deepest"))
    return rows.join(F.broadcast(top), F.col("depth") == F.col("_deepest"), "left_semi")


def deepest_lineages(people: DataFrame, max_links: int = MAX_LINKS) -> DataFrame:
    """Root-to-person paths of the deepest generation under any root.

    ``root_id, root_name, person_id, depth, path``; ``path`` runs from the root
    down to the person (depth + 1 ids).  When no root has a child every root is
    its own one-id path.
    """
    jumps: list = []
    state = resolve_chains(people, max_links, exhaustive=True, jumps=jumps)
    deepest = _at_greatest_depth(_root_rows(state, max_links).select(
        F.col("ptr").alias("root_id"), F.col("top_name").alias("root_name"), "person_id", F.col("dist").alias("depth")))
    above = (_walk(deepest, jumps, "person_id", "ancestor_id")
             .groupBy(F.col("seed").alias("person_id"))
             .agg(F.sort_array(F.collect_list(F.struct("distance", "at")), asc=False)["at"].alias("above")))
    return deepest.join(above, "person_id", "left").select(
        "root_id", "root_name", "person_id", "depth",
        F.concat(F.coalesce("above", F.array().cast(_ID_ARRAY)), F.array("person_id")).alias("path"))


def deepest_generation_counts(people: DataFrame, max_links: int = MAX_LINKS,
                              state: DataFrame | None = None) -> DataFrame:
    """People of the deepest generation per root *name* (equal names merge)."""
    deepest = _at_greatest_depth(root_descendants(people, max_links, state))
    return deepest.groupBy("root_name").agg(F.count(F.lit(1)).alias("n_deepest"))


def top_root_by_deepest_generation(people: DataFrame, max_links: int = MAX_LINKS,
                                   state: DataFrame | None = None) -> DataFrame:
    """The root name with the most people in the deepest generation; ties to the smallest name."""
    return (deepest_generation_counts(people, max_links, state)
            .orderBy(F.col("n_deepest").desc(), F.col("root_name").asc()).limit(1))


def top_root_by_descendants(people: DataFrame, max_links: int = MAX_LINKS,
                            state: DataFrame | None = None) -> DataFrame:
    """The root with the most descendants; ties to the smallest root id."""
    return (descendant_counts(people, max_links, state)
            .orderBy(F.col("n_descendants").desc(), F.col("root_id").asc()).limit(1))


# --- questions about given people ---------------------------------------------

def _walk(seeds: DataFrame, jumps: list, here: str, there: str) -> DataFrame:
    """Everyone on the lines from ``seeds.person_id``: ``seed, at, distance``.

    ``here`` and ``there`` are the columns of the jump tables to go from and to:
    up with ``person_id, ancestor_id``, down the other way round.  Round k moves
    all found so far, at distances below 2**k, by 2**k links, so every distance
    comes up once; a round that finds nobody is the last.
    """
    start = seeds.select(F.col("person_id").alias("seed"), F.col("person_id").alias("at"), F.lit(0).alias("distance"))
    found = [start.where(F.col("seed").isNotNull()).distinct()]
    for k, table in enumerate(jumps):
        step = table.select(F.col(here).alias("_from"), F.col(there).alias("_to"))
        seen = Observation()
        moved = (_union_all(found).join(step, F.col("at") == F.col("_from"))
                 .select("seed", F.col("_to").alias("at"), (F.col("distance") + F.lit(1 << k)).alias("distance"))
                 .observe(seen, F.count(F.lit(1)).alias("rows")).checkpoint(eager=True))
        if not seen.get["rows"]:
            break
        found.append(moved)
    return _union_all(found).where(F.col("distance") > 0)


def _asked_lines(people: DataFrame, seeds: DataFrame, max_links: int, here: str, there: str, problem: str) -> DataFrame:
    """:func:`_walk` over ``people``; fails when a line goes on beyond ``max_links`` or comes back to its seed."""
    jumps: list = []
    resolve_chains(people, max_links, jumps=jumps)
    found = _walk(seeds, jumps[:(max_links + 1).bit_length()], here, there)
    _fail_if_any(found, (F.col("distance") > F.lit(max_links)) | (F.col("seed") == F.col("at")), problem)
    return found


def ancestors(people: DataFrame, seeds: DataFrame, max_links: int = MAX_LINKS) -> DataFrame:
    """Chains of the given people: ``person_id, ancestor_id, distance``.

    ``seeds`` has a ``person_id`` column.  Seeds without a row or without a
    mother give no rows.  Fails when a needed chain is too long or loops.
    """
    found = _asked_lines(people, seeds, max_links, "person_id", "ancestor_id",
                         f"a needed maternal chain exceeds {max_links} links or loops")
    return found.select(F.col("seed").alias("person_id"), F.col("at").alias("ancestor_id"), "distance")


def descendants(people: DataFrame, seeds: DataFrame, max_links: int = MAX_LINKS) -> DataFrame:
    """Everyone below the given ids: ``person_id, descendant_id, distance``.

    A seed needs no row of its own (a dangling mother id has children).  Fails
    when descent goes beyond ``max_links`` generations or loops.
    """
    found = _asked_lines(people, seeds, max_links, "ancestor_id", "person_id",
                         f"descent goes beyond {max_links} generations or loops")
    return found.select(F.col("seed").alias("person_id"), F.col("at").alias("descendant_id"), "distance")


def validate_people(people: DataFrame, max_links: int = MAX_LINKS) -> DataFrame:
    """People whose mother link is broken: ``person_id, problem``.

    ``dangling_mother``: the mother id has no row.  ``in_loop``: following
    mothers comes back to the person.  ``too_deep``: not in a loop, but the
    chain is longer than ``max_links`` or runs into a loop.
    """
    ids = people.select(F.col("person_id").alias("_id"))
    dangling = (people.where(F.col("mother_id").isNotNull())
                .join(ids, F.col("mother_id") == F.col("_id"), "left_anti")
                .select("person_id", F.lit("dangling_mother").alias("problem")))
    state = resolve_chains(people, max_links, exhaustive=True)
    still_open = state.where(F.col("status") == F.lit(OPEN))
    loop_members = still_open.select(F.col("ptr").alias("person_id")).distinct()
    in_loop = still_open.join(loop_members, "person_id", "left_semi").select(
        "person_id", F.lit("in_loop").alias("problem"))
    into_loop = still_open.join(loop_members, "person_id", "left_anti").select(
        "person_id", F.lit("too_deep").alias("problem"))
    too_long = state.where((F.col("status") != F.lit(OPEN)) & (F.col("dist") > F.lit(max_links))).select(
        "person_id", F.lit("too_deep").alias("problem"))
    return dangling.unionByName(in_loop).unionByName(into_loop).unionByName(too_long)


__all__ = [
    "ChainTooDeepError", "MAX_LINKS", "resolve_chains", "lineage_roots", "ancestor_closure",
    "root_descendants", "roots", "descendant_counts", "generation_counts_per_root",
    "deepest_lineages", "deepest_generation_counts", "top_root_by_deepest_generation",
    "top_root_by_descendants", "ancestors", "descendants", "validate_people",
]
