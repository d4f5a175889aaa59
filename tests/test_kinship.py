"""Family-register operators on a small hand-made register.

Ana's family is wide and shallow; two roots named Hana have narrow, deep
families; Pia is childless; mother 99 has no row; person 42 is named None.
"""

import gc
import time
from pathlib import Path

import pytest

from kinsight.operators import kinship as K
from kinsight.operators import lineage as L
from kinsight.sources.tables import KIN_QUESTIONS, PEOPLE
from tests.conftest import rows

REGISTER = [
    ("Ana", 1, None), ("Bea", 2, 1), ("Cleo", 3, 1), ("Dora", 4, 2), ("Eva", 5, 2),
    ("Fay", 6, 3), ("Gia", 7, 3), ("Hana", 10, None), ("Ines", 11, 10), ("Jo", 12, 11),
    ("Kim", 13, 12), ("Lia", 14, 12), ("Hana", 20, None), ("Mia", 21, 20), ("Nia", 22, 21),
    ("Ola", 23, 22), ("Pia", 30, None), ("Rae", 40, 99), ("Sol", 41, 99), ("None", 42, 40),
]

COUSIN_CASES = [
    (1, 10, None, "unknown"), (777, 888, None, "unknown"), (1, 2, None, "unknown"),
    (1, 4, False, "neither"), (777, 4, False, "neither"), (4, 5, False, "siblings"),
    (4, 4, False, "siblings"), (40, 41, False, "siblings"), (2, 11, None, "unknown"),
    (4, 6, True, "cousins"), (4, 12, False, "neither"), (2, 4, False, "neither"),
    (None, 4, False, "neither"), (None, 1, None, "unknown"),
]

ANCESTOR_CASES = [
    (2, 4, True), (10, 13, True), (99, 42, True), (4, 1, False), (4, 4, False),
    (3, 4, False), (1, 777, False), (None, 4, False), (1, 42, False),
]


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(REGISTER, PEOPLE).repartition(3)


def _questions(spark, pairs, swap=False):
    data = [(i, b if swap else a, a if swap else b, None) for i, (a, b, *_) in enumerate(pairs)]
    return spark.createDataFrame(data, KIN_QUESTIONS)


def test_classify_cousins_rules(spark, people):
    got = rows(K.classify_cousins(people, _questions(spark, COUSIN_CASES)))
    expected = sorted(((i, a, b, c, r) for i, (a, b, c, r) in enumerate(COUSIN_CASES)), key=repr)
    assert got == expected


def test_classify_cousins_is_symmetric(spark, people):
    straight = {r[0]: r[3:] for r in rows(K.classify_cousins(people, _questions(spark, COUSIN_CASES)))}
    swapped = {r[0]: r[3:] for r in rows(K.classify_cousins(people, _questions(spark, COUSIN_CASES, True)))}
    assert straight == swapped


def test_question_logged_twice_is_answered_once(spark, people):
    q = spark.createDataFrame([(7, 4, 6, None), (7, 4, 6, None)], KIN_QUESTIONS)
    assert rows(K.classify_cousins(people, q)) == [(7, 4, 6, True, "cousins")]
    assert rows(K.is_ancestor(people, q)) == [(7, 4, 6, False)]


def test_is_ancestor(spark, people):
    got = rows(K.is_ancestor(people, _questions(spark, ANCESTOR_CASES)))
    assert got == sorted(((i, a, b, e) for i, (a, b, e) in enumerate(ANCESTOR_CASES)), key=repr)


def test_kinship_answers_agree_with_parts(spark, people):
    q = _questions(spark, COUSIN_CASES + [(a, b, None, None) for a, b, _ in ANCESTOR_CASES])
    answers = {r[0]: r for r in rows(K.kinship_answers(people, q))}
    for r in rows(K.classify_cousins(people, q)):
        assert answers[r[0]][4:6] == (r[3], r[4])
    for r in rows(K.is_ancestor(people, q)):
        assert answers[r[0]][6] == r[3]
    swapped = {r[0]: r[3] for r in rows(K.is_ancestor(people, _questions(
        spark, COUSIN_CASES + [(a, b, None, None) for a, b, _ in ANCESTOR_CASES], True)))}
    for qid, row in answers.items():
        if row[1] is not None:
            assert row[7] == swapped[qid]


def test_mother_and_grandmother_of(spark, people):
    ids = spark.createDataFrame([(4,), (40,), (1,), (777,), (4,)], "person_id long")
    assert rows(K.mother_of(people, ids)) == [(1, None, True), (4, 2, True), (40, 99, True), (777, None, False)]
    assert rows(K.grandmother_of(people, ids)) == [(1, None, None), (4, 2, 1), (40, 99, None), (777, None, None)]


def test_children_of_dangling_mother(spark, people):
    ids = spark.createDataFrame([(99,), (30,), (2,)], "person_id long")
    assert rows(K.children_of(people, ids)) == [(2, 4), (2, 5), (99, 40), (99, 41)]


def test_siblings_and_cousins_of(spark, people):
    ids = spark.createDataFrame([(4,), (40,), (1,), (777,), (None,), (4,)], "person_id long")
    assert rows(K.siblings_of(people, ids)) == [(4, 5, 2), (40, 41, 99)]
    assert rows(K.cousins_of(people, ids)) == [(4, 6, 1), (4, 7, 1)]


def test_roots(people):
    assert rows(L.roots(people)) == [(1, "Ana"), (10, "Hana"), (20, "Hana"), (30, "Pia")]


def test_root_descendants(people):
    got = rows(L.root_descendants(people))
    assert len(got) == 17
    assert {r[2] for r in got}.isdisjoint({40, 41, 42})
    assert (10, "Hana", 13, 3) in got and (30, "Pia", 30, 0) in got


def test_deepest_lineages_and_counts(people):
    paths = sorted(r[4] for r in rows(L.deepest_lineages(people)))
    assert paths == [(10, 11, 12, 13), (10, 11, 12, 14), (20, 21, 22, 23)]
    assert rows(L.deepest_generation_counts(people)) == [("Hana", 3)]
    assert rows(L.top_root_by_deepest_generation(people)) == [("Hana", 3)]


def test_descendant_counts_and_top_root(people):
    assert rows(L.descendant_counts(people)) == [(1, "Ana", 6), (10, "Hana", 4), (20, "Hana", 3), (30, "Pia", 0)]
    assert rows(L.top_root_by_descendants(people)) == [(1, "Ana", 6)]


def test_generation_counts(people):
    got = {(r[0], r[1]): r[2] for r in rows(L.generation_counts_per_root(people))}
    assert got[(1, 0)] == 1 and got[(1, 1)] == 2 and got[(1, 2)] == 4
    assert sum(got.values()) == 17


def test_roots_without_children(spark):
    people = spark.createDataFrame([("Ana", 1, None), ("Pia", 30, None)], PEOPLE)
    assert rows(L.deepest_generation_counts(people)) == [("Ana", 1), ("Pia", 1)]
    assert rows(L.descendant_counts(people)) == [(1, "Ana", 0), (30, "Pia", 0)]
    assert rows(L.deepest_lineages(people)) == [(1, "Ana", 1, 0, (1,)), (30, "Pia", 30, 0, (30,))]


def test_no_roots_gives_no_rows(spark):
    people = spark.createDataFrame([("Rae", 40, 99)], PEOPLE)
    assert rows(L.top_root_by_descendants(people)) == []
    assert rows(L.top_root_by_deepest_generation(people)) == []


def test_lineage_roots(people):
    got = {r[0]: r[1:] for r in rows(L.lineage_roots(people))}
    assert got[13] == (10, 3, True)
    assert got[42] == (99, 2, False)
    assert got[1] == (1, 0, True)


def test_ancestor_closure_and_descendants_mirror(spark, people):
    closure = rows(L.ancestor_closure(people))
    assert (42, 99, 2) in closure and (13, 10, 3) in closure
    seeds = spark.createDataFrame([(10,), (99,), (None,)], "person_id long")
    down = rows(L.descendants(people, seeds))
    assert sorted((d, a, k) for a, d, k in down) == sorted(
        r for r in closure if r[1] in (10, 99))


def test_ancestors_of_seeds(spark, people):
    seeds = spark.createDataFrame([(13,), (1,), (777,), (42,)], "person_id long")
    assert rows(L.ancestors(people, seeds)) == [
        (13, 10, 3), (13, 11, 2), (13, 12, 1), (42, 40, 1), (42, 99, 2)]


@pytest.fixture(scope="module")
def looped(spark):
    # 50 and 51 are each other's mother; 52 hangs below the loop
    return spark.createDataFrame(REGISTER + [("X", 50, 51), ("Y", 51, 50), ("Z", 52, 50)], PEOPLE)


def test_loop_fails_chain_queries(spark, looped):
    seeds = spark.createDataFrame([(52,)], "person_id long")
    with pytest.raises(Exception):
        L.ancestors(looped, seeds).collect()
    with pytest.raises(L.ChainTooDeepError):
        L.lineage_roots(looped)
    q = spark.createDataFrame([(1, 50, 52, None)], KIN_QUESTIONS)
    with pytest.raises(Exception):
        K.is_ancestor(looped, q).collect()


def test_loop_outside_needed_chains_is_ignored(spark, looped):
    q = _questions(spark, ANCESTOR_CASES)
    got = rows(K.is_ancestor(looped, q))
    assert [r[3] for r in sorted(got)] == [e for _, _, e in ANCESTOR_CASES]
    assert len(rows(L.root_descendants(looped))) == 17


def test_validate_people(looped):
    got = rows(L.validate_people(looped))
    assert got == [(40, "dangling_mother"), (41, "dangling_mother"), (50, "in_loop"), (51, "in_loop"),
                   (52, "too_deep")]


def test_chain_longer_than_limit_fails(spark):
    chain = [("p0", 0, None)] + [(f"p{i}", i, i - 1) for i in range(1, 12)]
    people = spark.createDataFrame(chain, PEOPLE)
    tops = {r[0]: r[1:] for r in rows(L.lineage_roots(people, max_links=11))}
    assert tops[11] == (0, 11, True)
    with pytest.raises(L.ChainTooDeepError):
        L.root_descendants(people, max_links=10)
    with pytest.raises(L.ChainTooDeepError):
        L.ancestor_closure(people, max_links=10)
    flagged = rows(L.validate_people(people, max_links=10))
    assert flagged == [(11, "too_deep")]
    seeds = spark.createDataFrame([(0,)], "person_id long")
    with pytest.raises(Exception):
        L.descendants(people, seeds, max_links=10).collect()
    assert len(rows(L.descendants(people, seeds, max_links=11))) == 11


def test_resolver_matches_generation_walk(spark):
    # a forest built from a rule: compare pointer jumping with a plain walk
    def mother_of(i):
        if i == 1 or i % 7 == 0:
            return None
        if i % 11 == 0:
            return -i
        return (i * 37) % (i - 1) + 1

    data = [(f"n{i}", i, mother_of(i)) for i in range(1, 400)]
    people = spark.createDataFrame(data, PEOPLE)
    mother = {i: m for _, i, m in data}
    expected = {}
    for _, i, _ in data:
        d, top = 0, i
        while top in mother and mother[top] is not None:
            top, d = mother[top], d + 1
        expected[i] = (top, d, top in mother)
    got = {r[0]: r[1:] for r in rows(L.lineage_roots(people))}
    assert got == expected


@pytest.mark.parametrize("look", [lambda d: d.count(), lambda d: d.select(d.columns[1]).collect(), lambda d: d.collect()])
def test_long_chains_fail_however_they_are_read(spark, look):
    chain = [("p", i, i - 1 if i else None) for i in range(151)]
    people = spark.createDataFrame([*chain, ("q", 500, 501), ("r", 501, None)], "name string, person_id long, mother_id long")
    seed = lambda i: spark.createDataFrame([(i,)], "person_id long")
    with pytest.raises(Exception, match="exceeds 100 links"):
        look(L.ancestors(people, seed(150)))
    with pytest.raises(Exception, match="beyond 100 generations"):
        look(L.descendants(people, seed(0)))
    look(L.ancestors(people, seed(500)))
    look(L.descendants(people, seed(501)))


@pytest.mark.parametrize("length", [2, 10, 120])
def test_loops_of_any_length_fail_only_where_asked(spark, length):
    loop = [("x", 1000 + i, 1000 + (i + 1) % length) for i in range(length)]
    people = spark.createDataFrame([*REGISTER, *loop, ("below", 2000, 1000)], PEOPLE)
    seed = lambda i: spark.createDataFrame([(i,)], "person_id long")
    for inside in (1000, 2000):
        with pytest.raises(L.ChainTooDeepError):
            L.ancestors(people, seed(inside))
    with pytest.raises(L.ChainTooDeepError):
        L.descendants(people, seed(1000))
    assert L.descendants(people, seed(2000)).count() == 0
    assert rows(L.ancestors(people, seed(13))) == [(13, 10, 3), (13, 11, 2), (13, 12, 1)]
    assert len(rows(L.deepest_lineages(people))) == 3


def test_unused_checkpoints_are_deleted(spark, people):
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(folder.glob("rdd-*"))
    counts = L.descendant_counts(people)
    made = set(folder.glob("rdd-*")) - before
    assert made and counts.count() == 4
    del counts
    for _ in range(60):
        gc.collect()
        spark._jvm.System.gc()
        if not any(p.exists() for p in made):
            return
        time.sleep(0.5)
    raise AssertionError(f"{sum(p.exists() for p in made)} of {len(made)} checkpoints are left")
