"""Chain operators against a brute-force walk on random registers.

The registers are generated: mothers may be missing, point to an id without a
row, or form loops; a small link limit makes over-long chains common.
"""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kinsight.operators import lineage as L
from kinsight.sources.tables import PEOPLE
from tests.conftest import rows

LIMIT = 4
N = 14


@st.composite
def registers(draw):
    mothers = draw(st.lists(st.one_of(st.none(), st.integers(1, N), st.integers(100, 102)),
                            min_size=N, max_size=N))
    return [(f"p{i}", i, m) for i, m in zip(range(1, N + 1), mothers)]


def walk(mother, person):
    """Ids on the chain of ``person`` (at most 2N steps) and whether it ends."""
    chain, cur = [], person
    for _ in range(2 * N + 2):
        nxt = mother.get(cur)
        if cur not in mother or nxt is None:
            return chain, True
        chain.append(nxt)
        cur = nxt
    return chain, False


def expected_problems(register):
    mother = {i: m for _, i, m in register}
    out = set()
    for _, i, m in register:
        if m is not None and m not in mother:
            out.add((i, "dangling_mother"))
        chain, ends = walk(mother, i)
        if not ends and i in chain:
            out.add((i, "in_loop"))
        elif not ends or len(chain) > LIMIT:
            out.add((i, "too_deep"))
    return sorted(out, key=repr)


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(registers())
def test_validate_people_matches_walk(spark, register):
    people = spark.createDataFrame(register, PEOPLE)
    assert rows(L.validate_people(people, max_links=LIMIT)) == expected_problems(register)


@SETTINGS
@given(registers())
def test_root_descendants_matches_walk(spark, register):
    mother = {i: m for _, i, m in register}
    names = {i: n for n, i, _ in register}
    expected, too_deep = [], False
    for _, i, _ in register:
        chain, ends = walk(mother, i)
        top = chain[-1] if chain else i
        if ends and top in mother and mother[top] is None:
            too_deep |= len(chain) > LIMIT
            expected.append((top, names[top], i, len(chain)))
    people = spark.createDataFrame(register, PEOPLE)
    if too_deep:
        with pytest.raises(L.ChainTooDeepError):
            L.root_descendants(people, max_links=LIMIT)
    else:
        assert rows(L.root_descendants(people, max_links=LIMIT)) == sorted(expected, key=repr)


@SETTINGS
@given(registers())
def test_ancestor_closure_matches_walk(spark, register):
    mother = {i: m for _, i, m in register}
    people = spark.createDataFrame(register, PEOPLE)
    walks = {i: walk(mother, i) for _, i, _ in register}
    if any(not ends or len(chain) > LIMIT for chain, ends in walks.values()):
        with pytest.raises(L.ChainTooDeepError):
            L.ancestor_closure(people, max_links=LIMIT)
        return
    expected = [(i, a, k + 1) for i, (chain, _) in walks.items() for k, a in enumerate(chain)]
    assert rows(L.ancestor_closure(people, max_links=LIMIT)) == sorted(expected, key=repr)


def _brute_relation(m1, m2, g1, g2):
    if m1 is None and m2 is None:
        return None, "unknown"
    if (m1 is None and g2 is None) or (m2 is None and g1 is None):
        return None, "unknown"
    if m1 is None or m2 is None:
        return False, "neither"
    if m1 == m2:
        return False, "siblings"
    if g1 is None and g2 is None:
        return None, "unknown"
    if g1 == g2:
        return True, "cousins"
    return False, "neither"


@st.composite
def registers_and_questions(draw):
    register = draw(registers())
    ids = st.one_of(st.none(), st.integers(1, N), st.integers(100, 102), st.just(999))
    pairs = draw(st.lists(st.tuples(ids, ids), min_size=1, max_size=25))
    return register, [(i, a, b) for i, (a, b) in enumerate(pairs)]


@SETTINGS
@given(registers_and_questions())
def test_kinship_answers_match_brute_force(spark, case):
    from kinsight.operators import kinship as K
    from kinsight.sources.tables import KIN_QUESTIONS

    register, questions = case
    mother = {i: m for _, i, m in register}
    people = spark.createDataFrame(register, PEOPLE)
    q = spark.createDataFrame([(i, a, b, None) for i, a, b in questions], KIN_QUESTIONS)

    def m_of(x):
        return mother.get(x) if x is not None else None

    def g_of(x):
        m = m_of(x)
        return mother.get(m) if m is not None else None

    def usable(x):
        chain, ends = walk(mother, x)
        return ends and len(chain) <= LIMIT

    needs_failure = any((a in mother and not usable(a)) or (b in mother and not usable(b))
                        for _, a, b in questions)
    answers = K.kinship_answers(people, q, max_links=LIMIT)
    if needs_failure:
        with pytest.raises(Exception):
            answers.collect()
        return
    expected = []
    for i, a, b in questions:
        cousins, rel = _brute_relation(m_of(a), m_of(b), g_of(a), g_of(b))
        a_anc = a is not None and b in mother and a in walk(mother, b)[0]
        b_anc = b is not None and a in mother and b in walk(mother, a)[0]
        expected.append((i, a, b, None, cousins, rel, a_anc, b_anc))
    assert rows(answers) == sorted(expected, key=repr)
