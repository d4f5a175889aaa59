"""Merging people that a register holds twice, against a plain fixed-point search."""

import random
import unicodedata

import pytest

from kinsight.operators.lineage import ChainTooDeepError
from kinsight.operators.register_repair import dangling_mother_candidates, merge_duplicate_people, merged_people
from kinsight.sources.tables import PEOPLE
from tests.conftest import rows


def plain(name):
    return unicodedata.normalize("NFC", " ".join(name.split()).lower())


def expected(register):
    kept = {i: i for _, i, _ in register}
    while True:
        first, before = {}, dict(kept)
        for name, i, m in sorted(register, key=lambda r: r[1]):
            if m is not None and plain(name):
                kept[i] = first.setdefault((plain(name), kept.get(m, m)), i)
        if kept == before:
            return sorted((i, kept[i], kept.get(m, m)) for _, i, m in register)


@pytest.mark.parametrize("seed", range(3))
def test_merging_passes_down_the_families(spark, seed):
    r = random.Random(seed)
    # made-up names in different spellings
    names = ["Ana", " ana ", "ANA", "Bea  M", "bea m", "Zoé", "Zoé", "", "  ", "None"]
    register = [(r.choice(names), i, r.choice([None, 900, *range(max(0, i - 12), i)]) if i else None) for i in range(120)]
    people = spark.createDataFrame(register, PEOPLE).repartition(3)
    merged = merge_duplicate_people(people)
    want = expected(register)
    assert rows(merged) == sorted(want, key=repr)
    assert any(i != k for i, k, _ in want)
    table = merged_people(people, merged)
    assert rows(table.select("person_id", "mother_id")) == sorted({(i, m) for i, k, m in want if i == k}, key=repr)


def test_loops_are_refused(spark):
    with pytest.raises(ChainTooDeepError):
        merge_duplicate_people(spark.createDataFrame([("a", 1, 2), ("b", 2, 1)], PEOPLE)).count()


def test_candidates_keep_sign_and_length_and_ignore_loops(spark):
    register = [("child", 500, 123), ("below", 124, 500), ("near", 133, None), ("short", 13, None), ("zero", 23, None), ("minus", -123, None),
                ("loop", 128, 129), ("loop", 129, 128), ("far", 144, None), ("other", 7, -55), ("minus near", -56, None)]
    got = rows(dangling_mother_candidates(spark.createDataFrame(register, PEOPLE)))
    assert got == [(-55, -56, "minus near", 1), (123, 128, "loop", 1), (123, 129, "loop", 1), (123, 133, "near", 1)]
