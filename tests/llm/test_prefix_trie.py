import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kinsight.llm.prefix_trie import number_turns, prefix_trie
from kinsight.llm.running import dealt, running

SCHEMA = "conv_id long, turn long, role string, text string, depth string, part int"


def brute(turns):
    convs = defaultdict(list)
    for c, turn, role, text, *_ in turns:
        if c is not None:
            convs[c].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(ts)] for c, ts in convs.items()}
    members = defaultdict(set)
    for c, ts in convs.items():
        for d in range(len(ts) + 1):
            members[tuple(ts[:d])].add(c)
    children = defaultdict(list)
    for n in members:
        if n:
            children[n[:-1]].append(n)

    def totals(n):
        own = (len(members[n]) - 1) * len(n[-1][1].encode()) if n else 0
        below = [totals(k) for k in children[n]]
        return sum(b[0] for b in below) if below else 1, own + sum(b[1] for b in below)

    out = set()
    for n, m in members.items():
        ends = ",".join(map(str, sorted(c for c in m if len(convs[c]) == len(n))))
        out.add((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *totals(n),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_turns(seed, copies):
    """Made-up conversations: shared openings, many copies of one, a long one, nulls, repeated and tied turns."""
    r = random.Random(seed)
    turns = [(c, t, r.choice(["user", "assistant", None]), r.choice(["a", "é", "", None]), "x", 1) for c in range(-30, 60) for t in range(r.randint(1, 5))]
    turns += [(c * 997, t, "user", f"hello {t}", "x", 1) for c in range(100, 100 + copies) for t in range(3)]
    turns += [(7000, t, "user", str(t % 7), "x", 1) for t in range(300)]
    turns += [(1, None, "user", "early", "x", 1), (2, 0, "user", "tied", "x", 1), (None, 0, "user", "lost", "x", 1)]
    return turns + turns[:40]


@pytest.fixture
def many_parts(spark):
    """Small ranges stay apart, as large ones do."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, "true")


@pytest.mark.parametrize(("seed", "copies"), [(1, 200), (2, 1)])
def test_matches_brute_force(spark, many_parts, seed, copies):
    turns = made_up_turns(seed, copies)
    got = prefix_trie(number_turns(spark.createDataFrame(turns, SCHEMA).repartition(5))).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == brute(turns)


def test_conversations_without_turns_end_at_the_root(spark):
    turns = number_turns(spark.createDataFrame([(5, 0, "user", "hi", "x", 1)], SCHEMA))
    ids = spark.createDataFrame([(5,), (3,), (3,), (None,)], "conv_id long")
    root, hi = sorted(map(tuple, prefix_trie(turns, ids).collect()), key=lambda r: r[1])
    assert root == (3, 0, None, 2, 1, 1, 0, hashlib.sha256(b"3").hexdigest())
    assert hi == (5, 1, 3, 1, 0, 1, 0, hashlib.sha256(b"5").hexdigest())


def test_empty_table(spark):
    assert prefix_trie(number_turns(spark.createDataFrame([], SCHEMA))).count() == 0


def test_running_totals_of_a_group_that_spans_ranges(spark, many_parts):
    rows = dealt(spark.range(1000).select((F.col("id") >= 900).cast("int").alias("g"), F.col("id").alias("n")), "g", "n")
    assert rows.where("g = 0").select("part").distinct().count() > 1
    up = running(rows, "g", ["n"], {"total": F.col("n")}).where("g = 0").select("n", "total").collect()
    down = running(rows, "g", ["n"], {"total": F.col("n")}, backwards=True).where("g = 0").select("n", "total").collect()
    assert all(t == n * (n + 1) // 2 for n, t in up)
    assert all(t == sum(range(n, 900)) for n, t in down)
