"""Visit operators against a plain-Python computation on random small logs.

The logs are generated: few users and pages (so ties are common), null and
zero dwell, and whole files delivered twice.
"""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kinsight.operators import visits as V
from kinsight.sources.tables import PAGE_VISITS
from tests.conftest import rows

line = st.tuples(st.integers(1, 4), st.integers(10, 13), st.one_of(st.none(), st.integers(0, 5)))


@st.composite
def logs(draw):
    files = draw(st.lists(st.lists(line, min_size=1, max_size=6), min_size=1, max_size=5))
    twice = draw(st.lists(st.booleans(), min_size=len(files), max_size=len(files)))
    data = []
    for f, (lines, again) in enumerate(zip(files, twice)):
        rows_ = [(u, p, d, f"f{f}", n + 1, None) for n, (u, p, d) in enumerate(lines)]
        data += rows_ + (rows_ if again else [])
    return data


def brute(data, more_than, min_users):
    lines = {(r[3], r[4]): r for r in data}
    stats = defaultdict(lambda: [0, None])
    for u, p, d, *_ in lines.values():
        s = stats[(u, p)]
        s[0] += 1
        if d is not None:
            s[1] = (s[1] or 0) + d
    user_pages = defaultdict(set)
    page_users = defaultdict(set)
    page_visits = defaultdict(int)
    for (u, p), (n, _) in stats.items():
        user_pages[u].add(p)
        page_users[p].add(u)
        page_visits[p] += n
    top_user = sorted(((-len(ps), u) for u, ps in user_pages.items()))[:1]
    best = {}
    for (u, p), (n, t) in stats.items():
        if n > more_than:
            key = (t is not None, t or 0, -p)
            if u not in best or key > best[u][0]:
                best[u] = (key, (u, p, n, t))
    kept = {p: (page_visits[p], len(us)) for p, us in page_users.items() if len(us) >= min_users}
    top_visits = max((v for v, _ in kept.values()), default=None)
    return {
        "stats": sorted(((u, p, n, t) for (u, p), (n, t) in stats.items()), key=repr),
        "top_user": [(u, -n) for n, u in top_user],
        "top_page": sorted((b[1] for b in best.values()), key=repr),
        "most_visited": sorted(((p, v, n) for p, (v, n) in kept.items() if v == top_visits), key=repr),
    }


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(logs(), st.integers(0, 2), st.integers(1, 3))
def test_visit_questions_match_brute_force(spark, data, more_than, min_users):
    visits = spark.createDataFrame(data, PAGE_VISITS)
    want = brute(data, more_than, min_users)
    stats = V.user_page_stats(visits)
    assert rows(stats) == want["stats"]
    assert rows(V.top_user_by_distinct_pages(V.distinct_pages_per_user(visits))) == want["top_user"]
    assert rows(V.top_page_per_user(stats, more_than)) == want["top_page"]
    assert rows(V.most_visited_pages(V.page_stats(visits), min_users)) == want["most_visited"]
