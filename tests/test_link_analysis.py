"""Communities, hub scores and title repairs against plain versions on small graphs."""

import math
import random
from collections import defaultdict

import pytest
from linkrank.operators.hubs import hubs_and_authorities
from linkrank.operators.misspelt import link_repairs


def modularity(community, pairs):
    inside, total = 0, defaultdict(int)
    for a, b in pairs:
        inside += community[a] == community[b]
        total[community[a]] += 1
        total[community[b]] += 1
    return inside / len(pairs) - sum((n / (2 * len(pairs))) ** 2 for n in total.values())


def louvain(pairs):
    """The sequential method: one node after the other, until nothing improves."""
    links = defaultdict(lambda: defaultdict(int))
    for a, b in pairs:
        links[a][b] += 1
        links[b][a] += 1
    found = {n: n for n in links}
    while True:
        degree = {n: sum(to.values()) for n, to in links.items()}
        community, total = {n: n for n in links}, dict(degree)
        moved, any_moved = True, False
        while moved:
            moved = False
            for n, to in links.items():
                near = defaultdict(int)
                near[community[n]] += 0
                for other, weight in to.items():
                    if other != n:
                        near[community[other]] += weight
                own = community[n]
                total[own] -= degree[n]
                gain = {c: w - degree[n] * total[c] / (2 * len(pairs)) for c, w in near.items()}
                best = max(gain, key=gain.get)
                if gain[best] > gain[own] + 1e-9:
                    community[n], moved, any_moved = best, True, True
                total[community[n]] += degree[n]
        if not any_moved:
            return found
        found = {n: community[c] for n, c in found.items()}
        merged = defaultdict(lambda: defaultdict(int))
        for a, to in links.items():
            for b, weight in to.items():
                merged[community[a]][community[b]] += weight
        links = merged


@pytest.mark.parametrize("together", [1_000_000, 3])
def test_hubs_and_authorities(spark, together):
    rng = random.Random(together)
    edges = [(str(int(rng.paretovariate(0.7)) % 30), str(rng.randrange(40))) for _ in range(300)] + [("x", "x"), ("in", "1")]
    hub = dict.fromkeys({n for e in edges for n in e}, 1.0)
    for _ in range(4):
        authority = dict.fromkeys(hub, 0.0)
        for a, b in edges:
            authority[b] += hub[a]
        hub = dict.fromkeys(hub, 0.0)
        for a, b in edges:
            hub[a] += authority[b]
    frame = spark.createDataFrame([*edges, (None, "1")], "src string, dst string")
    got = {r.node: (r.authority, r.hub) for r in hubs_and_authorities(frame, 4, together).collect()}
    assert set(got) == set(hub)
    for at, scores in enumerate((authority, hub)):
        length = math.hypot(*scores.values())
        assert all(math.isclose(got[n][at], scores[n] / length, rel_tol=1e-9, abs_tol=1e-300) for n in got)
    assert hubs_and_authorities(frame.limit(0), 2).collect() == []


def one_edit(title, other):
    """Whether a single edit turns one title into the other."""
    if len(title) > len(other):
        title, other = other, title
    if len(title) < len(other):
        return any(other[:i] + other[i + 1 :] == title for i in range(len(other)))
    apart = [i for i in range(len(title)) if title[i] != other[i]]
    if len(apart) == 2:
        i, j = apart
        return j == i + 1 and title[i] == other[j] and title[j] == other[i]
    return len(apart) == 1


def test_link_repairs(spark):
    rng = random.Random(2)
    title = lambda: "".join(rng.choice("aab é\U0001f600") for _ in range(rng.randrange(7)))
    long_ = "ab" * 20_000
    edges = [(title(), title()) for _ in range(150)] + [(long_, "a"), ("a", long_[:777] + long_[778:]), ("a", long_ + "bb")]
    sources = {a for a, _ in edges} - {"aab"}
    edges = [e for e in edges if e[0] in sources]
    links = defaultdict(int)
    for _, b in edges:
        links[b] += 1
    expected = {}
    for target in set(links) - sources:
        near = [s for s in sources if abs(len(s) - len(target)) < 2 and one_edit(target, s)]
        if near:
            expected[target] = (links[target], len(near), min(near, key=lambda s: (-links[s], s)))
    frame = spark.createDataFrame([*edges, ("a", None)], "src string, dst string")
    got = {r.node: (r.n_links, r.n_candidates, r.suggestion) for r in link_repairs(frame).collect()}
    assert got == expected and len(got) > 10
    assert link_repairs(frame.limit(0)).collect() == []


def test_title_keys_are_two_numbers(spark):
    from linkrank.operators.misspelt import title_keys

    titles = spark.createDataFrame([(0, "abc", True), (1, "abd", False), (2, "xyz", False)], "id long, node string, article boolean")
    keys = title_keys(titles)
    assert dict(keys.dtypes) == {"id": "bigint", "article": "boolean", "first": "bigint", "second": "bigint"}
    of = {i: {(r.first, r.second) for r in keys.collect() if r.id == i} for i in range(3)}
    assert len(of[0] & of[1]) == 1 and not of[0] & of[2]
