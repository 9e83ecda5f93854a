"""Pointers, distances and components against plain versions, on paths of many lengths."""

import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from linkrank.operators.bow_tie import bow_tie
from linkrank.operators.reach import follow, link_depths


def reached(links, seeds):
    depth = {s: 0 for s in seeds}
    waiting = deque(seeds)
    while waiting:
        at = waiting.popleft()
        for other in links[at]:
            if other not in depth:
                depth[other] = depth[at] + 1
                waiting.append(other)
    return depth


def plain_bow_tie(edges):
    """Components by Tarjan's algorithm, then what the greatest reaches and is reached from."""
    onward, back = defaultdict(set), defaultdict(set)
    nodes = {x for e in edges for x in e}
    for a, b in edges:
        onward[a].add(b)
        back[b].add(a)
    number, low, stack, component = {}, {}, [], {}
    for root in nodes:
        if root in number:
            continue
        work = [(root, iter(onward[root]))]
        number[root] = low[root] = len(number)
        stack.append(root)
        while work:
            at, others = work[-1]
            for other in others:
                if other not in number:
                    number[other] = low[other] = len(number)
                    stack.append(other)
                    work.append((other, iter(onward[other])))
                    break
                if other not in component:
                    low[at] = min(low[at], number[other])
            else:
                work.pop()
                if work:
                    low[work[-1][0]] = min(low[work[-1][0]], low[at])
                if low[at] == number[at]:
                    cut = stack.index(at)
                    for x in stack[cut:]:
                        component[x] = min(stack[cut:])
                    del stack[cut:]
    sizes = defaultdict(int)
    for c in component.values():
        sizes[c] += 1
    core = min(sizes, key=lambda c: (-sizes[c], c))
    after, before = reached(onward, [core]), reached(back, [core])
    region = lambda x: "core" if component[x] == core else "in" if x in before else "out" if x in after else "other"
    return sorted((x, component[x], region(x)) for x in nodes)


def chain(prefix, n, first=None, last=None):
    nodes = [*([first] if first else []), *(f"{prefix}{i:04}" for i in range(n)), *([last] if last else [])]
    return list(zip(nodes, nodes[1:]))


def random_edges(seed, n, m):
    rng = random.Random(seed)
    return [(f"n{rng.randrange(n)}", f"n{rng.randrange(n)}") for _ in range(m)]


SHAPES = {
    "sparse": random_edges(1, 60, 66),
    "denser": random_edges(2, 60, 90) + random_edges(2, 60, 30),
    "around a ring": chain("r", 300, "hub", "hub") + chain("i", 200, last="hub") + chain("o", 200, "hub") + chain("t", 150, "i0100") + [("hub", "x"), ("x", "hub")],
    "lone ring": chain("a", 40) + [("a0039", "a0000")],
    "between components": [("a", "b"), ("b", "a"), ("c", "d"), ("d", "c"), ("d", "e"), ("e", "c")] + chain("m", 50, "a", "c"),
    "self-loop only": [("x", "x")],
}
GRAPHS = {
    "all shapes": [(f"{name} {a}", f"{name} {b}") for name, edges in SHAPES.items() for a, b in edges],
    "no cycle": chain("c", 700) + chain("d", 30, "c0100"),
}


@pytest.mark.parametrize("name", GRAPHS)
def test_bow_tie(spark, name):
    edges = GRAPHS[name]
    frame = spark.createDataFrame([*edges, (None, "c0001"), ("c0001", None)], "src string, dst string")
    assert sorted(map(tuple, bow_tie(frame).collect())) == plain_bow_tie(edges)


def test_bow_tie_without_links(spark):
    assert bow_tie(spark.createDataFrame([], "src string, dst string")).collect() == []


@pytest.mark.parametrize("name", GRAPHS)
def test_link_depths(spark, name):
    edges = GRAPHS[name]
    onward = defaultdict(set)
    for a, b in edges:
        onward[a].add(b)
    seeds = [sorted({x for e in edges for x in e})[i] for i in (0, 3)]
    frame = spark.createDataFrame(edges * 2, "src string, dst string")
    got = link_depths(frame, spark.createDataFrame([(s,) for s in [*seeds, "nowhere"]], "node string")).collect()
    assert {r.node: r.depth for r in got} == reached(onward, seeds)
    assert len(got) == len({r.node for r in got})


def test_follow(spark):
    pointers = {f"p{i:03}": f"p{i + 1:03}" for i in range(500)} | {"r1": "r2", "r2": "r3", "r3": "r1", "to ring": "r2", "self": "self"}
    got = {r.node: r for r in follow(spark.createDataFrame(list(pointers.items()), "node string, next string")).collect()}
    assert len(got) == len(pointers)
    assert all((got[f"p{i:03}"].end, got[f"p{i:03}"].hops) == ("p500", 500 - i) for i in range(500))
    assert {(got[x].end, got[x].hops) for x in ("r1", "r2", "r3", "to ring", "self")} == {(None, None)}
    assert {got[x].least for x in ("r1", "r2", "r3")} == {"r1"}
    assert follow(spark.createDataFrame([], "node string, next string")).where(F.lit(True)).collect() == []


def test_bow_tie_leaves_only_links_apart_from_the_best_linked_node(spark):
    from linkrank.operators.bow_tie import apart_from_first, best_linked

    links = spark.createDataFrame([(1, 2), (2, 1), (1, 3), (3, 1), (3, 4), (4, 5), (5, 4), (6, 1), (7, 8)], "src long, dst long")
    assert best_linked(links) == 1
    assert best_linked(links.where("src = 7")) == -1
    both, after, before, neither = (True, True), (True, None), (None, True), (None, None)
    sides = [(1, *both), (2, *both), (3, *both), (4, *after), (5, *after), (6, *before), (7, *neither), (8, *neither)]
    left = apart_from_first(links, spark.createDataFrame(sides, "id long, after boolean, before boolean"))
    assert sorted(map(tuple, left.collect())) == [(4, 5), (5, 4), (7, 8)]
