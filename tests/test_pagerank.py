"""The ranking rule on hand-sized graphs, against exact values and a brute force."""

import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from linkrank.operators import graph
from linkrank.operators.pagerank import pagerank, prepare_links, rank_history, rank_step, seed_ranks
from linkrank.workspace import checkpoint_root

# name, edges, {round: {node: rank}}; nodes not listed must be absent
GOLDEN = [
    ("cycle", "ab bc ca", {1: dict(a=1, b=1, c=1), 5: dict(a=1, b=1, c=1), 10: dict(a=1, b=1, c=1)}),
    ("basic", "ab ac bc ca", {
        1: dict(a=1, b=0.575, c=1.425),
        5: dict(a=1.184689062, b=0.653492852, c=1.161818086),
        10: dict(a=1.166739176, b=0.643249412, c=1.190011412)}),
    ("dangling", "ab ba ac", {
        1: dict(a=1, b=0.575, c=0.575),
        5: dict(a=0.508248438, b=0.366005586, c=0.366005586),
        10: dict(a=0.437921765, b=0.338731488, c=0.338731488)}),
    ("source only", "sa ab ba", {1: dict(a=1.85, b=1), 5: dict(a=1.443705312, b=1), 10: dict(a=1, b=1.196874404)}),
    ("cascade", "sx xa ab ba", {
        1: dict(a=1.85, b=1, x=1), 5: dict(a=1.443705312, b=1.52200625), 10: dict(a=1.231616946, b=1.196874404)}),
    ("chain", "ab bc cd", {1: dict(b=1, c=1, d=1), 5: {}, 10: {}}),
    ("duplicate", "ab ab ac ba ca", {
        1: dict(a=1.85, b=0.716666667, c=0.433333333),
        5: dict(a=1.663324063, b=0.841117292, c=0.495558646),
        10: dict(a=1.369003652, b=1.037330899, c=0.593665449)}),
    ("self-loop", "aa ab ba", {
        1: dict(a=1.425, b=0.575), 5: dict(a=1.302381025, b=0.697618975), 10: dict(a=1.298188273, b=0.701811727)}),
]


def _edges(spark, spec):
    return spark.createDataFrame([(e[0], e[1]) for e in spec.split()], "src string, dst string")


def brute_force(edges, rounds):
    deg = {}
    for s, _ in edges:
        deg[s] = deg.get(s, 0) + 1
    ranks = {s: 1.0 for s in deg}
    for _ in range(rounds):
        sums = {}
        for s, d in edges:
            if s in ranks:
                sums[d] = sums.get(d, 0.0) + ranks[s] / deg[s]
        ranks = {v: 0.15 + 0.85 * t for v, t in sums.items()}
    return ranks


def _as_dict(df):
    return {r.node: r.rank for r in df.collect()}


@pytest.mark.parametrize("name,spec,expected", GOLDEN, ids=[g[0] for g in GOLDEN])
def test_golden_graphs(spark, name, spec, expected):
    rows = rank_history(_edges(spark, spec), 10).collect()
    for rounds, want in expected.items():
        got = {r.node: r.rank for r in rows if r.round == rounds}
        assert set(got) == set(want), (rounds, got)
        for node, value in want.items():
            assert got[node] == pytest.approx(value, abs=1e-8)


def test_final_ranks_equal_history(spark):
    spec = "ab ab ac ba ca"
    assert _as_dict(pagerank(_edges(spark, spec), 10)) == pytest.approx(
        brute_force([(e[0], e[1]) for e in spec.split()], 10), rel=1e-12
    )


@pytest.mark.parametrize("seed", range(2))
def test_matches_brute_force_on_random_multigraphs(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"n{i}" for i in range(30)] + ["", "a,b", "(x)"]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(150)]
    edges += [("hub", rnd.choice(nodes)) for _ in range(120)]  # one source far above average degree
    df = spark.createDataFrame(edges, "src string, dst string")
    want = brute_force(edges, 7)
    for kwargs in [{}, {"partitions": 3, "storage": "disk", "hot_degree": 5}, {"storage": None, "hot_degree": 1}]:
        got = _as_dict(pagerank(df, 7, **kwargs))
        assert set(got) == set(want), kwargs
        for node in want:
            assert got[node] == pytest.approx(want[node], rel=1e-12), kwargs


def test_hot_sources_are_salted_into_bounded_buckets(spark):
    edges = [("hub", f"t{i}") for i in range(400)] + [(f"t{i}", "hub") for i in range(40)]
    links = prepare_links(spark.createDataFrame(edges, "src string, dst string"), storage="memory")
    try:
        assert [r.src for r in links.hot.collect()] == ["hub"]
        assert links.out.where("buckets > 1").count() <= 2 * links.partitions
        per_bucket = links.links.where("src = 'hub'").groupBy("bucket").count().collect()
        assert len(per_bucket) > 1
        assert max(r["count"] for r in per_bucket) <= 2 * links.hot_degree
    finally:
        links.release()


def test_null_endpoints_are_not_edges(spark):
    df = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", None), (None, "b")], "src string, dst string")
    assert _as_dict(pagerank(df, 3)) == pytest.approx(dict(a=1.0, b=1.0))


def test_thirty_rounds_with_checkpoints(spark):
    spec = "ab ac bc ca cd da"
    edges = [(e[0], e[1]) for e in spec.split()]
    got = _as_dict(pagerank(_edges(spark, spec), 30, storage="memory_and_disk", checkpoint_every=4))
    want = brute_force(edges, 30)
    assert got == pytest.approx(want, rel=1e-12)


def test_thirty_rounds_leave_only_their_result(spark):
    root = Path(urlparse(checkpoint_root(spark)).path)
    before = set(root.rglob("part-*"))
    ranks = pagerank(_edges(spark, "ab ac bc ca cd da"), 30)
    left = {p.parent for p in set(root.rglob("part-*")) - before}
    assert left == {Path(urlparse(f).path).parent for f in ranks.inputFiles()}
    assert ranks.count() == 4


def test_history_has_every_round(spark):
    spec = "sx xa ab ba"
    hist = rank_history(_edges(spark, spec), 5)
    rows = hist.collect()
    for k in range(6):
        want = brute_force([(e[0], e[1]) for e in spec.split()], k)
        got = {r.node: r.rank for r in rows if r.round == k}
        assert got == pytest.approx(want, rel=1e-12)


def test_step_from_given_ranks(spark):
    edges = _edges(spark, "ab ac ba")
    ranks = spark.createDataFrame([("a", 2.0), ("z", 5.0)], "node string, rank double")
    links = prepare_links(edges)
    got = _as_dict(rank_step(links, ranks))
    assert got == pytest.approx({"b": 0.15 + 0.85, "c": 0.15 + 0.85})


def _plan_nodes(plan):
    """Every operator of a physical plan as text, without those that once filled a cache."""
    children = plan.children()
    below = [node for i in range(children.size()) for node in _plan_nodes(children.apply(i))]
    return [plan.simpleString(100), *below]


@pytest.mark.parametrize("partitions", [None, 5])
def test_a_round_moves_ranks_and_sums_but_no_links(spark, partitions):
    rnd = random.Random(3)
    edges = spark.createDataFrame(
        [(f"n{rnd.randrange(50)}", f"n{rnd.randrange(50)}") for _ in range(400)], "src string, dst string"
    )
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    links = prepare_links(edges, storage="memory_and_disk", partitions=partitions)
    try:
        ranks = links.write(rank_step(links, seed_ranks(links)))  # as between two rounds
        plan = _plan_nodes(rank_step(links, ranks)._jdf.queryExecution().executedPlan().executedPlan())
        moved = [node for node in plan if node.startswith("Exchange")]
        assert len(moved) == 2, plan
        assert re.search(r"hashpartitioning\(node#\d+, 8\)", moved[0])
        assert re.search(rf"hashpartitioning\(src#\d+, bucket#\d+, {partitions or 8}\)", moved[1])
        # cached links are joined in the order they were sorted in once
        assert sum(node.startswith("Sort ") for node in plan) == 1, plan
        assert not any("Python" in node for node in plan)
    finally:
        links.release()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_degree_and_contributions(spark):
    edges = _edges(spark, "ab ab ac ba")
    deg = {r.src: r.deg for r in graph.out_degree(edges).collect()}
    assert deg == {"a": 3, "b": 1}
    contribs = graph.contributions(edges, graph.initial_ranks(edges)).collect()
    assert sorted((r.node, round(r.contribution, 12)) for r in contribs) == sorted(
        [("b", round(1 / 3, 12)), ("b", round(1 / 3, 12)), ("c", round(1 / 3, 12)), ("a", 1.0)]
    )
    inn = {r.node: (r.n_links, r.n_sources) for r in graph.in_degree(edges).collect()}
    assert inn == {"b": (2, 1), "c": (1, 1), "a": (1, 1)}


def test_join_ranks_is_inner(spark):
    adj = graph.adjacency(_edges(spark, "ab ac ba cb"))
    ranks = spark.createDataFrame([("a", 2.0), ("z", 1.0)], "node string, rank double")
    rows = graph.join_ranks(adj, ranks).collect()
    assert [(r.src, sorted(r.dsts), r.rank) for r in rows] == [("a", ["b", "c"], 2.0)]


def test_ranking_by_number_gives_the_same_ranks(spark):
    from linkrank.operators.pagerank import pagerank, pagerank_by_number

    links = [(f"n{i}", f"n{i * i % 23}") for i in range(40)] * 2 + [("n1", "n1"), ("", "n2"), (None, "n3"), ("n4", None)]
    edges = spark.createDataFrame(links, "src string, dst string")
    want = {r.node: r.rank for r in pagerank(edges, 4).collect()}
    got = {r.node: r.rank for r in pagerank_by_number(edges, 4).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[node] - want[node]) < 1e-12 * want[node] for node in want)
