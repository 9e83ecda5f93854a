"""Hard negatives against a brute-force version."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm.hard_negatives import hard_negatives
from linkrank.llm.hyperplane_tree import HyperplaneTree

SCHEMA = "vec_id long, label string, weights array<long>"


def brute_force(rows, anchors, positives=5, negatives=3):
    known = [r for r in rows if None not in r]
    out = []
    for anchor, label, vector in known:
        if anchor not in anchors:
            continue
        others = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, own, v in known if i != anchor)
        for s, positive, _ in [o for o in others if o[2] == label][:positives]:
            below = [o for o in others if o[2] != label and 50 * -s <= 100 * -o[0] <= 95 * -s][:negatives]
            out += [(anchor, positive, rank, i, -s, -score) for rank, (score, i, _) in enumerate(below, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [3, 30, 300])
def test_against_brute_force(spark, spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-40, 40, (6, 8))
    rows = [(i, str(rng.integers(3)), (centres[rng.integers(6)] + rng.integers(-spread, spread + 1, 8)).tolist()) for i in range(700)]
    # a third of all rows are one vector
    rows += [(i, str(i % 2), [30] * 8) for i in range(700, 1000)]
    rows += [(2000, None, [1] * 8), (2010, "1", None), (None, "1", [1] * 8), (2020, "only one of its label", [5] * 8), (2030, "2", [0] * 8)]
    vectors = spark.createDataFrame([*rows, *rows[:40]], SCHEMA).withColumn("leaf", F.lit("x")).withColumn("score", F.lit(0))
    got = hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    expected = brute_force(rows, range(0, 3000, 10))
    assert len(expected) > 300
    assert sorted(map(tuple, got)) == expected


def test_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    assert hard_negatives(spark.createDataFrame([(1, "a", [1]), (2, None, [1])], SCHEMA), F.lit(True)).collect() == []


def test_tree_leaves_out_far_subtrees_only():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20, 4))[rng.integers(0, 20, 3000)] * 50 + rng.normal(size=(3000, 4))
    tree = HyperplaneTree(vectors[:1000])
    leaves = tree.leaves(vectors)
    tree.widen(vectors, leaves)
    queries, low, high = vectors[:50], np.full(50, 3000.0), np.full(50, 3500.0)
    rows, reached = tree.reached(queries, low, high)
    pairs = set(zip(rows.tolist(), reached.tolist()))
    scores = queries @ vectors.T
    needed = {(q, int(leaves[v])) for q, v in zip(*np.nonzero((scores >= 3000) & (scores <= 3500)))}
    assert needed <= pairs
    assert len(pairs) < 50 * tree.n_leaves / 2
