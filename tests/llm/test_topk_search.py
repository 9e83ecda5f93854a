"""Top-k search against scoring every pair."""

import math
import random

import pytest
from pyspark.sql import functions as F

from linkrank.llm import topk_search as module
from linkrank.llm.topk_search import top_k, whole_weights


@pytest.mark.parametrize("block", [4096, 7])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(module, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(module, "QUERY_BLOCK", block)
    rng = random.Random(5)
    rows = [(i, [rng.choice([0.0, 0.5, -0.25, rng.uniform(-1, 1)]) for _ in range(6)]) for i in range(60)]
    rows += [(60 + i, list(rows[3][1])) for i in range(15)]  # ties
    odd = [(200, None), (205, [None, 1.0]), (210, [math.nan]), (215, [math.inf, 0.0]), (None, [1.0]), (220, []), (225, [0.5])]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, score string")
    got = top_k(frame.withColumn("weights", whole_weights(F.col("embedding"))), F.col("vec_id") % 5 == 0, 10).collect()
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in [*rows, (220, []), (225, [0.5])]}
    expected = []
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_few_and_no_rows(spark):
    frame = spark.createDataFrame([(0, [1]), (1, [2]), (2, [2])], "vec_id long, weights array<long>")
    assert sorted(map(tuple, top_k(frame, F.col("vec_id") == 0).collect())) == [(0, 1, 1, 2), (0, 2, 2, 2)]
    assert top_k(frame.limit(0), F.lit(True)).collect() == []
