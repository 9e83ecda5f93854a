"""Raking against a plain loop, and the chosen mix against its targets."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linkrank.llm.source_mix import mix_sources, raked_weights


def plain_raking(cells, targets, rounds=200):
    weight = dict.fromkeys(cells, 1.0)
    for _ in range(rounds):
        for d, goal in enumerate(targets):
            now = defaultdict(float)
            for cell, words in cells.items():
                now[cell[d]] += words * weight[cell]
            everything = sum(now.values())
            for cell in cells:
                weight[cell] *= goal[cell[d]] * everything / now[cell[d]]
    return weight


def test_weights_match_a_plain_loop(spark):
    rng = random.Random(3)
    cells = {(s, k): rng.randrange(1, 1000) for s in "abc" for k in "xyz" if (s, k) != ("a", "x")}
    targets = [{"a": 0.2, "b": 0.3, "c": 0.5}, {"x": 0.6, "y": 0.3, "z": 0.1}]
    frame = spark.createDataFrame([(*k, v) for k, v in cells.items()], "source string, lang string, words long")
    goals = {n: spark.createDataFrame(list(t.items()), "value string, share double") for n, t in zip(("source", "lang"), targets, strict=True)}
    got = {(r.source, r.lang): r.weight for r in raked_weights(frame, goals, tolerance=1e-9).collect()}
    expected = plain_raking(cells, targets)
    assert got.keys() == expected.keys()
    scale = sum(cells[c] * expected[c] for c in cells) / sum(cells[c] * got[c] for c in cells)
    for cell in cells:
        assert got[cell] * scale == pytest.approx(expected[cell], rel=1e-5)


def test_chosen_documents_meet_targets(spark):
    rows = spark.range(40_000).select(
        F.col("id").alias("doc_id"),
        F.lit("some words of made up text that make a line of prose").alias("text"),
        F.when(F.col("id") % 3 > 0, "big").otherwise("small").alias("source"),
        F.when(F.col("id") % 5 > 0, "en").otherwise("fr").alias("lang"),
        F.lit("extra").alias("weight"),
    )
    even = lambda *values: spark.createDataFrame([(v, 1 / len(values)) for v in values], "value string, share double")
    chosen = mix_sources(rows, {"source": even("big", "small"), "lang": even("en", "fr")}).where("chosen")
    for dimension in ("source", "lang"):
        counts = [r["count"] for r in chosen.groupBy(dimension).count().collect()]
        assert len(counts) == 2
        assert max(counts) / sum(counts) == pytest.approx(0.5, abs=0.02)


def test_rare_source_leaves_the_others_whole(spark):
    common = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.lit("some words of made up text that make a line of prose").alias("text"),
        F.lit("en").alias("lang"),
        F.when(F.col("id") % 4 > 0, "big").otherwise("small").alias("source"),
    )
    rare = spark.createDataFrame([(-1, "some words of made up text that make a line of prose", "en", None)], "doc_id long, text string, lang string, source string")
    got = mix_sources(common.union(rare), share=0.6)
    kept = {r.source: r.kept for r in got.groupBy("source").agg(F.avg(F.col("chosen").cast("int")).alias("kept")).collect()}
    assert kept["(none)"] == 1
    assert 0.75 * kept["big"] + 0.25 * kept["small"] == pytest.approx(0.6, abs=0.02)
    assert kept["big"] < kept["small"] < 1


def test_odd_rows(spark):
    rows = [(1, "a b", None, None), (1, "a b", None, None), (2, None, "en", "s"), (3, "", "en", "s"), (None, "c d e", "en", "s"), (5, "  ", "xx", "t")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = mix_sources(documents).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.probability <= 1 for r in got)
    assert {r.chosen for r in got if r.lang == "xx"} == {False}
    assert sorted(r.words for r in got) == [0, 0, 0, 2, 2, 3]
    assert mix_sources(documents.limit(0)).collect() == []
