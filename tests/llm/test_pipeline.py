"""Every stage of the corpus pipeline on rows with missing and repeated ids, and on none."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, score string, text_sha256 string, document string, weight string"
RNG = random.Random(4)
WORDS = ["ka" + "".join(RNG.choices("aeiou", k=4)) for _ in range(400)]
LONG = " ".join(RNG.choices(WORDS, k=200))
OTHER = " ".join(RNG.choices(WORDS, k=80))


def frame(spark, rows):
    return spark.createDataFrame([(*r, "own score", "own digest", "own", "own weight") for r in rows], SCHEMA)


def ids(spark, stage, rows):
    docs = frame(spark, rows)
    got = stage(spark, docs, "")
    assert got.schema.names == docs.schema.names
    kept = got.collect()
    assert all(r[4:] == ("own score", "own digest", "own", "own weight") for r in kept)
    return sorted(((r.doc_id, r.text) for r in kept), key=repr)


def test_language(spark):
    rows = [(1, LONG, "aa", "s"), (2, OTHER, None, None), (2, OTHER, None, None), (3, "12 34", "aa", "s"), (4, None, "aa", "s"), (None, OTHER, "aa", "s")]
    assert ids(spark, pipeline.known_language, rows) == sorted([(1, LONG), (2, OTHER), (2, OTHER), (None, OTHER)], key=repr)
    filled = pipeline.known_language(spark, frame(spark, rows), "").where("doc_id = 2")
    assert {r.lang for r in filled.collect()} == {"aa"}
    assert ids(spark, pipeline.known_language, [(1, LONG, None, "s"), (2, "5", None, "s")]) == [(1, LONG)]


def test_exact_copies(spark):
    rows = [(1, "x", None, None), (5, "x", None, None), (5, "y", None, None), (None, "x", None, None), (None, "z", None, None), (7, None, None, None), (6, "", None, None)]
    expected = [(5, "x"), (5, "y"), (None, "z"), (7, None)]
    assert ids(spark, pipeline.one_of_each_text, rows) == sorted(expected, key=repr)


def test_near_copies(spark):
    rows = [(1, LONG, None, None), (2, LONG + " end", None, None), (3, OTHER, None, None), (None, OTHER, None, None), (4, None, None, None)]
    assert ids(spark, pipeline.one_of_near_copies, rows) == sorted([(1, LONG), (3, OTHER), (None, OTHER), (4, None)], key=repr)


def test_mix_keeps_a_share_of_words(spark):
    rows = [(i, OTHER, "aa", "s") for i in range(3000)] + [(None, OTHER, None, None), (-1, None, "aa", "s")]
    kept = ids(spark, pipeline.balanced_sources, rows)
    assert len(kept) == pytest.approx(2000, abs=120)


def test_tokens(spark):
    docs = frame(spark, [(1, LONG, "aa", "s"), (1, LONG, "aa", "s"), (None, "é 漢 😀\n", None, None), (3, None, None, None)])
    got = pipeline.token_ids(spark, docs, "").collect()
    assert all(r.restored and r.n_tokens == len(r.token_ids) for r in got)
    assert sorted(r.n_tokens > 0 for r in got) == [False, True, True, True]


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES], ids=[n for n, _ in pipeline.STAGES])
def test_no_documents(spark, stage):
    assert stage(spark, frame(spark, []), "").collect() == []


def test_whole_run(spark, data_dir):
    got = pipeline.run(spark, f"{data_dir}/odd")
    assert got.where("not restored").isEmpty()
    assert 50 < got.count() < spark.read.parquet(f"{data_dir}/odd/documents.parquet").count()
    assert got.groupBy(F.col("token_ids")).count().where("count > 1").isEmpty()
