"""Exact duplicates against grouping whole texts in Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linkrank.llm import exact_dedup as module
from linkrank.llm.exact_dedup import exact_duplicates


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


LONG = "".join(f"{i} é " for i in range(3000))
# made-up texts: copies, texts that differ only at an end or a block border, odd rows
ROWS = [
    (1, "a"), (2, "a"), (3, "A"), (4, "a "), (5, None), (6, ""), (7, None), (None, "a"), (None, "only without an id"), (8, "x" * 4096), (9, "x" * 4097),
    (10, "x" * 8192), (11, "x" * 12288), (12, "x" * 4096), (13, LONG), (14, LONG), (15, LONG + "."), (16, "." + LONG), (17, LONG[:-1]), (18, "b"), (18, "c"),
]


@pytest.mark.parametrize("digest", [F.xxhash64, lambda c: F.xxhash64(c) % 3], ids=["digest", "clashing digest"])
@pytest.mark.parametrize("block", [16_384, 4096])
def test_matches_grouping(spark, monkeypatch, digest, block):
    monkeypatch.setattr(module, "BLOCK_BYTES", block)
    documents = spark.createDataFrame([(*r, 1) for r in ROWS], "doc_id long, text string, name int").repartition(4)
    assert sorted(map(tuple, exact_duplicates(documents, digest).collect()), key=str) == expected(ROWS)


def test_repeated_rows_stay_together(spark):
    documents = spark.createDataFrame([(1, "a"), (2, "a"), (2, "a")], "doc_id long, text string")
    assert sorted(tuple(r)[:4] for r in exact_duplicates(documents).collect()) == [(1, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True)]


def test_repeated_long_rows_are_all_returned(spark):
    rows = [(1, LONG * 3), (2, LONG * 3), (2, LONG * 3), (None, LONG), (None, LONG)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((tuple(r)[:3] for r in exact_duplicates(documents).collect()), key=str)
    assert got == [(1, 2, 3), (2, 2, 3), (2, 2, 3), (None, None, 2), (None, None, 2)]


def test_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
