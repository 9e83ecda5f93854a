"""The language model: exact base scores, a proper distribution, and a gain on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm import neural_lm as module
from linkrank.llm.neural_lm import LogBilinear, contexts, score_documents


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


@pytest.mark.parametrize("common", [200_000, 20])
def test_scores(spark, monkeypatch, common):
    monkeypatch.setattr(module, "COMMON_WORDS", common)
    monkeypatch.setattr(module, "CLASSES", 30)
    rng = random.Random(2)
    languages = [[f"{p}{i}" for i in range(60)] for p in "ab"]  # two made-up languages
    texts = [" ".join(rng.choices((words := rng.choice(languages)), [1 / (i + 1) for i in range(60)], k=rng.randrange(60))) for _ in range(600)]
    texts += [None, "", "Unseen words a0 A1", texts[3], texts[3]]
    ids = [*range(len(texts) - 2), 3, None]
    frame = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, score string")
    got = score_documents(frame, F.col("doc_id") % 5 == 2).collect()
    assert len(got) == len(texts)
    counts = Counter(t for i, text in zip(ids, texts, strict=True) if i is None or i % 5 != 2 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    by_id = {i: t for i, t in zip(ids, texts, strict=True)}
    for row in got:
        own = tokens(by_id[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own))
    held_out = [r for r in got if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_probabilities_sum_to_one_and_learn():
    rng = np.random.default_rng(0)
    target = np.tile(np.arange(4), 500)
    model = LogBilinear.fresh(np.array([500] * 4 + [0]))
    near, far = (target + 1) % 4, (target + 2) % 4
    model.learn(near, far, target, np.full(5, 0.2), rng)
    logs = model.log_probabilities(np.arange(4), (np.arange(4) + 1) % 4)
    assert np.exp(logs).sum(1) == pytest.approx(1, abs=1e-5)
    assert (np.exp(logs[np.arange(4), (np.arange(4) + 3) % 4]) > 0.5).all()


def test_contexts_stay_in_their_row():
    near, far = contexts(np.array([0, 9, 1, 2, 9, 3]), np.array([3, 3]), 9)
    assert near.tolist() == [10, 0, 0, 10, 2, 2]
    assert far.tolist() == [10, 10, 10, 10, 10, 10]


def test_no_rows(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).collect() == []
