"""Language identification: gradients, inference and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkrank.llm import language_id as module
from linkrank.llm.language_id import PAD, Network, _pooled, identify_languages, in_part, learn_languages


def made_up_texts(rng, n):
    syllables = {"aa": ["ka", "to", "mi", "su"], "bb": ["sch", "ung", "ver", "ein"], "cc": ["é", "eau", "oi", "ç"]}
    lang = [rng.choice(list(syllables)) for _ in range(n)]
    return [(i, " ".join("".join(rng.choices(syllables[x], k=3)) for _ in range(rng.choice([3, 20, 200]))), x) for i, x in enumerate(lang)]


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = Network.random(["a", "b"], 3, rng)
    for values in (net.inputs, net.states, net.outputs):
        values[:] = [v.astype(np.float64) for v in values]
    codes, wanted = rng.integers(97, 101, (6, 5)), np.array([0, 1, 0, 1, 1])
    codes[4:, 0] = PAD
    _, grads = net.gradients(codes, wanted)
    for parameter, gradient in zip(net.parameters(), grads, strict=True):
        for at in [np.unravel_index(i, parameter.shape) for i in np.argsort(-np.abs(gradient), axis=None)[:4]]:
            kept, losses = parameter[at], []
            for step in (1e-2, -1e-2):
                parameter[at] = kept + step
                losses.append(net.gradients(codes, wanted)[0])
            parameter[at] = kept
            assert (losses[0] - losses[1]) / 2e-2 == pytest.approx(gradient[at], rel=0.05, abs=1e-4)


def test_pooling_covers_whole_texts():
    net = Network.random(["a", "b"], 4, np.random.default_rng(1))
    texts = ["x", "é" * 100, "", "some longer text " * 60]
    pooled = _pooled(net, pa.array(texts))
    for text, row in zip(texts, pooled, strict=True):
        data = np.frombuffer(text.encode(), np.uint8)
        parts = [data[i : i + module.SEGMENT_BYTES] for i in range(0, len(data), module.SEGMENT_BYTES)]
        total = sum((net.probabilities(p[:, None].astype(np.int64))[:, :, 0].sum(0) for p in parts), np.zeros(2))
        assert row == pytest.approx(total / max(1, len(data)), abs=1e-4)


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up_texts(random.Random(1), 600)
    frame = spark.createDataFrame([*rows, (None, None, None), (700, "", "aa"), (701, "12 34 !", "bb"), (702, "kato", None)], "doc_id long, text string, lang string")
    held_out = in_part(F.col("doc_id"), 4, 2)
    net = learn_languages(frame.where(~held_out), steps=60)
    got = {r.doc_id: r for r in identify_languages(frame.withColumn("score", F.lit("x")), net).collect()}
    assert len(got) == 604
    assert [got[i].lang_pred for i in (None, 700, 701)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in got.values())
    right = [got[i].lang_pred == lang for i, _, lang in rows]
    assert sum(right) / len(right) > 0.97
    assert identify_languages(frame.limit(0), net).collect() == []


def test_nothing_to_learn_from(spark):
    for rows in ([(None, "aa"), ("x", None)], []):
        frame = spark.createDataFrame(rows, "text string, lang string")
        got = identify_languages(frame, learn_languages(frame)).collect()
        assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)] * len(rows)
