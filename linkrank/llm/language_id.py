"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in segments, forwards and backwards, and gives every
byte position a probability for each language; a document's probabilities are
the mean over all its positions.  It is trained here, in numpy, by
backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import text_bytes

#: Bytes a segment of text has; the state starts anew with each.
SEGMENT_BYTES = 128
#: Segments read side by side.
SEGMENTS_AT_ONCE = 2048
#: The code that fills up short segments.
PAD = 256
#: The language of a text without letters.
UNDETERMINED = "und"


@dataclass
class Network:
    """Weights of both directions (``inputs``: per byte code, for the gates z, r and the candidate n)."""

    languages: list[str]
    inputs: list[np.ndarray] = field(default_factory=list)  # 257 x 3H each
    states: list[np.ndarray] = field(default_factory=list)  # H x 3H each
    outputs: list[np.ndarray] = field(default_factory=list)  # H x languages each
    bias: np.ndarray | None = None

    @classmethod
    def random(cls, languages: list[str], units: int, rng: np.random.Generator) -> Network:
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        net = cls(languages, bias=np.zeros(len(languages), np.float32))
        for _ in range(2):
            net.inputs.append(normal(PAD + 1, 3 * units, scale=0.3))
            net.states.append(normal(units, 3 * units, scale=units**-0.5))
            net.outputs.append(normal(units, len(languages), scale=units**-0.5))
            net._hold_on_padding(net.inputs[-1])
        return net

    @staticmethod
    def _hold_on_padding(inputs: np.ndarray) -> None:
        # an open update gate keeps the state as it is, so padding changes nothing
        inputs[PAD] = 0
        inputs[PAD, : inputs.shape[1] // 3] = 30

    def parameters(self) -> list[np.ndarray]:
        return [*self.inputs, *self.states, *self.outputs, self.bias]

    def _read(self, codes: np.ndarray, way: int, kept: list | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """The state after each position of ``codes`` (positions x segments), in reading order."""
        inputs, state_weights = self.inputs[way], self.states[way]
        units = len(state_weights)
        state = np.zeros((codes.shape[1], units), np.float32)
        for t in range(len(codes))[:: 1 - 2 * way]:
            given = inputs[codes[t]]
            own = state @ state_weights
            gates = _sigmoid(given[:, : 2 * units] + own[:, : 2 * units])
            z, r = gates[:, :units], gates[:, units:]
            new = np.tanh(given[:, 2 * units :] + r * own[:, 2 * units :])
            if kept is not None:
                kept.append((t, state, z, r, new, own[:, 2 * units :]))
            state = new + z * (state - new)
            yield t, state

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Each position's probability of each language (positions x languages x segments).

        The same steps as in training, but with one row per unit, all in
        place, and with signs and factors of the gates moved into the weights.
        """
        steps, width = codes.shape
        scores = np.zeros((steps, len(self.languages), width), np.float32)
        for way in (0, 1):
            units = len(self.states[way])
            # sigmoid(x) = 1 / (1 + exp(-x)) and tanh(x) = 2 / (1 + exp(-2x)) - 1
            factor = np.repeat(np.float32([-1, -1, -2]), units)[:, None]
            inputs, weights = np.ascontiguousarray(self.inputs[way].T * factor), np.ascontiguousarray(self.states[way].T * factor)
            outputs = np.ascontiguousarray(self.outputs[way].T)
            state = np.zeros((units, width), np.float32)
            gates, own, read = (np.empty((n, width), np.float32) for n in (3 * units, 3 * units, len(outputs)))
            new = gates[2 * units :]
            with np.errstate(over="ignore"):
                for t in range(steps)[:: 1 - 2 * way]:
                    np.take(inputs, codes[t], axis=1, out=gates, mode="clip")
                    np.dot(weights, state, out=own)
                    gates[: 2 * units] += own[: 2 * units]
                    _inverse_of_exp(gates[: 2 * units])
                    own[2 * units :] *= gates[units : 2 * units]
                    new += own[2 * units :]
                    _inverse_of_exp(new)
                    new *= 2
                    new -= 1
                    state -= new
                    state *= gates[:units]
                    state += new
                    np.dot(outputs, state, out=read)
                    scores[t] += read
        scores += self.bias[:, None]
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def gradients(self, codes: np.ndarray, wanted: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over all positions and its gradients, by backpropagation through time."""
        kept: list[list] = [[], []]
        states = [dict(self._read(codes, way, kept[way])) for way in (0, 1)]
        steps = range(len(codes))
        scores = np.stack([states[0][t] @ self.outputs[0] + states[1][t] @ self.outputs[1] + self.bias for t in steps])
        probabilities = _softmax(scores)
        real = (codes != PAD)[..., None] / max(1, (codes != PAD).sum())
        hit = np.arange(len(self.languages)) == wanted[:, None]
        loss = -float((np.log(probabilities + 1e-9) * hit * real).sum())
        error = ((probabilities - hit) * real).astype(np.float32)
        grads = [np.zeros_like(p) for p in self.parameters()]
        grads[6] = error.sum((0, 1))
        for way in (0, 1):
            units = len(self.states[way])
            weights = self.states[way]
            back = np.zeros((codes.shape[1], units), np.float32)
            for t, before, z, r, new, own in reversed(kept[way]):
                grads[4 + way] += states[way][t].T @ error[t]
                back = back + error[t] @ self.outputs[way].T
                d_new = back * (1 - z) * (1 - new * new)
                d_given = np.concatenate((back * (before - new) * z * (1 - z), d_new * own * r * (1 - r), d_new), 1)
                d_own = np.concatenate((d_given[:, : 2 * units], d_new * r), 1)
                np.add.at(grads[way], codes[t], d_given)
                grads[2 + way] += before.T @ d_own
                back = back * z + d_own @ weights.T
        return loss, grads


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


def _inverse_of_exp(x: np.ndarray) -> None:
    """``1 / (1 + exp(x))`` in place."""
    np.exp(x, out=x)
    x += 1
    np.reciprocal(x, out=x)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def train(segments: list[bytes], languages: list[str], units: int = 8, steps: int = 300, batch: int = 256, seed: int = 0) -> Network:
    """Fit a network to segments of text with known languages (Adam, falling step size)."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    net = Network.random(names, units, rng)
    longest = max((len(s) for s in segments), default=1)
    codes = np.full((len(segments), longest), PAD, np.int64)
    for i, segment in enumerate(segments):
        codes[i, : len(segment)] = np.frombuffer(segment, np.uint8)
    wanted = np.searchsorted(names, languages)
    first = [np.zeros_like(p) for p in net.parameters()]
    second = [np.zeros_like(p) for p in net.parameters()]
    for step in range(1, steps + 1 if len(names) > 1 else 1):
        some = rng.integers(0, len(segments), batch)
        _, grads = net.gradients(codes[some].T, wanted[some])
        size = 0.02 * (1 - step / (steps + 1)) + 1e-4
        for p, g, m, v in zip(net.parameters(), grads, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= size * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        for inputs in net.inputs:
            net._hold_on_padding(inputs)
    return net


def training_segments(documents: DataFrame, per_language: int = 1000, segments_each: int = 4, length: int = 64) -> DataFrame:
    """``lang, segment``: about ``per_language`` documents of each language, by a hash of their text.

    The bound keeps the training data small enough for one machine at any
    size of the corpus.  Segments lie anywhere in a text.
    """
    labelled = documents.where("lang is not null and text is not null").select("lang", F.col("text").cast("binary").alias("data"))
    shares = labelled.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    lot = F.pmod(F.xxhash64("data"), F.lit(1 << 30)) / float(1 << 30)
    spots = F.transform(
        F.sequence(F.lit(1), F.lit(segments_each)),
        lambda i: F.substring("data", (F.pmod(F.xxhash64("data", i), F.greatest(F.octet_length("data") - length, F.lit(0)) + 1) + 1).cast("int"), F.lit(length)),
    )
    # segments are cut first, so that no whole text is shuffled
    cut = labelled.select("lang", lot.alias("lot"), spots.alias("segments"))
    sample = cut.join(shares, "lang").where(F.col("lot") < F.col("share"))
    # a text that occurs very often is one of the sample once
    return sample.select("lang", F.explode("segments").alias("segment")).where(F.length("segment") > 0).distinct()


def learn_languages(documents: DataFrame, **settings: int) -> Network:
    """Train a network on the labelled rows of ``documents (text, lang)``; without any, it knows no language."""
    rows = sorted(training_segments(documents).collect())
    return train([bytes(r.segment) for r in rows], [r.lang for r in rows], **settings)


def _pooled(net: Network, column: pa.Array) -> np.ndarray:
    """Mean probabilities of the rows of a text column (rows x languages); 0 for an empty row."""
    data, offsets = text_bytes(column)
    sizes = np.diff(offsets)
    counts = -(-sizes // SEGMENT_BYTES)
    row = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[row] + place * SEGMENT_BYTES
    lengths = np.minimum(SEGMENT_BYTES, offsets[row + 1] - starts)
    sums = np.zeros((len(sizes), len(net.languages)))
    order = np.argsort(lengths, kind="stable")
    for at in range(0, len(order), SEGMENTS_AT_ONCE):
        some = order[at : at + SEGMENTS_AT_ONCE]
        steps = np.arange(int(lengths[some].max()))[:, None]
        real = steps < lengths[some]
        codes = np.where(real, data[np.minimum(starts[some] + steps, len(data) - 1)].astype(np.int64), PAD)
        np.add.at(sums, row[some], (net.probabilities(codes) * real[:, None]).sum(0).T)
    return sums / np.maximum(sizes, 1)[:, None]


def identify_languages(documents: DataFrame, net: Network) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` from the whole of each ``text``.

    ``score`` is the mean probability of the predicted language.  A null text
    or one without any letter is ``und`` with a score of 0, and so is every
    text if the network knows no language.  All columns stay; columns of those
    two names are replaced.
    """
    if not net.languages:
        return documents.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            pooled = _pooled(net, batch)
            best = pooled.argmax(1) if len(pooled) else np.zeros(0, np.int64)
            names = pa.array(net.languages, pa.string()).take(pa.array(best))
            scores = pa.array(np.clip(pooled[np.arange(len(best)), best], 0, 1).astype(np.float64))
            yield pa.StructArray.from_arrays([names, scores], ["lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    others = [c for c in documents.columns if c not in ("lang_pred", "score")]
    read = documents.select(*others, lettered.alias("__lettered"), predict("text").alias("__read"))
    pick = lambda value, name: F.when(F.col("__lettered"), F.col(f"__read.{name}")).otherwise(F.lit(value)).alias(name)
    return read.select(*others, pick(UNDETERMINED, "lang_pred"), pick(0.0, "score"))


def in_part(doc_id: Column, parts: int, part: int) -> Column:
    """Whether an id belongs to one of several equal parts of a corpus, by the CRC-32 of its text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))
