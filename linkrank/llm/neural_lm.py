"""A log-bilinear language model, trained by noise-contrastive estimation.

The model predicts the next word's *class*: each of the most frequent words is
a class of its own, all others share one, within which a word has its smoothed
share of the counts.  Its context is the two nearest frequent words before it,
which tell the language and the phrase.  A context's vector is the sum of its
words' vectors; its product with all class vectors, normalised over all
classes, gives the log-probabilities.

Every training document takes part: word counts cover all, and each partition
trains on all its tokens, after which the partitions' weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import hashed_words, mix
from linkrank.workspace import scratch_path

#: The token that ends every text.
END = int(mix(np.array([1], np.uint64)).view(np.int64)[0])
#: Words with a class of their own, and words whose counts every task holds (a few MB).
CLASSES, COMMON_WORDS = 512, 200_000
#: Length of word vectors, noise classes per batch, noise samples per token that they stand for.
VECTOR, NOISE, NOISE_RATE = 16, 32, 8.0
SMOOTHING = 0.1
#: First step size; tokens that a batch of texts is worth at least, by going over them again, but not more often than this.
STEP, LEAST_LEARNED, MOST_PASSES = 0.03, 1_500_000, 10


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows as ``first_row, tokens, counts``, each row closed by END."""
    for first, _, words, counts in hashed_words(column):
        yield first, np.insert(words.view(np.int64), np.cumsum(counts), END), counts + 1


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, n``: how often each token (by hash) occurs in all of ``documents (text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [t for _, t, _ in _tokens(batch["text"])]
            words, n = np.unique(np.concatenate(runs), return_counts=True) if runs else (np.zeros(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

    return documents.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def contexts(classes: np.ndarray, counts: np.ndarray, other: int) -> tuple[np.ndarray, np.ndarray]:
    """For each token the nearest and second nearest class before it in its row, skipping ``other``.

    ``other + 1`` stands for the start of the row.
    """
    place = np.arange(len(classes))
    start = np.repeat(np.cumsum(counts) - counts, counts)
    own = np.flatnonzero(classes != other)
    before = np.searchsorted(own, place)  # how many frequent words lie before each token

    def nth(back: int) -> np.ndarray:
        at = own[np.maximum(before - back, 0)] if len(own) else place
        return np.where((before >= back) & (at >= start), classes[at] if len(own) else 0, other + 1)

    return nth(1), nth(2)


@dataclass
class LogBilinear:
    """Vectors of context words (nearest, second nearest) and of classes, and the classes' biases."""

    near: np.ndarray
    far: np.ndarray
    targets: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, class_counts: np.ndarray, seed: int = 0) -> LogBilinear:
        """Starts as the unigram model."""
        rng = np.random.default_rng(seed)
        k = len(class_counts)
        vectors = [rng.normal(0, 0.1, (n, VECTOR)).astype(np.float32) for n in (k + 1, k + 1, k)]
        return cls(*vectors, np.log((class_counts + 1) / (class_counts + 1).sum()).astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in (self.near, self.far, self.targets, self.bias)])

    @classmethod
    def from_flat(cls, flat: np.ndarray, k: int) -> LogBilinear:
        near, far, targets, bias = np.split(flat.astype(np.float32), np.cumsum([(k + 1) * VECTOR, (k + 1) * VECTOR, k * VECTOR]))
        return cls(near.reshape(-1, VECTOR), far.reshape(-1, VECTOR), targets.reshape(-1, VECTOR), bias)

    def log_probabilities(self, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Normalised natural log-probabilities of all classes for each context."""
        scores = (self.near[near] + self.far[far]) @ self.targets.T + self.bias
        scores -= scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))

    def learn(self, near: np.ndarray, far: np.ndarray, target: np.ndarray, noise: np.ndarray, rng: np.random.Generator) -> None:
        """Learn from all tokens, given their contexts and classes, in random order.

        Each is told from noise drawn from the classes' shares ``noise``; the
        noise classes of a batch are shared, so their scores are one product.
        Few tokens are gone over several times.
        """
        parameters = (self.near, self.far, self.targets, self.bias)
        squares = [np.full(p.shape, 1e-8, np.float32) for p in parameters]
        log_noise = np.log(noise * NOISE_RATE).astype(np.float32)
        batch = int(np.clip(len(target) // 100, 100, 4096))
        passes = int(np.clip(LEAST_LEARNED // max(1, len(target)), 1, MOST_PASSES))
        order = np.concatenate([rng.permutation(len(target)) for _ in range(passes)])
        draws = rng.choice(len(noise), (len(order) // batch + 1, NOISE), p=noise)
        for at, drawn in zip(range(0, len(order), batch), draws, strict=False):
            some = order[at : at + batch]
            a, b, t = near[some], far[some], target[some]
            hidden = self.near[a] + self.far[b]
            real = (hidden * self.targets[t]).sum(1) + self.bias[t] - log_noise[t]
            false = hidden @ self.targets[drawn].T + self.bias[drawn] - log_noise[drawn]
            up, down = _sigmoid(-real)[:, None], _sigmoid(false) * np.float32(NOISE_RATE / NOISE)
            d_hidden = up * self.targets[t] - down @ self.targets[drawn]
            d_targets = _summed(t, up * hidden, len(self.targets))
            np.subtract.at(d_targets, drawn, down.T @ hidden)
            d_bias = np.bincount(t, up[:, 0], len(self.bias)) - np.bincount(drawn, down.sum(0), len(self.bias))
            grads = (_summed(a, d_hidden, len(self.near)), _summed(b, d_hidden, len(self.far)), d_targets, d_bias)
            size = STEP * (1 - at / len(order))
            for p, g, s in zip(parameters, grads, squares, strict=True):
                g = (g / len(some)).astype(np.float32)
                s += g * g
                p += size * g / np.sqrt(s)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.reciprocal(np.exp(-x) + np.float32(1))


def _summed(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(rows, values[:, i], n) for i in range(values.shape[1])], 1)


@dataclass
class Counts:
    """What the training documents hold: totals, and the common words' counts by hash."""

    words: np.ndarray  # sorted hashes of common words
    n: np.ndarray
    classes: np.ndarray  # their classes, ``other`` for most
    class_counts: np.ndarray
    tokens: int
    distinct: int

    @property
    def other(self) -> int:
        return len(self.class_counts) - 1

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1 if not common) and class of each token."""
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        common = self.words[at] == tokens
        return np.where(common, self.n[at], -1), np.where(common, self.classes[at], self.other)


def _common_counts(counts: DataFrame) -> Counts:
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("words")).first()
    # the count from which on words are common: a power of two that keeps them within the bound
    sizes = {r.size: r["count"] for r in counts.groupBy(F.floor(F.log2("n")).alias("size")).count().collect()}
    least, held = max(sizes, default=0) + 1, 0
    while least and held + sizes.get(least - 1, 0) <= COMMON_WORDS:
        least -= 1
        held += sizes.get(least, 0)
    rows = sorted(counts.where(F.col("n") >= 2**least).collect())
    words, n = np.array([r.word for r in rows] or [END], np.int64), np.array([r.n for r in rows] or [0], np.int64)
    frequent = np.lexsort((words, -n))[:CLASSES]
    classes = np.full(len(words), len(frequent))
    classes[frequent] = np.arange(len(frequent))
    class_counts = np.append(n[frequent], (total.n or 0) - n[frequent].sum())
    return Counts(words, n, classes, class_counts, total.n or 0, total.words)


def train_model(documents: DataFrame, counts: Counts) -> LogBilinear:
    """The average of models trained on each partition of ``documents (text)``."""
    k = len(counts.class_counts)
    noise = (counts.class_counts + 1) / (counts.class_counts + 1).sum()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rng, seen = LogBilinear.fresh(counts.class_counts), np.random.default_rng(1), 0
        for batch in batches:
            found = []
            for _, tokens, sizes in _tokens(batch["text"]):
                _, target = counts.look_up(tokens)
                found.append((*contexts(target, sizes, counts.other), target))
            if found:
                near, far, target = (np.concatenate(c).astype(np.int32) for c in zip(*found, strict=True))
                model.learn(near, far, target, noise, rng)
                seen += len(target)
        if seen:
            flat = model.flat()
            columns = [pa.array(np.arange(len(flat))), pa.array(flat * float(seen), pa.float64()), pa.array(np.full(len(flat), seen))]
            yield pa.RecordBatch.from_arrays(columns, ["place", "value", "seen"])

    weights = documents.select("text").mapInArrow(run, "place long, value double, seen long")
    rows = weights.groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).collect()
    if not rows:
        return LogBilinear.fresh(counts.class_counts)
    flat = np.zeros(len(rows))
    flat[[r.place for r in rows]] = [r.value for r in rows]
    return LogBilinear.from_flat(flat, k)


def _log10_smoothed(n: np.ndarray) -> np.ndarray:
    return np.log10(n + SMOOTHING)


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of all whole texts, learning from the rows that are not ``held_out``.

    ``documents`` has ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (those that occur in training), ``train_tokens``, ``base_score`` (smoothed
    unigram model) and ``score`` (this model).  A null text is an empty one,
    just an end.  Rows may lack or repeat an id.  Other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    path = scratch_path(spark, "word-counts")
    word_counts(documents.where("not held_out")).write.parquet(path)
    all_counts = spark.read.parquet(path)
    counts = _common_counts(all_counts)
    model = train_model(documents.where("not held_out"), counts)
    others = counts.class_counts[-1] + SMOOTHING * (counts.distinct - min(len(counts.words), counts.other) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_rows = len(batch)
            sums = np.zeros((4, n_rows))  # tokens, known ones, log counts of common words, log-probabilities
            rare: list[np.ndarray] = []
            for first, tokens, sizes in _tokens(batch["text"]):
                row = np.repeat(np.arange(first, first + len(sizes)), sizes)
                n, classes = counts.look_up(tokens)
                near, far = contexts(classes, sizes, counts.other)
                pairs, code = np.unique(near * (counts.other + 2) + far, return_inverse=True)
                logs = np.empty(len(tokens))
                order = np.argsort(code, kind="stable")
                for at in range(0, len(pairs), 4096):
                    some = order[slice(*np.searchsorted(code[order], (at, at + 4096)))]
                    table = model.log_probabilities(*np.divmod(pairs[at : at + 4096], counts.other + 2))
                    logs[some] = table[code[some] - at, classes[some]]
                logs = logs / np.log(10) - np.where(classes == counts.other, np.log10(others), 0)
                common = n >= 0
                in_counts = np.where(common, _log10_smoothed(np.maximum(n, 0)), 0)
                logs += np.where(classes == counts.other, in_counts, 0)
                for total, values in zip(sums, (np.ones(len(row)), n > 0, in_counts, logs), strict=True):
                    total += np.bincount(row, values, n_rows)
                bounds = np.cumsum(sizes)[:-1]
                rare += np.split(np.where(common, END, tokens), bounds)
            rare = [np.append(r[r != END], END) for r in rare]  # END leads to the row's own sums
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rare)]), pa.int32()), pa.array(np.concatenate(rare) if rare else np.zeros(0, np.int64)))
            columns = [batch["doc_id"], batch["held_out"], *map(pa.array, sums), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "known", "in_counts", "logs", "rare"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.mapInArrow(run, f"doc_id {kind}, held_out boolean, n_tokens double, known double, in_counts double, logs double, rare array<long>")
    own = ["doc_id", "held_out", "n_tokens", "known", "in_counts", "logs"]
    words = scored.select(*own, F.explode("rare").alias("word"))
    # words too rare for every task to hold their counts meet them here; END only carries the row
    rare_counts = all_counts.where(~F.col("word").isin(END))
    log_n = F.when(F.col("word") != END, F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).otherwise(0.0)
    ends = F.count_if(F.col("word") == END)
    summed = (
        words.join(rare_counts, "word", "left")
        .groupBy(*own)
        .agg((F.sum(log_n) / ends).alias("rare_logs"), (F.count("n") / ends).alias("rare_known"), ends.alias("rows"))
    )
    everything = float(np.log10(counts.tokens + SMOOTHING * (counts.distinct + 1)))
    return summed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).select(
        "doc_id",
        "held_out",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.round(F.col("known") + F.col("rare_known")).cast("long").alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("in_counts") + F.col("rare_logs") - F.col("n_tokens") * everything).alias("base_score"),
        (F.col("logs") + F.col("rare_logs")).alias("score"),
    )
