"""Find credentials in texts, with a random forest that removes false positives.

Any long run of key-like characters is a candidate, and so is any value of six
characters or more after a credential's name.  A forest of decision
trees, trained from labelled findings, then judges each by its length, the
transitions between its characters, how much of it dictionary words cover,
whether it looks like a path, an address or a key of a known service, and the
words beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Runs of at least 16 characters of keys, hashes and tokens.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.@:~-]{16,}")
#: A credential's name and what assigns a value to it, or the word that leads a bearer token; in Python and in Spark.
NAME = (
    r"(?:(?:[Tt][Oo][Kk][Ee][Nn]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Pp][Aa][Ss][Ss](?:[Ww][Oo][Rr][Dd]|[Ww][Dd]|[Pp][Hh][Rr][Aa][Ss][Ee])|[Pp][Ww][Dd]|[Kk][Ee][Yy]"
    r"|[Cc][Rr][Ee][Dd][Ee][Nn][Tt][Ii][Aa][Ll][Ss]?|[Aa][Uu][Tt][Hh](?:[Oo][Rr][Ii][Zz][Aa][Tt][Ii][Oo][Nn])?)(?:[_-][A-Za-z0-9_-]{0,24})?"
    r"(?:\\?[\"'`])?\s{0,4}(?::=|=>|[=:])\s{0,4}(?:(?:[Bb]earer|[Bb]asic|[Tt]oken)\s{1,4})?|\b(?:[Bb]earer|BEARER)\s{1,4})"
)
#: A value after such a name, up to the closing quote if it is quoted.
NAMED = re.compile(NAME + r"""(?:\\?["'`]([^\s"'`\\]{6,})|([^\s"'`<>,;&(){}\[\]\\]{6,}))""")
#: Keys that tell by their form what they are: ids of cloud keys, and tokens of code hosts, chat and payment services.
KNOWN_KEY = re.compile(r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})(?![A-Za-z0-9])")
#: Characters kept on each side of a candidate.
NEIGHBOUR_CHARS = 32
#: Words that name a credential.
CREDENTIAL_WORDS = frozenset("api apikey auth authorization bearer credential credentials key passphrase passwd password private pwd secret signature token".split())
FEATURES = (
    "length", "digits", "upper", "kinds", "transitions", "distinct", "entropy", "dictionary", "slashes", "dots", "at", "scheme", "hex",
    "named", "assigned", "quoted", "known",
)


def found_spans(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every candidate in a text, in order; a name before a value is no part of it."""
    at = 0
    for named in NAMED.finditer(text):
        yield from (m.span() for m in CANDIDATE.finditer(text, at, named.start()))
        yield named.span(named.lastindex)
        at = named.end()
    yield from (m.span() for m in CANDIDATE.finditer(text, at))


def features(candidate: str, before: str, after: str, dictionary: frozenset[str]) -> list[float]:
    """The values of :data:`FEATURES` for a candidate and the text on both its sides."""
    n = len(candidate)
    kind = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s" for c in candidate]
    shares = np.unique(list(candidate), return_counts=True)[1] / n
    covered = sum(len(w) for w in re.findall(r"[a-z]{3,}", candidate.lower()) if w in dictionary)
    near = re.findall(r"[a-z]+", before.lower())[-3:]
    return [
        n,
        kind.count("d") / n,
        kind.count("u") / n,
        len(set(kind)),
        sum(a != b for a, b in zip(kind, kind[1:], strict=False)) / (n - 1 or 1),
        len(shares) / n,
        float(-(shares * np.log2(shares)).sum()),
        covered / n,
        candidate.count("/") / n,
        candidate.count(".") / n,
        "@" in candidate,
        "://" in candidate,
        bool(re.fullmatch(r"[0-9a-fA-F]+", candidate)),
        not CREDENTIAL_WORDS.isdisjoint(near),
        bool(re.search(r"[=:]\s*[\"'`]?$", before)),
        bool(before[-1:] in "\"'`" and before) and after[:1] == before[-1:],
        bool(KNOWN_KEY.search(candidate)),
    ]


@dataclass
class Forest:
    """Decision trees; a node is ``(feature, threshold, left, right)`` and a leaf its share of secrets."""

    trees: list[list[tuple]] = field(default_factory=list)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 8, seed: int = 0) -> Forest:
        rng, forest = np.random.default_rng(seed), cls()
        for _ in range(trees):
            nodes: list[tuple] = []
            _grow(nodes, x, y, rng.integers(0, len(y), len(y)), depth, rng)
            forest.trees.append(nodes)
        return forest

    def shares(self, x: np.ndarray) -> np.ndarray:
        """Mean share of secrets over the trees, for each row of ``x``."""
        total = np.zeros(len(x))
        for nodes in self.trees:
            at = np.zeros(len(x), np.int64)
            feature, threshold, left, right, share = map(np.array, zip(*nodes, strict=True))
            while (feature[at] >= 0).any():
                low = x[np.arange(len(x)), np.maximum(feature[at], 0)] <= threshold[at]
                at = np.where(feature[at] < 0, at, np.where(low, left[at], right[at]))
            total += share[at]
        return total / max(1, len(self.trees))


def _grow(nodes: list[tuple], x: np.ndarray, y: np.ndarray, rows: np.ndarray, depth: int, rng: np.random.Generator) -> int:
    """Add the tree for ``rows`` to ``nodes``; splits are the best (by Gini impurity) of a few random features."""
    here, share = len(nodes), float(y[rows].mean())
    nodes.append((-1, 0.0, 0, 0, share))
    if depth == 0 or share in (0.0, 1.0) or len(rows) < 4:
        return here
    best: tuple[float, int, float] | None = None
    for f in rng.choice(x.shape[1], int(x.shape[1] ** 0.5), replace=False):
        order = rows[np.argsort(x[rows, f], kind="stable")]
        values, hits = x[order, f], np.cumsum(y[order])
        cuts = np.flatnonzero(values[1:] > values[:-1])
        if len(cuts):
            left, all_hits = cuts + 1.0, hits[-1]
            right = len(rows) - left
            impurity = hits[cuts] * (1 - hits[cuts] / left) + (all_hits - hits[cuts]) * (1 - (all_hits - hits[cuts]) / right)
            i = int(impurity.argmin())
            if best is None or impurity[i] < best[0]:
                best = (float(impurity[i]), int(f), float(values[cuts[i]] + values[cuts[i] + 1]) / 2)
    if best:
        low = x[rows, best[1]] <= best[2]
        left_at = _grow(nodes, x, y, rows[low], depth - 1, rng)
        nodes[here] = (best[1], best[2], left_at, _grow(nodes, x, y, rows[~low], depth - 1, rng), share)
    return here


def candidates(documents: DataFrame) -> DataFrame:
    """``doc_id, start, candidate, before, after``: every key-like run and named value in every whole ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, text in enumerate(batch["text"]):
                text = text.as_py() or ""
                for a, b in found_spans(text):
                    found.append((i, a, text[a:b], text[max(0, a - NEIGHBOUR_CHARS) : a], text[b : b + NEIGHBOUR_CHARS]))
            columns = list(zip(*found, strict=True)) or [[]] * 5
            ids = batch["doc_id"].take(pa.array(columns[0], pa.int64()))
            texts = [pa.array(c, pa.string()) for c in columns[2:]]
            yield pa.RecordBatch.from_arrays([ids, pa.array(columns[1], pa.int64()), *texts], ["doc_id", "start", "candidate", "before", "after"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, start long, candidate string, before string, after string")


def learn_secrets(findings: DataFrame, dictionary: frozenset[str] = frozenset(), most: int = 20_000) -> Forest:
    """Train a forest from labelled ``findings (candidate, before, after, is_secret)``.

    About ``most`` different findings of each label are used, picked by a hash
    of the whole row, so that they fit one machine.  Rows with a null are left
    out.  Where all labels are equal, the forest says the same of everything;
    without any, nothing is a secret to it.
    """
    columns = ["candidate", "before", "after", "is_secret"]
    known = findings.select(columns).dropna().distinct()
    shares = known.groupBy("is_secret").agg((F.lit(float(most)) / F.count("*")).alias("share"))
    lot = F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)
    rows = sorted(known.join(shares, "is_secret").where(lot < F.col("share")).drop("share").collect())
    if not rows:
        return Forest()
    x = np.array([features(r.candidate, r.before, r.after, dictionary) for r in rows], float)
    return Forest.fit(x, np.array([r.is_secret for r in rows], float))


def scan_secrets(documents: DataFrame, forest: Forest, dictionary: frozenset[str] = frozenset(), least: float = 0.5) -> DataFrame:
    """The secrets in ``documents (doc_id, text)``, without what the forest takes for false positives.

    Returns one row per finding: ``doc_id``, ``start`` and ``length`` in code
    points, ``secret``, and ``score``, the forest's share of at least
    ``least``.  Null and empty texts have no findings; repeated rows repeat
    theirs.  Other columns are ignored.
    """
    return judge_findings(candidates(documents), forest, dictionary, least)


def judge_findings(findings: DataFrame, forest: Forest, dictionary: frozenset[str] = frozenset(), least: float = 0.5) -> DataFrame:
    """The secrets among :func:`candidates`, as :func:`scan_secrets` returns them."""

    @F.arrow_udf("double")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            rows = zip(*(c.to_pylist() for c in columns), strict=True)
            x = np.array([features(*r, dictionary) for r in rows], float).reshape(-1, len(FEATURES))
            yield pa.array(forest.shares(x))

    judged = findings.withColumn("score", judge("candidate", "before", "after")).where(F.col("score") >= least)
    return judged.select("doc_id", "start", F.length("candidate").alias("length"), F.col("candidate").cast(StringType()).alias("secret"), "score")


def common_words(documents: DataFrame, most: int = 20_000) -> frozenset[str]:
    """The ``most`` frequent lower-case words of three letters or more, as a dictionary for the features."""
    words = documents.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![a-z])[a-z]{3,}(?![a-z])"), F.lit(0))).alias("word"))
    return frozenset(r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).collect())
