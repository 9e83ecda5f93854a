"""Quality rules: how much of a text repeats itself, from its suffix array.

The words of many texts are sorted as suffixes at once, by prefix doubling over
whole arrays.  Every text has an alphabet of its own, so no repeat crosses from
one text into another.  Neighbours in the sorted order share the longest common
prefixes, and these intervals give the maximal repeated runs of words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words sorted together; a longer text comes alone.
RUN_WORDS = 1 << 19
#: A run of at least so many words that occurs twice counts as repetition.
LEAST_REPEAT = 8
#: Greatest share of words inside repeated runs, and greatest run in words, of a kept text.
MOST_COVERED, LONGEST_REPEAT = 0.4, 100
WINDOW = 3
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def suffix_order(letters: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``letters`` and, by level, ranks of the first ``2 ** level`` letters.

    Suffixes whose rank is settled are not sorted again, so texts without
    repeats cost one or two passes.
    """
    n = len(letters)
    order = np.argsort(letters, kind="stable")
    first = np.concatenate(([True], np.diff(letters[order]) != 0))
    rank = np.full(n + 1, -1, np.int32)  # the last place stands for the end
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    levels, width = [rank.copy()], 1
    alone = first & np.append(first[1:], True)
    open_ = order[~alone]
    while len(open_):
        keys = rank[open_].astype(np.int64) * (n + 1) + rank[open_ + width] + 1
        by_key = np.argsort(keys, kind="stable")
        open_, keys = open_[by_key], keys[by_key]
        old = rank[open_]
        places = np.arange(len(open_))
        group = np.maximum.accumulate(np.where(np.concatenate(([True], old[1:] != old[:-1])), places, 0))
        first = np.concatenate(([True], keys[1:] != keys[:-1]))
        rank[open_] = old + np.maximum.accumulate(np.where(first, places, 0)) - group
        levels.append(rank.copy())
        open_ = open_[~(first & np.append(first[1:], True))]
        width *= 2
    order = np.empty(n, np.int64)
    order[rank[:n]] = np.arange(n)
    return order, levels


def longest_repeats(letters: np.ndarray) -> np.ndarray:
    """For every place, the length of the longest run from there that occurs elsewhere too."""
    if len(letters) < 2:
        return np.zeros(len(letters), np.int64)
    order, levels = suffix_order(letters)
    common = np.zeros(len(order) - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks = levels[level]
        common += (ranks[order[:-1] + common] == ranks[order[1:] + common]).astype(np.int64) << level
    longest = np.zeros(len(order), np.int64)
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in at least one of the spans."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def _measured(words: pa.ListArray, least: int) -> pa.StructArray:
    """Repetition in each list of words of a column."""
    counts = np.diff(words.offsets.to_numpy())
    n = int(counts.sum())
    ids = words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    rows = np.repeat(np.arange(len(counts)), counts)
    longest = longest_repeats(rows * (n + 1) + ids)
    windows = np.flatnonzero(longest >= WINDOW)
    in_windows = covered(windows, np.full(len(windows), WINDOW), n)
    # a run is maximal unless the one that starts a word earlier reaches as far
    maximal = longest >= least
    maximal[1:] &= longest[:-1] != longest[1:] + 1
    starts = np.flatnonzero(maximal)
    repeated = covered(starts, longest[starts], n)
    # runs of repeated words, cut where a new text begins
    begins = np.zeros(n, bool)
    begins[np.cumsum(counts)[:-1][np.cumsum(counts)[:-1] < n]] = True
    before = np.concatenate(([False], repeated[:-1]))
    after = np.concatenate((repeated[1:], [False]))
    opens = np.flatnonzero(repeated & (~before | begins))
    closes = np.flatnonzero(repeated & (~after | np.append(begins[1:], True)))
    offsets = np.concatenate(([0], np.cumsum(counts)))
    spans = pa.StructArray.from_arrays(
        [pa.array(opens - offsets[rows[opens]], pa.int64()), pa.array(closes - opens + 1, pa.int64())], ["start", "words"]
    )
    total = lambda mask: np.bincount(rows[mask], minlength=len(counts))
    greatest = np.zeros(len(counts), np.int64)
    np.maximum.at(greatest, rows[starts], longest[starts])
    columns = {
        "n_words": pa.array(counts, pa.int64()),
        "n_repeat_words": pa.array(total(in_windows), pa.int64()),
        "n_covered": pa.array(total(repeated), pa.int64()),
        "longest_repeat": pa.array(greatest, pa.int64()),
        "repeats": pa.ListArray.from_arrays(pa.array(np.searchsorted(opens, offsets), pa.int32()), spans),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _split(texts: pa.Array) -> pa.ListArray:
    words = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    flat = words.flatten()
    filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    kept = np.concatenate(([0], np.cumsum(filled)))[words.offsets.to_numpy() - words.offsets[0].as_py()]
    return pa.ListArray.from_arrays(pa.array(kept, pa.int32()), flat.filter(pa.array(filled)))


def repetition(least: int = LEAST_REPEAT) -> Callable[[Column], Column]:
    """A function from a text column to its repetition.

    The result has ``n_words``, ``n_repeat_words`` (words in three-word windows
    found twice or more), ``n_covered`` (words in repeated runs of at least
    ``least`` words), ``longest_repeat`` and the runs themselves as
    ``repeats`` (``start`` and length in ``words``, overlapping ones united).
    Null counts as an empty text.
    """

    @F.arrow_udf("n_words long, n_repeat_words long, n_covered long, longest_repeat long, repeats array<struct<start: long, words: long>>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // (RUN_WORDS * 4)
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(batch)]
            parts = [_measured(_split(batch[a:b]), least) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a]
            yield pa.concat_arrays(parts) if parts else _measured(_split(batch), least)

    return measure


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def judge_texts(
    documents: DataFrame, least: int = LEAST_REPEAT, most_covered: float = MOST_COVERED, longest_repeat: int = LONGEST_REPEAT
) -> DataFrame:
    """Quality figures of every document and whether it is kept.

    Adds to ``doc_id`` the figures of :func:`repetition`, ``word_chars`` (code
    points in words), ``n_symbols`` (characters of ``#*$%&|<>``) and
    ``n_dup_lines`` (lines with a word that equal an earlier line).
    ``base_failed`` marks texts of under 50 words or with more than half of
    them in repeated three-word windows.  Others are ``kept`` if repeated runs
    cover at most ``most_covered`` of their words and none is longer than
    ``longest_repeat``.  One row per input row; a null text counts as empty and
    fails, and other columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: _without(line, SPACES) > 0)
    return (
        documents.select(
            "doc_id",
            _without(text, SPACES).cast("long").alias("word_chars"),
            (F.length(text) - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repetition(least)("text").alias("found"),
        )
        .select("doc_id", "found.*", "word_chars", "n_symbols", "n_dup_lines")
        .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_covered") <= most_covered * F.col("n_words")) & (F.col("longest_repeat") <= longest_repeat))
    )
