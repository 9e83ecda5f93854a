"""Repetition in texts against a plain version."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from linkrank.llm.repetition import judge_texts


def plain_version(text, least):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n = len(words)
    windows = Counter(tuple(words[i : i + 3]) for i in range(n - 2))
    in_windows = {i + k for i in range(n - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    longest = [0] * n
    for i in range(n):
        for j in range(n):
            k = 0
            while i != j and max(i, j) + k < n and words[i + k] == words[j + k]:
                k += 1
            longest[i] = max(longest[i], k)
    covered = {i + k for i in range(n) if longest[i] >= least for k in range(longest[i])}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    greatest = max((x for x in longest if x >= least), default=0)
    return n, len(in_windows), len(covered), greatest, covered, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines))


def test_against_a_plain_version(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(120):
        words = rng.choices(["a", "A", "b", "été", "漢", "#x", "$"][: rng.choice([1, 2, 4, 7])], k=rng.randrange(90))
        texts.append("".join(w + rng.choice([" ", "  ", "\n", "\t", "\r\n", "\x0b"]) for w in words))
    texts += [None, "", "\n \n \n", "one", "  \x1c x", "same line\nsame line\nsame line", *texts[:3]]
    rows = [*enumerate(texts), (None, "no id"), (3, "id comes twice")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("x")).withColumn("found", F.lit(0))
    got = judge_texts(documents, least=4, most_covered=0.5, longest_repeat=6).collect()
    assert len(got) == len(rows)
    expected = sorted((repr(i), *plain_version(t, 4)) for i, t in rows if i is None or i != 3)
    found = []
    for r in got:
        spans = {s.start + k for s in r.repeats for k in range(s.words)}
        assert sum(s.words for s in r.repeats) == len(spans)
        found.append((repr(r.doc_id), r.n_words, r.n_repeat_words, r.n_covered, r.longest_repeat, spans, r.word_chars, r.n_symbols, r.n_dup_lines))
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed and r.n_covered <= 0.5 * r.n_words and r.longest_repeat <= 6)
    assert sorted(f for f in found if f[0] != "3") == expected


def test_long_text_of_one_word(spark):
    documents = spark.createDataFrame([(1, "again " * 300_000), (2, " ".join(map(str, range(700_000))))], "doc_id long, text string")
    repeated, plain = judge_texts(documents).orderBy("doc_id").collect()
    assert (repeated.n_words, repeated.n_covered, repeated.longest_repeat, repeated.kept) == (300_000, 300_000, 299_999, False)
    assert (plain.n_words, plain.n_covered, plain.longest_repeat, plain.kept) == (700_000, 0, 0, True)


def test_empty_table(spark):
    assert judge_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
