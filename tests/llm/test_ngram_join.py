"""The n-gram join against a brute-force comparison of all pairs."""

import random
import re

import pytest

from linkrank.llm import ngram_join as module
from linkrank.llm.ngram_join import ngram_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, width):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    if not words:
        return set()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def brute_force(rows, width, percent):
    sets = [shingles(text, width) for _, text in rows]
    near = [[j for j, b in enumerate(sets) if j != i and a and b and 100 * len(a & b) >= percent * len(a | b)] for i, a in enumerate(sets)]
    seen, out = {}, []
    for i in range(len(rows)):
        if i in seen:
            continue
        reach, todo = {i}, [i]
        while todo:
            for j in near[todo.pop()]:
                if j not in reach:
                    reach.add(j)
                    todo.append(j)
        ids = [rows[j][0] for j in reach if rows[j][0] is not None]
        for j in reach:
            seen[j] = min(ids) if ids else None
    for i, (doc_id, _) in enumerate(rows):
        out.append((doc_id, len(sets[i]), seen[i], len(near[i])))
    return sorted(out, key=str)


def made_up_documents(seed, n):
    """Made-up texts: chains of near copies, exact copies, a passage many share, odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = [rng.choice(vocabulary) for _ in range(25)]
    texts = []
    for _ in range(n):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 4, 12, 60, 150]))]
        if rng.random() < 0.4:
            words = passage + words
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 0, 1, 5])):
            words = list(words)
            for _ in range(rng.choice([0, 1, 2, 5])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("\n ".join(words).upper() if rng.random() < 0.2 else " ".join(words))
    texts += [None, "", " \n\t ", "one", "ONE", "one two", "é É", "  x"]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 90, 128), (5, 80, 128), (3, 90, 4), (3, 60, 7)])
def test_matches_brute_force(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(module, "BLOCK_SETS", block)
    rows = made_up_documents(width * percent, 60)
    rows += [(rows[0][0], rows[0][1]), (None, rows[1][1]), (None, "no one else has this text"), (3, "an id twice")]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")
    got = ngram_join(documents, width, percent).select("doc_id", "n_shingles", "component_id", "n_links").collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, width, percent)


def test_chain_links_through_its_middle(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words[:i] + ["changed"] + words[i + 1 :]) for i in range(5, 95, 10)] + [" ".join(words)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = ngram_join(documents, 3, 92).collect()
    assert {r.component_id for r in rows} == {0}
    assert {r.n_links for r in rows} == {1, 9}


def test_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join(documents).collect() == []
