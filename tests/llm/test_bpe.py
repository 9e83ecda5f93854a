"""BPE encoding and decoding against the tokenizers library."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkrank.llm.bpe import Encoder, Vocabulary, decode_bpe, encode_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "a", "aaaaaaaa", "  two  spaces ", "don't we'll I'D", "\n\n\t x\r\n", "<|endoftext|>", "a<|endoftext|> b<|endoftext|>",
       "<|endoftext", "naïve café 北京 🙂🙂", "x\u0085y z ", "\x1c\x1d a\x00b", "12345 6,789.00", "é �", "hahahahahaha hahaha"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def encoder():
    with open(PATH, encoding="utf-8") as f:
        return Encoder(Vocabulary(f.read()))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.characters(codec="utf-8"), st.sampled_from("aab' \n\tthe<|endoftext|>")), max_size=60), max_size=5))
def test_ids_match_the_library(library, encoder, texts):
    ids, counts = encoder.encode(texts)
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert counts == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_every_character_splits_alike(library, encoder):
    """One character of the whole range between two others, to compare the classes of characters."""
    wrong = []
    for start in range(0, 0x110000, 0x1000):
        texts = [f"a {chr(c)}b{chr(c)}1" for c in range(start, start + 0x1000) if not 0xD800 <= c < 0xE000]
        ids, counts = encoder.encode(texts)
        at = 0
        for text, count, expected in zip(texts, counts, library.encode_batch(texts, add_special_tokens=False), strict=True):
            if ids[at : at + count].tolist() != expected.ids:
                wrong.append(hex(ord(text[2])))
            at += count
    assert not wrong, (len(wrong), wrong[:20])


def test_columns(spark, library):
    with open(PATH, encoding="utf-8") as f:
        source = f.read()
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(["the ", "er", "ing ", "é", "\n"]) for _ in range(n)) for n in (10, 1000, 50_000)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = frame.withColumn("ids", encode_bpe(source)("text")).withColumn("back", decode_bpe(source)("ids")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.back == library.decode(expected, skip_special_tokens=False) == (row.text or "")


def test_decoding_cut_and_unknown_ids(spark, library):
    with open(PATH, encoding="utf-8") as f:
        source = f.read()
    ids = library.encode("🙂 é", add_special_tokens=False).ids
    frame = spark.createDataFrame([(ids[:1],), (None,), ([],), ([10**6, -1],)], "ids array<int>")
    back = [r[0] for r in frame.select(decode_bpe(source)("ids")).collect()]
    assert back == [library.decode(ids[:1], skip_special_tokens=False), "", "", ""]
