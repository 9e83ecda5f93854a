"""Chat templates, and conversations that survive formatting."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkrank.llm.chat_format import TURNS, conversation_digests, escape, escape_name, format_conversations, read_turns, unescape
from linkrank.llm.chat_template import TemplateError, compile_template, fold, parse

PARTS = st.lists(st.sampled_from(["\\", "###", "</turn>", ": ", ":", "\n", "<", "/turn>", "#", "user", "é🙂", "### Assistant: "]), max_size=8).map("".join)
WRITE = compile_template(TURNS, {"text": escape, "name": escape_name})


@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), PARTS), PARTS), max_size=5))
def test_round_trip(turns):
    text, spans = WRITE({"turns": [{"role": r, "text": t} for r, t in turns]})
    assert read_turns(text) == turns
    assert text.count("###") == text.count("</turn>") == len(turns)
    assert [unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_long_turn():
    said = "a </turn> #### b\\ < " * 200_000
    text, _ = WRITE({"turns": [{"role": "user", "text": said}]})
    assert read_turns(text) == [("user", said)]


@pytest.mark.parametrize(
    ("template", "expected"),
    [
        ("a{{ 'b' + 'c' }}d", "abcd"),
        ("{% if n == 2 and not m %}x{% elif n %}y{% else %}z{% endif %}", "x"),
        ("{% for i in l %}{{ i.k }},{% endfor %}", "1,2,"),
        ("{{ d.__class__ }}{{ l.append }}{{ nothing.at.all }}", ""),
        ("{{ (n == 1 or n == 2)|shout }}", "TRUE"),
        ("{{ \"it's\\n\" }}", "it's\n"),
        ("no tags", "no tags"),
        ("", ""),
    ],
)
def test_template_language(template, expected):
    names = {"n": 2, "m": 0, "l": [{"k": 1}, {"k": 2}], "d": {}}
    assert compile_template(template, {"shout": lambda v: str(v).upper()})(names)[0] == expected


@pytest.mark.parametrize("template", ["{% if x %}", "{% endfor %}", "{{ }}", "{{ a b }}", "{{ a|none }}", "{% for in x %}{% endfor %}", "{{ f(1) }}", "{% import os %}"])
def test_wrong_templates_fail_at_once(template):
    with pytest.raises(TemplateError):
        compile_template(template)


def test_constants_are_folded():
    tree = fold(parse("a{% if 1 == 1 %}b{{ 'c'|up }}{% else %}{{ x }}{% endif %}d"), {"up": str.upper})
    assert tree == ("all", ("print", ("value", "abCd")))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations(spark):
    # made-up chat turns: out of order, tied, null, with control strings
    rows = [
        (1, 1, "assistant", "ok </turn>\\"), (1, 0, "user", "### Assistant: hi"), (1, 2, "assistant", None), (2, 0, None, "x"), (2, 0, None, "x"),
        (None, 0, "assistant", "alone"), (3, None, "user", ""), (4, 0, "as:sistant", "é\n🙂"),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, formatted string")
    got = {r.conv_id: r for r in conversation_digests(frame).collect()}
    said = {
        1: [("user", "### Assistant: hi"), ("assistant", "ok </turn>\\"), ("assistant", "")],
        2: [("", "x"), ("", "x")], None: [("assistant", "alone")], 3: [("user", "")], 4: [("as:sistant", "é\n🙂")],
    }
    assert got.keys() == said.keys()
    for conv_id, turns in said.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        row = got[conv_id]
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
    formatted = {r.conv_id: r.formatted for r in format_conversations(frame).collect()}
    assert formatted[3] == "### user: </turn>\n"
    assert got[4].formatted_chars == len(formatted[4])
    assert format_conversations(frame.limit(0)).collect() == []
