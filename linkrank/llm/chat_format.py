"""Conversations as single training texts with a loss mask, and back."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from linkrank.llm.chat_template import compile_template

#: ``### role: text</turn>`` per turn; the model learns what assistants say.
TURNS = (
    "{% for turn in turns %}### {{ turn.role|name }}: "
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text|text }}{% endgeneration %}"
    "{% else %}{{ turn.text|text }}{% endif %}</turn>\n{% endfor %}"
)
#: Characters to escape: with a backslash within them, no two # and no </turn> of a text stay whole.
_CONTROL = re.compile(r"\\|(?<=#)#|(?<=<)/(?=turn>)")
_TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
_SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
_FORMATTED = StructType([StructField("formatted", StringType()), StructField("loss_spans", ArrayType(_SPAN))])
_SAID = StructType([StructField("role", StringType()), StructField("text", StringType())])
_READ = StructType([StructField("turns", ArrayType(_SAID)), StructField("loss_text", StringType())])


def escape(text: str) -> str:
    """``text`` with a backslash inside each control string and before each backslash."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def escape_name(name: str) -> str:
    """A role's name, escaped like a text and before each colon."""
    return escape(name).replace(":", "\\:")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a text written with :data:`TURNS`."""
    turns, at = [], 0
    while at < len(formatted):
        match = _TURN.match(formatted, at)
        if not match:
            raise ValueError(f"no turn begins at character {at}")
        turns.append((unescape(match[1]), unescape(match[2])))
        at = match.end()
    return turns


def format_conversations(conversations: DataFrame, template: str = TURNS) -> DataFrame:
    """Render ``conversations (conv_id, turn, role, text)``, one row per ``conv_id``.

    Returns ``conv_id``, ``formatted`` and ``loss_spans`` (start and end, in
    code points, of the text to learn).  Turns come in the order of ``turn``,
    ties by role and text; repeated rows are repeated turns.  A null role or
    text is empty; rows without ``conv_id`` form one conversation.  A
    conversation is rendered in one task, as it is one text.
    """
    compile_template(template, {"text": escape, "name": escape_name})  # a wrong template fails here

    @F.arrow_udf(_FORMATTED)
    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        write = compile_template(template, {"text": escape, "name": escape_name})
        kind = pa.struct([("formatted", pa.string()), ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
        for batch in batches:
            rows = []
            for turns in batch:
                text, spans = write({"turns": turns.as_py()})
                rows.append({"formatted": text, "loss_spans": [{"start": a, "end": b} for a, b in spans]})
            yield pa.array(rows, kind)

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", render("turns").alias("out")).select("conv_id", "out.*")


@F.arrow_udf(_READ)
def read_back(formatted: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Turns and unescaped text under the loss mask, read from formatted texts and their spans."""
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    for texts, spans in formatted:
        rows = []
        for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            turns = [{"role": role, "text": said} for role, said in read_turns(text)]
            rows.append({"turns": turns, "loss_text": "".join(unescape(text[s["start"] : s["end"]]) for s in own)})
        yield pa.array(rows, pa.struct([("turns", pa.list_(turn)), ("loss_text", pa.string())]))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and fingerprint what was read.

    Comparing the digests with ones taken from the input shows that formatting
    loses nothing and that the mask covers the assistants' texts only.
    """
    read = format_conversations(conversations).withColumn("read", read_back("formatted", "loss_spans"))
    lines = F.transform("read.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("read.turns").cast("long").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("read.loss_text").cast("long").alias("loss_chars"),
        _sha256(F.col("read.loss_text")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
