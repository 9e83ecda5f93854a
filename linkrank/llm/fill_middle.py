"""Fill-in-the-middle: move a part of a text behind the rest, reversibly.

A text is cut between units, which are runs of A-Z and a-z and all other single
characters.  It is held as blocks of fixed size, and a Fenwick tree over the
blocks sums their units and code points.  Descending the tree by powers of two
finds the block of a cut; only that block is then searched for its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from linkrank.llm.words import text_bytes

BLOCK_BYTES = 1024
#: What stands before the three parts in the output.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: In percent: texts that are transformed, and those of them with the suffix first.
TRANSFORMED, SUFFIX_FIRST = 90, 20
PLACES = StructType().add("units", LongType()).add("first", LongType()).add("second", LongType())

_LETTER = np.zeros(256, bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = True


class BlockTree:
    """A text's blocks and the Fenwick tree of their units (column 0) and code points (column 1)."""

    def __init__(self, text: np.ndarray) -> None:
        letter = _LETTER[text]
        point = (text & 0xC0) != 0x80
        begins = point.copy()
        begins[1:] &= ~(letter[1:] & letter[:-1])
        self.begins, self.points = begins, point
        starts = np.arange(0, len(text), BLOCK_BYTES)
        sums = np.zeros((len(starts) + 1, 2), np.int64)
        if len(starts):
            sums[1:, 0] = np.add.reduceat(begins, starts, dtype=np.int64)
            sums[1:, 1] = np.add.reduceat(point, starts, dtype=np.int64)
        self.units, self.length = (int(x) for x in sums.sum(axis=0))
        for at in range(1, len(sums)):
            parent = at + (at & -at)
            if parent < len(sums):
                sums[parent] += sums[at]
        self.sums = sums.tolist()

    def place(self, units: int) -> int:
        """Code points before the unit that ``units`` others precede; the text's length if there is none."""
        if units >= self.units:
            return self.length
        block, points = 0, 0
        for step in (1 << b for b in range(len(self.sums).bit_length() - 1, -1, -1)):
            if block + step < len(self.sums) and self.sums[block + step][0] <= units:
                block += step
                units -= self.sums[block][0]
                points += self.sums[block][1]
        own = slice(block * BLOCK_BYTES, (block + 1) * BLOCK_BYTES)
        at = np.flatnonzero(self.begins[own])[units]
        return points + int(np.count_nonzero(self.points[own][:at]))


@F.arrow_udf(PLACES)
def cut_places(texts: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Number of units of a text, and code points before its two cuts, in order.

    Two whole numbers choose the cuts: each modulo the units plus one is the
    number of units before its cut.  A null text has no units.
    """
    for column, one, other in texts:
        data, offsets = text_bytes(column)
        out = np.zeros((3, len(column)), np.int64)
        draws = zip(one.fill_null(0).to_pylist(), other.fill_null(0).to_pylist(), strict=True)
        for row, draw in enumerate(draws):
            tree = BlockTree(data[offsets[row] : offsets[row + 1]])
            cuts = sorted(d % (tree.units + 1) for d in draw)
            out[:, row] = (tree.units, *map(tree.place, cuts))
        yield pa.StructArray.from_arrays([pa.array(c) for c in out], PLACES.names)


def draws(key: Column, seed: int = 1) -> list[Column]:
    """Four whole numbers below 2 ** 32 that depend on a row's key and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(documents: DataFrame, seed: int = 1, transformed: int = TRANSFORMED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Every document as a fill-in-the-middle example.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n`` (units), ``form``,
    ``prefix_chars`` and ``middle_chars`` (code points) and ``output``.  Forms:
    ``psm`` is prefix, suffix, middle, each behind its marker; ``spm`` has the
    suffix first; ``plain`` is the text as it is.  Of texts that hold no
    marker, ``transformed`` percent are transformed, ``suffix_first`` percent
    of them to ``spm``.  A null text counts as empty; empty texts stay plain,
    and plain texts have null character counts.  Id and seed alone decide, so
    rows that repeat an id are cut by the same draws.
    """
    one, other, keep, order = draws(F.col("doc_id"), seed)
    text = F.coalesce("text", F.lit(""))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = F.when((F.col("text") == "") | marked | (keep % 100 >= transformed), "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    cut = (
        documents.select("doc_id", text.alias("text"))
        .withColumn("cut", cut_places("text", one, other))
        .select("doc_id", "text", "cut.*", form.alias("form"))
    )
    prefix = F.substring("text", F.lit(1), F.col("first").cast("int"))
    middle = F.substring("text", F.col("first").cast("int") + 1, (F.col("second") - F.col("first")).cast("int"))
    suffix = F.substring("text", F.col("second").cast("int") + 1, F.length("text"))
    moved = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        F.when(moved, F.col("first")).alias("prefix_chars"),
        F.when(moved, F.col("second") - F.col("first")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text"))
        .alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text an output of :func:`fill_in_middle` was made of."""

    def after(marker: str, end: str | None) -> Column:
        start = F.locate(marker, output) + len(marker)
        return F.substring(output, start, (F.locate(end, output) if end else F.length(output) + 1) - start)

    psm = F.concat(after(PREFIX, SUFFIX), after(MIDDLE, None), after(SUFFIX, MIDDLE))
    spm = F.concat(after(PREFIX, MIDDLE), after(MIDDLE, None), after(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
