"""Rank text as the JVM lays out doubles, with the shortest round-trip digits.

The JVM prints ``0.001 <= |x| < 1e7`` in plain notation with at least one
fractional digit (``1.0``, ``0.15000000000000002``) and everything else as
``d.dddE<exp>`` (``1.2345E7``, ``1.0E-4``).  Some JDKs print more digits
than needed (``8.409999999999999E21`` for ``8.41E21``), so the digits are
chosen here: the value is formatted in scientific notation with 1 to 17
significant digits and the first rendering that reads back as the same
double wins.  Everything is a built-in expression evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DIGITS = 17


def _shortest_scientific(x: Column) -> Column:
    candidates = [F.format_string(f"%.{p}e", x) for p in range(MAX_DIGITS)]
    return F.coalesce(*[F.when(c.cast("double") == x, c) for c in candidates])


def with_jvm_double_text(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: the text of DOUBLE column ``source`` as the JVM prints it.

    Built in three projections so that the shortest-digits search runs once
    per row: Catalyst does not merge a projection into the next when that
    would repeat an expensive expression.
    """
    x = F.col(source).cast("double")
    staged = df.withColumn("_lr_sci", _shortest_scientific(F.abs(x)))
    staged = staged.withColumn(
        "_lr_exp", F.substring_index("_lr_sci", "e", -1).try_cast("int")
    ).withColumn(
        "_lr_digits",
        F.regexp_replace(
            F.regexp_replace(F.substring_index("_lr_sci", "e", 1), r"\.", ""), "0+$", ""
        ),
    )
    exponent = F.col("_lr_exp")
    digits = F.when(F.col("_lr_digits") == "", F.lit("0")).otherwise(F.col("_lr_digits"))
    n = F.length(digits)
    # plain layout, exponent in [-3, 6]
    whole = F.rpad(digits.substr(F.lit(1), exponent + 1), exponent + 1, "0")
    frac_rest = digits.substr(exponent + 2, F.greatest(n - exponent - 1, F.lit(0)))
    frac = F.when(frac_rest == "", F.lit("0")).otherwise(frac_rest)
    plain = F.when(exponent >= 0, F.concat(whole, F.lit("."), frac)).otherwise(
        F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    )
    tail = digits.substr(F.lit(2), F.greatest(n - 1, F.lit(0)))
    scientific = F.concat(
        digits.substr(F.lit(1), F.lit(1)),
        F.lit("."),
        F.when(tail == "", F.lit("0")).otherwise(tail),
        F.lit("E"),
        exponent.cast("string"),
    )
    a = F.abs(x)
    body = F.when((a >= F.lit(1e-3)) & (a < F.lit(1e7)), plain).otherwise(scientific)
    signed = F.when(x < 0, F.concat(F.lit("-"), body)).otherwise(body)
    text = (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("Infinity"))
        .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
        .when(x == 0, x.cast("string"))
        .otherwise(signed)
    )
    return staged.withColumn(target, text).drop("_lr_sci", "_lr_exp", "_lr_digits")


def with_rank_text_line(df: DataFrame, target: str = "value") -> DataFrame:
    """Add ``target``: the unquoted ``(node,rank)`` line of each ranked node."""
    texted = with_jvm_double_text(df, "rank", "_lr_rank_text")
    line = F.concat(F.lit("("), F.col("node"), F.lit(","), F.col("_lr_rank_text"), F.lit(")"))
    return texted.withColumn(target, line).drop("_lr_rank_text")
