"""Cleaning of raw link lines into edges, for the two input dialects.

*Commented dialect* (web-graph exports): lines starting with ``#`` are
comments wherever they occur; every other line must hold at least two
tab-separated fields, source then target, and further fields are ignored.  A
shorter line fails the job, so a bad export never ranks silently.

*Wiki dialect* (article-link dumps): the whole line is lower-cased, lines that
are not exactly two fields are dropped, and so are links whose target lies in
a namespace (contains ``:``).  Sources are not tested for ``:``.

Ids are opaque strings in both: no trimming and no numeric reading, so ``01``
and ``1`` are different nodes.  Splitting follows the JVM rules of
:mod:`linkrank.functions.text`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import field_count, tab_fields

COMMENT_PREFIX = "#"


def drop_comments(lines: DataFrame, prefix: str = COMMENT_PREFIX) -> DataFrame:
    """Lines whose first character is not the comment prefix."""
    return lines.where(~F.col("value").startswith(prefix))


def lowercase_lines(lines: DataFrame) -> DataFrame:
    """Lower-case whole lines (Unicode default mapping), other columns kept."""
    return lines.withColumn("value", F.lower("value"))


def keep_two_fields(lines: DataFrame) -> DataFrame:
    """Lines that split into exactly two fields; the value is left as it is."""
    return lines.where(F.size(tab_fields("value")) == 2)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not exactly two fields, with their field count.

    Lower-casing never changes the tabs, so the count is taken on the line as
    stored, which is also the value reported.
    """
    counted = lines.withColumn("n_fields", field_count("value"))
    return counted.where(F.col("n_fields") != 2)


def parse_edges_strict(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``src, dst`` from fields 1 and 2; a line with fewer fields fails the job.

    The guard is a filter, which stays in the plan whichever columns are read.
    ``keep`` names input columns to carry along.
    """
    fields = tab_fields("value")
    message = F.concat(F.lit("line with fewer than two tab-separated fields: "), F.coalesce("value", F.lit("<null>")))
    complete = F.when(F.size(fields) >= 2, True).otherwise(F.raise_error(message).cast("boolean"))
    return lines.where(complete).select(*keep, F.get(fields, 0).alias("src"), F.get(fields, 1).alias("dst"))


def web_edges(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Edges of the commented dialect: comments dropped, strict parse."""
    return parse_edges_strict(drop_comments(lines), keep)


def two_field_split(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``src, dst`` of lower-cased lines with exactly two fields."""
    fields = tab_fields(F.lower("value"))
    return (
        lines.select(*keep, fields.alias("_fields"))
        .where(F.size("_fields") == 2)
        .select(*keep, F.get("_fields", 0).alias("src"), F.get("_fields", 1).alias("dst"))
    )


def namespace_filter(keep_prefixes: Sequence[str] = ()) -> Column:
    """Edge filter: the target has no ``:`` or starts with an allowed prefix.

    Prefixes compare case-sensitively against the (lower-cased) target, so
    ``("category:",)`` keeps category links and ``("Category:",)`` keeps none.
    """
    keep = ~F.col("dst").contains(":")
    for prefix in keep_prefixes:
        keep = keep | F.col("dst").startswith(prefix)
    return keep


def filter_namespaces(edges: DataFrame, keep_prefixes: Sequence[str] = ()) -> DataFrame:
    """Edges whose target has no ``:``, or starts with an allowed prefix."""
    return edges.where(namespace_filter(keep_prefixes))


def wiki_edges(
    lines: DataFrame, keep_prefixes: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Edges of the wiki dialect: lower-case, two fields, namespaced targets dropped."""
    return filter_namespaces(two_field_split(lines, keep), keep_prefixes)


def namespaced_links(lines: DataFrame) -> DataFrame:
    """Two-field wiki links dropped for a namespaced target, with the namespace."""
    return (
        two_field_split(lines)
        .where(F.col("dst").contains(":"))
        .select("src", "dst", F.substring_index("dst", ":", 1).alias("namespace"))
    )


def line_quality_by_file(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, malformed, namespaced and kept links."""
    fields = tab_fields(F.lower("value"))
    classified = lines.select(
        "file_name",
        (F.col("value") == "").alias("blank"),
        fields.alias("_fields"),
    ).select(
        "file_name",
        "blank",
        (F.size("_fields") != 2).alias("malformed"),
        ((F.size("_fields") == 2) & F.get("_fields", 1).contains(":")).alias("namespaced"),
    )

    def count_if(cond: str) -> Column:
        return F.sum(F.col(cond).cast("bigint"))

    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        count_if("blank").alias("n_blank"),
        count_if("malformed").alias("n_malformed"),
        count_if("namespaced").alias("n_namespaced"),
        F.sum((~F.col("malformed") & ~F.col("namespaced")).cast("bigint")).alias("n_edges"),
    )


def bad_web_lines(lines: DataFrame) -> DataFrame:
    """Non-comment lines with fewer than two fields: what makes the strict parse fail."""
    counted = drop_comments(lines).withColumn("n_fields", field_count("value"))
    return counted.where(F.col("n_fields") < 2)
