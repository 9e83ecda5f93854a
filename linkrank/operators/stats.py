"""Summaries over edges and ranks: top lists, quantiles, id spellings, rank mass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.graph import valid_edges

# percentile_approx accuracy: rank error at most 1 / accuracy of the population
QUANTILE_ACCURACY = 10_000
# relative standard deviation asked of HyperLogLog++ distinct counts
DISTINCT_RSD = 0.01


def top_ranked(ranks: DataFrame, k: int) -> DataFrame:
    """``pos, node, rank`` of the ``k`` highest ranks; ties by node code points.

    ``orderBy().limit()`` plans as a per-partition top-k and one merge of
    ``k`` rows per partition, so nothing but the winners leaves a task.
    """
    top = ranks.orderBy(F.col("rank").desc(), F.col("node").asc()).limit(k)
    order = Window.orderBy(F.col("rank").desc(), F.col("node").asc())
    return top.select(F.row_number().over(order).cast("int").alias("pos"), "node", "rank")


def approx_quantiles(df: DataFrame, column: str, qs: Sequence[float]) -> DataFrame:
    """``q, <column>``: one approximate quantile per ``q`` (Greenwald-Khanna sketch)."""
    levels = [float(q) for q in qs]
    sketch = df.agg(
        F.percentile_approx(column, levels, QUANTILE_ACCURACY).alias("values")
    )
    return sketch.select(
        F.posexplode("values").alias("i", column)
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in levels]), F.col("i") + 1).alias("q"),
        F.col(column),
    )


def mass_by_round(history: DataFrame) -> DataFrame:
    """``round, n_nodes, total_rank`` from a ``round, node, rank`` history."""
    return history.groupBy("round").agg(
        F.count(F.lit(1)).alias("n_nodes"), F.sum("rank").alias("total_rank")
    )


def digit_number_form(id_col) -> F.Column:
    """Number form of a digit-only id: leading zeros removed, ``0`` for all zeros."""
    stripped = F.regexp_replace(id_col, "^0+", "")
    return F.when(id_col.rlike("^[0-9]+$"), F.when(stripped == "", F.lit("0")).otherwise(stripped))


def digit_spelling_variants(edges: DataFrame) -> DataFrame:
    """``number_form, n_spellings, n_edges`` for digit ids spelled several ways.

    ``n_edges`` counts each edge once per number form it touches, even when
    both of its ends are spellings of that form.
    """
    e = valid_edges(edges)
    forms = F.array_distinct(
        F.filter(
            F.array(digit_number_form(F.col("src")), digit_number_form(F.col("dst"))),
            lambda x: x.isNotNull(),
        )
    )
    touching = (
        e.select(F.explode(forms).alias("number_form"))
        .groupBy("number_form")
        .agg(F.count(F.lit(1)).alias("n_edges"))
    )
    ids = e.select(F.col("src").alias("id")).unionByName(e.select(F.col("dst").alias("id")))
    spellings = (
        ids.where(F.col("id").rlike("^[0-9]+$"))
        .distinct()
        .groupBy(digit_number_form(F.col("id")).alias("number_form"))
        .agg(F.count(F.lit(1)).alias("n_spellings"))
        .where(F.col("n_spellings") > 1)
    )
    return spellings.join(touching, "number_form").select("number_form", "n_spellings", "n_edges")


def approx_distinct_nodes(edges: DataFrame) -> DataFrame:
    """HyperLogLog++ estimates of distinct sources, targets and nodes, in one pass.

    Each edge is seen as two endpoint rows tagged source or target, so one
    aggregation yields all three sketches.
    """
    ends = valid_edges(edges).select(
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("is_src"), F.col("src").alias("id")),
                F.struct(F.lit(False).alias("is_src"), F.col("dst").alias("id")),
            )
        ).alias("end")
    ).select("end.is_src", "end.id")
    return ends.agg(
        F.approx_count_distinct(F.when(F.col("is_src"), F.col("id")), DISTINCT_RSD)
        .cast("bigint")
        .alias("n_sources"),
        F.approx_count_distinct(F.when(~F.col("is_src"), F.col("id")), DISTINCT_RSD)
        .cast("bigint")
        .alias("n_targets"),
        F.approx_count_distinct("id", DISTINCT_RSD).cast("bigint").alias("n_nodes"),
    )
