"""Graph relations derived from an edge multiset ``src, dst``.

Edges repeat and may be self-loops; both count wherever degrees and shares
are taken.  Edges with a null endpoint are not edges and are dropped first.
All aggregations here are hash aggregations with a partial (map-side) phase,
so a node that receives a large share of all links costs one row per map
task in the shuffle, not one row per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.layout import LINKS_TOGETHER, SplitLinks
from linkrank.workspace import ScratchTable


def valid_edges(edges: DataFrame) -> DataFrame:
    """``src, dst`` with both endpoints present."""
    return edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def adjacency(edges: DataFrame) -> DataFrame:
    """One row per source with all its targets, one element per edge.

    Meant for inspection and export.  The ranking loop never builds these
    lists: a source with millions of links would become one huge row.
    """
    return valid_edges(edges).groupBy("src").agg(F.collect_list("dst").alias("dsts"))


def out_degree(edges: DataFrame) -> DataFrame:
    """``src, deg``: edges per source, duplicates and self-loops included."""
    return valid_edges(edges).groupBy("src").agg(F.count(F.lit(1)).cast("int").alias("deg"))


def in_degree(edges: DataFrame) -> DataFrame:
    """``node, n_links, n_sources``: edges into each target and distinct sources.

    The distinct count is planned as two aggregations (by target and source,
    then by target), both with partial phases.
    """
    pairs = valid_edges(edges).groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(F.col("dst").alias("node")).agg(
        F.sum("n").alias("n_links"), F.count(F.lit(1)).alias("n_sources")
    )


def initial_ranks(edges: DataFrame, value: float = 1.0) -> DataFrame:
    """Every source starts at ``value``; target-only nodes get no row."""
    return valid_edges(edges).select("src").distinct().select(
        F.col("src").alias("node"), F.lit(float(value)).alias("rank")
    )


def contributions(edges: DataFrame, ranks: DataFrame, together: int = LINKS_TOGETHER) -> DataFrame:
    """One ``node, contribution`` row per edge from a ranked source.

    ``contribution = rank(src) / deg(src)``, degree counting all edges of the
    source.  Ranked nodes without out-links contribute nothing.  The edges of
    a source with more than ``together`` are split over several tasks by
    their target.
    """
    e = valid_edges(edges)
    deg = ScratchTable(e.groupBy("src").agg(F.count(F.lit(1)).alias("n")), "degrees").rows
    split = SplitLinks(e, "src", "dst", deg, together)
    shares = deg.join(ranks, deg.src == ranks.node).select("src", (F.col("rank") / F.col("n")).alias("share"))
    joined = split.links.join(split.repeat(shares), ["src", "part"])
    return joined.select(F.col("dst").alias("node"), F.col("share").alias("contribution"))


def sum_contributions(contribs: DataFrame) -> DataFrame:
    """``node, total``: summed contributions per receiving node."""
    return contribs.groupBy("node").agg(F.sum("contribution").alias("total"))


def apply_damping(sums: DataFrame, base: float = 0.15, damping: float = 0.85) -> DataFrame:
    """``node, rank = base + damping * total``."""
    return sums.select("node", (F.lit(base) + F.lit(damping) * F.col("total")).alias("rank"))


def join_ranks(adj: DataFrame, ranks: DataFrame) -> DataFrame:
    """``src, dsts, rank``: an adjacency joined one-to-one with ranks on node id.

    An inner join, as one ranking round does: unranked sources and ranked
    nodes without out-links drop out.
    """
    return adj.join(ranks, adj.src == ranks.node).select("src", "dsts", "rank")


def ranked_adjacency(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``src, dsts, rank`` for sources that have both links and a rank."""
    return join_ranks(adjacency(edges), ranks)


def node_ids(edges: DataFrame) -> DataFrame:
    """Every distinct source or target id, as ``node``."""
    e = valid_edges(edges)
    return (
        e.select(F.col("src").alias("node"))
        .unionByName(e.select(F.col("dst").alias("node")))
        .distinct()
    )
