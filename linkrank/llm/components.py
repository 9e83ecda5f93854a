"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.workspace import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges (a, b)`` with the least node it can reach.

    Returns ``node, component``.  Edges count in both directions; nodes are
    longs.  Each round ties every node's greater neighbours, then its lesser
    ones, to the least node around it, until all trees are stars.  A node's
    neighbours are only ever aggregated or joined, never gathered, and every
    round's edges are cut from their lineage by a reliable checkpoint.
    """
    checkpoint_root(edges.sparkSession)
    tied = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    done = tied.isEmpty()
    while not done:
        both = tied.union(tied.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        new = small.where("a <> b").distinct().checkpoint()
        # done when no edge changed: the sets of edges have equal sizes and sums
        marks = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
        done = new.agg(*marks).first() == tied.agg(*marks).first()
        tied = new
    roots = tied.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return tied.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
