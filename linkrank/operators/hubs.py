"""Hub and authority scores: good hubs link to good authorities, and the other way round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import valid_edges
from linkrank.operators.layout import LINKS_TOGETHER, SplitLinks, cache_links, copartition
from linkrank.workspace import ScratchTable


class _Sums:
    """Sums the scores at one end of all links for each node at the other end.

    The links are placed by the scored end once and stay there for all rounds.
    """

    def __init__(self, pairs: DataFrame, scored: str, summed: str, together: int) -> None:
        self._scored, self._summed = scored, summed
        counts = pairs.groupBy(scored).agg(F.count("*").alias("n"))
        self._split = SplitLinks(pairs, scored, summed, counts, together)
        partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.links = cache_links(copartition(self._split.links, scored, "part", partitions=partitions))

    def of(self, scores: DataFrame) -> DataFrame:
        sent = self._split.repeat(scores.withColumnRenamed("node", self._scored))
        joined = self.links.join(sent, [self._scored, "part"])
        return joined.groupBy(F.col(self._summed).alias("node")).agg(F.sum(F.col("n") * F.col("score")).alias("score"))


def _unit_length(scores: DataFrame, name: str) -> DataFrame:
    """Scores divided by the root of the sum of their squares."""
    # dividing by the greatest first keeps the squares finite
    greatest = scores.agg(F.max("score")).first()[0] or 1.0
    scaled = F.col("score") / F.lit(greatest)
    length = scores.agg(F.sqrt(F.sum(scaled * scaled))).first()[0] or 1.0
    return scores.select("node", (scaled / F.lit(length)).alias(name))


def hubs_and_authorities(edges: DataFrame, rounds: int = 10, together: int = LINKS_TOGETHER) -> DataFrame:
    """``node, authority, hub`` for every node of ``edges (src, dst)``.

    All hub scores start at 1.  A round sums hub scores along the links into
    authority scores, then these against the links into new hub scores;
    repeated links and self-loops count.  Nodes without links into or out of
    them have 0 there.  Both scores are scaled to unit length in the end.
    """
    if rounds < 1:
        raise ValueError("rounds must be positive")
    pairs = ScratchTable(valid_edges(edges).groupBy("src", "dst").agg(F.count("*").alias("n")), "pairs").rows
    onward, back = _Sums(pairs, "src", "dst", together), _Sums(pairs, "dst", "src", together)
    try:
        hubs = ScratchTable(pairs.select(F.col("src").alias("node")).distinct().withColumn("score", F.lit(1.0)), "hubs")
        for at in range(1, rounds + 1):
            authorities = ScratchTable(onward.of(hubs.rows), "authorities")
            hubs.remove()
            hubs = ScratchTable(back.of(authorities.rows), "hubs")
            if at < rounds:
                authorities.remove()
    finally:
        onward.links.unpersist()
        back.links.unpersist()
    both = _unit_length(authorities.rows, "authority").join(_unit_length(hubs.rows, "hub"), "node", "full")
    return both.select("node", F.coalesce("authority", F.lit(0.0)).alias("authority"), F.coalesce("hub", F.lit(0.0)).alias("hub"))
