"""Distances and chains in a link graph whose paths may have any length.

Searches go by frontier: a round joins the links only with the nodes that the
last round reached, and writes what it finds, so no plan grows with the length
of a path.  Plain paths, whose inner nodes have one link in and one out, are
followed by doubling first and then count as one long link: a chain of a
million nodes takes twenty rounds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.layout import cache_links, copartition
from linkrank.workspace import ScratchTable, scratch_path


def follow(pointers: DataFrame) -> DataFrame:
    """Where following ``node -> next`` ends: ``node, end, hops, least``.

    ``pointers`` has one row per node.  ``end`` is the first node without a
    pointer and ``hops`` the number of pointers followed to it; both are null
    where the way never ends.  ``least`` is the least node on the way, ``end``
    excluded; on a ring it is the ring's least node.

    Each round doubles the distance covered, so the number of rounds grows
    with the logarithm of the longest way.
    """
    start = pointers.select("node", F.col("next").alias("at"), F.lit(1).cast("long").alias("hops"), F.col("node").alias("least"), F.lit(False).alias("ended"))
    table = ScratchTable(start, "pointers")
    n, covered = table.rows.count(), 1
    while covered <= 2 * n and not table.rows.where("not ended").isEmpty():
        onward = table.rows.select(*(F.col(c).alias(f"{c}_on") for c in table.rows.columns))
        open_ = table.rows.where("not ended").join(onward, F.col("at") == F.col("node_on"), "left")
        stepped = open_.select(
            "node",
            F.coalesce("at_on", "at").alias("at"),
            (F.col("hops") + F.coalesce("hops_on", F.lit(0))).alias("hops"),
            F.least("least", "least_on").alias("least"),
            F.coalesce("ended_on", F.lit(True)).alias("ended"),
        )
        further = ScratchTable(table.rows.where("ended").unionByName(stepped), "pointers")
        table.remove()
        table, covered = further, covered * 2
    ended = F.col("ended")
    return table.rows.select("node", F.when(ended, F.col("at")).alias("end"), F.when(ended, F.col("hops")).alias("hops"), "least")


def spread(links: DataFrame, start: DataFrame, step: Callable[[Column, Column], Column]) -> DataFrame:
    """The least value that reaches each node: ``node, value``.

    ``links`` has ``src, dst, length`` and ``start`` the first ``node, value``.
    A value goes along a link as ``step(value, length)``, which must never be
    less than the value.  Only nodes whose value became less pass it on.
    """
    spark = links.sparkSession
    path = scratch_path(spark, "reached")
    schema = start.select("node", "value").schema
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # sorted once, as otherwise each round's join would sort all links anew
    placed = cache_links(copartition(links, "src", partitions=partitions).sortWithinPartitions("src"), "memory_and_disk")
    try:
        start.groupBy("node").agg(F.min("value").alias("value")).write.parquet(f"{path}/round=0")
        for at in range(1, 1 << 62):
            last = spark.read.schema(schema).parquet(f"{path}/round={at - 1}")
            if last.isEmpty():
                break
            sent = placed.join(last.withColumnRenamed("node", "src"), "src")
            arrived = sent.select(F.col("dst").alias("node"), step(F.col("value"), F.col("length")).alias("value"))
            known = spark.read.schema(schema).parquet(path).select(F.col("node").alias("known"), F.col("value").alias("least"))
            better = arrived.groupBy("node").agg(F.min("value").alias("value"))
            better = better.join(known, (F.col("node") == F.col("known")) & (F.col("least") <= F.col("value")), "left_anti")
            better.write.parquet(f"{path}/round={at}")
    finally:
        placed.unpersist()
    return spark.read.schema(schema).parquet(path).groupBy("node").agg(F.min("value").alias("value"))


def plain_links(edges: DataFrame) -> DataFrame:
    """Each link between two different nodes once."""
    return edges.where("src <> dst").select("src", "dst").distinct()


class Shortened:
    """A graph with each plain path replaced by one long link.

    ``links``: ``src, dst, length``.  ``inner``: ``node, start, end, before,
    after`` of every node on such a path, with its distances from the start
    and to the end.  ``rings``: ``node, least`` of the nodes on rings that
    nothing else links with.  Nodes in ``keep`` are never inner ones.
    """

    def __init__(self, edges: DataFrame, keep: DataFrame | None = None) -> None:
        """``edges`` must be :func:`plain_links`, written or cached."""
        one = lambda own, other, name: edges.groupBy(F.col(own).alias("node")).agg(F.min(other).alias(name), F.count("*").alias("n")).where("n = 1").drop("n")
        path = one("src", "dst", "next").join(one("dst", "src", "previous"), "node")
        if keep is not None:
            path = path.join(keep.select("node"), "node", "left_anti")
        path = ScratchTable(path, "paths").rows
        self.links = edges.withColumn("length", F.lit(1).cast("long"))
        self.inner = self.rings = None
        if path.isEmpty():
            return
        onward = follow(path.select("node", "next"))
        back = follow(path.select("node", F.col("previous").alias("next")))
        self.rings = onward.where("end is null").select("node", "least")
        self.inner = ScratchTable(
            onward.where("end is not null")
            .select("node", "end", F.col("hops").alias("after"))
            .join(back.select("node", F.col("end").alias("start"), F.col("hops").alias("before")), "node"),
            "inner",
        ).rows
        ends = lambda side: path.select(F.col("node").alias(side))
        others = self.links.join(ends("src"), "src", "left_anti").join(ends("dst"), "dst", "left_anti").select("src", "dst", "length")
        long_ = self.inner.where("before = 1").select(F.col("start").alias("src"), F.col("end").alias("dst"), (F.col("after") + 1).alias("length"))
        self.links = ScratchTable(others.unionByName(long_), "links").rows

    def distances(self, seeds: DataFrame, backwards: bool = False) -> DataFrame:
        """``node, depth``: fewest links from any seed (a kept node), or to one if ``backwards``."""
        links = self.links
        if backwards:
            links = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "length")
        found = spread(links, seeds.select("node", F.lit(0).cast("long").alias("value")), lambda value, length: value + length)
        found = found.withColumnRenamed("value", "depth")
        if self.inner is None:
            return found
        entered, passed = ("end", "after") if backwards else ("start", "before")
        inner = self.inner.select(F.col("node").alias("inner"), F.col(entered).alias("node"), F.col(passed).alias("passed"))
        along = inner.join(found, "node").select(F.col("inner").alias("node"), (F.col("depth") + F.col("passed")).alias("depth"))
        return found.unionByName(along)


def link_depths(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Fewest links on a path from any of the ``seeds (node)`` to each node it reaches.

    Returns ``node, depth`` (int); a seed that occurs in ``edges (src, dst)``
    has depth 0, and one that does not has no row.  Repeated links and
    self-loops change nothing.
    """
    edges = edges.where("src is not null and dst is not null")
    ends = edges.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("node"))
    present = ScratchTable(ends.join(seeds.select("node").distinct(), "node", "left_semi").distinct(), "seeds").rows
    links = ScratchTable(plain_links(edges), "links").rows
    return Shortened(links, keep=present).distances(present).select("node", F.col("depth").cast("int").alias("depth"))
