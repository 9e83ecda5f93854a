"""Strongly connected components and the bow tie around the greatest.

The best linked node comes first, as it mostly lies in the greatest component:
what it reaches and what reaches it are searched once, and nodes in both are its
component.  Only links between other nodes on the same side of it are left.

These lose all nodes that cannot lie on a cycle and have their plain paths
shortened, over and over.  Where that changes little, every node takes the
colour of the best linked node that reaches it, and what reaches the colour's
own node within the colour is a component.  Best linked nodes mostly lie in the
great components, so all of these are found at once, however many there are.
Where another component proves to be the greatest, each component counts as one
node, and the core's neighbours are searched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.numbering import number_nodes, numbered_links
from linkrank.operators.reach import Shortened, plain_links, spread
from linkrank.workspace import ScratchTable

#: A colour holds its node's number in so many bits, and above them its number of links, up to this one.
NUMBER_BITS, MOST_LINKED = 42, (1 << 20) - 1

#: Colours are given when shortening leaves more than this share of the links.
STILL_LARGE = 0.9


def _named(frame: DataFrame, **names: str) -> DataFrame:
    """``frame`` with only the columns named, each under its new name."""
    return frame.select(*(F.col(old).alias(new) for new, old in names.items()))


def _on_cycles(links: DataFrame) -> DataFrame:
    """Links whose source has a link in and whose target has one out."""
    return links.join(_named(links, src="dst").distinct(), "src", "left_semi").join(_named(links, dst="src").distinct(), "dst", "left_semi").select("src", "dst")


def _within(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between nodes of one group; ``groups`` has ``node, value``, and nodes without a row are a group too."""
    sides = links.join(_named(groups, src="node", one="value"), "src", "left").join(_named(groups, dst="node", other="value"), "dst", "left")
    return sides.where(F.col("one").eqNullSafe(F.col("other"))).select("src", "dst")


def _coloured(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Components of the nodes that gave their own colour, and the links left among others."""
    links = links.select("src", "dst", F.lit(0).alias("length"))
    same = lambda value, length: value
    count = lambda side: links.groupBy(F.col(side).alias("node")).agg(F.count("*").alias(side))
    linked = F.least("src", "dst", F.lit(MOST_LINKED))
    # less than zero, so never a node's number, and the less the better linked the node is
    own = ScratchTable(count("src").join(count("dst"), "node").select("node", (F.col("node") - F.shiftleft(linked, NUMBER_BITS)).alias("value")), "own").rows
    # a node with a better colour right before it need not send its own: the better one reaches all that it does
    before = links.join(_named(own, src="node", value="value"), "src").groupBy(F.col("dst").alias("node")).agg(F.min("value").alias("better"))
    first = own.join(before, "node", "left").where("better is null or better > value").select("node", "value")
    colours = ScratchTable(spread(links, first, same), "colours").rows
    inside = ScratchTable(_within(links, colours), "links").rows
    back = inside.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(0).alias("length"))
    found = ScratchTable(spread(back, colours.join(own, ["node", "value"], "left_semi"), same), "components").rows
    left = inside
    for side in ("src", "dst"):
        left = left.join(_named(found, **{side: "node"}), side, "left_anti")
    return found, left.select("src", "dst")


def cyclic_components(links: DataFrame) -> DataFrame:
    """``node, value``: one value for each component of more than one node, for all of its nodes.

    ``links`` are distinct, between numbered nodes and without self-loops.
    """
    found = [links.select(F.col("src").alias("node"), F.col("src").alias("value")).limit(0)]
    shortened: list[DataFrame] = []
    table = ScratchTable(links, "links")
    n = table.rows.count()
    while n:
        short = Shortened(ScratchTable(_on_cycles(table.rows), "links").rows)
        if short.inner is not None:
            shortened.append(short.inner)
            found.append(_named(short.rings, node="node", value="least"))
        smaller = ScratchTable(plain_links(short.links), "links")
        left = smaller.rows.count()
        if left > n * STILL_LARGE:
            components, others = _coloured(smaller.rows)
            found.append(components)
            smaller = ScratchTable(others, "links")
            left = smaller.rows.count()
        table, n = smaller, left
    values = found[0]
    for part in found[1:]:
        values = values.unionByName(part)
    for inner in reversed(shortened):  # a path lies in a component if both of its ends do
        values = ScratchTable(values, "components").rows
        known = inner.join(_named(values, start="node", first="value"), "start", "left").join(_named(values, end="node", last="value"), "end", "left")
        first, last = F.coalesce("first", "start"), F.coalesce("last", "end")
        closed = known.where(first == last).select("node", "start", first.alias("value"))
        # the end of a path that returns to it may have had no component so far
        values = values.unionByName(closed.select("node", "value")).unionByName(_named(closed.where("value = start"), node="start", value="value")).distinct()
    return values


def bow_tie(edges: DataFrame) -> DataFrame:
    """Every node's component and where it lies around the greatest one: ``node, component, region``.

    ``component`` is the least node id in the component.  The core is the
    component with the most nodes, of several that with the least id.
    ``region`` is ``core``, ``in`` (reaches the core), ``out`` (reached from
    it) or ``other``.  Repeated links and self-loops of ``edges (src, dst)``
    change nothing; links without a source or target are none.
    """
    nodes = number_nodes(edges)
    links = ScratchTable(_named(numbered_links(edges, nodes).where("src_id <> dst_id"), src="src_id", dst="dst_id"), "links").rows
    first = best_linked(links)
    around = _around(links, edges.sparkSession.range(first, first + 1).select(F.col("id").alias("node")))
    sides = ScratchTable(nodes.join(_named(around, id="value", after="after", before="before"), "id", "left"), "sides").rows
    with_first = F.col("after") & F.col("before")
    values = _named(cyclic_components(apart_from_first(links, sides)), id="node", value="value")
    rest = sides.where(~F.coalesce(with_first, F.lit(False))).join(values, "id", "left").withColumn("value", F.coalesce("value", "id"))
    known = sides.where(with_first).withColumn("value", F.lit(first)).unionByName(rest.select("id", "node", "after", "before", "value"))
    known = ScratchTable(known, "components").rows
    components = known.groupBy("value").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("after").alias("after"), F.first("before").alias("before"))
    components = ScratchTable(components.join(_named(nodes, id="id", component="node"), "id"), "components").rows
    core = components.orderBy(F.desc("n"), "id").first()
    if core is None:
        return nodes.select("node", F.col("node").alias("component"), F.lit("core").alias("region"))
    if core.value != first:
        around = _around(_between(links, known), components.where(F.col("value") == core.value).select(F.col("value").alias("node")))
        components = components.drop("after", "before").join(around, "value", "left")
    region = F.when(F.col("before"), "in").when(F.col("after"), "out").otherwise("other").alias("region")
    others = components.select("value", "component", region)
    # the core may hold nearly all nodes, too many for one task of a join
    in_core = F.col("value") == core.value
    others = known.where(~in_core).select("node", "value").join(others, "value").select("node", "component", "region")
    return known.where(in_core).select("node", F.lit(core.component).alias("component"), F.lit("core").alias("region")).unionByName(others)


def best_linked(links: DataFrame) -> int:
    """The node with the most links in and out, whichever are fewer; -1 if none has both."""
    count = lambda side: links.groupBy(F.col(side).alias("node")).agg(F.count("*").alias(side))
    best = count("src").join(count("dst"), "node").orderBy(F.least("src", "dst").desc(), "node").first()
    return best.node if best else -1


def apart_from_first(links: DataFrame, sides: DataFrame) -> DataFrame:
    """Links that may lie in a component other than that of the first node searched from.

    ``sides`` has ``id, after, before``.  The nodes of one component lie on the
    same side of the first node, and those on both sides are its own component.
    """
    side = F.when(F.col("after") & F.col("before"), 3).when(F.col("after"), 2).when(F.col("before"), 1).otherwise(0)
    others = ScratchTable(sides.select("id", side.alias("side")).where("side < 3"), "others").rows
    ends = links.join(_named(others, src="id", one="side"), "src").join(_named(others, dst="id", other="side"), "dst")
    return ScratchTable(ends.where("one = other").select("src", "dst"), "links").rows


def _between(links: DataFrame, known: DataFrame) -> DataFrame:
    """Links between components, each as one node named by its ``value``."""
    ends = links.join(_named(known, src="id", one="value"), "src").join(_named(known, dst="id", other="value"), "dst")
    return ScratchTable(plain_links(_named(ends, src="one", dst="other")), "links").rows


def _around(links: DataFrame, seed: DataFrame) -> DataFrame:
    """For every node that the seed reaches or is reached from whether it comes ``after`` it, and whether ``before``."""
    short = Shortened(links, keep=seed)
    after = short.distances(seed).select(F.col("node").alias("value"), F.lit(True).alias("after"))
    before = short.distances(seed, backwards=True).select(F.col("node").alias("value"), F.lit(True).alias("before"))
    return after.join(before, "value", "full")
