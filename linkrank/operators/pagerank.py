"""Fixed-round, unnormalised PageRank over an edge multiset.

The rule, for edges ``E`` (duplicates and self-loops count):

* ``deg(u)`` is the number of edges leaving ``u``;
* round 0 gives every source rank 1.0 (target-only nodes have no rank yet);
* round ``k+1`` gives ``v`` the rank ``0.15 + 0.85 * sum(rank_k(u) / deg(u))``
  over the edges ``(u, v)`` whose source has a round-``k`` rank, and ``v`` has
  no rank at all when no such edge exists.

There is no convergence test and no redistribution of dangling mass: ranked
nodes without out-links simply pass nothing on, and a node nothing reaches
drops out.

Physical design, built for graphs far larger than one machine:

* Duplicate edges are collapsed once into ``(src, dst, n)`` rows, so repeated
  links cost nothing per round.
* The link rows carry their weight ``n / deg(src)`` and are hash-placed by
  source and bucket into the session's shuffle partition count, sorted and
  persisted.  Each round places the (node-sized) ranks next to them and joins
  once, so no link row moves or is sorted again; the only link-sized shuffle
  is the contribution sum, which aggregates map-side first, so a target
  receiving a large share of all links costs one row per task.
* An ordinary source has one bucket.  A source whose out-degree exceeds half
  an average partition (``E / 2P``) would overload the partition holding it:
  the link rows of such a *hot* source are spread over
  ``ceil(deg / (E / 2P))`` buckets by a hash of the target, and each round
  repeats its rank row once per bucket, so no task holds more than half an
  average partition of any one source.  The repeated rows number at most
  ``4P`` beyond the node count.
* Lineage is cut by writing the (node-sized) ranks to a table under
  ``spark.checkpoint.dir``, by default after every round, so every round
  plans against a short plan, long runs never grow it, and a lost executor
  costs at most one round of recomputation.  A round's table is removed once
  the next one exists.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import valid_edges
from linkrank.operators.layout import cache_links, copartition, storage_level
from linkrank.operators.numbering import number_nodes, numbered_links
from linkrank.workspace import ScratchTable, checkpoint_root

BASE = 0.15
DAMPING = 0.85
# Each round's ranks (node-sized) are written by default: the next round
# then plans against a leaf instead of every round before it, and a lost
# executor costs at most one round of recomputation.
CHECKPOINT_EVERY = 1
# Up to so many hot sources are sent to every task; beyond, Spark picks the join.
BROADCAST_SOURCES = 1_000_000


@dataclass
class LinkTable:
    """The loop-invariant side of the ranking: degrees and placed link rows.

    ``out``: ``src, deg, buckets`` hash-placed by ``src``.
    ``links``: ``src, bucket, dst, w`` with ``w = n / deg(src)``, hash-placed
    and sorted by ``(src, bucket)``.  A hot source's rows are spread over its
    buckets by target; those of any other source are in bucket 0.
    ``hot``: ``src, buckets`` of the hot sources (at most ``2P`` rows by
    default).

    It also holds the ranks of the newest round that later rounds build on.
    """

    out: DataFrame
    links: DataFrame
    hot: DataFrame
    partitions: int
    hot_degree: int
    total_edges: int
    persisted: list[DataFrame] = field(default_factory=list)
    held_ranks: DataFrame | None = None
    written_ranks: ScratchTable | None = None

    def hold(self, ranks: DataFrame) -> DataFrame:
        """Compute a round's ranks and persist them in place of the last persisted ones."""
        ranks = ranks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        ranks.count()
        if self.held_ranks is not None:
            self.held_ranks.unpersist()
        self.held_ranks = ranks
        return ranks

    def write(self, ranks: DataFrame) -> DataFrame:
        """Write a round's ranks to reliable storage and drop those of earlier rounds."""
        written = ScratchTable(ranks, "ranks")
        self._drop_ranks()
        self.written_ranks = written
        return written.rows

    def _drop_ranks(self) -> None:
        if self.held_ranks is not None:
            self.held_ranks.unpersist()
            self.held_ranks = None
        if self.written_ranks is not None:
            self.written_ranks.remove()
            self.written_ranks = None

    def release(self) -> None:
        """Drop everything kept for the rounds; ranks not written elsewhere by then are lost."""
        self._drop_ranks()
        for df in self.persisted:
            df.unpersist()
        self.persisted.clear()


def _default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prepare_links(
    edges: DataFrame,
    *,
    partitions: int | None = None,
    storage: str | StorageLevel | None = None,
    hot_degree: int | None = None,
) -> LinkTable:
    """Collapse, measure, weigh and place the edges for the ranking loop.

    A row of ``edges (src, dst)`` is one edge, or as many as its column ``n``
    says if there is one.

    ``partitions`` is the number of node-hash partitions the links and ranks
    are placed in (default: ``spark.sql.shuffle.partitions``).  ``storage``
    persists the link rows for all rounds.  ``hot_degree`` overrides the
    out-degree above which a source is split into buckets.

    Each link row carries its weight ``n / deg(src)``, so a round needs a
    single join of ranks to links.  Runs one small job to total the degrees.
    """
    level = storage_level(storage)
    default_p = _default_partitions(edges)
    p = partitions or default_p
    persisted: list[DataFrame] = []

    if "n" in edges.columns:
        pairs = edges.where("src is not null and dst is not null").groupBy("src", "dst").agg(F.sum("n").alias("n"))
    else:
        pairs = valid_edges(edges).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    if level is not None:  # degrees and links both come from the pairs
        pairs = pairs.persist(level)
        persisted.append(pairs)
    out = pairs.groupBy("src").agg(F.sum("n").alias("deg"))
    if p != default_p:
        out = copartition(out, "src", partitions=p)
    if level is not None:
        out = out.persist(level)
        persisted.append(out)

    total = int(out.agg(F.sum("deg")).first()[0] or 0)
    # each bucket holds at most half an average partition of link rows
    threshold = hot_degree if hot_degree is not None else max(1, -(-total // (2 * p)))
    out = out.withColumn("buckets", F.ceil(F.col("deg") / F.lit(threshold)).cast("int"))
    weight = (F.col("n") / F.col("deg")).alias("w")

    # at most total / threshold sources are hot (2p by default): few enough to
    # tag and weigh their rows without moving them
    hot = out.where(F.col("buckets") > 1).select("src", "buckets", "deg")
    if level is not None:
        hot = hot.persist(level)
        persisted.append(hot)
    few = total <= threshold * BROADCAST_SOURCES
    tagged = pairs.join(hot.hint("broadcast") if few else hot, "src", "left")
    hot_rows = tagged.where(F.col("buckets").isNotNull()).select(
        "src",
        F.pmod(F.xxhash64("dst"), F.col("buckets")).cast("int").alias("bucket"),
        "dst",
        weight,
    )
    # ordinary sources are shuffled by source for their degree: bounded per task
    cold_rows = (
        tagged.where(F.col("buckets").isNull())
        .select("src", "dst", "n")
        .join(out.select("src", "deg"), "src")
        .select("src", F.lit(0).alias("bucket"), "dst", weight)
    )
    links = copartition(cold_rows.unionByName(hot_rows), "src", "bucket", partitions=p)
    links = links.sortWithinPartitions("src", "bucket")
    hot = hot.select("src", "buckets")
    if few:
        hot = hot.hint("broadcast")
    if level is not None:
        links = cache_links(links, level)
        persisted.append(links)
    return LinkTable(out, links, hot, p, threshold, total, persisted)


def seed_ranks(links: LinkTable, value: float = 1.0) -> DataFrame:
    """Round 0: every source at ``value``, placed like the links."""
    return links.out.select(F.col("src").alias("node"), F.lit(float(value)).alias("rank"))


def rank_step(
    links: LinkTable, ranks: DataFrame, base: float = BASE, damping: float = DAMPING
) -> DataFrame:
    """One synchronous round: contributions ``rank * n / deg``, sum, damping.

    Each source's rank row is repeated once per bucket (the bucket counts of
    hot sources come from a broadcast of at most ``2P`` rows by default) and
    shuffled to the links, so no task holds more than a bucket of any source's
    links.  The contribution sum is the round's only link-sized shuffle.
    """
    spread = ranks.join(links.hot, ranks.node == links.hot.src, "left").select(
        F.col("node").alias("src"),
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("buckets"), F.lit(1)) - 1)).alias("bucket"),
        "rank",
    )
    if links.partitions != _default_partitions(ranks):
        # move the (node-sized) ranks next to the links, never the links
        spread = copartition(spread, "src", "bucket", partitions=links.partitions)
    joined = links.links.join(spread, ["src", "bucket"])
    contribs = joined.select(F.col("dst").alias("node"), (F.col("rank") * F.col("w")).alias("c"))
    summed = contribs.groupBy("node").agg(F.sum("c").alias("total"))
    return summed.select("node", (F.lit(base) + F.lit(damping) * F.col("total")).alias("rank"))


def run_rounds(
    links: LinkTable,
    ranks: DataFrame,
    rounds: int,
    *,
    base: float = BASE,
    damping: float = DAMPING,
    checkpoint_every: int | None = CHECKPOINT_EVERY,
    on_round: Callable[[int, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``rounds`` rounds to ``ranks``.

    Every round but the last is materialised before the next is planned, so
    each round plans and runs against a short lineage: the ranks are
    persisted and, every ``checkpoint_every`` rounds, written to reliable
    storage instead, which bounds what a lost executor can force to be
    recomputed.  Earlier rounds' ranks are dropped on the way.
    ``on_round(k, ranks_k)`` replaces this with its own materialisation, for
    example a checkpoint of every round.  The last round is left to the
    caller, who must use it before releasing ``links``.
    """
    if rounds < 0:
        raise ValueError("rounds must be non-negative")
    for k in range(1, rounds + 1):
        ranks = rank_step(links, ranks, base, damping)
        if on_round is not None:
            ranks = on_round(k, ranks)
        elif k < rounds:
            due = checkpoint_every and k % checkpoint_every == 0
            ranks = links.write(ranks) if due else links.hold(ranks)
    return ranks


def pagerank(
    edges: DataFrame,
    rounds: int,
    *,
    base: float = BASE,
    damping: float = DAMPING,
    partitions: int | None = None,
    storage: str | StorageLevel | None = "memory_and_disk",
    hot_degree: int | None = None,
    checkpoint_every: int | None = CHECKPOINT_EVERY,
) -> DataFrame:
    """Ranks ``node, rank`` after ``rounds`` rounds over ``edges`` (``src, dst``).

    ``storage`` keeps the placed link rows for all rounds (``memory_and_disk``
    by default, ``memory`` or ``disk``); ``None`` re-derives them from the
    edges in every round.  Whatever was kept for the rounds is released only
    after the final ranks are written to reliable storage, so the returned
    DataFrame is complete and independent of any cache.
    """
    links = prepare_links(edges, partitions=partitions, storage=storage, hot_degree=hot_degree)
    try:
        ranks = run_rounds(
            links,
            seed_ranks(links),
            rounds,
            base=base,
            damping=damping,
            checkpoint_every=checkpoint_every,
        )
        return ScratchTable(ranks, "ranks").rows
    finally:
        links.release()


def pagerank_by_number(edges: DataFrame, rounds: int) -> DataFrame:
    """:func:`pagerank` for many rounds or long node ids.

    Each round moves about one row per link.  With numbers in place of ids
    these rows are short, which soon outweighs numbering the nodes.
    """
    nodes = number_nodes(edges)
    links = numbered_links(edges, nodes).select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), F.col("n_links").alias("n"))
    ranks = pagerank(links, rounds).withColumnRenamed("node", "id")
    return nodes.join(ranks, "id").select("node", "rank")


def rank_history(
    edges: DataFrame,
    rounds: int,
    *,
    base: float = BASE,
    damping: float = DAMPING,
    partitions: int | None = None,
    storage: str | StorageLevel | None = "memory_and_disk",
    hot_degree: int | None = None,
) -> DataFrame:
    """``round, node, rank`` for every round from 0 to ``rounds``.

    Each round's ranks are checkpointed as soon as they are computed, so every
    round is computed once and the union reads the checkpoints.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = prepare_links(edges, partitions=partitions, storage=storage, hot_degree=hot_degree)
    kept: list[DataFrame] = []

    def keep(k: int, ranks: DataFrame) -> DataFrame:
        saved = ranks.checkpoint(eager=True)
        kept.append(saved.select(F.lit(k).alias("round"), "node", "rank"))
        return saved

    try:
        seed = seed_ranks(links).checkpoint(eager=True)
        kept.append(seed.select(F.lit(0).alias("round"), "node", "rank"))
        run_rounds(links, seed, rounds, base=base, damping=damping, on_round=keep)
    finally:
        links.release()
    history = kept[0]
    for df in kept[1:]:
        history = history.unionByName(df)
    return history
