"""Data placement and reuse: node-hash placement, split keys, shard labels, cached links.

None of these changes a value beyond floating-point summation order; they
decide where rows live so that repeated joins do not move them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.hashing import shard_of
from linkrank.workspace import ScratchTable

STORAGE_LEVELS = {
    "memory_and_disk": StorageLevel.MEMORY_AND_DISK_DESER,
    "memory": StorageLevel.MEMORY_ONLY,
    "disk": StorageLevel.DISK_ONLY,
}


def storage_level(storage: str | StorageLevel | None) -> StorageLevel | None:
    """A storage level from its name (``memory_and_disk``, ``memory``, ``disk``)."""
    if storage is None or isinstance(storage, StorageLevel):
        return storage
    try:
        return STORAGE_LEVELS[storage]
    except KeyError:
        raise ValueError(f"unknown storage {storage!r}; use one of {sorted(STORAGE_LEVELS)}") from None

#: Links of one node that stay together; a node with more has them split over several tasks.
LINKS_TOGETHER = 1_000_000


class SplitLinks:
    """Links with a ``part`` for joins on ``key`` that no busy node holds up.

    A node with more than ``together`` links has them dealt out by their
    ``other`` end; whatever is joined with them on ``key`` and ``part`` comes
    from :meth:`repeat`, once for each part.
    """

    def __init__(self, links: DataFrame, key: str, other: str, counts: DataFrame, together: int = LINKS_TOGETHER) -> None:
        """``counts`` has each node's number of links as ``key, n``."""
        self._key = key
        parts = F.ceil(F.col("n") / F.lit(together)).cast("int")
        # written, so that its size is known: it is nearly always small enough to broadcast
        self._busy = ScratchTable(counts.select(key, parts.alias("parts")).where("parts > 1"), "busy").rows
        part = F.coalesce(F.pmod(F.xxhash64(other), F.col("parts")), F.lit(0)).cast("int")
        self.links = links.join(self._busy, key, "left").withColumn("part", part).drop("parts")

    def repeat(self, rows: DataFrame) -> DataFrame:
        """``rows``, which has one per node, with a row for each part of the node's links."""
        part = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
        return rows.join(self._busy, self._key, "left").select(*rows.columns, part)


def copartition(df: DataFrame, *keys: str, partitions: int) -> DataFrame:
    """Hash-place rows by ``keys`` into ``partitions`` partitions.

    Two DataFrames placed this way on their join keys, with the same count,
    join without moving either side again.
    """
    return df.repartition(partitions, *keys)


def shard_by_key(df: DataFrame, key: str, shards: int, column: str = "shard") -> DataFrame:
    """Label each row with the JVM-hash shard of ``key`` among ``shards``.

    Write with ``partitionBy(column)`` for one folder per shard, or place with
    ``repartitionById(shards, column)`` for one part file per shard.
    """
    return df.withColumn(column, shard_of(key, shards))


def cache_links(df: DataFrame, storage: str | StorageLevel = "memory_and_disk") -> DataFrame:
    """Persist ``df`` at the named level and compute it now.

    Computing at once matters for placed data: a persisted repartition
    advertises its hash placement to later joins only once it exists.
    Release with ``unpersist()`` after the last use.
    """
    cached = df.persist(storage_level(storage))
    cached.count()
    return cached
