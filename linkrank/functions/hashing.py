"""Node placement by the JVM string hash.

A node's shard among ``n`` is ``abs(h % n)`` where ``h`` is the node's
``String.hashCode()`` and ``%`` keeps the sign of the dividend.  This is the
placement that decides which output part file a node's line lands in.  It is
not ``pmod``: the two differ for negative hashes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def jvm_string_hash(node: Column | str) -> Column:
    """``String.hashCode()`` of a string column, as a signed 32-bit INT.

    Evaluated inside the JVM through Spark's ``reflect`` function, so it is the
    exact hash over UTF-16 code units (a non-BMP character counts twice).
    """
    col = F.col(node) if isinstance(node, str) else node
    return F.call_function(
        "reflect", F.lit("java.util.Objects"), F.lit("hashCode"), col
    ).cast("int")


def shard_of(node: Column | str, n: int) -> Column:
    """Shard ``abs(hashCode % n)`` of a node among ``n`` shards, as INT."""
    if n <= 0:
        raise ValueError("the number of shards must be positive")
    return F.abs(jvm_string_hash(node) % F.lit(n)).cast("int")
