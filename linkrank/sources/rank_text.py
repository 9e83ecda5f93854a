"""Rank text: the unquoted ``(node,rank)`` lines a ranking job saves.

Writing refuses an existing output folder.  Reading takes the rank as the
text after the *last* comma, since node ids may hold commas and parentheses,
and sets aside lines that do not read back (torn by a crashed write).
Saved runs keep one folder per round, ``.../round=R/part-NNNNN``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.hashing import shard_of
from linkrank.functions.numbers import with_rank_text_line

# a node may hold any character, Unicode line separators too
RANK_LINE_PATTERN = r"(?s)\A\((.*),([^,]*)\)\z"
ROUND_PATTERN = r"round=(\d+)"


def format_ranks(ranks: DataFrame) -> DataFrame:
    """One ``value`` line ``(node,rank)`` per ranked node."""
    return with_rank_text_line(ranks.select("node", "rank")).select("value")


def write_ranks(ranks: DataFrame, path: str) -> None:
    """Write ranks as ``(node,rank)`` part files; fail if ``path`` exists."""
    format_ranks(ranks).write.mode("errorifexists").text(path)


def write_ranks_by_shard(ranks: DataFrame, path: str, shards: int) -> None:
    """Write ``(node,rank)`` text into one part file per shard.

    Part file ``i`` holds the nodes whose JVM-hash shard is ``i``.  The rows are
    placed with ``repartitionById``, a direct partition-id shuffle, so no two
    shards share a file.  A shard without a node gets an empty file.
    """
    placed = ranks.select(
        "node", "rank", shard_of("node", shards).alias("shard")
    ).repartitionById(shards, "shard")
    format_ranks(placed).write.mode("errorifexists").text(path)
    _add_empty_parts(ranks.sparkSession, path, shards)


def _add_empty_parts(spark: SparkSession, path: str, n: int) -> None:
    """Create the part files that Spark left out as their partitions were empty."""
    context = spark.sparkContext
    file_path = context._jvm.org.apache.hadoop.fs.Path
    files = file_path(path).getFileSystem(context._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(file_path(path))]
    parts = {int(name[5:10]): name[10:] for name in names if name.startswith("part-")}
    for i in set(range(n)) - set(parts):
        files.create(file_path(path, f"part-{i:05d}{min(parts.values())}"), False).close()


def parse_rank_lines(lines: DataFrame) -> DataFrame:
    """Split rank lines into ``node`` and ``rank``; ``rank`` is null when torn.

    Keeps every input column.  A line is readable when it is ``(``, a node,
    a comma, a number the JVM reads as a double, and ``)``.
    """
    rank_text = F.regexp_extract("value", RANK_LINE_PATTERN, 2)
    matches = F.col("value").rlike(RANK_LINE_PATTERN)
    return lines.select(
        "*",
        F.when(matches, F.regexp_extract("value", RANK_LINE_PATTERN, 1)).alias("node"),
        F.when(matches, rank_text.try_cast("double")).alias("rank"),
    )


def read_saved_ranks(lines: DataFrame) -> DataFrame:
    """Typed saved ranks ``round, node, rank`` from rank lines with a file name.

    The round comes from ``round=R`` in ``file_name``.  Torn lines are skipped
    and identical repeats (from retried part files) count once.
    """
    parsed = parse_rank_lines(lines).where(F.col("rank").isNotNull())
    return parsed.select(
        F.regexp_extract("file_name", ROUND_PATTERN, 1).cast("int").alias("round"),
        "node",
        "rank",
    ).dropDuplicates(["round", "node", "rank"])


def torn_rank_lines(lines: DataFrame) -> DataFrame:
    """Rank lines that cannot be read back, every copy, as stored."""
    return (
        parse_rank_lines(lines)
        .where(F.col("rank").isNull())
        .select("file_name", "value")
    )
