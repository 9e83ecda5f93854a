"""End-to-end ranking jobs: input location in, ``(node,rank)`` part files out.

Each job reads link lines (text files by default, or a Parquet line table),
cleans them in its dialect, ranks for a fixed number of rounds and writes the
ranks as text into a folder that must not exist yet.  The ranks are also
returned, from the table they were written from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.cleaning import web_edges, wiki_edges
from linkrank.operators.pagerank import pagerank
from linkrank.sources.lines import read_line_table
from linkrank.sources.rank_text import parse_rank_lines, write_ranks, write_ranks_by_shard

WEB_ROUNDS = 10
WIKI_ROUNDS = 5


def _link_storage(cached: bool) -> str:
    # links are always kept for the rounds; "cached" keeps them in memory,
    # otherwise they stay on local disk like shuffle output would
    return "memory_and_disk" if cached else "disk"


def read_lines(spark: SparkSession, location: str, input_format: str = "text") -> DataFrame:
    """Lines of text files (path, glob or folder) or of a Parquet line table.

    Ranking needs no line numbers, so text is scanned once and as it is.
    """
    if input_format == "text":
        return spark.read.text(location)
    if input_format == "parquet":
        return read_line_table(spark, location)
    raise ValueError(f"unknown input format {input_format!r}; use 'text' or 'parquet'")


def read_written_ranks(spark: SparkSession, output_dir: str) -> DataFrame:
    """``node, rank`` read back from a folder of ``(node,rank)`` part files.

    Only a line feed ends a line, so a node may hold carriage returns.
    """
    return parse_rank_lines(spark.read.text(output_dir, lineSep="\n")).select("node", "rank")


def web_pagerank_job(
    spark: SparkSession,
    input_location: str,
    output_dir: str,
    *,
    rounds: int = WEB_ROUNDS,
    cached: bool = False,
    input_format: str = "text",
) -> DataFrame:
    """Rank a commented web-graph export and save ``(node,rank)`` text.

    Comment lines are dropped anywhere in a file; a non-comment line with fewer
    than two fields fails the job before anything is written.  The placed
    links are kept for all rounds, on local disk, or in memory with
    ``cached``, and released once the ranks are complete.
    """
    edges = web_edges(read_lines(spark, input_location, input_format))
    ranks = pagerank(edges, rounds, storage=_link_storage(cached))
    write_ranks(ranks, output_dir)
    return ranks


def wiki_pagerank_job(
    spark: SparkSession,
    input_pattern: str,
    output_dir: str | None,
    *,
    rounds: int = WIKI_ROUNDS,
    cached: bool = False,
    partitions: int | None = None,
    shard_output: bool = False,
    keep_prefixes: Sequence[str] = (),
    input_format: str = "text",
) -> DataFrame:
    """Rank a wiki link dump and save ``(node,rank)`` text, or return the ranks.

    ``partitions`` places links and ranks by node into that many partitions.
    With ``shard_output`` a node's line sits in the part file of its JVM-hash
    shard, one file for each of the ``partitions`` shards.
    Without an ``output_dir`` the ranks are only returned.
    """
    edges = wiki_edges(read_lines(spark, input_pattern, input_format), keep_prefixes)
    ranks = pagerank(
        edges,
        rounds,
        partitions=partitions,
        storage=_link_storage(cached),
    )
    if output_dir is None:
        return ranks
    if shard_output:
        if not partitions:
            raise ValueError("shard_output needs the number of partitions")
        write_ranks_by_shard(ranks, output_dir, partitions)
    else:
        write_ranks(ranks, output_dir)
    return ranks


def collect_ranks(ranks: DataFrame) -> list:
    """Every rank row handed to the calling program (``Row(node, rank)``)."""
    return ranks.select("node", "rank").collect()


def part_file_nodes(spark: SparkSession, output_dir: str) -> DataFrame:
    """``part, node`` for a written rank folder: which part file holds each node."""
    lines = spark.read.text(output_dir, lineSep="\n").select(
        F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int").alias("part"),
        "value",
    )
    return parse_rank_lines(lines).select("part", "node")
