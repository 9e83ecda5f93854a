"""Queries over rank text saved by an earlier, stopped run (``rank_lines``).

Saved files sit in ``ranks/round=R/part-NNNNN``.  A line is readable when it
is ``(node,rank)`` with the rank after the last comma parsing as a double;
torn lines (cut by a crashed write) are set aside and identical repeats from
retried part files count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.numbers import with_rank_text_line
from linkrank.jobs import WIKI_ROUNDS
from linkrank.operators import cleaning, graph
from linkrank.operators.pagerank import prepare_links, rank_step, run_rounds
from linkrank.plans.sql import SAVED_RANKS_BODY, WIKI_EDGES_BODY, rank_ctes
from linkrank.sources.lines import read_line_table
from linkrank.sources.rank_text import read_saved_ranks, torn_rank_lines, write_ranks
from linkrank.sources.tables import table, table_path
from linkrank.workspace import ScratchTable, scratch_path

SAVED_ROUND = 3


def _rank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "rank_lines").select("file_name", "value")


def _saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_saved_ranks(_rank_lines(spark, tables_dir))


def _wiki_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.wiki_edges(read_line_table(spark, table_path(tables_dir, "wiki_lines")))


def saved_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed saved ranks ``round, node, rank``."""
    return _saved(spark, tables_dir)


SAVED_RANKS_SQL = SAVED_RANKS_BODY


def saved_ranks_torn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable saved lines, every copy, quarantined to a side table."""
    torn = torn_rank_lines(_rank_lines(spark, tables_dir))
    path = scratch_path(spark, "saved_ranks_quarantine")
    torn.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


SAVED_RANKS_TORN_SQL = r"""
SELECT file_name, value FROM rank_lines
WHERE NOT regexp_matches(value, '^\((.*),([^,]*)\)$')
   OR TRY_CAST(regexp_extract(value, '^\((.*),([^,]*)\)$', 2) AS DOUBLE) IS NULL
"""


def saved_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank change of each node saved in both round 2 and round 3."""
    saved = _saved(spark, tables_dir)
    r2 = saved.where(F.col("round") == 2).select("node", F.col("rank").alias("rank_2"))
    r3 = saved.where(F.col("round") == 3).select("node", F.col("rank").alias("rank_3"))
    return r2.join(r3, "node").select(
        "node", "rank_2", "rank_3", (F.col("rank_3") - F.col("rank_2")).alias("change")
    )


SAVED_RANK_CHANGES_SQL = f"""
WITH s AS ({SAVED_RANKS_BODY})
SELECT a.node, a.rank AS rank_2, b.rank AS rank_3, b.rank - a.rank AS change
FROM s a JOIN s b ON a.node = b.node AND a.round = 2 AND b.round = 3
"""


def format_saved_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved ranks rendered back to ``(node,rank)`` text."""
    saved = _saved(spark, tables_dir)
    return with_rank_text_line(saved.select("round", "node", "rank"))


def saved_ranked_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wiki neighbour lists joined with the saved round-3 ranks."""
    saved3 = _saved(spark, tables_dir).where(F.col("round") == SAVED_ROUND).select("node", "rank")
    return graph.ranked_adjacency(_wiki_edges(spark, tables_dir), saved3)


SAVED_RANKED_ADJACENCY_SQL = f"""
WITH s AS ({SAVED_RANKS_BODY}), e AS ({WIKI_EDGES_BODY})
SELECT e.src, list(e.dst) AS dsts, any_value(s.rank) AS rank
FROM e JOIN s ON s.node = e.src AND s.round = {SAVED_ROUND} GROUP BY e.src
"""


def saved_pagerank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ranking round applied to the saved round-3 ranks."""
    saved3 = _saved(spark, tables_dir).where(F.col("round") == SAVED_ROUND).select("node", "rank")
    links = prepare_links(_wiki_edges(spark, tables_dir))
    return rank_step(links, saved3)


def _resume_sql(rounds_left: int) -> str:
    ctes = rank_ctes(WIKI_EDGES_BODY, 0).replace(
        "r0 AS MATERIALIZED (SELECT src AS node, 1.0::DOUBLE AS rank FROM d)",
        f"s AS ({SAVED_RANKS_BODY}),\n"
        f"r0 AS MATERIALIZED (SELECT node, rank FROM s WHERE round = (SELECT max(round) FROM s))",
    )
    for k in range(1, rounds_left + 1):
        ctes += (
            f",\nr{k} AS MATERIALIZED (SELECT e.dst AS node, "
            f"0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank / d.deg) AS rank "
            f"FROM e JOIN d USING (src) JOIN r{k - 1} r ON r.node = e.src GROUP BY e.dst)"
        )
    return ctes + f"\nSELECT node, rank FROM r{rounds_left}"


SAVED_PAGERANK_STEP_SQL = _resume_sql(1)


def last_complete_round(lines: DataFrame) -> int | None:
    """The greatest round whose part files are all there, judged by their numbers.

    Partitions without rows leave no file, so numbers may have gaps.  A round is
    complete if it has every number of the rounds before and adds none, or has
    no gap.  The first round is also complete if another follows.
    """
    parts = lines.select(
        F.regexp_extract("file_name", r"round=(\d+)", 1).try_cast("int").alias("round"),
        F.regexp_extract("file_name", r"part-(\d+)", 1).try_cast("decimal(38,0)").alias("part"),
    ).dropna().distinct()
    first_seen = parts.groupBy("part").agg(F.min("round").alias("round")).groupBy("round").agg(F.count("*").alias("new"))
    rounds = parts.groupBy("round").agg(F.count("*").alias("parts"), F.max("part").alias("last"))
    rounds = rounds.join(first_seen, "round", "left").fillna(0, ["new"]).orderBy("round").collect()
    seen, complete = 0, None
    for at, r in enumerate(rounds):  # one row per round
        seen += r.new
        whole = r.parts == r["last"] + 1 or r.new == 0 or (at == 0 and len(rounds) > 1)
        if r.parts == seen and whole:
            complete = r["round"]
    return complete


def wiki_pagerank_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish a stopped five-round wiki ranking from its last saved round.

    The last saved round is the greatest ``round=R`` that is complete (see
    :func:`last_complete_round`).  The remaining rounds run over the wiki edges and the final ranks are written
    as ``(node,rank)`` text to a new folder and returned.
    """
    saved = _saved(spark, tables_dir)
    last = last_complete_round(table(spark, tables_dir, "rank_lines"))
    if last is None:
        raise ValueError("no complete round of saved ranks to resume from")
    start = saved.where(F.col("round") == last).select("node", "rank")
    links = prepare_links(_wiki_edges(spark, tables_dir), storage="memory_and_disk")
    try:
        ranks = ScratchTable(run_rounds(links, start, max(WIKI_ROUNDS - last, 0)), "ranks").rows
    finally:
        links.release()
    write_ranks(ranks, scratch_path(spark, "wiki_pagerank_resume"))
    return ranks


WIKI_PAGERANK_RESUME_SQL = _resume_sql(WIKI_ROUNDS - SAVED_ROUND)
