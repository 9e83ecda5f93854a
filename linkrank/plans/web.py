"""Queries over the commented web-graph export (``web_lines``).

Edges are the non-comment lines, field 1 to field 2, ids as exact strings;
a non-comment line with fewer than two fields fails the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.jobs import WEB_ROUNDS, web_pagerank_job
from linkrank.operators import cleaning, graph, stats
from linkrank.operators.bow_tie import bow_tie
from linkrank.operators.communities import communities
from linkrank.operators.hubs import hubs_and_authorities
from linkrank.operators.pagerank import pagerank, rank_history
from linkrank.operators.reach import link_depths
from linkrank.plans.sql import WEB_EDGES_BODY, history_sql, ranks_sql
from linkrank.sources.lines import read_line_table
from linkrank.sources.tables import table_path
from linkrank.workspace import scratch_path


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(tables_dir, "web_lines"))


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.web_edges(_lines(spark, tables_dir))


def web_lines_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line as stored, repeats included."""
    return _lines(spark, tables_dir)


WEB_LINES_SCAN_SQL = "SELECT file_name, line_no, value FROM web_lines"


def web_drop_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines without the ``#`` comment lines, wherever they occur."""
    return cleaning.drop_comments(_lines(spark, tables_dir))


WEB_DROP_COMMENTS_SQL = (
    "SELECT file_name, line_no, value FROM web_lines WHERE NOT starts_with(value, '#')"
)


def web_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export parsed strictly into ``src, dst``."""
    return _edges(spark, tables_dir)


WEB_EDGES_SQL = WEB_EDGES_BODY


def web_lines_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that would fail the strict parse, quarantined to a side table.

    The bad lines are written to a new Parquet table under the checkpoint
    directory and returned from there; an empty result means the export
    parses.
    """
    bad = cleaning.bad_web_lines(_lines(spark, tables_dir)).select(
        "file_name", "line_no", "value", "n_fields"
    )
    path = scratch_path(spark, "web_lines_quarantine")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


WEB_LINES_VALIDATE_SQL = """
SELECT file_name, line_no, value,
       CAST(CASE WHEN length(value) > 0 AND length(rtrim(value, chr(9))) = 0 THEN 0
                 ELSE len(string_split(rtrim(value, chr(9)), chr(9))) END AS INTEGER) AS n_fields
FROM web_lines
WHERE NOT starts_with(value, '#')
  AND (CASE WHEN length(value) > 0 AND length(rtrim(value, chr(9))) = 0 THEN 0
            ELSE len(string_split(rtrim(value, chr(9)), chr(9))) END) < 2
"""


def web_out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges per source, duplicates and self-loops included."""
    return graph.out_degree(_edges(spark, tables_dir))


WEB_OUT_DEGREE_SQL = (
    f"SELECT src, CAST(count(*) AS INTEGER) AS deg FROM ({WEB_EDGES_BODY}) GROUP BY src"
)


def web_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges into each target and the distinct sources linking to it."""
    return graph.in_degree(_edges(spark, tables_dir))


WEB_IN_DEGREE_SQL = f"""
SELECT dst AS node, count(*) AS n_links, count(DISTINCT src) AS n_sources
FROM ({WEB_EDGES_BODY}) GROUP BY dst
"""


def web_self_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes with edges to themselves and how many (exact id match)."""
    edges = _edges(spark, tables_dir)
    return (
        edges.where(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("node"))
        .agg(F.count(F.lit(1)).alias("n_loops"))
    )


WEB_SELF_LOOPS_SQL = f"""
SELECT src AS node, count(*) AS n_loops FROM ({WEB_EDGES_BODY}) WHERE src = dst GROUP BY src
"""


def web_id_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digit-only ids that differ only by leading zeros, kept as separate nodes."""
    return stats.digit_spelling_variants(_edges(spark, tables_dir))


WEB_ID_SPELLING_VARIANTS_SQL = f"""
WITH e AS MATERIALIZED ({WEB_EDGES_BODY}),
ids AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
forms AS (
  SELECT id, CASE WHEN ltrim(id, '0') = '' THEN '0' ELSE ltrim(id, '0') END AS number_form
  FROM ids WHERE regexp_full_match(id, '[0-9]+')),
variants AS (
  SELECT number_form, count(*) AS n_spellings FROM forms GROUP BY number_form HAVING count(*) > 1),
x AS MATERIALIZED (SELECT row_number() OVER () AS e_id, src, dst FROM e),
touch AS (
  SELECT DISTINCT e_id, number_form FROM (
    SELECT x.e_id, f.number_form FROM x JOIN forms f ON f.id = x.src
    UNION ALL
    SELECT x.e_id, f.number_form FROM x JOIN forms f ON f.id = x.dst))
SELECT v.number_form, v.n_spellings, count(t.e_id) AS n_edges
FROM variants v JOIN touch t USING (number_form)
GROUP BY v.number_form, v.n_spellings
"""


def web_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-round ranks, saved as ``(node,rank)`` text and returned."""
    return web_pagerank_job(
        spark,
        table_path(tables_dir, "web_lines"),
        scratch_path(spark, "web_pagerank"),
        input_format="parquet",
    )


WEB_PAGERANK_SQL = ranks_sql(WEB_EDGES_BODY, WEB_ROUNDS)


def web_pagerank_cached(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same ranks with the placed links kept in memory across rounds."""
    return web_pagerank_job(
        spark,
        table_path(tables_dir, "web_lines"),
        scratch_path(spark, "web_pagerank_cached"),
        cached=True,
        input_format="parquet",
    )


WEB_PAGERANK_CACHED_SQL = WEB_PAGERANK_SQL


def web_pagerank_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node's rank in each round 1..10."""
    history = rank_history(_edges(spark, tables_dir), WEB_ROUNDS)
    return history.where(F.col("round") >= 1)


WEB_PAGERANK_ROUNDS_SQL = (
    history_sql(WEB_EDGES_BODY, WEB_ROUNDS) + "\nSELECT round, node, rank FROM h WHERE round >= 1"
)


def web_rank_mass_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked nodes and total rank in each round 0..10."""
    return stats.mass_by_round(rank_history(_edges(spark, tables_dir), WEB_ROUNDS))


WEB_RANK_MASS_BY_ROUND_SQL = (
    history_sql(WEB_EDGES_BODY, WEB_ROUNDS)
    + "\nSELECT round, count(*) AS n_nodes, sum(rank) AS total_rank FROM h GROUP BY round"
)


def web_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred highest ten-round ranks, ties by node."""
    return stats.top_ranked(pagerank(_edges(spark, tables_dir), WEB_ROUNDS), 100)


WEB_TOP_PAGES_SQL = (
    ranks_sql(WEB_EDGES_BODY, WEB_ROUNDS).replace(
        f"\nSELECT node, rank FROM r{WEB_ROUNDS}",
        f"\nSELECT CAST(row_number() OVER (ORDER BY rank DESC, node) AS INTEGER) AS pos, node, rank"
        f" FROM r{WEB_ROUNDS} ORDER BY rank DESC, node LIMIT 100",
    )
)


def web_rank_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the ten-round ranks."""
    ranks = pagerank(_edges(spark, tables_dir), WEB_ROUNDS)
    return stats.approx_quantiles(ranks, "rank", [0.01, 0.25, 0.5, 0.75, 0.99])


#: Ids of the site entry pages.
ENTRY_PAGES = tuple(str(i) for i in range(1, 9))


def web_click_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many links each page lies from the nearest site entry page."""
    entries = spark.createDataFrame([(page,) for page in ENTRY_PAGES], "node string")
    return link_depths(_edges(spark, tables_dir), entries)


WEB_CLICK_DEPTH_SQL = f"""
WITH RECURSIVE e AS MATERIALIZED (SELECT DISTINCT * FROM ({WEB_EDGES_BODY})),
d(node, depth) USING KEY (node) AS (
  SELECT node, 0 FROM (SELECT src AS node FROM e UNION SELECT dst FROM e) WHERE node IN {ENTRY_PAGES}
  UNION
  SELECT e.dst, min(d.depth) + 1 FROM d JOIN e ON e.src = d.node
  LEFT JOIN recurring.d AS known ON known.node = e.dst WHERE known.node IS NULL GROUP BY e.dst)
SELECT node, depth FROM d
"""


def web_bow_tie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's strongly connected component and its place around the greatest one."""
    return bow_tie(_edges(spark, tables_dir))


WEB_BOW_TIE_SQL = f"""
WITH RECURSIVE e AS MATERIALIZED (SELECT DISTINCT * FROM ({WEB_EDGES_BODY})),
r(a, b) AS (
  SELECT node, node FROM (SELECT src AS node FROM e UNION SELECT dst FROM e)
  UNION
  SELECT r.a, e.dst FROM r JOIN e ON e.src = r.b),
c AS MATERIALIZED (SELECT x.a AS node, min(x.b) AS component FROM r x JOIN r y ON x.a = y.b AND x.b = y.a GROUP BY x.a),
core AS (SELECT component AS core FROM c GROUP BY component ORDER BY count(*) DESC, component LIMIT 1)
SELECT node, component,
  CASE WHEN component = core THEN 'core'
       WHEN node IN (SELECT a FROM r, core WHERE b = core) THEN 'in'
       WHEN node IN (SELECT b FROM r, core WHERE a = core) THEN 'out'
       ELSE 'other' END AS region
FROM c, core
"""


def web_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's community: pages that link mostly among themselves."""
    return communities(_edges(spark, tables_dir))


def web_hubs_authorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's score as a hub and as an authority after ten rounds."""
    return hubs_and_authorities(_edges(spark, tables_dir), WEB_ROUNDS)


def _hubs_sql(rounds: int) -> str:
    """DuckDB: one pair of CTEs for each round, then both scores at unit length."""
    sums = lambda own, other, scores: f"(SELECT e.{own} AS node, sum(s.score) AS score FROM e JOIN {scores} s ON s.node = e.{other} GROUP BY e.{own})"
    ctes = [f"e AS MATERIALIZED ({WEB_EDGES_BODY})", "h0 AS (SELECT DISTINCT src AS node, 1.0::DOUBLE AS score FROM e)"]
    for k in range(1, rounds + 1):
        ctes += [f"a{k} AS MATERIALIZED {sums('dst', 'src', f'h{k - 1}')}", f"h{k} AS MATERIALIZED {sums('src', 'dst', f'a{k}')}"]
    unit = lambda scores: f"coalesce({scores}.score / (SELECT sqrt(sum(score * score)) FROM {scores}), 0)"
    last = f"SELECT node, {unit(f'a{rounds}')} AS authority, {unit(f'h{rounds}')} AS hub FROM a{rounds} FULL JOIN h{rounds} USING (node)"
    return "WITH " + ",\n".join(ctes) + "\n" + last


WEB_HUBS_AUTHORITIES_SQL = _hubs_sql(WEB_ROUNDS)


__all__ = [name for name in dir() if name.startswith("web_")]
