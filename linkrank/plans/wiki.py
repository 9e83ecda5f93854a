"""Queries over the wiki article-link dump (``wiki_lines``).

Edges are the lower-cased lines that split into exactly two fields, minus
links whose target contains ``:``; every input row counts, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.hashing import shard_of
from linkrank.functions.text import tab_fields
from linkrank.jobs import WIKI_ROUNDS, wiki_pagerank_job
from linkrank.operators import cleaning, graph, stats
from linkrank.operators.layout import shard_by_key
from linkrank.operators.misspelt import link_repairs
from linkrank.operators.numbering import number_nodes, numbered_links
from linkrank.operators.pagerank import pagerank, pagerank_by_number, rank_history
from linkrank.operators.related import related_targets
from linkrank.plans.sql import (
    WIKI_EDGES_BODY,
    WIKI_TWO_FIELD_BODY,
    history_sql,
    ranks_sql,
    shard_sql,
)
from linkrank.sources.lines import read_line_table
from linkrank.sources.tables import table_path
from linkrank.workspace import ScratchTable, scratch_path

CATEGORY_PREFIXES = ("category:",)
# a target is "heavy" from this share of all links on (tolerance band 0.0005..0.002)
HEAVY_SHARE = 0.001


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(tables_dir, "wiki_lines"))


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.wiki_edges(_lines(spark, tables_dir))


# ---------------------------------------------------------------- lines


def wiki_lines_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dump line of all files, as stored."""
    return _lines(spark, tables_dir)


WIKI_LINES_SCAN_SQL = "SELECT file_name, line_no, value FROM wiki_lines"


def wiki_lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line lower-cased as a whole; nothing trimmed or dropped."""
    return cleaning.lowercase_lines(_lines(spark, tables_dir))


WIKI_LOWERCASE_SQL = "SELECT file_name, line_no, lower(value) AS value FROM wiki_lines"


def wiki_two_field_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased lines with exactly a source and a target."""
    return cleaning.keep_two_fields(cleaning.lowercase_lines(_lines(spark, tables_dir)))


WIKI_TWO_FIELD_LINES_SQL = """
SELECT file_name, line_no, lower(value) AS value FROM wiki_lines
WHERE len(string_split(rtrim(lower(value), chr(9)), chr(9))) = 2
"""


def wiki_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned, case-folded edge list."""
    return _edges(spark, tables_dir)


WIKI_EDGES_SQL = WIKI_EDGES_BODY


def wiki_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are not exactly two fields, with their field count."""
    return cleaning.malformed_lines(_lines(spark, tables_dir)).select(
        "file_name", "line_no", "value", "n_fields"
    )


WIKI_MALFORMED_LINES_SQL = """
SELECT file_name, line_no, value, n_fields FROM (
  SELECT file_name, line_no, value,
         CAST(CASE WHEN length(value) > 0 AND length(rtrim(value, chr(9))) = 0 THEN 0
                   ELSE len(string_split(rtrim(value, chr(9)), chr(9))) END AS INTEGER) AS n_fields
  FROM wiki_lines)
WHERE n_fields <> 2
"""


def wiki_namespace_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links dropped for a namespaced target, per namespace."""
    dropped = cleaning.namespaced_links(_lines(spark, tables_dir))
    per_target = dropped.groupBy("namespace", "dst").agg(F.count(F.lit(1)).alias("n"))
    return per_target.groupBy("namespace").agg(
        F.sum("n").alias("n_links"), F.count(F.lit(1)).alias("n_targets")
    )


WIKI_NAMESPACE_DROPPED_SQL = f"""
SELECT split_part(dst, ':', 1) AS namespace, count(*) AS n_links, count(DISTINCT dst) AS n_targets
FROM ({WIKI_TWO_FIELD_BODY}) WHERE contains(dst, ':') GROUP BY 1
"""


def wiki_line_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file: lines, blank, malformed, namespaced and kept."""
    return cleaning.line_quality_by_file(_lines(spark, tables_dir))


WIKI_LINE_QUALITY_BY_FILE_SQL = """
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE value = '') AS n_blank,
       count(*) FILTER (WHERE len(f) <> 2) AS n_malformed,
       count(*) FILTER (WHERE len(f) = 2 AND contains(f[2], ':')) AS n_namespaced,
       count(*) FILTER (WHERE len(f) = 2 AND NOT contains(f[2], ':')) AS n_edges
FROM (SELECT file_name, value, string_split(rtrim(lower(value), chr(9)), chr(9)) AS f FROM wiki_lines)
GROUP BY file_name
"""


def wiki_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets written in several letter cases that case folding merges."""
    fields = tab_fields("value")
    targets = (
        _lines(spark, tables_dir)
        .select(fields.alias("f"))
        .where(F.size("f") == 2)
        .select(F.get("f", 1).alias("target"))
    )
    spellings = targets.groupBy(F.lower("target").alias("node"), "target").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        spellings.groupBy("node")
        .agg(F.count(F.lit(1)).alias("n_spellings"), F.sum("n").alias("n_links"))
        .where(F.col("n_spellings") > 1)
    )


WIKI_CASE_VARIANTS_SQL = """
SELECT lower(f[2]) AS node, count(DISTINCT f[2]) AS n_spellings, count(*) AS n_links
FROM (SELECT string_split(rtrim(value, chr(9)), chr(9)) AS f FROM wiki_lines)
WHERE len(f) = 2 GROUP BY 1 HAVING count(DISTINCT f[2]) > 1
"""


# ---------------------------------------------------------------- graph


def wiki_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One neighbour list per source, one element per edge."""
    return graph.adjacency(_edges(spark, tables_dir))


WIKI_ADJACENCY_SQL = f"SELECT src, list(dst) AS dsts FROM ({WIKI_EDGES_BODY}) GROUP BY src"


def wiki_out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-links per source after cleaning, duplicates included."""
    return graph.out_degree(_edges(spark, tables_dir))


WIKI_OUT_DEGREE_SQL = (
    f"SELECT src, CAST(count(*) AS INTEGER) AS deg FROM ({WIKI_EDGES_BODY}) GROUP BY src"
)


def wiki_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-links per target and distinct sources linking to it."""
    return graph.in_degree(_edges(spark, tables_dir))


WIKI_IN_DEGREE_SQL = f"""
SELECT dst AS node, count(*) AS n_links, count(DISTINCT src) AS n_sources
FROM ({WIKI_EDGES_BODY}) GROUP BY dst
"""


def wiki_duplicate_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links listed more than once, with their multiplicity."""
    return (
        graph.valid_edges(_edges(spark, tables_dir))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


WIKI_DUPLICATE_EDGES_SQL = f"""
SELECT src, dst, count(*) AS n FROM ({WIKI_EDGES_BODY}) GROUP BY src, dst HAVING count(*) > 1
"""


def wiki_initial_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round 0: every source at rank 1.0."""
    return graph.initial_ranks(_edges(spark, tables_dir))


WIKI_INITIAL_RANKS_SQL = (
    f"SELECT DISTINCT src AS node, 1.0::DOUBLE AS rank FROM ({WIKI_EDGES_BODY})"
)


def wiki_contributions_round1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each edge's first-round share ``1 / deg(source)``."""
    edges = _edges(spark, tables_dir)
    return graph.contributions(edges, graph.initial_ranks(edges))


WIKI_CONTRIBUTIONS_ROUND1_SQL = f"""
WITH e AS MATERIALIZED ({WIKI_EDGES_BODY}),
d AS (SELECT src, count(*) AS deg FROM e GROUP BY src)
SELECT e.dst AS node, 1.0::DOUBLE / d.deg AS contribution FROM e JOIN d USING (src)
"""


def wiki_contribution_sums_round1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-round shares summed per receiving node."""
    edges = _edges(spark, tables_dir)
    return graph.sum_contributions(graph.contributions(edges, graph.initial_ranks(edges)))


WIKI_CONTRIBUTION_SUMS_ROUND1_SQL = f"""
WITH e AS MATERIALIZED ({WIKI_EDGES_BODY}),
d AS (SELECT src, count(*) AS deg FROM e GROUP BY src)
SELECT e.dst AS node, sum(1.0::DOUBLE / d.deg) AS total FROM e JOIN d USING (src) GROUP BY e.dst
"""


def wiki_pagerank_round1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after the first round."""
    return pagerank(_edges(spark, tables_dir), 1)


WIKI_PAGERANK_ROUND1_SQL = ranks_sql(WIKI_EDGES_BODY, 1)


# ---------------------------------------------------------------- approximate


def wiki_distinct_nodes_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sources, targets and nodes (HyperLogLog++)."""
    return stats.approx_distinct_nodes(_edges(spark, tables_dir))


def wiki_in_degree_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of in-links per target."""
    in_deg = graph.in_degree(_edges(spark, tables_dir))
    return stats.approx_quantiles(in_deg, "n_links", [0.5, 0.9, 0.99, 0.999])


def wiki_heavy_targets_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets receiving at least a 0.1 % share of all links.

    The per-target counts are exact (a hash aggregation with a map-side
    phase, so the hottest target costs one row per task); the share cut-off
    sits inside the allowed band.
    """
    in_deg = graph.valid_edges(_edges(spark, tables_dir)).groupBy(
        F.col("dst").alias("node")
    ).agg(F.count(F.lit(1)).alias("n_links"))
    total = in_deg.agg(F.sum("n_links")).scalar()
    return in_deg.where(F.col("n_links") >= F.lit(HEAVY_SHARE) * total).select("node", "n_links")


WIKI_HEAVY_TARGETS_APPROX_SQL = f"""
WITH e AS MATERIALIZED ({WIKI_EDGES_BODY}),
c AS (SELECT dst AS node, count(*) AS n_links FROM e GROUP BY dst)
SELECT node, n_links FROM c WHERE n_links >= {HEAVY_SHARE} * (SELECT count(*) FROM e)
"""


# ---------------------------------------------------------------- ranking


def wiki_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-round ranks, saved as ``(node,rank)`` text and returned."""
    return wiki_pagerank_job(
        spark,
        table_path(tables_dir, "wiki_lines"),
        scratch_path(spark, "wiki_pagerank"),
        input_format="parquet",
    )


WIKI_PAGERANK_SQL = ranks_sql(WIKI_EDGES_BODY, WIKI_ROUNDS)


def wiki_pagerank_cached(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-round ranks with the placed links cached; returned to the caller."""
    return wiki_pagerank_job(
        spark,
        table_path(tables_dir, "wiki_lines"),
        None,
        cached=True,
        input_format="parquet",
    )


WIKI_PAGERANK_CACHED_SQL = WIKI_PAGERANK_SQL


def wiki_pagerank_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-round ranks in 30 node partitions, written as 30 shard part files."""
    return wiki_pagerank_job(
        spark,
        table_path(tables_dir, "wiki_lines"),
        scratch_path(spark, "wiki_pagerank_partitioned"),
        partitions=30,
        shard_output=True,
        input_format="parquet",
    )


WIKI_PAGERANK_PARTITIONED_SQL = WIKI_PAGERANK_SQL


def wiki_pagerank_partitioned_cached(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-round ranks in 337 node partitions, links cached, every row returned."""
    return wiki_pagerank_job(
        spark,
        table_path(tables_dir, "wiki_lines"),
        None,
        partitions=337,
        cached=True,
        input_format="parquet",
    )


WIKI_PAGERANK_PARTITIONED_CACHED_SQL = WIKI_PAGERANK_SQL


def wiki_pagerank_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-round ranks keeping ``category:`` links."""
    edges = cleaning.wiki_edges(_lines(spark, tables_dir), keep_prefixes=CATEGORY_PREFIXES)
    return pagerank(edges, WIKI_ROUNDS)


WIKI_PAGERANK_CATEGORY_SQL = ranks_sql(
    f"SELECT * FROM ({WIKI_TWO_FIELD_BODY}) "
    "WHERE NOT contains(dst, ':') OR starts_with(dst, 'category:')",
    WIKI_ROUNDS,
)


def wiki_pagerank_30_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty rounds; writing each round's ranks keeps the plans short."""
    return pagerank_by_number(_edges(spark, tables_dir), 30)


WIKI_PAGERANK_30_ROUNDS_SQL = ranks_sql(WIKI_EDGES_BODY, 30)


def wiki_rank_mass_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked nodes and total rank in each round 0..5."""
    return stats.mass_by_round(rank_history(_edges(spark, tables_dir), WIKI_ROUNDS))


WIKI_RANK_MASS_BY_ROUND_SQL = (
    history_sql(WIKI_EDGES_BODY, WIKI_ROUNDS)
    + "\nSELECT round, count(*) AS n_nodes, sum(rank) AS total_rank FROM h GROUP BY round"
)


def wiki_vanished_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded nodes without a round-5 rank, and the last round they had one."""
    history = rank_history(_edges(spark, tables_dir), WIKI_ROUNDS)
    per_node = history.groupBy("node").agg(
        F.min("round").alias("first_round"), F.max("round").alias("last_round")
    )
    return per_node.where(
        (F.col("first_round") == 0) & (F.col("last_round") < WIKI_ROUNDS)
    ).select("node", F.col("last_round").cast("int").alias("last_round"))


WIKI_VANISHED_SOURCES_SQL = (
    history_sql(WIKI_EDGES_BODY, WIKI_ROUNDS)
    + f"""
SELECT node, CAST(max(round) AS INTEGER) AS last_round FROM h GROUP BY node
HAVING min(round) = 0 AND max(round) < {WIKI_ROUNDS}"""
)


def wiki_dangling_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-5 ranked nodes without out-links, whose mass the ranking loses."""
    edges = _edges(spark, tables_dir)
    ranks = pagerank(edges, WIKI_ROUNDS)
    sources = graph.valid_edges(edges).select(F.col("src").alias("node")).distinct()
    return ranks.join(sources, "node", "left_anti")


WIKI_DANGLING_NODES_SQL = (
    ranks_sql(WIKI_EDGES_BODY, WIKI_ROUNDS).replace(
        f"\nSELECT node, rank FROM r{WIKI_ROUNDS}",
        f"\nSELECT node, rank FROM r{WIKI_ROUNDS} WHERE node NOT IN (SELECT src FROM d)",
    )
)


def wiki_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred highest five-round ranks."""
    return stats.top_ranked(pagerank(_edges(spark, tables_dir), WIKI_ROUNDS), 100)


WIKI_TOP_PAGES_SQL = ranks_sql(WIKI_EDGES_BODY, WIKI_ROUNDS).replace(
    f"\nSELECT node, rank FROM r{WIKI_ROUNDS}",
    f"\nSELECT CAST(row_number() OVER (ORDER BY rank DESC, node) AS INTEGER) AS pos, node, rank"
    f" FROM r{WIKI_ROUNDS} ORDER BY rank DESC, node LIMIT 100",
)


# ---------------------------------------------------------------- placement


def wiki_node_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node's JVM-hash shard among 30 and among 337."""
    nodes = graph.node_ids(_edges(spark, tables_dir))
    return nodes.select("node", shard_of("node", 30).alias("shard_30"), shard_of("node", 337).alias("shard_337"))


WIKI_NODE_SHARDS_SQL = f"""
WITH e AS MATERIALIZED ({WIKI_EDGES_BODY}),
n AS (SELECT src AS node FROM e UNION SELECT dst FROM e)
SELECT node, {shard_sql('node', 30)} AS shard_30, {shard_sql('node', 337)} AS shard_337 FROM n
"""


def wiki_shard_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources and links per node-hash shard of 337, to spot skew.

    Out-degrees are summed per source first, so the hash is computed once per
    source rather than once per link.
    """
    deg = graph.valid_edges(_edges(spark, tables_dir)).groupBy("src").agg(
        F.count(F.lit(1)).alias("deg")
    )
    return deg.groupBy(shard_of("src", 337).alias("shard")).agg(
        F.count(F.lit(1)).alias("n_sources"), F.sum("deg").alias("n_edges")
    )


WIKI_SHARD_BALANCE_SQL = f"""
SELECT {shard_sql('src', 337)} AS shard, count(DISTINCT src) AS n_sources, count(*) AS n_edges
FROM ({WIKI_EDGES_BODY}) GROUP BY 1
"""


def wiki_rank_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-round ranks labelled with their shard of 30, stored one folder per shard."""
    ranks = pagerank(_edges(spark, tables_dir), WIKI_ROUNDS)
    # one task per shard writes its folder, instead of every task a file in each
    labelled = shard_by_key(ranks.select("node", "rank"), "node", 30).repartition("shard")
    path = scratch_path(spark, "wiki_rank_shards")
    labelled.write.mode("errorifexists").partitionBy("shard").parquet(path)
    return spark.read.parquet(path).select("node", "rank", F.col("shard").cast("int"))


WIKI_RANK_SHARDS_SQL = ranks_sql(WIKI_EDGES_BODY, WIKI_ROUNDS).replace(
    f"\nSELECT node, rank FROM r{WIKI_ROUNDS}",
    f"\nSELECT node, rank, {shard_sql('node', 30)} AS shard FROM r{WIKI_ROUNDS}",
)


def wiki_rank_changes_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each node's rank in rounds 1..5 beside its rank in the round before.

    ``prev_rank`` is null when the node had no rank in the previous round (it
    is newly reached); ``change`` is then null too.  Shows where ranks settle
    and where mass appears or drains round by round.
    """
    history = rank_history(_edges(spark, tables_dir), WIKI_ROUNDS)
    before = history.select(
        (F.col("round") + 1).alias("round"), "node", F.col("rank").alias("prev_rank")
    )
    return (
        history.where(F.col("round") >= 1)
        .join(before, ["round", "node"], "left")
        .select(
            F.col("round").cast("int").alias("round"),
            "node",
            "rank",
            "prev_rank",
            (F.col("rank") - F.col("prev_rank")).alias("change"),
        )
    )


WIKI_RANK_CHANGES_BY_ROUND_SQL = (
    history_sql(WIKI_EDGES_BODY, WIKI_ROUNDS)
    + """
SELECT CAST(a.round AS INTEGER) AS round, a.node, a.rank, b.rank AS prev_rank, a.rank - b.rank AS change
FROM h a LEFT JOIN h b ON b.node = a.node AND b.round = a.round - 1
WHERE a.round >= 1"""
)


def wiki_numbered_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links as pairs of numbers, beside a table of each article's number and title.

    Both are written to one new folder, as ``nodes`` and ``links``.
    """
    edges = _edges(spark, tables_dir)
    path = scratch_path(spark, "wiki_numbered_graph")
    number_nodes(edges).write.parquet(f"{path}/nodes")
    numbered_links(edges, spark.read.parquet(f"{path}/nodes")).write.parquet(f"{path}/links")
    return spark.read.parquet(f"{path}/links")


WIKI_NUMBERED_GRAPH_SQL = f"""
WITH e AS MATERIALIZED ({WIKI_EDGES_BODY}),
n AS MATERIALIZED (SELECT node, row_number() OVER (ORDER BY node) - 1 AS id FROM (SELECT src AS node FROM e UNION SELECT dst FROM e))
SELECT s.id AS src_id, d.id AS dst_id, count(*) AS n_links
FROM e JOIN n s ON s.node = e.src JOIN n d ON d.node = e.dst GROUP BY s.id, d.id
"""


def wiki_related_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten articles most often linked from the same sources, for every article."""
    edges = _edges(spark, tables_dir)
    nodes = number_nodes(edges)
    links = numbered_links(edges, nodes).select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    found = related_targets(ScratchTable(links, "links").rows)
    titles = lambda name, own: nodes.select(F.col("node").alias(name), F.col("id").alias(own))
    named = found.join(titles("node", "target"), "target").withColumnRenamed("related", "other").join(titles("related", "other"), "other")
    return named.select("node", "pos", "related", "n_common", "score")


WIKI_RELATED_ARTICLES_SQL = f"""
WITH e AS MATERIALIZED (SELECT DISTINCT * FROM ({WIKI_EDGES_BODY})),
s AS (SELECT dst, count(*) AS n FROM e GROUP BY dst),
p AS (SELECT a.dst AS node, b.dst AS related, count(*) AS n_common FROM e a JOIN e b ON a.src = b.src AND a.dst <> b.dst GROUP BY ALL),
q AS (SELECT p.*, n_common / (x.n + y.n - n_common) AS score FROM p JOIN s x ON x.dst = node JOIN s y ON y.dst = related)
SELECT node, CAST(pos AS INTEGER) AS pos, related, n_common, score
FROM (SELECT *, row_number() OVER (PARTITION BY node ORDER BY score DESC, n_common DESC, related) AS pos FROM q) WHERE pos <= 10
"""


def wiki_link_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For links to titles that are no article, the article most likely meant."""
    return link_repairs(_edges(spark, tables_dir))


# titles as they are, without one character, with one left open, and with two swapped
WIKI_LINK_REPAIRS_SQL = f"""
WITH e AS MATERIALIZED ({WIKI_EDGES_BODY}),
n AS (SELECT dst AS node, count(*) AS n_links FROM e GROUP BY dst),
t AS MATERIALIZED (SELECT s.node, coalesce(n.n_links, 0) AS n_links, s.node IN (SELECT src FROM e) AS article
                   FROM (SELECT src AS node FROM e UNION SELECT dst FROM e) s LEFT JOIN n USING (node)),
c AS (SELECT *, unnest(range(1, length(node) + 1)) AS i FROM t),
k AS MATERIALIZED (
  SELECT node, n_links, article, CASE WHEN article THEN 'whole' ELSE 'less' END AS form, 0 AS i, node AS rest FROM t
  UNION SELECT node, n_links, article, CASE WHEN article THEN 'less' ELSE 'whole' END, 0, left(node, i - 1) || substr(node, i + 1) FROM c
  UNION SELECT node, n_links, article, 'open', i, left(node, i - 1) || substr(node, i + 1) FROM c
  UNION SELECT node, n_links, article, 'whole', 0, left(node, i - 1) || substr(node, i + 1, 1) || substr(node, i, 1) || substr(node, i + 2) FROM c
        WHERE NOT article AND i < length(node)),
p AS (SELECT DISTINCT b.node, b.n_links, a.node AS candidate, a.n_links AS links_in
      FROM k b JOIN k a ON a.article AND NOT b.article AND a.form = b.form AND a.i = b.i AND a.rest = b.rest)
SELECT node, n_links, count(*) AS n_candidates, first(candidate ORDER BY links_in DESC, candidate) AS suggestion FROM p GROUP BY node, n_links
"""
