"""Streaming queries run to completion over a folder of tables.

Each query streams one table of ``tables_dir`` (a file, or a folder of part
files), processes everything that has arrived (``availableNow``), and returns
the job's output table.  Checkpoints and
outputs go to new folders under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.plans.crawl import (
    CRAWL_CURRENT_LINKS_SQL,
    CRAWL_HOST_PAGERANK_SQL,
    CRAWL_LATE_FETCHES_SQL,
    CRAWL_LINK_MERGE_SQL,
)
from linkrank.plans.sql import WIKI_EDGES_BODY, ranks_sql
from linkrank.sources.tables import table, table_path
from linkrank.streaming import jobs
from linkrank.streaming.tables import BatchTable, KeyedTable, VersionedTable
from linkrank.workspace import scratch_path


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def _arrived(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Location of a table to stream; fails if there is none.

    It is given as a pattern, which a file stream takes for a file as well as
    for a folder.
    """
    table(spark, tables_dir, name)  # a stream would wait for a missing folder
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def web_lines_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines streamed into an appended edge table."""
    out, ckpt = _folders(spark, "web_lines_stream_ingest")
    jobs.ingest_web_lines(spark, _arrived(spark, tables_dir, "web_lines"), out, ckpt)
    return jobs.read_web_edges(spark, out)


def wiki_lines_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines streamed into an edge table, malformed lines quarantined."""
    out, ckpt = _folders(spark, "wiki_lines_stream_ingest")
    jobs.ingest_wiki_lines(
        spark, _arrived(spark, tables_dir, "wiki_lines"), f"{out}/edges", f"{out}/quarantine", ckpt
    )
    return BatchTable(f"{out}/edges", jobs.EDGE_LINE_SCHEMA).read(spark)


def wiki_in_degree_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running in-link counts per wiki node."""
    out, ckpt = _folders(spark, "wiki_in_degree_stream")
    jobs.wiki_in_degree_stream(spark, _arrived(spark, tables_dir, "wiki_lines"), out, ckpt)
    return KeyedTable(out, jobs.NODE_COUNT_SCHEMA, ["node"]).latest(spark)


def wiki_pagerank_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks re-published after each batch of dump lines; the final version."""
    out, ckpt = _folders(spark, "wiki_pagerank_incremental")
    jobs.wiki_pagerank_incremental(spark, _arrived(spark, tables_dir, "wiki_lines"), out, ckpt)
    return VersionedTable(f"{out}/ranks", jobs.RANK_SCHEMA).latest(spark)


def crawl_in_degree_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running link and page counts per linked URL."""
    out, ckpt = _folders(spark, "crawl_in_degree_stream")
    jobs.crawl_in_degree_stream(spark, _arrived(spark, tables_dir, "crawl_edges"), out, ckpt)
    return KeyedTable(f"{out}/counts", jobs.URL_COUNT_SCHEMA, ["node"]).latest(spark)


def crawl_link_merge_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first/last-seen link table, upserted batch by batch."""
    out, ckpt = _folders(spark, "crawl_link_merge_stream")
    jobs.crawl_link_merge_stream(spark, _arrived(spark, tables_dir, "crawl_edges"), out, ckpt)
    return jobs.LinkTable(out).links.latest(spark)


def crawl_current_links_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's current links, kept up to date as fetches stream in."""
    out, ckpt = _folders(spark, "crawl_current_links_stream")
    jobs.crawl_current_links_stream(spark, _arrived(spark, tables_dir, "crawl_edges"), out, ckpt)
    return jobs.CurrentLinks(out).links.latest(spark)


def crawl_hourly_links_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and fetches per hour of fetch time, late rows included."""
    out, ckpt = _folders(spark, "crawl_hourly_links_stream")
    jobs.crawl_hourly_links_stream(spark, _arrived(spark, tables_dir, "crawl_edges"), out, ckpt)
    return VersionedTable(f"{out}/hours", jobs.HOURLY_SCHEMA).latest(spark)


def crawl_hourly_links_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts of windows closed by a one-hour watermark."""
    out, ckpt = _folders(spark, "crawl_hourly_links_watermarked")
    jobs.crawl_hourly_links_watermarked(spark, _arrived(spark, tables_dir, "crawl_edges"), out, ckpt)
    return jobs.read_parquet_sink(spark, out, jobs.HOURLY_SCHEMA)


def crawl_late_fetches_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late fetches routed to a quarantine table as the log streams in."""
    out, ckpt = _folders(spark, "crawl_late_fetches_stream")
    jobs.crawl_late_fetches_stream(spark, _arrived(spark, tables_dir, "crawl_edges"), out, ckpt)
    return VersionedTable(f"{out}/late", jobs.LATE_SCHEMA).latest(spark)


# The final table of each stream equals the batch answer over the whole input.

WEB_LINES_STREAM_INGEST_SQL = """
SELECT file_name, line_no, f[1] AS src, f[2] AS dst
FROM (SELECT file_name, line_no, string_split(rtrim(value, chr(9)), chr(9)) AS f
      FROM web_lines WHERE NOT starts_with(value, '#'))
"""

WIKI_LINES_STREAM_INGEST_SQL = """
SELECT file_name, line_no, f[1] AS src, f[2] AS dst
FROM (SELECT file_name, line_no, string_split(rtrim(lower(value), chr(9)), chr(9)) AS f FROM wiki_lines)
WHERE len(f) = 2 AND NOT contains(f[2], ':')
"""

WIKI_IN_DEGREE_STREAM_SQL = f"""
SELECT dst AS node, count(*) AS n_links FROM ({WIKI_EDGES_BODY}) GROUP BY dst
"""

CRAWL_IN_DEGREE_STREAM_SQL = """
SELECT dst_url AS node, count(*) AS n_links, count(DISTINCT src_url) AS n_pages
FROM (SELECT DISTINCT * FROM crawl_edges) WHERE dst_url IS NOT NULL GROUP BY dst_url
"""

CRAWL_HOURLY_LINKS_STREAM_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', fetched_at)) AS window_start,
       count(DISTINCT crawl_id) AS n_fetches, count(dst_url) AS n_links
FROM (SELECT DISTINCT * FROM crawl_edges) GROUP BY 1
"""

CRAWL_LINK_MERGE_STREAM_SQL = CRAWL_LINK_MERGE_SQL
CRAWL_CURRENT_LINKS_STREAM_SQL = CRAWL_CURRENT_LINKS_SQL
CRAWL_LATE_FETCHES_STREAM_SQL = CRAWL_LATE_FETCHES_SQL
WIKI_PAGERANK_INCREMENTAL_SQL = ranks_sql(WIKI_EDGES_BODY, jobs.WIKI_ROUNDS)


def crawl_host_pagerank_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-round host ranks, published anew after each batch of the log; the final ones."""
    out, ckpt = _folders(spark, "crawl_host_pagerank_stream")
    jobs.crawl_host_pagerank_stream(spark, _arrived(spark, tables_dir, "crawl_edges"), out, ckpt)
    return VersionedTable(f"{out}/ranks", jobs.RANK_SCHEMA).latest(spark)


CRAWL_HOST_PAGERANK_STREAM_SQL = CRAWL_HOST_PAGERANK_SQL
