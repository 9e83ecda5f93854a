"""Queries over the crawler's link log (``crawl_edges``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.urls import url_host
from linkrank.operators import crawl
from linkrank.operators.pagerank import pagerank, pagerank_by_number
from linkrank.operators.stats import DISTINCT_RSD
from linkrank.plans.sql import ranks_sql
from linkrank.sources.tables import table
from linkrank.streaming.jobs import update_current_links, update_link_table
from linkrank.workspace import ScratchTable, scratch_path

CRAWL_ROUNDS = 10


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "crawl_edges").select(*crawl.LOG_COLUMNS)


def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# DuckDB: one row per fetch, and each page's latest fetch
_FETCHES_SQL = """
f AS (SELECT src_url, crawl_id, max(fetched_at) AS fetched_at FROM crawl_edges GROUP BY ALL),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY src_url
                                  ORDER BY fetched_at DESC, crawl_id DESC) AS rn FROM f) WHERE rn = 1),
cur AS (SELECT DISTINCT c.src_url, c.dst_url, l.crawl_id, l.fetched_at
        FROM crawl_edges c JOIN latest l USING (src_url, crawl_id) WHERE c.dst_url IS NOT NULL)
"""


def _host_sql(col: str) -> str:
    return f"lower(split_part(split_part({col}, '://', 2), '/', 1))"


def crawl_link_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct link rows of the log, written as an edge table."""
    return _store(spark, crawl.link_rows(_log(spark, tables_dir)), "crawl_link_edges")


CRAWL_LINK_EDGES_SQL = "SELECT DISTINCT * FROM crawl_edges WHERE dst_url IS NOT NULL"


def crawl_link_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The link table of first and last sightings, built by upserting the log as one batch."""
    return update_link_table(_log(spark, tables_dir), scratch_path(spark, "crawl_links"))


CRAWL_LINK_MERGE_SQL = """
SELECT src_url, dst_url, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT crawl_id) AS n_fetches
FROM crawl_edges WHERE dst_url IS NOT NULL GROUP BY src_url, dst_url
"""


def crawl_current_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's links from its latest fetch, kept as a current-links table."""
    return update_current_links(_log(spark, tables_dir), scratch_path(spark, "crawl_current_links"))


CRAWL_CURRENT_LINKS_SQL = f"WITH {_FETCHES_SQL} SELECT * FROM cur"


def crawl_current_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-round ranks over the current link pairs."""
    current = crawl.current_links(_log(spark, tables_dir))
    edges = current.select(F.col("src_url").alias("src"), F.col("dst_url").alias("dst"))
    return pagerank(edges, CRAWL_ROUNDS)


CRAWL_CURRENT_PAGERANK_SQL = ranks_sql(
    f"WITH {_FETCHES_SQL} SELECT src_url AS src, dst_url AS dst FROM cur", CRAWL_ROUNDS
)


def crawl_host_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host-to-host link counts over the current links."""
    return crawl.host_links(crawl.current_links(_log(spark, tables_dir)))


CRAWL_HOST_LINKS_SQL = f"""
WITH {_FETCHES_SQL}
SELECT {_host_sql('src_url')} AS src_host, {_host_sql('dst_url')} AS dst_host,
       count(*) AS n_links, count(DISTINCT src_url) AS n_pages
FROM cur GROUP BY 1, 2
"""


def crawl_host_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-round ranks of hosts over current links between different hosts."""
    return pagerank(crawl.host_edges(crawl.current_links(_log(spark, tables_dir))), CRAWL_ROUNDS)


CRAWL_HOST_PAGERANK_SQL = ranks_sql(
    f"WITH {_FETCHES_SQL} SELECT * FROM (SELECT {_host_sql('src_url')} AS src, "
    f"{_host_sql('dst_url')} AS dst FROM cur) WHERE src <> dst",
    CRAWL_ROUNDS,
)


def crawl_log_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-round ranks over every logged link row, repeats counted."""
    edges = _log(spark, tables_dir).select(
        F.col("src_url").alias("src"), F.col("dst_url").alias("dst")
    )
    return pagerank(edges, CRAWL_ROUNDS)


CRAWL_LOG_PAGERANK_SQL = ranks_sql(
    "SELECT src_url AS src, dst_url AS dst FROM crawl_edges WHERE dst_url IS NOT NULL", CRAWL_ROUNDS
)


def crawl_late_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-arriving fetches, quarantined to a side table for review."""
    return _store(spark, crawl.late_fetches(_log(spark, tables_dir)), "crawl_late_fetches")


CRAWL_LATE_FETCHES_SQL = """
WITH f AS (SELECT DISTINCT crawl_id, src_url, fetched_at FROM crawl_edges),
p AS (SELECT *, max(fetched_at) OVER (ORDER BY crawl_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM f)
SELECT crawl_id, src_url, fetched_at,
       CAST(floor((epoch_us(prior) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM p WHERE epoch_us(prior) - epoch_us(fetched_at) > 3600000000
"""


def crawl_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches, links and failed fetches per UTC day."""
    return crawl.daily_activity(_log(spark, tables_dir))


CRAWL_DAILY_ACTIVITY_SQL = """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(DISTINCT crawl_id) AS n_fetches,
       count(dst_url) AS n_links,
       count(DISTINCT crawl_id) FILTER (WHERE status IN (404, 500)) AS n_failed
FROM (SELECT DISTINCT * FROM crawl_edges) GROUP BY 1
"""


def crawl_removed_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links the previous fetch listed and the latest fetch no longer does."""
    return crawl.removed_links(_log(spark, tables_dir))


CRAWL_REMOVED_LINKS_SQL = """
WITH f AS (SELECT src_url, crawl_id, max(fetched_at) AS fetched_at FROM crawl_edges GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY src_url ORDER BY fetched_at DESC, crawl_id DESC) AS rn FROM f),
last AS (SELECT src_url, crawl_id, fetched_at FROM o WHERE rn = 1),
prev AS (SELECT src_url, crawl_id FROM o WHERE rn = 2)
SELECT DISTINCT c.src_url, c.dst_url, last.fetched_at AS removed_at
FROM crawl_edges c JOIN prev ON c.crawl_id = prev.crawl_id AND c.src_url = prev.src_url
JOIN last ON last.src_url = prev.src_url
WHERE c.dst_url IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM crawl_edges c2
                  WHERE c2.crawl_id = last.crawl_id AND c2.src_url = last.src_url
                    AND c2.dst_url = c.dst_url)
"""


def crawl_fetch_status_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcomes and distinct pages per host."""
    return crawl.fetch_status_by_host(_log(spark, tables_dir))


CRAWL_FETCH_STATUS_BY_HOST_SQL = f"""
WITH f AS (SELECT DISTINCT crawl_id, src_url, status FROM crawl_edges)
SELECT {_host_sql('src_url')} AS host, count(*) AS n_fetches,
       count(*) FILTER (WHERE status = 200) AS n_ok,
       count(*) FILTER (WHERE status = 301) AS n_redirect,
       count(*) FILTER (WHERE status = 304) AS n_not_modified,
       count(*) FILTER (WHERE status IN (404, 500)) AS n_failed,
       count(DISTINCT src_url) AS n_pages
FROM f GROUP BY 1
"""


def crawl_distinct_targets_by_host_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source host: estimated distinct targets (HyperLogLog++) and exact link rows."""
    links = _log(spark, tables_dir).where(F.col("dst_url").isNotNull())
    return links.groupBy(url_host("src_url").alias("host")).agg(
        F.approx_count_distinct("dst_url", DISTINCT_RSD).cast("bigint").alias("n_targets"),
        F.count(F.lit(1)).alias("n_links"),
    )


def _address_sql(col: str) -> str:
    """DuckDB: the URL without its fragment, lower-cased before the third slash."""
    url = f"split_part({col}, '#', 1)"
    site = f"array_to_string(string_split({url}, '/')[1:3], '/')"
    return f"lower({site}) || substr({url}, length({site}) + 1)"


# the log by page address, then fetches and current links as above
_BY_ADDRESS_SQL = f"""
crawl_log AS MATERIALIZED (SELECT crawl_id, {_address_sql('src_url')} AS src_url, {_address_sql('dst_url')} AS dst_url,
                                  fetched_at, status, anchor FROM crawl_edges),
{_FETCHES_SQL.replace('crawl_edges', 'crawl_log')},
state AS (SELECT l.src_url, l.fetched_at, max(c.status) AS status
          FROM latest l JOIN crawl_log c USING (src_url, crawl_id) GROUP BY ALL)
"""


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl.by_address(_log(spark, tables_dir))


def crawl_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked pages that were never fetched, with their ten-round rank, to decide what to fetch next."""
    log = _pages(spark, tables_dir)
    current = ScratchTable(crawl.current_links(log).select("src_url", "dst_url"), "current").rows
    ranks = pagerank(current.select(F.col("src_url").alias("src"), F.col("dst_url").alias("dst")), CRAWL_ROUNDS)
    return crawl.unfetched_targets(log, current, ranks)


CRAWL_FRONTIER_SQL = ranks_sql(f"WITH {_BY_ADDRESS_SQL} SELECT src_url AS src, dst_url AS dst FROM cur", CRAWL_ROUNDS).replace(
    f"\nSELECT node, rank FROM r{CRAWL_ROUNDS}",
    f"""
SELECT e.dst AS url, count(*) AS n_pages, r.rank FROM e LEFT JOIN r{CRAWL_ROUNDS} r ON r.node = e.dst
WHERE e.dst NOT IN (SELECT {_address_sql('src_url')} FROM crawl_edges) GROUP BY e.dst, r.rank
""",
)


def crawl_broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current links to pages whose latest fetch failed, for repair."""
    return crawl.broken_links(_pages(spark, tables_dir))


CRAWL_BROKEN_LINKS_SQL = f"""
WITH {_BY_ADDRESS_SQL}
SELECT cur.src_url, cur.dst_url, state.status, state.fetched_at AS failed_at
FROM cur JOIN state ON state.src_url = cur.dst_url WHERE state.status >= 400
"""


def crawl_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page where each page's redirects end, to correct links and find endless redirects."""
    return crawl.redirects(_pages(spark, tables_dir))


CRAWL_REDIRECTS_SQL = f"""
WITH RECURSIVE {_BY_ADDRESS_SQL},
p AS MATERIALIZED (SELECT c.src_url AS node, min(c.dst_url) AS next FROM crawl_log c JOIN latest USING (src_url, crawl_id)
      WHERE c.status = 301 AND c.dst_url IS NOT NULL GROUP BY c.src_url),
w(node, page, hops) AS (
  SELECT node, next, 1::BIGINT FROM p
  UNION ALL
  SELECT w.node, p.next, hops + 1 FROM w JOIN p ON p.node = w.page WHERE hops <= (SELECT count(*) FROM p)),
done AS (SELECT w.* FROM w WHERE page NOT IN (SELECT node FROM p))
SELECT p.node AS url, done.page AS final_url, done.hops AS n_hops, state.status
FROM p LEFT JOIN done USING (node) LEFT JOIN state ON state.src_url = done.page
"""


def crawl_change_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each page changes its links, to decide how soon to fetch it again."""
    return crawl.change_rates(_log(spark, tables_dir))


CRAWL_CHANGE_RATE_SQL = """
WITH v AS (SELECT src_url, crawl_id, max(fetched_at) AS seen_at, bool_or(status = 200) AS got,
                  coalesce(list_sort(list(DISTINCT dst_url) FILTER (WHERE status = 200 AND dst_url IS NOT NULL)), []) AS listed
           FROM crawl_edges WHERE status IN (200, 304) GROUP BY src_url, crawl_id),
f AS (SELECT *, last_value(CASE WHEN got THEN listed END IGNORE NULLS) OVER w AS lists FROM v WINDOW w AS (PARTITION BY src_url ORDER BY seen_at, crawl_id)),
c AS (SELECT *, lag(lists) OVER (PARTITION BY src_url ORDER BY seen_at, crawl_id) AS before FROM f WHERE lists IS NOT NULL)
SELECT src_url AS url, count(*) AS n_visits, count(*) FILTER (WHERE lists <> before) AS n_changes,
       CASE WHEN max(seen_at) > min(seen_at) THEN count(*) FILTER (WHERE lists <> before) / ((epoch_us(max(seen_at)) - epoch_us(min(seen_at))) / 86400000000) END AS changes_per_day
FROM c GROUP BY src_url HAVING count(*) > 1
"""


def crawl_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word of the link texts, the pages it is used for with their ten-round rank, stored by word."""
    links = ScratchTable(crawl.named_links(_pages(spark, tables_dir)), "named_links").rows
    edges = links.select(F.col("src_url").alias("src"), F.col("dst_url").alias("dst")).distinct()
    path = scratch_path(spark, "crawl_search_index")
    crawl.write_word_index(crawl.link_words(links, pagerank_by_number(edges, CRAWL_ROUNDS)), path)
    return spark.read.parquet(path)


CRAWL_SEARCH_INDEX_SQL = ranks_sql(f"WITH {_BY_ADDRESS_SQL} SELECT src_url AS src, dst_url AS dst FROM cur", CRAWL_ROUNDS).replace(
    f"\nSELECT node, rank FROM r{CRAWL_ROUNDS}",
    f""",
u AS (WITH {_BY_ADDRESS_SQL}
      SELECT DISTINCT unnest(regexp_extract_all(lower(c.anchor), '[\\p{{L}}\\p{{M}}\\p{{N}}]+')) AS word, c.dst_url AS url, c.src_url
      FROM crawl_log c JOIN latest USING (src_url, crawl_id) WHERE c.dst_url IS NOT NULL)
SELECT word, url, count(*) AS n_pages, r.rank FROM u LEFT JOIN r{CRAWL_ROUNDS} r ON r.node = u.url GROUP BY word, url, r.rank
""",
)
