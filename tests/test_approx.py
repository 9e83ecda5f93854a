"""Approximate queries stay within their stated error; text rendering reproduces saved lines."""

import duckdb
import pytest

from linkrank.plans import crawl, saved, web, wiki
from linkrank.plans.sql import WEB_EDGES_BODY, WIKI_EDGES_BODY, ranks_sql

SF = "sf0.01"


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in ("wiki_lines", "web_lines", "crawl_edges", "rank_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{SF}/{t}.parquet'")
    return con


def test_distinct_nodes_within_five_percent(spark, duck, data_dir):
    (row,) = wiki.wiki_distinct_nodes_approx(spark, f"{data_dir}/{SF}").collect()
    exact = duck.execute(
        f"WITH e AS ({WIKI_EDGES_BODY}) SELECT count(DISTINCT src), count(DISTINCT dst), "
        "(SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e)) FROM e"
    ).fetchone()
    for est, want in zip((row.n_sources, row.n_targets, row.n_nodes), exact):
        assert abs(est - want) <= 0.05 * want


def _rank_position_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v - 1e-9 * abs(v))
    hi = sum(1 for x in values if x <= v + 1e-9 * abs(v))
    return lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_in_degree_quantiles(spark, duck, data_dir):
    pop = [r[0] for r in duck.execute(f"SELECT count(*) FROM ({WIKI_EDGES_BODY}) GROUP BY dst").fetchall()]
    rows = wiki.wiki_in_degree_quantiles_approx(spark, f"{data_dir}/{SF}").collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99, 0.999]
    assert all(_rank_position_ok(pop, r.q, r.n_links) for r in rows)


def test_rank_quantiles(spark, duck, data_dir):
    pop = [r[1] for r in duck.execute(ranks_sql(WEB_EDGES_BODY, 10)).fetchall()]
    rows = web.web_rank_quantiles_approx(spark, f"{data_dir}/{SF}").collect()
    assert sorted(r.q for r in rows) == [0.01, 0.25, 0.5, 0.75, 0.99]
    assert all(_rank_position_ok(pop, r.q, r.rank) for r in rows)


def test_distinct_targets_by_host(spark, duck, data_dir):
    exact = {
        h: (t, n)
        for h, t, n in duck.execute(
            "SELECT lower(split_part(split_part(src_url, '://', 2), '/', 1)), count(DISTINCT dst_url), count(*) "
            "FROM crawl_edges WHERE dst_url IS NOT NULL GROUP BY 1"
        ).fetchall()
    }
    rows = crawl.crawl_distinct_targets_by_host_approx(spark, f"{data_dir}/{SF}").collect()
    assert {r.host for r in rows} == set(exact)
    for r in rows:
        t, n = exact[r.host]
        assert r.n_links == n
        assert abs(r.n_targets - t) <= 0.05 * t


def test_rendered_text_equals_saved_line(spark, duck, data_dir):
    rows = saved.format_saved_ranks(spark, f"{data_dir}/{SF}").select("value").collect()
    stored = {r[0] for r in duck.execute("SELECT value FROM rank_lines").fetchall()}
    assert rows and all(r.value in stored for r in rows)
