"""Every query that has reference SQL returns what the SQL returns (DuckDB)."""

import math

import duckdb
import pytest

from linkrank.plans import crawl, saved, streams, web, wiki

TABLES = ("wiki_lines", "web_lines", "crawl_edges", "rank_lines")
SF = "sf0.001"


def _pairs():
    for module in (web, wiki, saved, crawl, streams):
        for name in dir(module):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if callable(getattr(module, name)) and isinstance(sql, str):
                yield pytest.param(getattr(module, name), sql, id=name)


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(sorted(_norm(x) for x in v))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple(f"{v:.6e}" if isinstance(v, float) else repr(v) for v in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{SF}/{t}.parquet'")
    return con


@pytest.mark.parametrize("query,sql", list(_pairs()))
def test_query_matches_reference_sql(spark, duck, data_dir, query, sql):
    df = query(spark, f"{data_dir}/{SF}")
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    res = duck.execute(sql)
    assert [d[0] for d in res.description] == df.columns
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not all(_same(a, b) for a, b in zip(g, w))]
    assert not bad, bad[:3]


def test_every_query_module_function_has_a_docstring():
    for module in (web, wiki, saved, crawl, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                assert fn.__doc__, f"{module.__name__}.{name}"
