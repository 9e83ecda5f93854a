"""Crawl-log operators against direct Python computations on a made-up log."""

import datetime as dt

import pytest

from linkrank.functions.urls import url_address
from linkrank.operators import crawl
from linkrank.streaming.jobs import update_current_links, update_link_table

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


# made-up crawl log: (crawl_id, src_url, dst_url, fetched_at, status, anchor)
LOG = [
    (1, "https://a.example/", "https://b.example/x", at(0), 200, "x"),
    (1, "https://a.example/", "https://b.example/x", at(0), 200, "x"),   # repeated row
    (1, "https://a.example/", "https://b.example/x", at(0), 200, None),  # same link, other anchor
    (1, "https://a.example/", "https://a.example/self", at(0), 200, None),
    (2, "https://b.example/x", "https://a.example/", at(1), 200, None),
    (3, "https://a.example/", "https://c.example/", at(30), 200, None),   # newer fetch of a
    (4, "https://c.example/", None, at(5), 404, None),                     # arrives late
    (5, "https://b.example/x", None, at(40), 304, None),                   # newest fetch of b, no links
    (6, "https://a.example/", "https://d.example/", at(30), 200, None),   # ties at 30: id 6 wins
]


@pytest.fixture
def log(spark):
    return spark.createDataFrame(
        LOG, "crawl_id bigint, src_url string, dst_url string, fetched_at timestamp, status int, anchor string"
    )


def test_current_links(log):
    got = {(r.src_url, r.dst_url, r.crawl_id) for r in crawl.current_links(log).collect()}
    assert got == {("https://a.example/", "https://d.example/", 6)}


def test_merge_current_links_in_batches_equals_whole(spark, log):
    pages = links = None
    for ids in ([1, 2], [6, 5], [3, 4]):
        pages, links = crawl.merge_current_links(pages, links, log.where(log.crawl_id.isin(ids)))
        pages, links = pages.cache(), links.cache()
    got = {(r.src_url, r.dst_url, r.crawl_id) for r in links.collect()}
    assert got == {(r.src_url, r.dst_url, r.crawl_id) for r in crawl.current_links(log).collect()}


def test_removed_links(log):
    got = {(r.src_url, r.dst_url) for r in crawl.removed_links(log).collect()}
    # a: previous fetch is 3 (time 30, id 3 < 6), which listed c; latest (6) lists only d
    # b: previous fetch 2 listed a; latest (5) lists nothing
    assert got == {("https://a.example/", "https://c.example/"), ("https://b.example/x", "https://a.example/")}


def test_late_fetches(log):
    rows = crawl.late_fetches(log, partitions=3).collect()
    got = {r.crawl_id: r.lag_seconds for r in rows}
    # 4 happened at hour 5 after fetch 3 at hour 30; 6 (hour 30) came after 5 (hour 40)
    assert got == {4: 25 * 3600, 6: 10 * 3600}


def test_link_merge_is_idempotent_and_order_free(spark, log):
    whole = {tuple(r) for r in crawl.link_table(log).collect()}
    sightings = None
    table = None
    for ids in ([6, 3], [1], [1, 2], [4, 5]):
        batch = log.where(log.crawl_id.isin(ids))
        new = crawl.link_sightings(batch).cache()
        table = crawl.merge_links(table, new, sightings).cache()
        sightings = new if sightings is None else sightings.unionByName(new).cache()
    assert {tuple(r) for r in table.collect()} == whole
    row = [r for r in whole if r[1] == "https://b.example/x"][0]
    assert row[4] == 1  # three rows of one fetch count as one sighting


def test_batches_update_tables_in_place(log, tmp_path):
    for ids in ([6, 3], [1, 2, 4, 5], [1, 2, 4, 5]):  # the last batch is loaded twice
        batch = log.where(log.crawl_id.isin(ids))
        links = update_link_table(batch, str(tmp_path / "links"))
        current = update_current_links(batch, str(tmp_path / "current"))
    assert sorted(map(tuple, links.collect())) == sorted(map(tuple, crawl.link_table(log).collect()))
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, crawl.current_links(log).collect()))


@pytest.mark.parametrize("batches", [[[1, 5]], [[1], [5]], [[5], [1]], [[1, 5], [5], [1]]])
def test_one_fetch_with_two_times(spark, tmp_path, batches):
    for hours in batches:
        rows = [(1, "https://a.example/", "https://b.example/", at(h), 200, None) for h in hours]
        batch = spark.createDataFrame(rows, "crawl_id long, src_url string, dst_url string, fetched_at timestamp, status int, anchor string")
        links = update_link_table(batch, str(tmp_path / "links"))
        current = update_current_links(batch, str(tmp_path / "current"))
    local = lambda hour: at(hour).replace(tzinfo=None)
    assert [tuple(r)[2:] for r in links.collect()] == [(local(1), local(5), 1)]
    assert [tuple(r)[2:] for r in current.collect()] == [(1, local(5))]


ADDRESSES = {
    "HTTPS://WWW.A.example/Path?Q=1#top": "https://www.a.example/Path?Q=1",
    "https://A.example#X": "https://a.example",
    "https://a.example/": "https://a.example/",
    "No/Slashes": "no/slashes",
    "#only": "",
    "": "",
    None: None,
}


def test_addresses(spark):
    rows = spark.createDataFrame([(u,) for u in ADDRESSES], "url string").select("url", url_address("url").alias("address"))
    assert {r.url: r.address for r in rows.collect()} == ADDRESSES


def test_frontier_broken_links_and_redirects(spark):
    ok, moved, gone = 200, 301, 404
    log = [
        (1, "https://A.example/", "https://b.example/#part", at(0), ok, None),
        (1, "https://a.example/", "https://B.example/", at(0), ok, None),
        (1, "https://a.example/", "https://new.example/", at(0), ok, None),
        (2, "https://b.example/", None, at(1), gone, None),
        (3, "https://c.example/", "https://d.example/", at(1), moved, None),
        (4, "https://d.example/", "https://HOST.example/#x", at(2), moved, None),
        (5, "https://e.example/", "https://f.example/", at(2), moved, None),
        (6, "https://f.example/", "https://e.example/", at(2), moved, None),
        (7, "https://back.example/", None, at(2), gone, None),
        (8, "https://back.example/", "https://back.example/", at(3), ok, None),
    ]
    log = crawl.by_address(spark.createDataFrame(log, "crawl_id long, src_url string, dst_url string, fetched_at timestamp, status int, anchor string"))
    assert [(r.src_url, r.dst_url, r.status) for r in crawl.broken_links(log).collect()] == [("https://a.example/", "https://b.example/", gone)]
    ends = {r.url[8]: (r.final_url, r.n_hops, r.status) for r in crawl.redirects(log).collect()}
    assert ends == {"c": ("https://host.example/", 2, None), "d": ("https://host.example/", 1, None), "e": (None,) * 3, "f": (None,) * 3}
    ranks = spark.createDataFrame([("https://new.example/", 0.5)], "node string, rank double")
    found = {r.url: (r.n_pages, r.rank) for r in crawl.unfetched_targets(log, crawl.current_links(log), ranks).collect()}
    assert found == {"https://new.example/": (1, 0.5), "https://host.example/": (1, None)}


def test_daily_activity_and_status(log):
    (day,) = [r for r in crawl.daily_activity(log).collect() if r.day == dt.date(2026, 1, 5)]
    assert (day.n_fetches, day.n_links, day.n_failed) == (3, 4, 1)
    hosts = {r.host: r for r in crawl.fetch_status_by_host(log).collect()}
    a = hosts["a.example"]
    assert (a.n_fetches, a.n_ok, a.n_pages) == (3, 3, 1)
    b = hosts["b.example"]
    assert b.n_fetches == b.n_ok + b.n_redirect + b.n_not_modified + b.n_failed == 2
