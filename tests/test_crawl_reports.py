"""Change rates of pages and the word index over link texts, on small logs made up for the tests."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from linkrank.operators.crawl import change_rates, link_words, write_word_index

SCHEMA = "crawl_id long, src_url string, dst_url string, fetched_at timestamp, status int, anchor string"
START = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)


def fetch(crawl_id, page, hours, status, *targets):
    return [(crawl_id, page, target, START + timedelta(hours=hours), status, None) for target in targets or (None,)]


def test_change_rates(spark):
    rows = [
        *fetch(1, "p", 0, 304),  # ahead of the first visit that got the page
        *fetch(2, "p", 1, 200, "a", "b"),
        *fetch(3, "p", 2, 304),
        *fetch(4, "p", 3, 200, "b", "a", "a"),
        *fetch(5, "p", 4, 500),
        *fetch(6, "p", 5, 200),  # no links any more
        *fetch(7, "p", 25, 200, "a"),
        *fetch(8, "p", 49, 304),
        *fetch(9, "once", 0, 200, "a"),
        *fetch(11, "tied", 0, 200, "b"),
        *fetch(10, "tied", 0, 200, "a"),
        *fetch(12, "never got", 0, 304),
        *fetch(13, "never got", 1, 304),
    ]
    log = spark.createDataFrame(rows + rows[:5], SCHEMA)
    assert sorted(map(tuple, change_rates(log).collect())) == [("p", 6, 2, 1.0), ("tied", 2, 1, None)]
    assert change_rates(log.limit(0)).collect() == []


def test_a_word_stands_in_few_files_of_the_index(spark, scratch):
    links = [(f"s{i}", f"t{i % 90}", f"Word{i % 40}, the É-{i % 7}!") for i in range(400)] + [("s", "t0", None), ("s", "t0", " ?")]
    ranks = spark.createDataFrame([("t0", 2.0)], "node string, rank double")
    words = link_words(spark.createDataFrame(links, "src_url string, dst_url string, anchor string"), ranks)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "false")
        write_word_index(words, f"{scratch}/index")
    finally:
        spark.conf.set(setting, before)
    index = spark.read.parquet(f"{scratch}/index")
    the = {r.url: (r.n_pages, r.rank) for r in index.where("word = 'the'").collect()}
    assert the == {f"t{i}": (5 if i < 40 else 4, 2.0 if i == 0 else None) for i in range(90)}
    assert {r.word for r in index.select("word").distinct().collect()} == {"the", "é", *map(str, range(7)), *(f"word{i}" for i in range(40))}
    files = [pq.read_table(f, columns=["word"])["word"].to_pylist() for f in Path(f"{scratch}/index").glob("*.parquet")]
    ranges = sorted((min(f), max(f)) for f in files if f)
    assert len(ranges) > 3 and all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
