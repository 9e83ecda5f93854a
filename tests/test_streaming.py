"""Streaming jobs: batching, stop and restart, failure on bad input."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkrank.operators import cleaning, crawl
from linkrank.operators.pagerank import pagerank
from linkrank.streaming import jobs
from linkrank.streaming.tables import BatchTable, KeyedTable, VersionedTable


def _split(spark, df, folder, parts, order):
    """Write a table as numbered files that arrive in table order."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/chunk-{i:03d}"
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, inbox, upto):
    os.makedirs(inbox, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = f"{inbox}/{i:03d}-{name}"
                if not os.path.exists(target):
                    os.link(f"{path}/{name}", target)


def test_wiki_ingest_and_counts_survive_restart(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/odd/wiki_lines.parquet")
    paths = _split(spark, lines, f"{scratch}/chunks", 4, ["file_name", "line_no"])
    inbox, ckpt, ckpt2 = f"{scratch}/inbox", f"{scratch}/ck", f"{scratch}/ck2"
    for upto in (2, 4):  # stop after two files, restart when all four are in
        _arrive(paths, inbox, upto)
        jobs.ingest_wiki_lines(spark, inbox, f"{scratch}/edges", f"{scratch}/bad", ckpt, max_files_per_trigger=1)
        jobs.wiki_in_degree_stream(spark, inbox, f"{scratch}/counts", ckpt2, max_files_per_trigger=1)
    edges = BatchTable(f"{scratch}/edges", jobs.EDGE_LINE_SCHEMA).read(spark)
    want = cleaning.wiki_edges(lines, keep=("file_name", "line_no"))
    assert sorted(map(tuple, edges.collect())) == sorted(map(tuple, want.collect()))
    bad = BatchTable(f"{scratch}/bad", jobs.MALFORMED_SCHEMA).read(spark)
    assert bad.count() == cleaning.malformed_lines(lines).count()
    counts = {r.node: r.n_links for r in KeyedTable(f"{scratch}/counts", jobs.NODE_COUNT_SCHEMA, ["node"]).latest(spark).collect()}
    want_counts = {r.dst: r["count"] for r in cleaning.wiki_edges(lines).groupBy("dst").count().collect()}
    assert counts == want_counts


def test_web_ingest_stops_on_short_line(spark, scratch):
    df = spark.createDataFrame([("f", 1, "# c"), ("f", 2, "1\t2"), ("f", 3, "9")], "file_name string, line_no bigint, value string")
    df.write.parquet(f"{scratch}/inbox")
    with pytest.raises(Exception):
        jobs.ingest_web_lines(spark, f"{scratch}/inbox", f"{scratch}/edges", f"{scratch}/ck")


def test_crawl_streams_match_batch_in_any_batching(spark, data_dir, scratch):
    log = spark.read.parquet(f"{data_dir}/odd/crawl_edges.parquet")
    # in table order, copies and late rows come whole batches after the rest
    placed = log.coalesce(1).withColumn("place", F.monotonically_increasing_id())
    paths = _split(spark, placed, f"{scratch}/chunks", 5, ["place"])
    inbox = f"{scratch}/inbox"
    for upto in (3, 5):
        _arrive(paths, inbox, upto)
        jobs.crawl_link_merge_stream(spark, inbox, f"{scratch}/merge", f"{scratch}/ck1", max_files_per_trigger=2)
        jobs.crawl_current_links_stream(spark, inbox, f"{scratch}/cur", f"{scratch}/ck2", max_files_per_trigger=1)
        jobs.crawl_host_pagerank_stream(spark, inbox, f"{scratch}/hosts", f"{scratch}/ck6", rounds=3, max_files_per_trigger=2)
        jobs.crawl_in_degree_stream(spark, inbox, f"{scratch}/indeg", f"{scratch}/ck3", max_files_per_trigger=2)
        jobs.crawl_late_fetches_stream(spark, inbox, f"{scratch}/late", f"{scratch}/ck4", max_files_per_trigger=3)
        jobs.crawl_hourly_links_stream(spark, inbox, f"{scratch}/hours", f"{scratch}/ck5", max_files_per_trigger=2)

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    merged = jobs.LinkTable(f"{scratch}/merge").links.latest(spark)
    assert rows(merged) == rows(crawl.link_table(log))
    current = jobs.CurrentLinks(f"{scratch}/cur").links.latest(spark)
    assert rows(current) == rows(crawl.current_links(log))
    ranks = {r.node: r.rank for r in VersionedTable(f"{scratch}/hosts/ranks", jobs.RANK_SCHEMA).latest(spark).collect()}
    assert ranks == pytest.approx({r.node: r.rank for r in pagerank(crawl.host_edges(crawl.current_links(log)), 3).collect()})
    late = VersionedTable(f"{scratch}/late/late", jobs.LATE_SCHEMA).latest(spark)
    assert rows(late) == rows(crawl.late_fetches(log))
    distinct = log.dropDuplicates().where("dst_url IS NOT NULL")
    want = distinct.groupBy(F.col("dst_url").alias("node")).agg(
        F.count(F.lit(1)).alias("n_links"), F.countDistinct("src_url").alias("n_pages"))
    indeg = KeyedTable(f"{scratch}/indeg/counts", jobs.URL_COUNT_SCHEMA, ["node"]).latest(spark)
    assert rows(indeg) == rows(want)
    hours = VersionedTable(f"{scratch}/hours/hours", jobs.HOURLY_SCHEMA).latest(spark)
    want_hours = log.dropDuplicates().groupBy(F.window("fetched_at", "1 hour").start.alias("window_start")).agg(
        F.countDistinct("crawl_id").alias("n_fetches"), F.count("dst_url").alias("n_links"))
    assert rows(hours) == rows(want_hours)


def test_text_dump_files_stream_with_line_numbers(spark, scratch):
    from linkrank.sources.lines import read_text_lines

    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    # made-up dump files, some lines malformed on purpose
    files = {
        "dump-1.tsv": "Alpha\tBeta\nAlpha\tCategory:X\nbad line\nAlpha\tgamma\t\n",
        "dump-2.tsv": "Beta\tAlpha\n\nBeta\tb\tc\n",
        "dump-3.tsv": "Gamma\tALPHA\n",
    }
    for i, name in enumerate(sorted(files)):
        with open(f"{inbox}/{name}", "w") as f:
            f.write(files[name])
        jobs.ingest_wiki_lines(spark, inbox, f"{scratch}/edges", f"{scratch}/bad", f"{scratch}/ck",
                               input_format="text", max_files_per_trigger=1)
    got = sorted(tuple(r) for r in BatchTable(f"{scratch}/edges", jobs.EDGE_LINE_SCHEMA).read(spark).collect())
    want = sorted(tuple(r) for r in cleaning.wiki_edges(read_text_lines(spark, inbox), keep=("file_name", "line_no")).collect())
    assert got == want
    assert [(os.path.basename(f), n) for f, n, _, _ in got] == [
        ("dump-1.tsv", 1), ("dump-1.tsv", 4), ("dump-2.tsv", 1), ("dump-3.tsv", 1)]
    bad = BatchTable(f"{scratch}/bad", jobs.MALFORMED_SCHEMA).read(spark).count()
    assert bad == 3


def test_text_export_files_stream_and_fail_on_short_lines(spark, scratch):
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    # made-up export files
    with open(f"{inbox}/edges-1.txt", "w") as f:
        f.write("# export\n1\t2\n2\t01\textra\n")
    jobs.ingest_web_lines(spark, inbox, f"{scratch}/edges", f"{scratch}/ck", input_format="text")
    rows = sorted((os.path.basename(r.file_name), r.line_no, r.src, r.dst)
                  for r in jobs.read_web_edges(spark, f"{scratch}/edges").collect())
    assert rows == [("edges-1.txt", 2, "1", "2"), ("edges-1.txt", 3, "2", "01")]
    with open(f"{inbox}/edges-2.txt", "w") as f:
        f.write("3\t1\nlonely\n")
    with pytest.raises(Exception):
        jobs.ingest_web_lines(spark, inbox, f"{scratch}/edges", f"{scratch}/ck", input_format="text")


def test_watermarked_hours_drop_late_rows_and_emit_closed_windows(spark, scratch):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)

    def rows(spec):
        # made-up crawl rows: (crawl_id, minutes after t0, has a link)
        return spark.createDataFrame(
            [(cid, "https://a.example/", "https://b.example/" if link else None,
              t0 + dt.timedelta(minutes=m), 200, None) for cid, m, link in spec],
            "crawl_id bigint, src_url string, dst_url string, fetched_at timestamp, status int, anchor string",
        )

    inbox, out, ckpt = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ck"
    first = [(1, 5, True), (1, 5, True), (2, 70, True), (3, 130, False), (4, 200, True), (5, 300, True)]
    rows(first).coalesce(1).write.mode("append").parquet(inbox)
    jobs.crawl_hourly_links_watermarked(spark, inbox, out, ckpt)
    # after the first batch the watermark is 300 - 60 minutes: a row at minute 100 is too late
    second = [(6, 100, True), (7, 280, True), (8, 500, True)]
    rows(second).coalesce(1).write.mode("append").parquet(inbox)
    jobs.crawl_hourly_links_watermarked(spark, inbox, out, ckpt)

    kept = first + [r for r in second if r[1] >= 240]
    final_watermark = max(m for _, m, _ in kept) - 60
    want = {}
    for cid, m, link in kept:
        start = m // 60 * 60
        if start + 60 <= final_watermark:
            fetches, links = want.setdefault(start, (set(), 0))
            fetches.add(cid)
            want[start] = (fetches, links + (1 if link else 0))
    got = {
        int((r.window_start - t0.replace(tzinfo=None)).total_seconds() // 60): (r.n_fetches, r.n_links)
        for r in jobs.read_parquet_sink(spark, out, jobs.HOURLY_SCHEMA).collect()
    }
    assert got == {start: (len(f), n) for start, (f, n) in want.items()}


def test_tables_read_empty_before_the_first_batch(spark, scratch):
    assert VersionedTable(f"{scratch}/none", jobs.NODE_COUNT_SCHEMA).latest(spark).count() == 0
    assert BatchTable(f"{scratch}/none", jobs.EDGE_LINE_SCHEMA).read(spark).count() == 0


def test_stream_queries_read_files_and_folders(spark, data_dir, scratch):
    from linkrank.plans import streams

    log = spark.read.parquet(f"{data_dir}/odd/crawl_edges.parquet")
    log.repartition(4).write.parquet(f"{scratch}/crawl_edges.parquet")
    for query in (streams.crawl_link_merge_stream, streams.crawl_in_degree_stream):
        folder, file = (sorted(map(tuple, query(spark, d).collect())) for d in (scratch, f"{data_dir}/odd"))
        assert folder == file
        assert folder
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streams.wiki_in_degree_stream(spark, scratch)


def test_latest_version_may_be_empty(spark, scratch):
    table = VersionedTable(f"{scratch}/t", jobs.NODE_COUNT_SCHEMA)
    assert table.latest(spark).collect() == []
    rows = spark.createDataFrame([("a", 1)], jobs.NODE_COUNT_SCHEMA)
    table.write(rows, 0)
    table.write(rows.limit(0), 1)
    rows.write.parquet(f"{scratch}/t/version=2")  # a version whose write never finished
    assert table.latest(spark).collect() == []


def test_batch_rewrites_only_the_parts_it_touches(spark, scratch):
    table = KeyedTable(f"{scratch}/t", jobs.NODE_COUNT_SCHEMA, ["node"], parts=8)
    assert table.latest(spark).collect() == []
    expected = {}
    for batch_id, names in enumerate(["abcdefghijklmnop", "a", "a", "", "ab", "a"]):
        rows = spark.createDataFrame([(n, batch_id) for n in names], jobs.NODE_COUNT_SCHEMA)
        expected |= dict.fromkeys(names, batch_id)
        for _ in range(2):  # a batch may be replayed
            parts = table.touched(rows)
            before = table.rows(spark, batch_id, parts)
            table.write(before.join(rows, "node", "left_anti").unionByName(rows), batch_id, parts)
            assert {r.node: r.n_links for r in table.latest(spark).collect()} == expected
    folders = [sum(f.startswith("part=") for f in os.listdir(f"{scratch}/t/batch={i}")) for i in range(6)]
    assert folders[0] >= 5
    assert folders[1:] == [0, 0, 0, 2, 1] or folders[1:] == [0, 0, 0, 1, 1]
    assert table.next_id(spark) == 6


def test_wiki_ingest_does_not_cache_line_tables(spark, scratch, monkeypatch):
    plans, write = [], BatchTable.write

    def noted(self, df, batch_id):
        plans.append(df._jdf.queryExecution().toString())
        write(self, df, batch_id)

    monkeypatch.setattr(BatchTable, "write", noted)
    lines = spark.createDataFrame([("f", 1, "A\tb"), ("f", 2, "c")], "file_name string, line_no bigint, value string")
    lines.write.parquet(f"{scratch}/inbox")
    jobs.ingest_wiki_lines(spark, f"{scratch}/inbox", f"{scratch}/edges", f"{scratch}/bad", f"{scratch}/ck")
    assert len(plans) == 2 and not any("InMemory" in plan for plan in plans)
