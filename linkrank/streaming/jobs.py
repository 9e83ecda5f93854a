"""Streaming jobs: ingest, running counts, link merges and re-ranking.

Each job takes a source folder of arriving Parquet files (``file_glob``
narrows which files count), its output location(s) and a checkpoint folder.
By default the job processes what has arrived and stops
(``trigger(availableNow=True)``); pass ``processing_time`` to keep it running.
Outputs are read back with the ``read_*`` helpers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from linkrank.operators import cleaning, crawl
from linkrank.operators.pagerank import pagerank
from linkrank.sources.lines import number_lines, text_scan_columns
from linkrank.streaming.tables import BatchTable, KeyedTable, SeenRows, VersionedTable

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
    ]
)
CRAWL_SCHEMA = StructType(
    [
        StructField("crawl_id", LongType()),
        StructField("src_url", StringType()),
        StructField("dst_url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("anchor", StringType()),
    ]
)
EDGE_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("src", StringType()),
        StructField("dst", StringType()),
    ]
)
MALFORMED_SCHEMA = StructType(LINE_SCHEMA.fields + [StructField("n_fields", IntegerType())])
NODE_COUNT_SCHEMA = StructType(
    [StructField("node", StringType()), StructField("n_links", LongType())]
)
URL_PAIR_SCHEMA = StructType(
    [
        StructField("dst_url", StringType()),
        StructField("src_url", StringType()),
        StructField("n", LongType()),
    ]
)
URL_COUNT_SCHEMA = StructType(
    [
        StructField("node", StringType()),
        StructField("n_links", LongType()),
        StructField("n_pages", LongType()),
    ]
)
SIGHTING_SCHEMA = StructType(
    [
        StructField("src_url", StringType()),
        StructField("dst_url", StringType()),
        StructField("crawl_id", LongType()),
        StructField("first_seen", TimestampType()),
        StructField("last_seen", TimestampType()),
    ]
)
LINK_TABLE_SCHEMA = StructType(
    [
        StructField("src_url", StringType()),
        StructField("dst_url", StringType()),
        StructField("first_seen", TimestampType()),
        StructField("last_seen", TimestampType()),
        StructField("n_fetches", LongType()),
    ]
)
PAGE_SCHEMA = StructType(
    [
        StructField("src_url", StringType()),
        StructField("crawl_id", LongType()),
        StructField("fetched_at", TimestampType()),
    ]
)
CURRENT_LINK_SCHEMA = StructType(
    [
        StructField("src_url", StringType()),
        StructField("dst_url", StringType()),
        StructField("crawl_id", LongType()),
        StructField("fetched_at", TimestampType()),
    ]
)
FETCH_WINDOW_SCHEMA = StructType(
    [StructField("crawl_id", LongType()), StructField("window_start", TimestampType())]
)
HOURLY_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("n_fetches", LongType()),
        StructField("n_links", LongType()),
    ]
)
FETCH_SCHEMA = StructType(
    [
        StructField("crawl_id", LongType()),
        StructField("src_url", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)
LATE_SCHEMA = StructType(FETCH_SCHEMA.fields + [StructField("lag_seconds", LongType())])
RANK_SCHEMA = StructType([StructField("node", StringType()), StructField("rank", DoubleType())])
HOST_EDGE_SCHEMA = StructType(
    [StructField("src", StringType()), StructField("dst", StringType()), StructField("n", LongType())]
)

WIKI_ROUNDS, HOST_ROUNDS = 5, 10


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_text_files(
    spark: SparkSession,
    folder: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream raw text files arriving in ``folder``: ``file_name, block_start, value``.

    A file is never split across micro-batches, so each batch numbers its
    files' lines exactly with :func:`linkrank.sources.lines.number_lines`.
    """
    reader = spark.readStream
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(*text_scan_columns())


def _line_stream(
    spark: SparkSession,
    source: str,
    input_format: str,
    file_glob: str | None,
    max_files_per_trigger: int | None,
) -> DataFrame:
    if input_format == "parquet":
        return stream_files(
            spark, source, LINE_SCHEMA, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
        )
    if input_format == "text":
        return stream_text_files(
            spark, source, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
        )
    raise ValueError(f"unknown input format {input_format!r}; use 'parquet' or 'text'")


def _as_lines(batch: DataFrame, input_format: str) -> DataFrame:
    return number_lines(batch) if input_format == "text" else batch


def _run(
    writer: DataStreamWriter, checkpoint: str, processing_time: str | None
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _each_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    return run


# ------------------------------------------------------------------ ingest


def ingest_web_lines(
    spark: SparkSession,
    source: str,
    edges_dir: str,
    checkpoint: str,
    *,
    input_format: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append ``file_name, line_no, src, dst`` for each arriving export line.

    Arriving files are Parquet line tables, or raw text with
    ``input_format="text"`` (lines numbered per file).  Comment lines are
    skipped; a non-comment line with fewer than two fields stops the stream
    with an error, and nothing of that batch is committed.  Parquet input
    goes to Spark's file sink; text input, which needs its lines numbered per
    batch, to one folder per batch (read both with :func:`read_web_edges`).
    """
    lines = _line_stream(spark, source, input_format, file_glob, max_files_per_trigger)
    if input_format == "parquet":
        edges = cleaning.web_edges(lines, keep=("file_name", "line_no"))
        writer = edges.writeStream.format("parquet").option("path", edges_dir).outputMode("append")
        return _run(writer, checkpoint, processing_time)
    table = BatchTable(edges_dir, EDGE_LINE_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.write(cleaning.web_edges(number_lines(batch), keep=("file_name", "line_no")), batch_id)

    return _run(lines.writeStream.foreachBatch(_each_batch(merge)), checkpoint, processing_time)


def read_web_edges(spark: SparkSession, edges_dir: str) -> DataFrame:
    """Edges appended by :func:`ingest_web_lines`, whichever input it read."""
    return spark.read.schema(EDGE_LINE_SCHEMA).parquet(edges_dir).select(*EDGE_LINE_SCHEMA.names)


def read_parquet_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows committed by a streaming file sink."""
    return spark.read.schema(schema).parquet(path)


def ingest_wiki_lines(
    spark: SparkSession,
    source: str,
    edges_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    *,
    input_format: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append cleaned wiki edges; set lines that are not two fields aside.

    Arriving files are Parquet line tables, or raw dump text with
    ``input_format="text"`` (lines numbered per file).
    """
    edges = BatchTable(edges_dir, EDGE_LINE_SCHEMA)
    quarantine = BatchTable(quarantine_dir, MALFORMED_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        lines = _as_lines(batch, input_format)
        edges.write(cleaning.wiki_edges(lines, keep=("file_name", "line_no")), batch_id)
        quarantine.write(cleaning.malformed_lines(lines), batch_id)

    lines = _line_stream(spark, source, input_format, file_glob, max_files_per_trigger)
    # line tables are read twice: cached, their lines take many times the room of the files
    each = merge if input_format == "parquet" else _each_batch(merge)
    return _run(lines.writeStream.foreachBatch(each), checkpoint, processing_time)


# ------------------------------------------------------------------ running counts


def _upsert(previous: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    return previous.join(updates.select(*keys), keys, "left_anti").unionByName(updates)


def wiki_in_degree_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running in-link counts per wiki node, upserted into a count table.

    The counts live in Spark's state store (a streaming aggregation in update
    mode); each batch's changed counts replace their rows in the table.
    """
    table = KeyedTable(table_dir, NODE_COUNT_SCHEMA, ["node"])
    lines = stream_files(
        spark, source, LINE_SCHEMA, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
    )
    counts = cleaning.wiki_edges(lines).groupBy(F.col("dst").alias("node")).agg(
        F.count(F.lit(1)).alias("n_links")
    )

    def merge(updates: DataFrame, batch_id: int) -> None:
        parts = table.touched(updates)
        table.write(_upsert(table.rows(spark, batch_id, parts), updates, ["node"]), batch_id, parts)

    writer = counts.writeStream.outputMode("update").foreachBatch(_each_batch(merge))
    return _run(writer, checkpoint, processing_time)


def crawl_in_degree_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running ``n_links`` and ``n_pages`` per linked URL.

    Identical rows count once, however late a copy arrives.  Per batch the
    link counts per ``(dst_url, src_url)`` pair are added into a pair table,
    and the per-URL table is derived from it.
    """
    # both by the same hash of the linked URL, so a part of one gives that part of the other
    pairs = KeyedTable(f"{table_dir}/_pairs", URL_PAIR_SCHEMA, ["dst_url"])
    counts = KeyedTable(f"{table_dir}/counts", URL_COUNT_SCHEMA, ["node"])
    rows_seen = SeenRows(f"{table_dir}/_rows", "fetched_at")

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = rows_seen.new(batch.select(*crawl.LOG_COLUMNS), batch_id)
        delta = (
            batch.where(F.col("dst_url").isNotNull())
            .groupBy("dst_url", "src_url")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        parts = pairs.touched(delta)
        merged = pairs.rows(spark, batch_id, parts).unionByName(delta)
        pairs.write(merged.groupBy("dst_url", "src_url").agg(F.sum("n").alias("n")), batch_id, parts)
        now = pairs.rows(spark, batch_id + 1, parts)
        totals = now.groupBy(F.col("dst_url").alias("node")).agg(F.sum("n").alias("n_links"), F.count(F.lit(1)).alias("n_pages"))
        counts.write(totals, batch_id, parts)

    rows = stream_files(
        spark, source, CRAWL_SCHEMA, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
    )
    return _run(rows.writeStream.foreachBatch(_each_batch(merge)), checkpoint, processing_time)


# ------------------------------------------------------------------ crawl tables


class LinkTable:
    """The table of first and last sightings of links, kept in a folder.

    Sightings (one link seen by one fetch) are kept per batch; only those not
    seen in earlier batches count as fetches, so repeated rows change nothing
    and the result does not depend on batching.
    """

    def __init__(self, table_dir: str) -> None:
        self.sightings = BatchTable(f"{table_dir}/_sightings", SIGHTING_SCHEMA)
        self.links = KeyedTable(f"{table_dir}/links", LINK_TABLE_SCHEMA, ["src_url", "dst_url"])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.sightings.write(crawl.link_sightings(batch), batch_id)
        added = spark.read.schema(SIGHTING_SCHEMA).parquet(f"{self.sightings.root}/batch={batch_id}")
        parts = self.links.touched(added)
        merged = crawl.merge_links(self.links.rows(spark, batch_id, parts), added, self.sightings.read_before(spark, batch_id))
        self.links.write(merged, batch_id, parts)


class CurrentLinks:
    """Each page's newest fetch and the links it lists, kept in a folder."""

    def __init__(self, table_dir: str) -> None:
        self.pages = KeyedTable(f"{table_dir}/_pages", PAGE_SCHEMA, ["src_url"])
        self.links = KeyedTable(f"{table_dir}/links", CURRENT_LINK_SCHEMA, ["src_url"])

    def merge(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Replace the links of pages with newer fetches; returns the links of all parts touched, before and after."""
        spark = batch.sparkSession
        parts = self.pages.touched(batch)
        before = self.links.rows(spark, batch_id, parts)
        pages, links = crawl.merge_current_links(self.pages.rows(spark, batch_id, parts), before, batch)
        self.pages.write(pages, batch_id, parts)
        self.links.write(links, batch_id, parts)
        return before, self.links.rows(spark, batch_id + 1, parts)


def update_link_table(batch: DataFrame, table_dir: str) -> DataFrame:
    """Upsert log rows into the :class:`LinkTable` kept in ``table_dir``.

    The rows follow the last finished batch; a folder that does not exist yet
    is an empty table.  One writer at a time.  Returns the updated table.
    """
    table = LinkTable(table_dir)
    table.merge(batch, table.links.next_id(batch.sparkSession))
    return table.links.latest(batch.sparkSession)


def update_current_links(batch: DataFrame, table_dir: str) -> DataFrame:
    """Replace the links of pages that log rows show newer fetches of, in ``table_dir``.

    Late, older fetches change nothing.  The folder is as in
    :func:`update_link_table`.  Returns the updated table.
    """
    table = CurrentLinks(table_dir)
    table.merge(batch, table.links.next_id(batch.sparkSession))
    return table.links.latest(batch.sparkSession)


def crawl_link_merge_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Upsert each batch into a :class:`LinkTable`."""
    rows = stream_files(
        spark, source, CRAWL_SCHEMA, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
    )
    return _run(rows.writeStream.foreachBatch(_each_batch(LinkTable(table_dir).merge)), checkpoint, processing_time)


def crawl_current_links_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep each page's links from its newest fetch; late, older fetches change nothing."""
    table = CurrentLinks(table_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    rows = stream_files(
        spark, source, CRAWL_SCHEMA, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
    )
    return _run(rows.writeStream.foreachBatch(_each_batch(merge)), checkpoint, processing_time)


def crawl_host_pagerank_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    *,
    rounds: int = HOST_ROUNDS,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Publish the ranks of all hosts anew after each batch.

    Links between hosts are kept as counts.  A batch adds the difference that
    its pages make: their links now, less those before, so a newer fetch takes
    back what the page's older one listed.
    """
    current = CurrentLinks(f"{table_dir}/_current")
    hosts = KeyedTable(f"{table_dir}/_hosts", HOST_EDGE_SCHEMA, ["src"])
    ranks = VersionedTable(f"{table_dir}/ranks", RANK_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        before, after = current.merge(batch, batch_id)
        counted = lambda links, sign: crawl.host_edges(links).groupBy("src", "dst").agg((F.count("*") * sign).alias("n"))
        change = counted(after, 1).unionByName(counted(before, -1)).groupBy("src", "dst").agg(F.sum("n").alias("n")).where("n <> 0").persist()
        parts = hosts.touched(change)
        merged = hosts.rows(spark, batch_id, parts).unionByName(change).groupBy("src", "dst").agg(F.sum("n").alias("n"))
        hosts.write(merged.where("n > 0"), batch_id, parts)
        change.unpersist()
        ranks.write(pagerank(hosts.rows(spark, batch_id + 1), rounds), batch_id)

    rows = stream_files(
        spark, source, CRAWL_SCHEMA, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
    )
    return _run(rows.writeStream.foreachBatch(_each_batch(merge)), checkpoint, processing_time)


def crawl_hourly_links_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Links and fetches per UTC hour of fetch time; late rows count in their hour.

    Identical rows count once.  A fetch is counted in its hour the first time
    any of its rows arrives (fetch ids seen are kept per batch), links as they
    arrive, so every window's table row always holds its counts so far and
    the final counts once all input is in.
    """
    seen = BatchTable(f"{table_dir}/_fetches", FETCH_WINDOW_SCHEMA)
    hourly = VersionedTable(f"{table_dir}/hours", HOURLY_SCHEMA)
    rows_seen = SeenRows(f"{table_dir}/_rows", "fetched_at")

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = rows_seen.new(batch.select(*crawl.LOG_COLUMNS), batch_id)
        with_window = batch.withColumn("window_start", F.window("fetched_at", "1 hour").start)
        fetch_windows = with_window.select("crawl_id", "window_start").distinct()
        earlier = seen.read_before(spark, batch_id)
        if earlier is not None:
            fetch_windows = fetch_windows.join(earlier, ["crawl_id", "window_start"], "left_anti")
        seen.write(fetch_windows, batch_id)
        new_fetches = (
            spark.read.schema(FETCH_WINDOW_SCHEMA)
            .parquet(f"{table_dir}/_fetches/batch={batch_id}")
            .groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("n_fetches"))
        )
        new_links = with_window.groupBy("window_start").agg(F.count("dst_url").alias("n_links"))
        delta = new_fetches.join(new_links, "window_start", "full_outer").select(
            "window_start",
            F.coalesce("n_fetches", F.lit(0)).alias("n_fetches"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        previous = hourly.previous(spark, batch_id)
        merged = delta if previous is None else previous.unionByName(delta)
        hourly.write(
            merged.groupBy("window_start").agg(
                F.sum("n_fetches").alias("n_fetches"), F.sum("n_links").alias("n_links")
            ),
            batch_id,
        )

    rows = stream_files(
        spark, source, CRAWL_SCHEMA, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
    )
    return _run(rows.writeStream.foreachBatch(_each_batch(merge)), checkpoint, processing_time)


def crawl_hourly_links_watermarked(
    spark: SparkSession,
    source: str,
    sink_dir: str,
    checkpoint: str,
    *,
    watermark: str = "1 hour",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Hourly counts with a one-hour watermark, appended once a window closes.

    Rows older than the watermark (the newest fetch time seen minus one hour)
    are dropped, and a window is written once the watermark passes its end,
    so its counts are final when they appear.  Windows still open when the
    input ends are not written.  ``n_fetches`` is a HyperLogLog++ estimate.
    """
    rows = stream_files(
        spark, source, CRAWL_SCHEMA, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
    )
    counts = (
        rows.withWatermark("fetched_at", watermark)
        .groupBy(F.window("fetched_at", "1 hour"))
        .agg(
            F.approx_count_distinct("crawl_id", 0.01).alias("n_fetches"),
            F.count("dst_url").alias("n_links"),
        )
        .select(F.col("window.start").alias("window_start"), "n_fetches", "n_links")
    )
    writer = counts.writeStream.format("parquet").option("path", sink_dir).outputMode("append")
    return _run(writer, checkpoint, processing_time)


def crawl_late_fetches_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Route late fetches to a quarantine table as the log streams in.

    Fetches seen are kept per batch; after each batch the quarantine table is
    recomputed over all fetches so far, so a fetch whose rows or predecessors
    arrive in a later batch is still judged against every earlier fetch.
    """
    fetch_table = BatchTable(f"{table_dir}/_fetches", FETCH_SCHEMA)
    quarantine = VersionedTable(f"{table_dir}/late", LATE_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # distinct (id, page, time) triples; an id's fetch is resolved over all of them
        new = batch.select("crawl_id", "src_url", "fetched_at").distinct()
        earlier = fetch_table.read_before(spark, batch_id)
        if earlier is not None:
            new = new.join(earlier, ["crawl_id", "src_url", "fetched_at"], "left_anti")
        fetch_table.write(new, batch_id)
        so_far = crawl.fetches(
            spark.read.schema(FETCH_SCHEMA)
            .parquet(f"{table_dir}/_fetches")
            .where(F.col("batch") <= batch_id)
            .select(*FETCH_SCHEMA.names)
        ).select("crawl_id", "src_url", "fetched_at")
        quarantine.write(crawl.late_fetches_of(so_far), batch_id)

    rows = stream_files(
        spark, source, CRAWL_SCHEMA, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
    )
    return _run(rows.writeStream.foreachBatch(_each_batch(merge)), checkpoint, processing_time)


# ------------------------------------------------------------------ re-ranking


def wiki_pagerank_incremental(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    *,
    rounds: int = WIKI_ROUNDS,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Re-rank over all lines received so far whenever new dump files arrive.

    Lines are kept per batch; after each batch the ranking runs over all of
    them and a complete rank table is published as a new version.
    """
    lines_table = BatchTable(f"{table_dir}/_lines", LINE_SCHEMA)
    ranks = VersionedTable(f"{table_dir}/ranks", RANK_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        lines_table.write(batch, batch_id)
        so_far = (
            spark.read.schema(LINE_SCHEMA)
            .parquet(f"{table_dir}/_lines")
            .where(F.col("batch") <= batch_id)
            .select(*LINE_SCHEMA.names)
        )
        ranks.write(pagerank(cleaning.wiki_edges(so_far), rounds), batch_id)

    lines = stream_files(
        spark, source, LINE_SCHEMA, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger
    )
    return _run(lines.writeStream.foreachBatch(merge), checkpoint, processing_time)
