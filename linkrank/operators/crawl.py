"""Operators over a crawler's link log.

The log has one row per link seen on a fetched page: ``crawl_id, src_url,
dst_url, fetched_at, status, anchor``.  A ``crawl_id`` is one fetch of one
page; all its rows share ``src_url``, ``fetched_at`` and ``status``, and a
fetch that found no links has one row with a null ``dst_url``.  URLs are
exact strings.

Per-page logic (latest fetch, previous fetch) is written as aggregations and
joins, never as windows partitioned by page: a window puts every row of a page
into one task, while an aggregation combines map-side first, and AQE splits a
skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.urls import url_address, url_host
from linkrank.operators.reach import follow
from linkrank.workspace import ScratchTable, checkpoint_root

LOG_COLUMNS = ("crawl_id", "src_url", "dst_url", "fetched_at", "status", "anchor")
FAILED_STATUSES = (404, 500)
LATE_AFTER_SECONDS = 3600
FETCHED_STATUS, UNMODIFIED_STATUS = 200, 304
REDIRECT_STATUS, LEAST_FAILED_STATUS = 301, 400
#: Letters, marks and numbers.
WORD = r"[\p{L}\p{M}\p{N}]+"


def distinct_log(log: DataFrame) -> DataFrame:
    """The log with identical rows counted once."""
    return log.select(*LOG_COLUMNS).dropDuplicates()


def link_rows(log: DataFrame) -> DataFrame:
    """Distinct log rows that record a link (non-null ``dst_url``)."""
    return distinct_log(log.where(F.col("dst_url").isNotNull()))


def fetches(log: DataFrame) -> DataFrame:
    """The distinct fetches of a log: ``crawl_id, src_url, fetched_at``.

    Pages or times that share an id are fetches of their own, so every row
    stands together in the log.
    """
    return log.select("crawl_id", "src_url", "fetched_at").distinct()


def page_fetches(log: DataFrame) -> DataFrame:
    """One row per fetch of a page: ``src_url, crawl_id, fetched_at``.

    Per-page logic keys a fetch by page and id, so an id that shows up under
    several pages is a separate fetch of each.
    """
    return log.groupBy("src_url", "crawl_id").agg(F.max("fetched_at").alias("fetched_at"))


def _newest(prefix: str = "") -> Column:
    return F.max(F.struct("fetched_at", "crawl_id")).alias(f"{prefix}newest")


def latest_fetches(fetch_rows: DataFrame) -> DataFrame:
    """Each page's latest fetch: greatest ``fetched_at``, ties to the greater id."""
    return fetch_rows.groupBy("src_url").agg(_newest()).select(
        "src_url", F.col("newest.crawl_id").alias("crawl_id"), F.col("newest.fetched_at").alias("fetched_at")
    )


def links_of(log: DataFrame, page_fetch_rows: DataFrame) -> DataFrame:
    """Distinct link pairs of the given page fetches (``src_url, crawl_id`` columns)."""
    links = log.where(F.col("dst_url").isNotNull()).select("crawl_id", "src_url", "dst_url")
    return links.join(page_fetch_rows, ["src_url", "crawl_id"]).dropDuplicates(
        ["crawl_id", "src_url", "dst_url"]
    )


def current_links(log: DataFrame) -> DataFrame:
    """``src_url, dst_url, crawl_id, fetched_at`` of each page's latest fetch.

    A page whose latest fetch found no links has no rows, whatever older
    fetches listed.
    """
    latest = latest_fetches(page_fetches(log))
    return links_of(log, latest).select("src_url", "dst_url", "crawl_id", "fetched_at")


def merge_current_links(
    pages: DataFrame | None, links: DataFrame | None, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Fold a batch of log rows into a current-links table.

    ``pages`` (``src_url, crawl_id, fetched_at``) is each page's newest fetch
    so far, ``links`` its links (``src_url, dst_url, crawl_id, fetched_at``);
    both ``None`` for an empty table.  A page's links are replaced when the
    batch has a newer fetch, extended when the batch carries more rows of the
    same fetch, and left alone for an older (late) fetch.  Returns the new
    ``(pages, links)``.
    """
    batch_latest = latest_fetches(page_fetches(batch)).select(
        "src_url", "crawl_id", "fetched_at"
    )
    if pages is None:
        new_pages = batch_latest
    else:
        new_pages = (
            pages.unionByName(batch_latest)
            .groupBy("src_url")
            .agg(_newest())
            .select(
                "src_url",
                F.col("newest.crawl_id").alias("crawl_id"),
                F.col("newest.fetched_at").alias("fetched_at"),
            )
        )
    batch_links = links_of(batch, new_pages).select(
        "src_url", "dst_url", "crawl_id", "fetched_at"
    )
    if links is None:
        return new_pages, batch_links
    # more rows of the same fetch can raise its time, which then holds for links already kept
    kept = links.drop("fetched_at").join(new_pages, ["src_url", "crawl_id"]).select("src_url", "dst_url", "crawl_id", "fetched_at")
    new_links = kept.unionByName(batch_links).dropDuplicates(["src_url", "dst_url"])
    return new_pages, new_links


def by_address(log: DataFrame) -> DataFrame:
    """The log with URLs reduced to page addresses, so that spellings of one page meet."""
    return log.withColumns({"src_url": url_address("src_url"), "dst_url": url_address("dst_url")})


def latest_status(log: DataFrame) -> DataFrame:
    """``src_url, crawl_id, status, fetched_at`` of each page's latest fetch, the greatest if its rows differ."""
    latest = latest_fetches(page_fetches(log))
    status = log.groupBy("src_url", "crawl_id").agg(F.max("status").alias("status"))
    return latest.join(status, ["src_url", "crawl_id"]).select("src_url", "crawl_id", "status", "fetched_at")


def unfetched_targets(log: DataFrame, current: DataFrame, ranks: DataFrame) -> DataFrame:
    """Link targets that no fetch of the log is of: ``url, n_pages, rank``.

    ``current`` has the distinct current links and ``ranks`` their ``node,
    rank``; a target without a rank has a null one.
    """
    fetched = log.select(F.col("src_url").alias("url")).distinct()
    targets = current.groupBy(F.col("dst_url").alias("url")).agg(F.count("*").alias("n_pages"))
    return targets.join(fetched, "url", "left_anti").join(ranks.withColumnRenamed("node", "url"), "url", "left").select("url", "n_pages", "rank")


def broken_links(log: DataFrame) -> DataFrame:
    """Current links to pages whose latest fetch failed: ``src_url, dst_url, status, failed_at``."""
    failed = latest_status(log).where(F.col("status") >= LEAST_FAILED_STATUS)
    failed = failed.select(F.col("src_url").alias("dst_url"), "status", F.col("fetched_at").alias("failed_at"))
    return current_links(log).select("src_url", "dst_url").join(failed, "dst_url").select("src_url", "dst_url", "status", "failed_at")


def redirects(log: DataFrame) -> DataFrame:
    """Where each redirecting page leads in the end: ``url, final_url, n_hops, status``.

    A page redirects if its latest fetch has a redirect with a target, of
    several to the least.  All three are null for redirects that never end,
    and ``status`` also where the last page was never fetched.
    """
    latest = latest_status(log)
    moved = log.where((F.col("status") == REDIRECT_STATUS) & F.col("dst_url").isNotNull())
    pointers = moved.join(latest.select("src_url", "crawl_id"), ["src_url", "crawl_id"]).groupBy(F.col("src_url").alias("node")).agg(F.min("dst_url").alias("next"))
    ends = follow(pointers).select(F.col("node").alias("url"), F.col("end").alias("final_url"), F.col("hops").alias("n_hops"))
    return ends.join(latest.select(F.col("src_url").alias("final_url"), "status"), "final_url", "left").select("url", "final_url", "n_hops", "status")


def removed_links(log: DataFrame) -> DataFrame:
    """Links of each page's previous fetch that its latest fetch no longer lists.

    ``src_url, dst_url, removed_at`` with ``removed_at`` the latest fetch time.
    Pages with a single fetch have no rows.
    """
    f = page_fetches(log)
    latest = f.groupBy("src_url").agg(_newest("last_"))
    earlier = f.join(latest, "src_url").where(
        F.struct("fetched_at", "crawl_id") < F.col("last_newest")
    )
    previous = earlier.groupBy("src_url").agg(_newest("prev_"))
    pair = latest.join(previous, "src_url").select(
        "src_url",
        F.col("last_newest.crawl_id").alias("last_id"),
        F.col("last_newest.fetched_at").alias("removed_at"),
        F.col("prev_newest.crawl_id").alias("prev_id"),
    )
    links = log.where(F.col("dst_url").isNotNull()).select("crawl_id", "src_url", "dst_url")
    before = links.join(
        pair.select("src_url", F.col("prev_id").alias("crawl_id"), "removed_at"), ["src_url", "crawl_id"]
    )
    after = links.join(pair.select("src_url", F.col("last_id").alias("crawl_id")), ["src_url", "crawl_id"])
    return (
        before.select("src_url", "dst_url", "removed_at")
        .join(after.select("src_url", "dst_url"), ["src_url", "dst_url"], "left_anti")
        .dropDuplicates(["src_url", "dst_url"])
    )


def host_links(current: DataFrame) -> DataFrame:
    """``src_host, dst_host, n_links, n_pages`` over current link pairs."""
    hosts = current.select(
        url_host("src_url").alias("src_host"), url_host("dst_url").alias("dst_host"), "src_url"
    )
    per_page = hosts.groupBy("src_host", "dst_host", "src_url").agg(F.count(F.lit(1)).alias("n"))
    return per_page.groupBy("src_host", "dst_host").agg(
        F.sum("n").alias("n_links"), F.count(F.lit(1)).alias("n_pages")
    )


def host_edges(current: DataFrame) -> DataFrame:
    """One ``src, dst`` host edge per current pair whose hosts differ."""
    hosts = current.select(url_host("src_url").alias("src"), url_host("dst_url").alias("dst"))
    return hosts.where(F.col("src") != F.col("dst"))


def fetch_status_by_host(log: DataFrame) -> DataFrame:
    """Per host of a fetched page: fetches by outcome and distinct pages.

    A fetch is a distinct ``crawl_id`` with its page and status.
    """
    f = (
        log.select("crawl_id", "src_url", "status")
        .dropDuplicates()
        .select(url_host("src_url").alias("host"), "src_url", "status")
    )

    def n_status(*codes: int) -> Column:
        return F.sum(F.col("status").isin(*codes).cast("bigint"))

    per_page = f.groupBy("host", "src_url").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        n_status(200).alias("n_ok"),
        n_status(301).alias("n_redirect"),
        n_status(304).alias("n_not_modified"),
        n_status(*FAILED_STATUSES).alias("n_failed"),
    )
    return per_page.groupBy("host").agg(
        F.sum("n_fetches").alias("n_fetches"),
        F.sum("n_ok").alias("n_ok"),
        F.sum("n_redirect").alias("n_redirect"),
        F.sum("n_not_modified").alias("n_not_modified"),
        F.sum("n_failed").alias("n_failed"),
        F.count(F.lit(1)).alias("n_pages"),
    )


def daily_activity(log: DataFrame) -> DataFrame:
    """Per UTC day of ``fetched_at``: fetches, links seen and failed fetches."""
    rows = distinct_log(log).select(
        # the UTC calendar date, whatever the session time zone
        F.to_date(F.to_utc_timestamp(F.col("fetched_at"), F.current_timezone())).alias("day"),
        "crawl_id",
        "dst_url",
        "status",
    )
    per_fetch = rows.groupBy("day", "crawl_id").agg(
        F.count("dst_url").alias("n_links"),
        F.max(F.col("status").isin(*FAILED_STATUSES).cast("int")).alias("failed"),
    )
    return per_fetch.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.sum("n_links").alias("n_links"),
        F.sum("failed").cast("bigint").alias("n_failed"),
    )


def late_fetches(log: DataFrame, partitions: int | None = None) -> DataFrame:
    """Late fetches of a log; see :func:`late_fetches_of`."""
    return late_fetches_of(fetches(log).select("crawl_id", "src_url", "fetched_at"), partitions)


def late_fetches_of(fetch_rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fetches logged after fetches that happened more than an hour later.

    ``crawl_id`` order is arrival order.  ``prior`` is the greatest
    ``fetched_at`` among fetches with a smaller id, and a fetch is late when it
    happened more than an hour before ``prior``.

    A running maximum over the whole log is computed without a single-task
    window: fetches are range-partitioned by id into blocks, each block's
    maximum is combined across blocks with a window over one row per block
    (a broadcast of at most ``partitions`` rows), and the within-block running
    maximum is a window over one block.
    """
    spark = fetch_rows.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    f = fetch_rows.select("crawl_id", "src_url", "fetched_at")
    # range bounds come from a sample whose rows depend on arrival order, so the
    # block of each fetch is fixed once, in a reliable checkpoint, and every
    # later use (and any retried task) reads the same blocks
    checkpoint_root(spark)
    blocked = (
        f.repartitionByRange(p, "crawl_id")
        .withColumn("block", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    block_max = blocked.groupBy("block").agg(F.max("fetched_at").alias("block_max"))
    before_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select("block", F.max("block_max").over(before_blocks).alias("carry"))
    within = Window.partitionBy("block").orderBy("crawl_id").rangeBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.max("fetched_at").over(within), F.col("carry"))
    with_prior = blocked.join(F.broadcast(carried), "block").select(
        "crawl_id", "src_url", "fetched_at", prior.alias("prior")
    )
    lag_micros = F.unix_micros("prior") - F.unix_micros("fetched_at")
    return with_prior.where(lag_micros > LATE_AFTER_SECONDS * 1_000_000).select(
        "crawl_id",
        "src_url",
        "fetched_at",
        F.floor(lag_micros / 1_000_000).cast("bigint").alias("lag_seconds"),
    )


def link_sightings(log: DataFrame) -> DataFrame:
    """One row per link and fetch that lists it: ``src_url, dst_url, crawl_id, first_seen, last_seen``."""
    return (
        log.where(F.col("dst_url").isNotNull())
        .groupBy("src_url", "dst_url", "crawl_id")
        .agg(F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
    )


def merge_links(table: DataFrame | None, batch: DataFrame, sightings: DataFrame | None) -> DataFrame:
    """Upsert a batch of sightings into the link table keyed by ``src_url, dst_url``.

    ``sightings`` are those of earlier batches.  One that comes again can widen
    the times of its link, but only new ones raise ``n_fetches``.
    """
    counted = batch.withColumn("n", F.lit(1))
    if sightings is not None:
        known = sightings.select("src_url", "dst_url", "crawl_id").distinct().withColumn("known", F.lit(True))
        counted = batch.join(known, ["src_url", "dst_url", "crawl_id"], "left").withColumn("n", F.when(F.col("known"), 0).otherwise(1))
    rows = counted.select("src_url", "dst_url", "first_seen", "last_seen", F.col("n").cast("long").alias("n_fetches"))
    if table is not None:
        rows = table.select(rows.columns).unionByName(rows)
    return rows.groupBy("src_url", "dst_url").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("n_fetches").alias("n_fetches")
    )


def link_table(log: DataFrame) -> DataFrame:
    """The link table of a whole log in one pass."""
    return merge_links(None, link_sightings(log), None)


def change_rates(log: DataFrame) -> DataFrame:
    """How often each page changes its links: ``url, n_visits, n_changes, changes_per_day``.

    A visit is a fetch that got the page or learned that it is unmodified;
    the latter lists what the visit before did, and counts only after a first
    visit that got the page.  Pages with a single visit have no row, and pages
    whose visits all have the same time a null rate.

    Visits are compared within a day first and then from day to day, so a page
    that is fetched all the time never stands in one task as a whole.
    """
    seen = log.where(F.col("status").isin(FETCHED_STATUS, UNMODIFIED_STATUS))
    got = F.col("status") == FETCHED_STATUS
    seen = seen.groupBy("src_url", "crawl_id", F.when(got, F.col("dst_url")).alias("dst_url"))
    links = seen.agg(F.max("fetched_at").alias("at"), F.max(got).alias("got"))
    # equal lists have equal numbers of links and equal sums over the hashes of their links
    linked = F.col("dst_url").isNotNull()
    digests = [F.bit_xor(F.when(linked, F.xxhash64(F.lit(seed), "dst_url"))) for seed in (1, 2)]
    visits = links.groupBy("src_url", "crawl_id").agg(
        F.max("at").alias("at"), F.max("got").alias("got"), F.struct(F.count("dst_url"), *digests).alias("listed")
    )
    visits = ScratchTable(visits.withColumn("visit", F.struct("at", "crawl_id")), "visits").rows

    firsts = visits.where("got").groupBy("src_url").agg(F.min("visit").alias("first"))
    counted = visits.join(firsts, "src_url").where("visit >= first").groupBy("src_url")
    counted = counted.agg(F.count("*").alias("n_visits"), F.min("at").alias("since"), F.max("at").alias("until")).where("n_visits > 1")

    in_day = Window.partitionBy("src_url", "day").orderBy("visit")
    full = visits.where("got").withColumn("day", F.to_date("at"))
    full = full.withColumn("before", F.lag("listed").over(in_day))
    days = full.groupBy("src_url", "day").agg(
        F.count_if(F.col("listed") != F.col("before")).alias("n"), F.min_by("listed", "visit").alias("first"), F.max_by("listed", "visit").alias("last")
    )
    days = days.withColumn("before", F.lag("last").over(Window.partitionBy("src_url").orderBy("day")))
    changes = days.groupBy("src_url").agg((F.sum("n") + F.count_if(F.col("first") != F.col("before"))).alias("n_changes"))
    length = (F.unix_micros("until") - F.unix_micros("since")) / F.lit(86_400_000_000)
    return counted.join(changes, "src_url").select(
        F.col("src_url").alias("url"), "n_visits", "n_changes", F.when(length > 0, F.try_divide("n_changes", length)).alias("changes_per_day")
    )


def named_links(log: DataFrame) -> DataFrame:
    """Each page's current links with their texts: distinct ``src_url, dst_url, anchor``."""
    latest = latest_fetches(page_fetches(log)).select("src_url", "crawl_id")
    links = log.where(F.col("dst_url").isNotNull()).join(latest, ["src_url", "crawl_id"])
    return links.select("src_url", "dst_url", "anchor").distinct()


def link_words(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """The pages that each word of a link text is used for: ``word, url, n_pages, rank``.

    Words are the longest runs of letters, marks and numbers in the lower-cased
    text.  ``n_pages`` counts the pages that link to ``url`` with the word.
    """
    words = F.explode(F.regexp_extract_all(F.lower("anchor"), F.lit(WORD), F.lit(0)))
    uses = links.select(words.alias("word"), F.col("dst_url").alias("url"), "src_url").distinct()
    uses = uses.groupBy("word", "url").agg(F.count("*").alias("n_pages"))
    return uses.join(ranks.withColumnRenamed("node", "url"), "url", "left").select("word", "url", "n_pages", "rank")


def write_word_index(words: DataFrame, path: str) -> None:
    """Write :func:`link_words` so that looking up a word reads little of it.

    Rows are sorted over all files, so the file statistics tell a reader that
    filters by ``word`` which files and row groups to skip.  The rows of a
    frequent word may fill several files.
    """
    words.repartitionByRange("word", "url").sortWithinPartitions("word", "url").write.mode("errorifexists").parquet(path)
