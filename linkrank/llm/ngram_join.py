"""Similarity self-join of documents on their sets of word shingles.

Two documents link when ``100 * |A and B| >= percent * |A or B|`` for their
shingle sets A and B.  The join finds every link, yet no pair of an unrelated
or a merely popular text is ever looked at:

1. Documents with equal sets are one *set* from here on.
2. Under any common order of shingles, linked sets share one of their first
   ``n - ceil(percent * n / 100) + 1`` shingles (the prefix).  With shingles
   that occur in one set only ordered first, a set whose prefix holds nothing
   else links with none and is done.  Most sets end here.
3. For the rest, rarer shingles come first.  Sets of one size with identical
   prefixes are collapsed into one group.  Groups that share a prefix shingle
   and lie in reach by size are tied to clusters, outside of which no links are.
4. A large cluster is cut into bands of size and these into blocks of bounded
   size; only blocks of the same or of neighbouring bands meet.
5. Where two blocks meet, pairs of groups are filtered first: of two linked
   sets, the smaller one holds a common shingle in the first part of its prefix.
   Only the groups left are expanded, and their members verified on whole sets
   by a matrix product.  A task reports each member's links as a count and one
   tie, never as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components
from linkrank.llm.words import mix, shingle_sets
from linkrank.workspace import scratch_path

#: Sets, and shingles in them, that a block of a cluster holds on average at most.
BLOCK_SETS, BLOCK_SHINGLES = 128, 1 << 20
#: Columns of a matrix of sets and shingles made at once.
COLUMNS = 8192
#: Up to so many ids are sent to every task (some 16 MB).
BROADCAST_IDS = 1_000_000


def _written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` as a table in the shared folder, so later steps reread instead of recomputing."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def shingled(documents: DataFrame, width: int, below: float = 1.0) -> DataFrame:
    """``doc_id, n_shingles, set_id, shingles`` of every row of ``documents``.

    ``set_id`` is a 64-bit fingerprint of the whole set (null if empty);
    ``shingles`` keeps those in the lowest ``below`` share of the hash range.
    """
    cut = min(int(below * 2.0**64), 2**64 - 1)
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id long, shingles array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, kept, lengths = [], [], [], [0]
            for _, hashes in shingle_sets(batch["text"], width):
                sizes.append(len(hashes))
                ids.append(int(mix(mix(hashes).sum(keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0]) if len(hashes) else None)
                kept.append(hashes[: np.searchsorted(hashes, np.uint64(cut), "right")])
                lengths.append(len(kept[-1]))
            flat = np.concatenate(kept) if kept else np.zeros(0, np.uint64)
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(flat.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), lists],
                ["doc_id", "n_shingles", "set_id", "shingles"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _prefix_length(n: Column, percent: int) -> Column:
    return n - F.ceil(n * percent / F.lit(100)) + 1


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id, n_shingles, prefix, leading, group`` of the sets that may link with another.

    ``prefix`` leaves out shingles of one set only, which come first in the
    order and link it with nothing.  Of two linked sets, the smaller one has a
    common shingle among its first ``leading``.  ``group`` is one for sets of
    equal size and prefix.
    """
    tokens = sets.select("set_id", "n_shingles", F.explode("shingles").alias("shingle"))
    shared = tokens.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = (
        tokens.join(shared, "shingle")
        .groupBy("set_id", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("shared"))
    )
    n = F.col("n_shingles")
    alone = n - F.size("shared")
    left = _prefix_length(n, percent) - alone
    leading = n - F.ceil(n * (2 * percent) / F.lit(100 + percent)) + 1 - alone
    prefixes = ordered.where(left > 0).select(
        "set_id", "n_shingles", F.slice("shared.shingle", 1, left.cast("int")).alias("prefix"), F.greatest(leading, F.lit(0)).alias("leading")
    )
    return prefixes.withColumn("group", F.xxhash64("n_shingles", "prefix"))


def _size_band(n: Column, percent: int) -> Column:
    """A number for sizes; sets in reach of each other have the same or neighbouring ones."""
    return F.floor(F.log(n) / F.log(F.lit(100.0 / percent)) + 1e-9) if percent < 100 else n


def _clusters(prefixes: DataFrame, percent: int) -> DataFrame:
    """``group, component``: groups tied to clusters outside of which no links exist."""
    groups = prefixes.dropDuplicates(["group"]).select("group", _size_band(F.col("n_shingles"), percent).alias("size"), "leading", F.posexplode("prefix").alias("at", "shingle"))
    # under each shingle, a band meets itself and the next, if it has the shingle in a leading place
    entries = groups.select("group", "shingle", F.explode(F.array("size", F.col("size") - 1)).alias("band"), (F.col("at") < F.col("leading")).alias("leads"), "size")
    heads = entries.groupBy("shingle", "band").agg(F.min("group").alias("head"), F.max(F.expr("leads and size = band")).alias("leads"))
    heads = _written(heads.where("leads").drop("leads"), "heads")
    ties = entries.join(heads, ["shingle", "band"]).select(F.col("group").alias("a"), F.col("head").alias("b"))
    return connected_components(ties).withColumnRenamed("node", "group")


def _meetings(prefixes: DataFrame, percent: int) -> DataFrame:
    """The sets of each task of the verification.

    A task is ``component, band, low, high, step``: the blocks ``low`` and
    ``high`` of one band (step 0), or block ``low`` of it and block ``high`` of
    the next band (step 1).  ``side`` is 1 for the sets of the second block.
    """
    placed = prefixes.join(_clusters(prefixes, percent), "group", "left").withColumn("component", F.coalesce("component", "group"))
    placed = _written(placed.withColumn("band", _size_band(F.col("n_shingles"), percent)), "placed")
    blocks = F.greatest(F.ceil(F.sum("sets") / BLOCK_SETS), F.ceil(F.sum("shingles") / F.lit(BLOCK_SHINGLES))).cast("int").alias("blocks")
    bands = placed.groupBy("component", "band").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles"))
    whole = bands.groupBy("component").agg(blocks, F.sum("sets").alias("all")).where("all > 1")
    large = whole.where("blocks > 1").select("component")
    cut = bands.join(large, "component").groupBy("component", "band").agg(blocks)
    near = lambda by, name: cut.select("component", (F.col("band") + by).alias("band"), F.col("blocks").alias(name))
    # how many blocks a band has, and those below and above it; a small cluster is one block
    cut = cut.join(near(1, "below"), ["component", "band"], "left").join(near(-1, "above"), ["component", "band"], "left").na.fill(0)
    cut = _written(cut, "bands")
    small = placed.join(whole.where("blocks = 1").select("component"), "component").withColumn("band", F.lit(0).cast("long"))
    small = small.withColumns({"blocks": F.lit(1), "below": F.lit(0), "above": F.lit(0)})
    all_sets = small.unionByName(placed.withColumn("band", F.col("band").cast("long")).join(cut, ["component", "band"]))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")

    def against(count: str, task) -> Column:
        return F.transform(F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(F.array().cast("array<int>")), task)

    def task(band: Column, low: Column, high: Column, step: int, side: Column) -> Column:
        return F.struct(band.alias("band"), low.alias("low"), high.alias("high"), F.lit(step).alias("step"), side.cast("int").alias("side"))

    band = F.col("band")
    tasks = F.concat(
        against("blocks", lambda other: task(band, F.least(own, other), F.greatest(own, other), 0, own > other)),
        against("above", lambda other: task(band, own, other, 1, F.lit(0))),
        against("below", lambda other: task(band - 1, other, own, 1, F.lit(1))),
    )
    return all_sets.select("component", "set_id", "group", "prefix", "leading", F.explode(tasks).alias("task")).select("*", "task.*").drop("task")


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The values of a column of lists, the row of each, and its place there."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    starts = np.cumsum(sizes) - sizes
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(starts, sizes)


def _in_common(values: np.ndarray, rows: np.ndarray, n: int, chosen: np.ndarray | None = None) -> np.ndarray:
    """How many values each two of ``n`` rows share; of the first one's, only ``chosen`` count."""
    _, code, count = np.unique(values, return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    of_two = count[code] > 1
    code, rows = column[code[of_two]], rows[of_two]
    order = np.argsort(code, kind="stable")
    code, rows = code[order], rows[order]
    chosen = None if chosen is None else chosen[of_two][order]
    both = np.zeros((n, n), np.float32)
    for at in range(0, int(code[-1]) + 1 if len(code) else 0, COLUMNS):
        some = slice(*np.searchsorted(code, (at, at + COLUMNS)))
        cells = np.zeros((n, COLUMNS), np.float32)
        cells[rows[some], code[some] - at] = 1
        first = cells
        if chosen is not None:
            first = np.zeros_like(cells)
            first[rows[some], code[some] - at] = chosen[some]
        both += first @ cells.T
    return both.astype(np.int64)


def _group_pairs(table: pa.Table, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which rows may link, by the sizes and prefixes of their groups."""
    _, first, group = np.unique(table["group"].to_numpy(), return_index=True, return_inverse=True)
    shingles, rows, place = _lists(table["prefix"].take(pa.array(first)))
    n, leading = sizes[first], table["leading"].to_numpy()[first]
    meet = _in_common(shingles, rows, len(first), place < leading[rows]) > 0
    meet &= (n[:, None] <= n[None, :]) & (n[:, None] * 100 >= percent * n[None, :])
    np.fill_diagonal(meet, True)  # members of one group share its whole prefix
    return (meet | meet.T)[np.ix_(group, group)]


def _verify(percent: int):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, _, low, high, step = (k.as_py() for k in key)
        sizes = table["n_shingles"].to_numpy()
        pairs = _group_pairs(table, sizes, percent)
        if low != high or step:  # pairs within one block are another task's
            side = table["side"].to_numpy()
            pairs &= side[:, None] != side[None, :]
        np.fill_diagonal(pairs, False)
        left = np.flatnonzero(pairs.any(1))
        table, sizes, pairs = table.take(pa.array(left)), sizes[left], pairs[np.ix_(left, left)]
        ids = table["set_id"].to_numpy()
        shingles, rows, _ = _lists(table["shingles"])
        both = _in_common(shingles, rows, len(ids))
        links = pairs & (both * 100 >= percent * (sizes[:, None] + sizes[None, :] - both))
        root = ids.copy()
        while len(ids):
            least = np.minimum(root, np.where(links, root[None, :], np.iinfo(np.int64).max).min(1))
            if (least == root).all():
                break
            root = least
        n_links = links @ table["copies"].to_numpy()
        hit = n_links > 0
        return pa.table({"a": ids[hit], "b": root[hit], "links": n_links[hit]})

    return run


def ngram_join(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link the rows of ``documents (doc_id, text)`` whose texts are near copies.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set
    of ``width``-word shingles), ``component_id`` (least doc_id reachable by
    links, its own included), ``n_links`` (rows it links with) and
    ``component_size`` (rows reachable, its own included).

    A null, empty or blank text has an empty set and links with nothing.  A
    text with fewer than ``width`` words is one shingle.  Rows may repeat or
    lack an id: each still gets its row, linked by its text, and a null id
    never names a component that has another.  Other columns are ignored.
    Identities of sets, groups and shingles are 64-bit hashes.
    """
    # as many shingles as make two prefixes or nearly so are enough to tell most sets apart
    rows = _written(shingled(documents, width, min(1.0, 1.75 * (100 - percent) / 100 + 0.01)), "shingles")
    tokens = rows.where("n_shingles > 0").select("set_id", F.explode("shingles").alias("shingle"))
    alone = (
        tokens.groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
        .where("set_id = other")
        .groupBy("set_id")
        .agg(F.count("*").alias("alone"))
    )
    sets = (
        rows.where("n_shingles > 0")
        .groupBy("set_id", "n_shingles")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"))
    )
    open_sets = (
        sets.join(alone, "set_id", "left")
        .where(F.coalesce("alone", F.lit(0)) < _prefix_length(F.col("n_shingles"), percent))
        .select("set_id", "copies", "doc_id")
    )
    open_sets = _written(open_sets, "open-sets")
    wanted = open_sets.select(F.col("doc_id").alias("wanted")).distinct()
    if open_sets.count() <= BROADCAST_IDS:  # then texts need no shuffle
        wanted = wanted.hint("broadcast")
    texts = documents.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    whole = shingled(texts, width).drop("doc_id").dropDuplicates(["set_id"]).join(open_sets.select("set_id", "copies"), "set_id")
    whole = _written(whole, "whole-sets")

    prefixes = _written(_prefixes(whole, percent), "prefixes")
    meeting = _meetings(prefixes, percent).join(whole.select("set_id", "n_shingles", "copies", "shingles"), "set_id")
    verified = meeting.groupBy("component", "band", "low", "high", "step").applyInArrow(_verify(percent), "a long, b long, links long")
    verified = _written(verified, "links")

    links = verified.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    classes = connected_components(verified.select("a", "b")).withColumnRenamed("node", "set_id").join(links, "set_id", "left")
    known = sets.join(classes, "set_id", "left").where("component is not null or copies > 1")
    known = _written(known.withColumn("class", F.coalesce("component", "set_id")), "classes")
    named = known.groupBy("class").agg(F.min("doc_id").alias("first_id"), F.sum("copies").alias("component_size"))
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    # written first, so that a join may split the rows of a frequent text over tasks
    known = _written(known.join(_written(named, "names"), "class").select("set_id", "first_id", "component_size", n_links), "known-sets")
    return (
        rows.select("doc_id", "n_shingles", "set_id")
        .join(known, "set_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("first_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_size", F.lit(1)).alias("component_size"),
        )
    )
