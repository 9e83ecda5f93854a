"""Hard negatives: vectors of another label that score just below a positive.

All searches go through one :class:`~linkrank.llm.hyperplane_tree.HyperplaneTree`.
Tasks send each query to the leaves that its window of scores meets, and the
leaves are scored exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.hyperplane_tree import HyperplaneTree
from linkrank.workspace import ScratchTable

#: Vectors that the tree is made from; these also give searches a first bound.
SAMPLE = 4096
#: Rows in a block of a leaf and of its queries, and queries scored at once.
BLOCK, QUERIES_AT_ONCE = 4096, 256
#: Scores that no window leaves out.
LEAST, GREATEST = -(1 << 62), 1 << 62
QUERY = "query_id long, label string, weights array<long>, windows array<struct<low: long, high: long>>"


def _dense(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    out = np.zeros((len(lists), width), np.int64)
    sizes = np.diff(lists.offsets.to_numpy())
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact; in floating point where that is exact too."""
    bound = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if bound < 1 << 53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def _windows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lows and highs by query and window; missing windows are empty."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.tile(np.array([[[GREATEST]], [[LEAST]]]), (1, len(lists), int(sizes.max(initial=1))))
    flat = lists.flatten()
    filled = np.arange(out.shape[2]) < sizes[:, None]
    for side, name in enumerate(("low", "high")):
        out[side][filled] = flat.field(name).to_numpy(zero_copy_only=False)
    return out


def _codes(left: pa.Array, right: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Equal numbers for equal labels of two columns."""
    codes = pa.concat_arrays([left, right]).dictionary_encode().indices.to_numpy()
    return codes[: len(left)], codes[len(left) :]


def _allowed(queries: dict, rows: dict, same: bool, some: slice) -> np.ndarray:
    alike = queries["label"][some, None] == rows["label"]
    return (alike if same else ~alike) & (queries["id"][some, None] != rows["id"])


def _best(scores: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, place and score of the ``k`` best scores of each query in its window, ties to smaller ids."""
    inside = np.where((scores >= low[:, None]) & (scores <= high[:, None]), scores, np.iinfo(np.int64).min)
    least = np.partition(inside, -k, axis=1)[:, -k] if inside.shape[1] > k else np.full(len(inside), LEAST)
    query, place = np.nonzero(inside >= np.maximum(least, LEAST)[:, None])
    order = np.lexsort((ids[place], -inside[query, place], query))
    query, place = query[order], place[order]
    first = np.searchsorted(query, np.arange(len(inside)))
    kept = np.arange(len(query)) - first[query] < k
    return query[kept], place[kept], inside[query[kept], place[kept]]


def _scored(width: int, k: int, same: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Score a block of queries against a block of a leaf."""

    def run(asked: pa.Table, stored: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 4]
        if len(asked) and len(stored):
            labels = _codes(asked["label"].combine_chunks(), stored["label"].combine_chunks())
            queries, rows = ({"id": t[i].to_numpy(), "label": own} for t, i, own in zip((asked, stored), ("query_id", "vec_id"), labels, strict=True))
            vectors, others = _dense(asked["weights"], width), _dense(stored["weights"], width)
            low, high = _windows(asked["windows"])
            for at in range(0, len(vectors), QUERIES_AT_ONCE):
                some = slice(at, at + QUERIES_AT_ONCE)
                scores = np.where(_allowed(queries, rows, same, some), products(vectors[some], others), np.iinfo(np.int64).min)
                for window in range(low.shape[1]):
                    query, place, score = _best(scores, rows["id"], low[some, window], high[some, window], k)
                    found.append((queries["id"][some][query], np.full(len(query), window), rows["id"][place], score))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        return pa.table(dict(zip(("query_id", "window", "vec_id", "score"), columns, strict=True)))

    return run


class VectorIndex:
    """All labelled vectors by leaf of one tree."""

    def __init__(self, vectors: DataFrame, copies: int) -> None:
        """``vectors`` has ``vec_id``, ``label`` (string) and ``weights``; a search may ask for up to ``copies`` rows.

        Of equal vectors with one label only the ``copies`` smallest ids can
        ever be returned, so the index holds no more of them.
        """
        order = Window.partitionBy("weights", "label").orderBy("vec_id")
        distinct = vectors.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= copies).drop("copy")
        rows = ScratchTable(distinct, "vectors").rows
        self.width = rows.agg(F.max(F.size("weights"))).first()[0] or 0
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
        self.tree = tree = HyperplaneTree(_dense(sample["weights"], self.width).astype(np.float64)) if len(sample) else None
        self.sample = {"id": sample["vec_id"].to_numpy(), "label": sample["label"].combine_chunks(), "weights": _dense(sample["weights"], self.width)}
        if tree is None:
            return
        width = self.width

        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = tree.leaves(_dense(batch["weights"], width).astype(np.float64))
                yield batch.append_column("leaf", pa.array(leaves))

        self.rows = ScratchTable(rows.mapInArrow(placed, "vec_id long, label string, weights array<long>, leaf long"), "leaves").rows

        def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tree.widen(_dense(batch["weights"], width).astype(np.float64), batch["leaf"].to_numpy())
            low, high = tree.ranges()
            yield pa.RecordBatch.from_pydict({"range": np.arange(len(low)), "low": low, "high": high})

        # one row for each pair of split point and subtree, whatever the number of vectors
        ranges = self.rows.mapInArrow(measured, "range long, low double, high double")
        ranges = ranges.groupBy("range").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("range").toArrow()
        tree.set_ranges(ranges["low"].to_numpy(), ranges["high"].to_numpy())
        self.blocks = self._blocks(self.rows)

    def _blocks(self, rows: DataFrame) -> Column:
        """The number of blocks that the rows of a row's leaf fill; leaves are few, whatever the number of rows."""
        counts = dict(rows.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int")).collect())
        return F.get(F.lit([counts.get(leaf, 1) for leaf in range(self.tree.n_leaves)]), F.col("leaf").cast("int"))

    def search(self, queries: DataFrame, k: int, same: bool) -> DataFrame:
        """The ``k`` best rows in each window of each query: ``query_id, window, rank, vec_id, score``.

        ``queries`` has the columns of ``QUERY``.  Rows are of the ``same``
        label as the query, or of any other, and never have its id.  Ties go
        to the smaller id.
        """
        tree, sample, width = self.tree, self.sample, self.width

        def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), QUERIES_AT_ONCE):
                    some = batch.slice(at, QUERIES_AT_ONCE)
                    vectors, (low, high) = _dense(some["weights"], width), _windows(some["windows"])
                    labels = _codes(some["label"], sample["label"])
                    asked, known = {"id": some["query_id"].to_numpy(), "label": labels[0]}, {"id": sample["id"], "label": labels[1]}
                    scores = np.where(_allowed(asked, known, same, slice(None)), products(vectors, sample["weights"]), np.iinfo(np.int64).min)
                    bounds = low.copy()
                    for window in range(low.shape[1]):  # k rows of the sample that score as much make lower ones needless
                        query, _, score = _best(scores, known["id"], low[:, window], high[:, window], k)
                        full = np.flatnonzero(np.bincount(query, minlength=len(some)) == k)
                        bounds[full, window] = score[np.searchsorted(query, full, "right") - 1]
                    rows, leaves = tree.reached(vectors.astype(np.float64), bounds.min(axis=1).astype(np.float64), high.max(axis=1).astype(np.float64))
                    order = np.argsort(rows, kind="stable")
                    ends = np.searchsorted(rows[order], np.arange(len(some) + 1))
                    yield some.append_column("leaves", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaves[order])))

        routed = ScratchTable(queries.mapInArrow(sent, QUERY + ", leaves array<long>"), "queries").rows
        sent_to = routed.select(F.explode("leaves").alias("leaf"), "query_id", "label", "weights", "windows")
        query_blocks = self._blocks(sent_to)

        def dealt(rows: DataFrame, key: str, own: str, n: Column, other: str, m: Column) -> DataFrame:
            """Each row in a block of its leaf, once for every block of the other side."""
            return rows.withColumn(own, F.pmod(F.xxhash64(key), n).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), m - 1)))

        left = dealt(sent_to, "query_id", "query_block", query_blocks, "block", self.blocks).groupBy("leaf", "query_block", "block")
        right = dealt(self.rows, "vec_id", "block", self.blocks, "query_block", query_blocks).groupBy("leaf", "query_block", "block")
        found = left.cogroup(right).applyInArrow(_scored(width, k, same), "query_id long, window long, vec_id long, score long")
        order = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score somewhat less.

    ``vectors`` has ``vec_id`` (long), ``label`` and ``weights`` (array of
    longs); the score of two rows is their inner product, which must fit into
    62 bits.  An anchor's positives are the ``positives`` other rows of its label
    with the highest scores; a negative scores from ``lowest`` to ``highest``
    percent of the positive, so a positive that scores below 0 has none.  Ties
    go to the smaller id.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    Rows with a null id, label or vector take no part.  Equal rows count once.
    Rows that share an id never are each other's positive or negative; of
    several anchors with one id, that with the least label and vector counts.
    """
    known = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "weights").dropna()
    index = VectorIndex(known.distinct(), max(positives + 1, negatives))
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if index.tree is None:
        return vectors.sparkSession.createDataFrame([], empty)
    anchors = known.where(is_anchor).groupBy(F.col("vec_id").alias("query_id")).agg(F.min(F.struct("label", "weights")).alias("row")).select("query_id", "row.*")
    everything = F.expr(f"array(struct({LEAST}L as low, {GREATEST}L as high))")
    best = ScratchTable(index.search(anchors.withColumn("windows", everything), positives, same=True), "positives").rows.select("query_id", "vec_id", "score")
    scores = best.where("score >= 0").groupBy("query_id").agg(F.sort_array(F.collect_set("score")).alias("scores"))
    below = F.expr(f"transform(scores, s -> struct((s * {lowest} + 99) div 100 as low, s * {highest} div 100 as high))")
    asked = anchors.join(scores, "query_id").withColumn("windows", below).drop("scores")
    found = index.search(asked, negatives, same=False).select(
        "query_id", F.col("window").cast("int").alias("window"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    by_window = scores.select("query_id", F.posexplode("scores").alias("window", "score"))
    return (
        best.join(by_window, ["query_id", "score"])
        .join(found, ["query_id", "window"])
        .select(
            F.col("query_id").alias("anchor_id"),
            F.col("vec_id").alias("positive_id"),
            F.col("rank").cast("int").alias("rank"),
            "negative_id",
            F.col("score").alias("positive_score"),
            "negative_score",
        )
    )
