"""Exact top-k search by inner product over whole-number vectors.

Vectors are sparse rows of (term, weight).  A task takes one block of queries
and one block of candidates and goes term by term: each query that has the term
adds its weight times the term's postings to its dense row of scores.  The best
of every block are selected by partition and merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a block of candidates and of queries, and queries scored at once.
CANDIDATE_BLOCK, QUERY_BLOCK, QUERIES_AT_ONCE = 4096, 4096, 256


def whole_weights(vector: Column, scale: int = 1024) -> Column:
    """Components as ``floor(scale * x)``; null for a null vector or one with a null or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _dense(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = lists.combine_chunks()
    out = np.zeros((len(rows), width), np.int64)
    sizes = np.diff(rows.offsets.to_numpy())
    out[np.arange(width) < sizes[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(queries) and len(candidates):
            candidates = candidates.sort_by("vec_id")
            width = max(int(np.diff(t["weights"].combine_chunks().offsets.to_numpy()).max()) for t in (queries, candidates))
            asked, postings = _dense(queries["weights"], width), _dense(candidates["weights"], width).T.copy()
            query_ids, ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
            for at in range(0, len(asked), QUERIES_AT_ONCE):
                some, own = asked[at : at + QUERIES_AT_ONCE], query_ids[at : at + QUERIES_AT_ONCE]
                scores = np.zeros((len(some), len(ids)), np.int64)
                for term in range(width):
                    having = np.flatnonzero(some[:, term])
                    scores[having] += some[having, term, None] * postings[term]
                for query, row in zip(own, scores, strict=True):
                    others = np.flatnonzero(ids != query)
                    row = row[others]
                    if len(row) > k:
                        least = np.partition(row, len(row) - k)[len(row) - k]
                        # candidates are in order of id, so a stable sort breaks ties by it
                        picked = np.flatnonzero(row >= least)
                        others, row = others[picked], row[picked]
                    best = np.argsort(-row, kind="stable")[:k]
                    found.append((np.full(len(best), query), ids[others[best]], row[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row.

    ``vectors`` has ``vec_id`` (long) and ``weights`` (array of longs, see
    :func:`whole_weights`); ``is_query`` tells which rows ask, against all rows
    but their own.  Returns ``query_id, rank, vec_id, score``: all others if
    fewer than ``k``, ties to the smaller ``vec_id``.  Rows with a null id or
    null weights take no part; a shorter vector lacks the further terms.  Rows
    that repeat an id are one row if their weights agree.
    """
    known = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "weights").where("vec_id is not null and weights is not null").distinct()
    asking = known.where(is_query)
    counts = known.agg(F.count("*").alias("all"), F.count_if(is_query).alias("asking")).first()
    n_blocks, n_query_blocks = max(1, -(-counts["all"] // CANDIDATE_BLOCK)), max(1, -(-counts["asking"] // QUERY_BLOCK))

    def dealt(frame: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        frame = frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
        return frame.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    left = dealt(asking, "query_block", n_query_blocks, "block", n_blocks).groupBy("query_block", "block")
    right = dealt(known, "block", n_blocks, "query_block", n_query_blocks).groupBy("query_block", "block")
    found = left.cogroup(right).applyInArrow(_best(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
