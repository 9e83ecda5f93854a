"""Exact duplicates by naming blocks, then pairs of names, up to whole texts.

Every text is cut into blocks of a fixed number of bytes.  Equal blocks get
equal integer names and different blocks different ones; then each pair of
neighbouring names is named the same way, level by level, until every text has
a single name, which it shares with equal texts only.

A name is a 64-bit digest and a number.  Values that share a digest by chance
are sorted and numbered 0, 1, 2, ..., so names never collide, and they depend
on nothing but the texts: not on partitions, order or a retried task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.workspace import scratch_path

#: Bytes in a block; most documents are a single one.
BLOCK_BYTES = 16_384


def _named(rows: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """``rows`` with their column ``value`` replaced by its ``name``."""
    rows = rows.withColumn("digest", digest(F.col("value")))
    distinct = rows.groupBy("digest", "value").agg(F.count("*").alias("rows"))
    clashing = distinct.groupBy("digest").agg(F.count("*").alias("values")).where("values > 1").select("digest")
    path = scratch_path(rows.sparkSession, "clashing-digests")
    clashing.write.parquet(path)
    clashing = rows.sparkSession.read.schema(clashing.schema).parquet(path)
    number = F.lit(0)
    if not clashing.isEmpty():
        # a digest has many values only if 64 bits clash, so these windows are tiny
        numbered = distinct.join(clashing, "digest").select(
            "digest", "value", F.row_number().over(Window.partitionBy("digest").orderBy("value")).alias("number")
        )
        rows = rows.join(numbered, ["digest", "value"], "left")
        number = F.coalesce(F.col("number") - 1, F.lit(0))
    return rows.withColumn("name", F.struct("digest", number.alias("number"))).drop("digest", "value", "number")


def exact_duplicates(documents: DataFrame, digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Group the rows of ``documents (doc_id, text)`` that have identical texts.

    Returns one row per input row: ``doc_id``, ``keep_id`` (greatest doc_id of
    its group, the one that stays), ``group_size``, ``kept`` and
    ``text_sha256``.  A null text is an empty one.  Rows that repeat both id
    and text count singly in ``group_size`` and stay or go together; rows with
    one id and different texts are different documents.  A null id stays only
    where no row of its group has an id.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    data = text.cast("binary")
    n_blocks = F.greatest(F.ceil(F.octet_length(text) / F.lit(float(BLOCK_BYTES))), F.lit(1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), F.col("left") - 1), lambda i: F.substring(data, i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
    own = ["doc_id", "text_sha256"]
    blocks = documents.select("doc_id", F.sha2(data, 256).alias("text_sha256"), n_blocks.alias("left"), "text").select(
        *own, "left", F.posexplode(cut).alias("place", "value")
    )
    blocks = blocks.withColumn("copies", F.lit(1).cast("long"))
    spark = documents.sparkSession
    path = scratch_path(spark, "names")
    _named(blocks, digest).write.parquet(f"{path}/level=0")
    level = 0
    while True:
        names = spark.read.parquet(f"{path}/level={level}")
        if names.where("left > 1").isEmpty():
            break
        # rows that repeat id and text meet in one group, each with all of its blocks
        side = F.col("place") % 2
        firsts = F.sum(F.when(side == 0, F.col("copies")))
        pairs = (
            names.where("left > 1")
            .groupBy(*own, F.ceil(F.col("left") / 2).cast("int").alias("left"), F.floor(F.col("place") / 2).cast("int").alias("place"))
            .agg(F.struct(F.max(F.when(side == 0, F.col("name"))).alias("first"), F.max(F.when(side == 1, F.col("name"))).alias("second")).alias("value"), firsts.alias("copies"))
        )
        level += 1
        _named(pairs, digest).write.parquet(f"{path}/level={level}")
    # texts of different levels differ in length, so a level is part of the identity
    whole = spark.read.parquet(path).where("left = 1").select(*own, "level", "name", "copies")
    identity = ["level", "name"]
    groups = whole.groupBy(*identity).agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    every_row = whole.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return every_row.join(groups, identity).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
