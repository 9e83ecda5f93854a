"""Line sources.

A *line table* has one row per input line: ``file_name``, ``line_no`` (1-based
within the file) and ``value``, the line exactly as read.  It comes either
from text files (:func:`read_text_lines`) or from a Parquet table that already
has that shape (:func:`read_line_table`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ("file_name", "line_no", "value")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet line table (``file_name, line_no, value``)."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def text_scan(spark: SparkSession, pattern: str) -> DataFrame:
    """Raw text lines with their file and split offset: ``file_name, block_start, value``."""
    return spark.read.text(pattern).select(*text_scan_columns())


def text_scan_columns() -> list[Column]:
    """File, split offset and line of a text scan, for :func:`number_lines`."""
    return [
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value"),
    ]


def number_lines(raw: DataFrame) -> DataFrame:
    """``file_name, line_no, value`` from a text scan (``file_name, block_start, value``).

    Every file split is read in order, so a line's number is its position
    within its split plus the number of lines in earlier splits of the same
    file.  Only the small per-split table (one row per split) is combined
    with a window.  ``raw`` must come straight from the scan (row ids are
    taken in scan order); scans plan their splits deterministically, so both
    uses of it number the rows identically.
    """
    rows = raw.withColumn("row_id", F.monotonically_increasing_id())
    blocks = rows.groupBy("file_name", "block_start").agg(
        F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("n_lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(
        "file_name",
        "block_start",
        "first_row",
        F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)).alias("lines_before"),
    )
    return rows.join(blocks, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("row_id") - F.col("first_row") + F.col("lines_before") + 1).alias("line_no"),
        "value",
    )


def read_text_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read every text file matching a path, glob or folder as one line table.

    Lines end at LF, CR or CRLF; ``.gz`` files are read transparently.  A
    pattern that matches no file raises an error, as ``spark.read.text`` does.
    ``line_no`` is exact (see :func:`number_lines`).
    """
    return number_lines(text_scan(spark, pattern))
