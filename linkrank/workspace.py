"""Where intermediate tables and checkpoints live.

Long jobs cut their lineage by checkpointing to reliable storage, and the
streaming and merge jobs keep their tables there too.  The location is the
folder the cluster names in ``spark.checkpoint.dir``; it is read from the
session and never overridden.  Only a local session without that setting gets
a fresh temporary folder, so that tests and laptops work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or object storage) before running linkrank jobs"
            )
        configured = tempfile.mkdtemp(prefix="linkrank-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/linkrank/{name}-{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in the same run."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


class ScratchTable:
    """Rows written to a new folder of their own under the checkpoint directory.

    Reading them back cuts the lineage like a checkpoint, but the folder can be
    removed as soon as nothing reads it any more.
    """

    def __init__(self, rows: DataFrame, name: str) -> None:
        self._spark = rows.sparkSession
        self._path = scratch_path(self._spark, name)
        rows.write.parquet(self._path)
        self.rows = self._spark.read.schema(rows.schema).parquet(self._path)

    def remove(self) -> None:
        remove_folder(self._spark, self._path)
