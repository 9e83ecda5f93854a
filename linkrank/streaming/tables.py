"""Tables written from ``foreachBatch``, idempotent per batch id.

* :class:`BatchTable` holds one folder per micro-batch (``batch=N``); reading
  "everything before batch N" is a partition-pruned scan, which is what a
  replayed batch must see.
* :class:`VersionedTable` holds one complete copy per micro-batch
  (``version=N``); batch N reads version N-1 and writes version N.  Batch ids
  are consecutive, so no listing is needed to find the previous version.
* :class:`KeyedTable` is split by the hash of its key; a batch rewrites only
  the parts that hold its keys.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from linkrank.workspace import remove_folder

#: Parts of a table split by key.  More make small batches rewrite less of a large table.
PARTS = 32


class BatchTable:
    """Append-only table, one overwrite-on-replay folder per batch."""

    def __init__(self, root: str, schema: StructType) -> None:
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def read_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Rows of batches before ``batch_id``, or ``None`` for the first batch."""
        if batch_id == 0:
            return None
        return (
            spark.read.schema(self.schema)
            .parquet(self.root)
            .where(F.col("batch") < batch_id)
            .select(*self.schema.names)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows written so far; empty before the first batch."""
        try:
            return spark.read.schema(self.schema).parquet(self.root).select(*self.schema.names)
        except AnalysisException:
            return spark.createDataFrame([], self.schema)


class VersionedTable:
    """Table replaced as a whole after every batch."""

    def __init__(self, root: str, schema: StructType) -> None:
        self.root = root.rstrip("/")
        self.schema = schema

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def previous(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The version written by batch ``batch_id - 1``, or ``None`` for batch 0."""
        if batch_id == 0:
            return None
        return spark.read.schema(self.schema).parquet(self._path(batch_id - 1))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a version whole, then note it as finished."""
        df.select(*self.schema.names).write.mode("overwrite").parquet(self._path(batch_id))
        noted = df.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("finished"))
        noted.write.mode("overwrite").parquet(f"{self.root}/_finished/batch={batch_id}")

    def next_id(self, spark: SparkSession) -> int:
        """The id of the batch that follows the newest finished version."""
        try:
            finished = spark.read.schema("finished long").parquet(f"{self.root}/_finished")
        except AnalysisException:
            return 0
        return finished.agg(F.max("finished")).first()[0] + 1

    def latest(self, spark: SparkSession) -> DataFrame:
        """The newest finished version, empty or not; empty before the first batch."""
        newest = self.previous(spark, self.next_id(spark))
        return spark.createDataFrame([], self.schema) if newest is None else newest


class KeyedTable:
    """Table split by the hash of its key, each part replaced as a whole.

    The rows of a part lie in ``batch=N/part=K`` of the last batch that had
    keys of it.  The number of parts must stay the same for one table.
    Replaced parts that this object wrote itself are removed, except those
    that a replay of the newest batch would read.
    """

    def __init__(self, root: str, schema: StructType, key: list[str], parts: int = PARTS) -> None:
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.parts = parts
        self._own: dict[int, list[int]] = {}

    def touched(self, rows: DataFrame) -> list[int]:
        """The parts that hold the keys of ``rows``."""
        return sorted(r[0] for r in rows.select(self._part()).distinct().collect())

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.parts)).cast("int").alias("part")

    def _newest(self, spark: SparkSession, before: int | None) -> dict[int, int]:
        """The last batch (before ``before``) that wrote each part; -1 stands for the table."""
        try:
            notes = spark.read.schema("part int, batch long").parquet(f"{self.root}/_finished")
        except AnalysisException:
            return {}
        if before is not None:
            notes = notes.where(F.col("batch") < before)
        return dict(notes.groupBy("part").agg(F.max("batch")).collect())

    def rows(self, spark: SparkSession, before: int | None = None, parts: list[int] | None = None) -> DataFrame:
        """The rows as they stood before a batch, of all parts or of some."""
        newest = self._newest(spark, before)
        wanted = range(self.parts) if parts is None else parts
        if not any(part in newest for part in wanted):
            return spark.createDataFrame([], self.schema)
        batches = F.lit([newest.get(part, -1) if part in set(wanted) else -1 for part in range(self.parts)])
        placed = StructType([*self.schema.fields]).add("batch", LongType()).add("part", IntegerType())
        # a condition on folders only, so other files are never opened
        return spark.read.schema(placed).parquet(self.root).where(F.get(batches, F.col("part")) == F.col("batch")).select(*self.schema.names)

    def write(self, rows: DataFrame, batch_id: int, parts: list[int]) -> None:
        """Replace ``parts`` by ``rows``, then note them as written."""
        spark = rows.sparkSession
        placed = rows.select(*self.schema.names, self._part()).repartition("part")
        placed.write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/batch={batch_id}")
        noted = spark.createDataFrame([(part,) for part in [-1, *parts]], "part int").coalesce(1)
        noted.write.mode("overwrite").parquet(f"{self.root}/_finished/batch={batch_id}")
        for part in parts:
            own = self._own.setdefault(part, [])
            if batch_id not in own:  # a replayed batch is the same version
                own.append(batch_id)
            for old in own[:-2]:
                remove_folder(spark, f"{self.root}/batch={old}/part={part}")
            del own[:-2]

    def next_id(self, spark: SparkSession) -> int:
        """The id of the batch that follows the newest finished one."""
        return self._newest(spark, None).get(-1, -1) + 1

    def latest(self, spark: SparkSession) -> DataFrame:
        """All rows after the newest finished batch; empty before the first."""
        return self.rows(spark)


class SeenRows:
    """Remembers a stream's rows, so that each counts once in whatever batch it comes again.

    Rows are kept as digests in folders by batch and by the day of their time
    column; a batch is compared with the days that it touches only.
    """

    def __init__(self, root: str, time: str) -> None:
        self.root = root.rstrip("/")
        self.time = time

    def new(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The distinct rows of ``batch`` that no earlier batch had."""
        spark = batch.sparkSession
        exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
        marked = batch.distinct().select(
            "*",
            F.sha2(F.to_json(F.struct("*"), exact), 256).alias("_row"),
            F.date_format(self.time, "yyyyMMdd").cast("int").alias("_day"),
        )
        if batch_id:
            days = [r[0] for r in marked.select("_day").distinct().collect()]
            earlier = spark.read.schema("_row string, batch long, _day int").parquet(self.root)
            earlier = earlier.where((F.col("batch") < batch_id) & F.col("_day").isin(days))
            marked = marked.join(earlier.select("_row"), "_row", "left_anti")
        kept = marked.select("_row", "_day")
        kept.write.mode("overwrite").partitionBy("_day").parquet(f"{self.root}/batch={batch_id}")
        return marked.select(*batch.columns)
