"""Placement operators: co-placed joins move nothing, shards follow the JVM hash."""

from collections import Counter

from pyspark.sql import functions as F

from linkrank.operators.graph import contributions, initial_ranks
from linkrank.operators.layout import cache_links, copartition, shard_by_key


def test_copartitioned_cached_sides_join_without_exchange(spark):
    left = cache_links(copartition(spark.range(200).selectExpr("CAST(id % 37 AS STRING) AS k", "id"), "k", partitions=8))
    right = copartition(spark.range(50).selectExpr("CAST(id AS STRING) AS k", "id * 2 AS v"), "k", partitions=8)
    try:
        plan = left.join(right.hint("shuffle_hash"), "k")._jdf.queryExecution().executedPlan().toString()
        lines = plan.split("\n")
        assert not any("Exchange" in a and "InMemoryTableScan" in b for a, b in zip(lines, lines[1:]))
        assert left.join(right, "k").count() == 200
    finally:
        left.unpersist()


def test_shard_labels(spark):
    df = spark.createDataFrame([("",), ("a",), ("polygenelubricants",)], "node string")
    got = {r.node: r.shard for r in shard_by_key(df, "node", 30).collect()}
    assert got == {"": 0, "a": 7, "polygenelubricants": 8}


def test_cache_links_is_materialised(spark):
    df = cache_links(spark.range(10), "disk")
    try:
        assert df.is_cached and df.storageLevel.useDisk and not df.storageLevel.useMemory
    finally:
        df.unpersist()


def test_links_of_a_busy_source_are_spread_over_tasks(spark):
    # half of all links leave one source
    edges = spark.range(2000).selectExpr("if(id < 1000, 'busy', concat('s', id)) AS src", "concat('t', id) AS dst")
    ranks = initial_ranks(edges)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = contributions(edges, ranks, together=50).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r.node: r.contribution for r in rows} == {f"t{i}": 0.001 if i < 1000 else 1.0 for i in range(2000)}
    busy = Counter(r.task for r in rows if r.contribution == 0.001)
    assert len(rows) == 2000 and max(busy.values()) < 500
