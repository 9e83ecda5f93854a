"""linkrank: fixed-round link ranking on Spark.

The package reads tab-separated link lists (commented web-graph exports and
wiki article-link dumps), cleans them into directed edge multisets, ranks the
nodes with a fixed number of unnormalised PageRank rounds, and writes or
returns the ranks.  It also keeps a crawler's link log as current-link,
first/last-seen and host-level tables, batch or streaming.

Every operator is a function from DataFrame to DataFrame built from Spark's
own expressions, so Catalyst plans, prunes and pushes down the whole job.

Layout:

* ``functions``  column expressions (tab fields, JVM string hash, hosts, rank text)
* ``sources``    line and rank-text readers and writers, table locations
* ``operators``  cleaning, graph building, the ranking loop, placement, crawl logic
* ``plans``      ready-made queries over a folder of tables, ``(spark, tables_dir)``
* ``streaming``  Structured Streaming jobs over arriving files
"""

__version__ = "0.1.0"
