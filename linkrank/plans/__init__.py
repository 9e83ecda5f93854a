"""Ready-made queries over a folder of Parquet tables.

Every query is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` (one ``<name>.parquet`` per table) and
returns its result lazily, except where the job's point is to write or to
cache, in which case it does that work first and returns what it produced.
Reference SQL for a query, where the result can be stated in SQL, sits beside
it as a module constant named ``<QUERY>_SQL`` (DuckDB dialect, tables as views
under their own names).
"""
