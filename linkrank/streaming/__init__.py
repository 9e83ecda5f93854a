"""Structured Streaming jobs over arriving files.

Every job reads new files from a folder as they arrive, keeps its progress in
a checkpoint folder, and after a stop and restart loses and repeats no input.
Appending jobs use Spark's file sink, which is exactly-once with its
checkpoint.  Jobs that upsert use ``foreachBatch`` and write each micro-batch
into a folder named by the batch id (``overwrite``), so a batch replayed after
a failure rewrites the same folder instead of adding to it.
"""
