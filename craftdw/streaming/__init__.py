"""Structured Streaming versions of the load and the report.

Feeds are read with ``readStream`` from Parquet folders; stateful steps keep
their state in the checkpoint, and sinks that need upserts write one new table
version per micro-batch through ``foreachBatch``, recorded in a commit log so a
restarted query neither loses nor repeats a batch.
"""
