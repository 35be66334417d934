"""Incremental forms of the jobs with Structured Streaming.

Every stream reads a table folder with a declared schema, keeps its progress in a
checkpoint under the shared folder, and writes through sinks that tolerate a replayed
micro-batch: either Spark's file sink (exactly once through its commit log) or a
``foreachBatch`` that overwrites the folder of that batch id only.
"""
