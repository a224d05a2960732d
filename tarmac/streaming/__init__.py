"""Structured Streaming versions of the incremental jobs.

Sources are folders of Parquet files that keep receiving new files; each
job reads them with an explicit schema, keeps its progress and any
aggregation state in a checkpoint folder, and writes its results through
``foreachBatch`` so that a replayed micro-batch (after a crash or restart)
overwrites exactly what it wrote before.  The final result of a job over a
whole feed equals the batch job of the same name.
"""
