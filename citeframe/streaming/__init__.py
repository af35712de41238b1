"""Structured Streaming versions of the ingestion jobs.

Every query keeps its progress and state in a checkpoint folder on shared
storage, so stopping and restarting at any point gives the same final tables
as one uninterrupted run.  Outputs written from ``foreachBatch`` are written
per micro-batch into a ``batch_id`` partition with dynamic partition
overwrite, so a micro-batch replayed after a failure replaces its own output
instead of appending it twice.
"""
