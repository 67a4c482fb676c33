"""Incremental jobs built on Structured Streaming.

Each job reads newly landed data, commits every micro-batch to the store under its batch ID, and stops
once all available data is processed. The checkpoint determines each batch's contents and the store skips
batches that are already committed, which gives exactly-once semantics across restarts.

Late rows must never be dropped, which rules out watermarks. Unbounded state would never be evicted
from Spark's state store, so it is kept in tables from which each batch reads only the rows it needs.
"""
