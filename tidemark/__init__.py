"""tidemark: change-capture stream ingestion and analytics on Spark.

The library decodes and validates JSON message topics, upserts them into a
keyed wide-column table kept as a mutation log, turns table changes into
search-index documents and a changed-key feed, derives ages from identity
numbers, keeps consumer offsets in a ledger so jobs resume, and counts words
and values in batch and per micro-batch.  Everything is expressed with
DataFrames and Structured Streaming so that Catalyst plans the work.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
