"""Queued datasets landed as files in a folder, read as a stream.

Each queued dataset is one file; a trigger takes every file waiting (no
per-trigger file limit), which concatenates the waiting datasets into one
micro-batch with repeated rows kept.
"""

from tidemark.streaming.feeds import stream_queued_datasets

__all__ = ["stream_queued_datasets"]
