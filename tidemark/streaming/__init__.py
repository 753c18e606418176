"""Structured Streaming: file topics, the offset ledger and micro-batch jobs."""
