"""Intermediate results kept on storage that the whole cluster shares, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import checkpoint_root, work_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, computed now and kept in the session's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written now as a Parquet table of its own under the checkpoint folder and read back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
