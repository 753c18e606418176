"""Plain text files read as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under `path` as `value`, unchanged (spaces kept).

    Files are split into tasks by size, so one large file is read in parallel.
    """
    return spark.read.text(path)
