"""Repeatable previews of a result: the first rows in a fixed order.

A batch result is cut with `orderBy(...).limit(n)`, which Catalyst runs as a
per-task top-n followed by one small merge.  A stream is shown per
micro-batch on the console sink, `num_rows` rows per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery


def first_rows(df: DataFrame, order: list[Column | str], n: int = 10) -> DataFrame:
    return df.orderBy(*order).limit(n)


def console_preview(stream: DataFrame, checkpoint_dir: str, num_rows: int = 10, trigger: dict | None = None,
                    output_mode: str = "append") -> StreamingQuery:
    """Print the first `num_rows` rows of every micro-batch."""
    writer = (
        stream.writeStream.format("console")
        .option("numRows", num_rows)
        .option("truncate", False)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode(output_mode)
    )
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()
