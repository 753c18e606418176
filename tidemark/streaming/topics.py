"""File topics read as streams.

A topic is a folder of Parquet files of messages (topic, partition_id,
msg_offset, msg_key, value, ts).  A stream over it picks up every file not
yet processed; the checkpoint remembers which files were taken, so a restart
reads no file twice.  For topics of a message broker see `tidemark.streaming.broker`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tidemark.operators.offsets import read_from_positions
from tidemark.sinks.files import _fs

MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition_id", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("msg_key", StringType()),
        StructField("value", StringType()),
        StructField("ts", TimestampType()),
    ]
)


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of `folder` (optionally only names matching `file_glob`)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


EARLIEST = -2  # Kafka's marker for "from the earliest retained offset"


def kafka_starting_offsets(topic: str, starts: dict[int, int], partitions: list[int] | None = None) -> str:
    """The `startingOffsets` JSON for Kafka from partition → first offset to read.

    Spark needs every partition listed; those in `partitions` without a
    stored start read from the earliest offset.
    """
    import json

    offsets = {int(p): EARLIEST for p in (partitions or [])}
    offsets.update({int(p): int(o) for p, o in starts.items()})
    return json.dumps({topic: {str(p): o for p, o in sorted(offsets.items())}})


def positions_frame(spark: SparkSession, starts: dict[int, int]) -> DataFrame:
    rows = [(int(p), int(o)) for p, o in starts.items()]
    return spark.createDataFrame(rows, "partition_id int, start_offset bigint")


def from_positions(messages: DataFrame, positions: DataFrame, default_start: int = 0) -> DataFrame:
    """Keep messages at or after their partition's start (a stream-static join)."""
    return read_from_positions(messages, positions, default_start)


def has_checkpoint(spark: SparkSession, checkpoint_dir: str) -> bool:
    """True when a streaming checkpoint has committed at least one batch.

    Spark keeps the newest commits only, so any commit counts, not the first.
    """
    fs, commits = _fs(spark, f"{checkpoint_dir.rstrip('/')}/commits")
    return fs.exists(commits) and any(s.getPath().getName().isdigit() for s in fs.listStatus(commits))
