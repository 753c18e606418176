"""Exact de-duplication of whole texts that survives one text filling a third of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 64) -> DataFrame:
    """Each row's group of equal texts and the row of the group that stays.

    Copies are combined in three steps, and each groups by the text itself
    besides its digest, so two texts that share a digest stay apart:

    1. within every map task (Spark's partial aggregation),
    2. within a digest and a salt taken from the map task, so a text found by
       every task meets in ``salts`` tasks instead of one,
    3. over the salt winners, at most ``salts`` rows for one text.

    Rows then look their group up by SHA-256, xxHash and length together,
    which moves no text.

    Returns id, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256`` for every input row.  A null text equals the
    empty text.  Null ids lose to any other id.  Rows that repeat an id with
    the same text are one document and share the flag.  Other columns of the
    input are not read; an empty input gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    digest = [F.sha2("_text", 256).alias("text_sha256"), F.xxhash64("_text").alias("_mix"), F.length("_text").alias("_len")]
    group = ["text_sha256", "_mix", "_len", "_text"]
    salted = (
        rows.select("_id", "_text", *digest, (F.spark_partition_id() % salts).alias("_salt"))
        .groupBy(*group, "_salt")
        .agg(F.max("_id").alias("_top"), F.count("*").alias("_n"))
    )
    groups = (
        salted.groupBy(*group)
        .agg(F.max("_top").alias("keep_id"), F.sum("_n").alias("group_size"))
        .drop("_text")
    )
    return (
        rows.select("_id", *digest)
        .join(groups, ["text_sha256", "_mix", "_len"])
        .select(
            F.col("_id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )
