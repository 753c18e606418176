"""Values of whole groups beside their rows, without gathering a large group in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_values(rows: DataFrame, key: str, dealt_by: str, name: str, value: Column, combine: Callable[[str], Column],
                 spread: int = 64) -> tuple[DataFrame, DataFrame]:
    """A value for each group of ``key``, and the rows with the value of their group.

    Each group is dealt over ``spread`` parts by the hash of another column.
    ``value`` is computed for each part, ``combine`` makes one of them, and
    the rows meet it part by part.  Rows without a key are left out.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(dealt_by), F.lit(spread)))
    parts = dealt.groupBy(key, "part").agg(value.alias(name))
    groups = parts.groupBy(key).agg(combine(name).alias(name), F.collect_list("part").alias("parts"))
    beside = dealt.join(groups.select(key, name, F.explode("parts").alias("part")), [key, "part"]).drop("part")
    return groups.select(key, name), beside
