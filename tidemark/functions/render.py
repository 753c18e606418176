"""Rendering rows as JSON objects keyed by column name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_json(columns: list[str]) -> Column:
    """A JSON object of the given columns; strings stay strings, numbers stay numbers, nulls are omitted."""
    return F.to_json(F.struct(*columns))
