"""Deduplicate to one row per key.

Spark runs a ``row_number() = 1`` filter as a window group limit before and after the shuffle.
Each map task emits one row per key, so even a heavily duplicated key does not cause skew in
the reducers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, xxhash64


def latest_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the largest ``order_by`` values for each key."""
    return _first_per_key(df, keys, [desc(name) for name in order_by])


def earliest_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key."""
    return _first_per_key(df, keys, [asc_nulls_last(name) for name in order_by])


def _first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: list[Column]
) -> DataFrame:
    # Spark sorts fastest when the first column has high cardinality, unlike a warehouse ID.
    # A two-byte hash prefix is selective enough and adds little to the shuffle.
    sort_prefix = [xxhash64(*keys).bitwiseAND(0xFFFF)] if len(keys) > 1 else []
    row_number = F.row_number().over(
        Window.partitionBy(*sort_prefix, *keys).orderBy(*order_by)
    )
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )
