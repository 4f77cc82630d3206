"""Time-ordered ``lag`` and ``lead`` for skewed keys with too many rows to sort in one task.

The first window is partitioned by key and hour. Only the first and last row of each hour then
enter a second window over the whole key, so its size is bounded by the number of hours.

``order`` must start with a non-null timestamp column and have no ties within a key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    struct,
    to_date,
    unix_date,
    when,
)


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *columns: str
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's previous row, or null if none."""
    return _with_neighbour(rows, keys, order, struct(*columns), lag, "previous")


def with_next(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *columns: str
) -> DataFrame:
    """Add a ``next`` struct with ``columns`` from the key's next row, or null if none."""
    return _with_neighbour(rows, keys, order, struct(*columns), lead, "next")


def _with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    offset_fn: Callable[[Column], Column],
    output_col: str,
) -> DataFrame:
    time_col, hour = order[0], col("_hour")
    window = Window.partitionBy(*keys, hour).orderBy(*order)
    is_interior = (
        lag(time_col).over(window).isNotNull() & lead(time_col).over(window).isNotNull()
    )
    # Null out _hour on each hour's first and last row so they share a partition in the second window.
    return (
        rows.withColumn("_hour", unix_date(to_date(time_col)) * 24 + F.hour(time_col))
        .withColumns(
            {
                output_col: offset_fn(value).over(window),
                "_hour": when(is_interior, hour),
            }
        )
        .withColumn(output_col, coalesce(output_col, offset_fn(value).over(window)))
        .drop("_hour")
    )
