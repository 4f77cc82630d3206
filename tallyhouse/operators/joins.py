"""Skew-tolerant many-to-one joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    *keys: str,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join ``df`` to ``dimension`` on ``keys``, with an optional extra join condition.

    Null keys never match. Spark broadcasts the dimension if its measured size is small enough.
    Otherwise adaptive query execution (AQE) splits skewed partitions across tasks, but only if
    both sides come directly from a shuffle. A dimension just deduplicated or aggregated by the
    join key isn't shuffled again, which silently leaves a hot key in one task. Null-safe equality
    is partitioned differently from plain equality, so using it forces a shuffle on both sides.
    """
    aliases = {key: f"_dimension_{key}" for key in keys}
    aliased_dimension = dimension.dropna(subset=keys).withColumnsRenamed(aliases)
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return df.join(aliased_dimension, conditions, how).drop(*aliases.values())
