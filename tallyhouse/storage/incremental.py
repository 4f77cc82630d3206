"""Upsert a batch into a table by key, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.storage.pruning import where_key_in
from tallyhouse.storage.tables import Table

# Takes the existing rows, a batch and the merge key; returns rows that replace the existing ones.
MergeStrategy = Callable[[DataFrame, DataFrame, str], DataFrame]


def get_high_water_mark(table: Table, column: str) -> datetime | None:
    """Return the maximum value of ``column``, or None if it has no non-null values."""
    return table.read().agg(F.max(column)).first()[0]


def get_partition_values(table: Table, *dfs: DataFrame) -> list[Any]:
    """Return the distinct partition values of the given rows under the table's layout."""
    partition_values_df = reduce(
        DataFrame.union, (df.select(table.layout.value()) for df in dfs)
    )
    return [row[0] for row in partition_values_df.distinct().collect()]


def rewrite_partitions(
    table: Table,
    partitions: Sequence[Any],
    transform: Callable[[DataFrame], DataFrame],
    batch_id: int | None = None,
) -> None:
    """Overwrite the given partitions with the result of applying ``transform`` to their rows.

    ``partitions`` must include every partition that the transformed rows are written to.
    """
    if partitions:
        transformed_df = transform(table.read(partitions))
        table.replace_partitions(transformed_df, clear=partitions, batch_id=batch_id)


def upsert(
    table: Table,
    batch: DataFrame,
    key: str,
    strategy: MergeStrategy,
    batch_id: int | None = None,
) -> None:
    """Merge ``batch`` into a partitioned table, creating the table if it doesn't exist.

    The batch is evaluated up to three times, so pass a ``scratch_copy`` if it is expensive.

    An empty batch is a no-op, as is one whose ``batch_id`` matches the last committed batch.
    This makes retries idempotent even when the merge strategy is additive.
    """
    table.recover()
    if not table.exists():
        table.overwrite(strategy(batch.limit(0), batch, key), batch_id)
        return
    if batch_id is not None and batch_id == table.last_batch_id():
        return
    # Unless the partition is derived from the key, the existing row may be in another partition.
    matched_dfs = (
        [] if table.layout.source == key else [where_key_in(table.read(), batch, key)]
    )
    affected_partitions = get_partition_values(table, batch, *matched_dfs)
    rewrite_partitions(
        table,
        affected_partitions,
        lambda existing_df: strategy(existing_df, batch, key),
        batch_id,
    )
