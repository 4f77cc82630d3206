"""Derive change sets from a stream of record versions and apply them to running totals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.merge import join_old_and_new
from tallyhouse.storage.logs import KeyedLog


@dataclass(frozen=True)
class ChangeSet:
    """The new record versions in a batch and the previous versions they supersede."""

    added: DataFrame
    removed: DataFrame

    def net_effect(
        self,
        group_col: Column,
        counted: Column,
        onto: DataFrame | None = None,
        **measures: Column,
    ) -> DataFrame:
        """Return the net change in each of ``measures`` per group, for rows matching ``counted``.

        Rows in ``onto`` hold the group column and any subset of the measures. They are added to
        the result in the same shuffle.
        """
        additions_df, retractions_df = (
            df.filter(counted).select(
                group_col,
                *((value * sign).alias(name) for name, value in measures.items()),
            )
            for df, sign in ((self.added, 1), (self.removed, -1))
        )
        if onto is not None:
            retractions_df = retractions_df.unionByName(onto, allowMissingColumns=True)
        return merge_totals(retractions_df, additions_df, additions_df.columns[0])


def record_changes(log: KeyedLog, batch: DataFrame, batch_id: int) -> ChangeSet:
    """Log the batch rows that are new or newer than their logged version, and return the changes.

    Only state from earlier batches is read, so a retried batch produces the same changes.
    """
    old_df = batch.limit(0)
    if batch_id > 0:
        # Select the log's top-level key columns so the join reuses its deduplication shuffle.
        columns = [
            name if name in log.keys else f"new.{name}" for name in batch.columns
        ]
        old_df = log.before(batch_id, batch, exact=False).select(columns)
    new_df = latest_per_key(batch, log.keys, "_loaded_at")
    is_newer = "old IS NULL OR new._loaded_at > old._loaded_at"
    changes_df = log.write(
        batch_id, join_old_and_new(old_df, new_df, *log.keys).filter(is_newer)
    )
    return ChangeSet(
        changes_df.select("new.*"), changes_df.dropna(subset="old").select("old.*")
    )


def merge_totals(stored_df: DataFrame, increments_df: DataFrame, key: str) -> DataFrame:
    """Add the increments to the stored totals by key. Null keys form their own group."""
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in increments_df.dtypes
        if name != key
    ]
    return (
        stored_df.select(*increments_df.columns)
        .union(increments_df)
        .groupBy(key)
        .agg(*sums)
    )


def indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0).cast("bigint")
