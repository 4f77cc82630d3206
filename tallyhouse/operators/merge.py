"""Strategies for merging an incoming batch into stored rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, format_string, struct, when

log = logging.getLogger(__name__)


def delete_insert(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Delete the stored rows whose key is in the batch, then insert the whole batch.

    Supports schema evolution. New columns are appended and are null in the stored rows; columns
    missing from the batch are kept and are null in the inserted rows.
    """
    added_columns = [name for name in batch.columns if name not in stored.columns]
    missing_columns = [name for name in stored.columns if name not in batch.columns]
    if added_columns or missing_columns:
        log.warning(
            "the batch's columns differ: appending %s, keeping %s",
            added_columns,
            missing_columns,
        )
    unmatched = stored.join(batch.select(key), key, "left_anti").select(*stored.columns)
    return unmatched.unionByName(batch, allowMissingColumns=True)


def upsert_columns(
    stored: DataFrame, batch: DataFrame, key: str, update: Sequence[str]
) -> DataFrame:
    """Insert rows with new keys. For existing keys, set only the ``update`` columns, even to null."""
    joined = join_old_and_new(stored, _assert_unique_keys(batch, key), key)

    def merge_column(name: str) -> Column:
        use_batch_value = (
            col("new").isNotNull() if name in update else col("old").isNull()
        )
        return (
            when(use_batch_value, col("new")[name])
            .otherwise(col("old")[name])
            .alias(name)
        )

    return joined.select(*map(merge_column, stored.columns))


def join_old_and_new(stored: DataFrame, batch: DataFrame, *key: str) -> DataFrame:
    """Full outer join on ``key``, with the stored row in struct ``old`` and the batch row in ``new``.

    A null struct means the key is missing from that side; a null field would be ambiguous.
    """
    old = stored.select(*key, struct("*").alias("old"))
    new = batch.select(*key, struct("*").alias("new"))
    return old.join(new, list(key), "full")


def _assert_unique_keys(batch: DataFrame, key: str) -> DataFrame:
    """Fail the job if the batch has duplicate keys. Reuses the join's shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    message = format_string(f"{key} %s occurs more than once in the batch", key)
    is_first = assert_true(col("_position") == 1, message).isNull()
    return batch.withColumn("_position", row_number).filter(is_first).drop("_position")
