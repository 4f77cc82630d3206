"""Data-skipping filters for large Parquet tables.

Each filter first computes a bound that Spark can use to prune files. Pruning is only an
optimization: results do not depend on the file layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros

from tallyhouse.operators.joins import join_dimension


def file_modification_time() -> Column:
    """Return the modification time of each row's source file, in microseconds since the epoch."""
    return unix_micros("_metadata.file_modification_time")


def filter_with_file_pruning(scan: DataFrame, condition: Column) -> DataFrame:
    """Filter a file scan by a condition that typically matches only recent files.

    Spark ignores Parquet statistics for ``timestamp_ntz`` columns, so filtering on a load timestamp
    would decode every column of every file. A first pass reads only the condition's columns to
    find the oldest matching file, and all older files are then pruned.
    """
    modified_at = file_modification_time()
    filtered_df = scan.filter(condition)
    min_modified_at = (
        filtered_df.select(modified_at.alias("written_at"))
        .agg(F.min("written_at"))
        .first()[0]
    )
    return filtered_df.filter(modified_at >= min_modified_at)


def where_key_in(scan: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``scan`` whose key appears in ``batch``.

    The batch's key range is pushed down to the scan. When IDs increase over time, as they usually
    do, Parquet statistics let Spark skip most of the data.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    in_range_df = scan.filter(col(key).between(min_key, max_key))
    return join_dimension(
        in_range_df, batch.select(key).distinct(), key, how="left_semi"
    )


def rows_covering(scan: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return a superset of ``where_key_in``, for use when a later join to ``batch`` drops extras.

    Filtering by a key set too large to broadcast takes three shuffles. To avoid them, only the
    range filter is applied if the batch's key range contains no more rows than the batch itself.
    """
    if not _is_broadcastable(batch.select(key)):
        min_key, max_key, batch_row_count = batch.agg(
            F.min(key), F.max(key), count(key)
        ).first()
        in_range_df = scan.filter(col(key).between(min_key, max_key))
        if in_range_df.count() <= batch_row_count:
            return in_range_df
    return where_key_in(scan, batch, key)


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()
