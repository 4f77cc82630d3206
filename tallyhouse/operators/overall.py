"""Add a global aggregate to each row of a summary for comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tallyhouse.storage.scratch import materialize


def with_global_aggregate(
    summary: DataFrame, output_col: str, aggregate: Column
) -> DataFrame:
    """Add ``output_col`` with the value of ``aggregate`` over the whole summary.

    The summary is materialized first so that its inputs are scanned only once.
    """
    materialized = materialize(summary)
    return materialized.withColumn(output_col, materialized.select(aggregate).scalar())
