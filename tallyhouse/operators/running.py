"""Running totals and ranks over a table too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from tallyhouse.storage.scratch import materialize


@dataclass(frozen=True)
class RunningTotal:
    """A cumulative sum of a non-null ``value``, grouped by the ``within`` columns.

    Produces the columns ``name``, the sum up to and including the current row, and
    ``<name>_overall``, the group total. Summing a literal 1 gives row numbers.
    """

    name: str
    value: Column
    within: tuple[str, ...] = ()


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column], *totals: RunningTotal
) -> DataFrame:
    """Add running totals ordered by ``order_by``, which must have no ties within a group.

    Rows are range-partitioned. Each partition computes a local cumulative sum and adds the total
    of the preceding partitions as an offset. Range boundaries are sampled, so the partition
    assignment is materialized first; recomputing it could produce different boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    result = partitioned
    for total in totals:
        result = _with_range_offset(result, partitioned, total)
    for total in totals:
        cumulative_window = (
            Window.partitionBy("_range", *total.within)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        result = result.withColumn(
            total.name, col(total.name) + F.sum(total.value).over(cumulative_window)
        )
    return result.drop("_range")


def _with_range_offset(
    df: DataFrame, partitioned: DataFrame, total: RunningTotal
) -> DataFrame:
    """Initialize each row's running total to its group's sum over all preceding ranges."""
    join_key = struct("_range", *total.within).alias("_part")
    subtotals = partitioned.groupBy("_range", *total.within).agg(
        F.sum(total.value).alias("_subtotal")
    )
    # These windows process one row per range, regardless of table size.
    group_window = Window.partitionBy(*total.within)
    offsets = subtotals.select(
        join_key,
        (
            F.sum("_subtotal").over(group_window.orderBy("_range")) - col("_subtotal")
        ).alias(total.name),
        F.sum("_subtotal").over(group_window).alias(f"{total.name}_overall"),
    )
    return df.select("*", join_key).join(offsets, "_part").drop("_part")
