"""Month-over-month changes in group membership and prices from an SCD Type 2 history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lag, lit, struct, when

from tallyhouse.functions.dates import add_months
from tallyhouse.functions.money import safe_divide


def monthly_movements(
    history: DataFrame,
    key: str,
    group: str,
    last_month: date,
    months: int,
    **price_columns: str,
) -> DataFrame:
    """Count ``members`` and ``entered`` keys per group at the last ``months`` month starts.

    Each entry in ``price_columns`` adds a price index: the members' sum divided by the same keys'
    sum a month earlier, using only keys whose value is positive in both months. Each key's window
    partition has one row per month.
    """
    month_starts = [add_months(last_month, -offset) for offset in range(months + 1)]

    def is_valid_on(day: Column) -> Column:
        timestamp = day.cast("timestamp_ntz")
        valid_to = col("valid_to")
        return (col("valid_from") <= timestamp) & (
            valid_to.isNull() | (timestamp < valid_to)
        )

    fields = {"group": group, **price_columns}
    state = struct(*(col(column).alias(name) for name, column in fields.items()))
    as_of = explode(F.filter(lit(month_starts), is_valid_on)).alias("as_of")
    current, previous = col("now"), col("before")
    snapshots = history.select(key, as_of, state.alias("now")).withColumn(
        "before", lag(current).over(Window.partitionBy(key).orderBy("as_of"))
    )

    def compute_price_index(name: str) -> Column:
        both_positive = (current[name] > 0) & (previous[name] > 0)
        return safe_divide(
            *(
                F.sum(when(both_positive, period[name]))
                for period in (current, previous)
            )
        ).alias(name)

    is_new_member = previous.isNull() | ~previous["group"].eqNullSafe(current["group"])
    counts = count("*").alias("members"), count_if(is_new_member).alias("entered")
    return (
        snapshots.filter(col("as_of") > month_starts[-1])
        .groupBy("as_of", current["group"].alias("group_name"))
        .agg(*counts, *map(compute_price_index, price_columns))
    )
