"""Date and timezone-naive timestamp helpers, independent of the session time zone."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    inline,
    lit,
    struct,
    to_date,
    trunc,
    when,
)


@dataclass(frozen=True)
class Calendar:
    """A contiguous date range, inclusive of both ends."""

    first_day: date
    last_day: date

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per day, in the column ``date_day``."""
        num_days = max((self.last_day - self.first_day).days + 1, 0)
        day = date_add(lit(self.first_day), col("id").cast("int"))
        return spark.range(num_days, numPartitions=1).select(day.alias("date_day"))

    def key_of(self, timestamp: Column | str) -> Column:
        """Return the date key for ``timestamp``, or null if it is outside the calendar.

        The calendar has no gaps, so a range check can replace a join.
        """
        day = to_date(timestamp)
        return when(day.between(self.first_day, self.last_day), day)


def add_months(day: date, months: int) -> date:
    """Add whole months to a date, clamping to the last day of a shorter month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    month = month_index + 1
    return date(year, month, min(day.day, monthrange(year, month)[1]))


def timestamp_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A date without a time is treated as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(20,6)").cast("double")


def month_start(timestamp: Column | str) -> Column:
    return trunc(to_date(timestamp), "month")


def explode_periods(timestamp: Column | str, *grains: str) -> Column:
    """Generate a ``grain`` and ``period_start`` row for each grain: day, month or year."""
    day = to_date(timestamp)
    periods = [
        struct(
            lit(grain).alias("grain"),
            (day if grain == "day" else trunc(day, grain)).alias("period_start"),
        )
        for grain in grains
    ]
    return inline(array(*periods))
