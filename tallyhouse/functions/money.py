"""Money helpers. Amounts are decimal(18,2), so sums are exact regardless of aggregation order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

MONEY_TYPE = "decimal(18,2)"


def cents_to_dollars(cents: Column | str, precision: int = 2) -> Column:
    """Convert cents to dollars: exact at two decimals, rounded half away from zero at fewer."""
    return (_to_column(cents) * lit(Decimal("0.01"))).cast(f"decimal(18,{precision})")


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none.

    Aggregates integer cents, which Spark sums faster than high-precision decimals.
    """
    return cents_to_dollars(F.sum((_to_column(amount) * 100).cast("bigint")))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce_zero(total(amount))


def mean(amount: Column | str) -> Column:
    """Average the amounts as a double. Spark's decimal average would round to six places."""
    return safe_divide(F.sum(amount), count(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null when ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage, or null when ``denominator`` is 0.

    The result is rounded half away from zero to two decimals.
    """
    return try_divide(numerator * 100, denominator).cast(MONEY_TYPE)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
