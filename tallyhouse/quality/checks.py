"""Data quality check types. A null value fails only the ``not_null`` check.

Every check is expressed in terms of value counts, so the ``failures`` module can evaluate all
checks on a table with one scan and one aggregation. Each check defines a string grouping key
for a row, and how to derive a failure count from the row count of each key.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from tallyhouse.functions.dates import timestamp_literal

# Constant grouping key for checks that only need a row count.
ANY_VALUE = ""


@dataclass(frozen=True)
class Check(ABC):
    column: str
    name: ClassVar[str]

    @property
    def label(self) -> str:
        return f"{self.column}.{self.name}"

    @abstractmethod
    def counted_value(self, checked_at: datetime) -> Column:
        """Return the row's string grouping key, or null to exclude the row."""

    @staticmethod
    @abstractmethod
    def failures(row_count: Column, in_parent: Column) -> Column:
        """Return a key's failure count, given its row count and presence in the parent table."""


class RowCheck(Check):
    """A check evaluated independently for each row."""

    @abstractmethod
    def offends(self) -> Column:
        """Return a predicate that is true for failing rows."""

    def counted_value(self, checked_at: datetime) -> Column:
        return when(self.offends(), ANY_VALUE)

    @staticmethod
    def failures(row_count: Column, in_parent: Column) -> Column:
        return row_count


class ValueCheck(Check):
    """A check evaluated per distinct value, so rows sharing a value pass or fail together."""

    def counted_value(self, checked_at: datetime) -> Column:
        return col(self.column).cast("string")


@dataclass(frozen=True)
class NotNull(RowCheck):
    name = "not_null"

    def offends(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    values: tuple[str, ...]
    name = "accepted_values"

    def offends(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Expression(RowCheck):
    """Require the column to satisfy a SQL condition appended to its name, such as ``>= 0``."""

    condition: str
    name = "expression"

    def offends(self) -> Column:
        return expr(f"NOT (`{self.column}` {self.condition})")


@dataclass(frozen=True)
class Unique(ValueCheck):
    """Count one failure per duplicated value, regardless of how often it occurs."""

    name = "unique"

    @staticmethod
    def failures(row_count: Column, in_parent: Column) -> Column:
        return (row_count > 1).cast("bigint")


@dataclass(frozen=True)
class Relationships(ValueCheck):
    """Count one failure per row whose foreign key is missing from the parent table."""

    parent: str
    parent_column: str
    name = "relationships"

    @staticmethod
    def failures(row_count: Column, in_parent: Column) -> Column:
        return when(in_parent, 0).otherwise(row_count)


@dataclass(frozen=True)
class Recency(Check):
    """Require a timestamp within ``max_age``. A stale or empty table counts as one failure."""

    max_age: timedelta
    name = "recency"

    def is_recent(self, timestamp: Column, checked_at: datetime) -> Column:
        return coalesce(
            timestamp >= timestamp_literal(checked_at - self.max_age), lit(False)
        )

    def counted_value(self, checked_at: datetime) -> Column:
        return when(self.is_recent(col(self.column), checked_at), ANY_VALUE)

    @staticmethod
    def failures(row_count: Column, in_parent: Column) -> Column:
        return (row_count == 0).cast("bigint")
