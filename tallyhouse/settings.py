"""Per-run configuration for the warehouse.

Jobs take the run time from ``Run`` instead of the system clock, so runs are reproducible.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from fnmatch import fnmatchcase

from tallyhouse.functions.dates import Calendar, add_months

CALENDAR_MONTHS_AHEAD = 24


@dataclass(frozen=True)
class Run:
    """Parameters for a single run.

    Attributes:
        started_at: Run time as a naive UTC datetime. Used as the timestamp on rebuilt rows.
        target: Target environment. Each has its own tables, and ``dev`` stages fewer customers.
        start_date: First day of the calendar.
        full_refresh: Rebuild incremental tables from scratch instead of updating them.
        dev_days: Number of days of new shop customers to stage in ``dev``.
        reload_days: Lookback window in days for reloading inventory, to pick up late ERP batches.
        waived_checks: Glob patterns, such as ``shop_*.id.unique``, for checks that only warn
            on failure.
        daily_partitions: Partition monthly tables by day instead, to reduce write amplification.
            Existing tables are only repartitioned on a full refresh.
    """

    started_at: datetime
    target: str = "prod"
    start_date: date = date(2020, 1, 1)
    full_refresh: bool = False
    dev_days: int = 3
    reload_days: int = 3
    waived_checks: tuple[str, ...] = ()
    daily_partitions: bool = False

    def __post_init__(self) -> None:
        if self.started_at.tzinfo is not None:
            raise ValueError("started_at must be given in UTC, without a time zone")
        if not (self.target.isascii() and self.target.isidentifier()):
            raise ValueError(
                f"target must be a plain name such as prod, not {self.target!r}"
            )

    @property
    def day(self) -> date:
        return self.started_at.date()

    @property
    def calendar(self) -> Calendar:
        """Range of the date dimension, from the start date to two years after the run date."""
        last_day = add_months(self.day, CALENDAR_MONTHS_AHEAD) - timedelta(days=1)
        return Calendar(self.start_date, last_day)

    @property
    def dev_since(self) -> date | None:
        """Earliest creation date staged in ``dev``, or None for targets that stage all rows."""
        return self.days_ago(self.dev_days) if self.target == "dev" else None

    @property
    def reload_since(self) -> date:
        """Earliest inventory date that an incremental run overwrites."""
        return self.days_ago(self.reload_days)

    def days_ago(self, days: int) -> date:
        return self.day - timedelta(days=days)

    def on(self, day: date) -> Run:
        """Return a copy with the run date set to ``day``, keeping the time of day."""
        return replace(self, started_at=datetime.combine(day, self.started_at.time()))

    def waives(self, table: str, check_label: str) -> bool:
        return any(
            fnmatchcase(f"{table}.{check_label}", pattern)
            for pattern in self.waived_checks
        )

    def schema(self, layer: str | None = None) -> str:
        """Return the schema name for a layer in this target, such as ``prod_staging``."""
        return f"{self.target}_{layer}" if layer else self.target


# Used by the predefined queries when the caller doesn't provide a run configuration.
DEFAULT_RUN = Run(datetime(2025, 7, 1, 6))
