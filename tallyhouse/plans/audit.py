"""Run the declared data quality checks on warehouse tables and persist the results.

Results are written to the ``<target>_audit`` layer; the checked tables are never modified.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.checks import Check
from tallyhouse.quality.declared import CHECKS
from tallyhouse.quality.failures import (
    TableReader,
    count_failures,
    flag_failed_rows,
    passes_bitmap_unique_check,
)
from tallyhouse.sources.schemas import FEEDS
from tallyhouse.storage.tables import PartitionSpec, Table

log = logging.getLogger(__name__)

BY_RUN = PartitionSpec(
    "run", "checked_at", "regexp_replace(string(checked_at), '[^0-9]', '')"
)
OUTCOME_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "status": pa.string(),
        "reason": pa.string(),
        "failures": pa.map_(pa.string(), pa.int64()),
    }
)


@dataclass(frozen=True)
class Outcome:
    """The result for one table: failure counts per check, or the upstream tables that blocked it."""

    table_name: str
    failures: dict[Check, int] = field(default_factory=dict)
    waived: frozenset[Check] = frozenset()
    blocked_by: tuple[str, ...] = ()

    @property
    def failed_checks(self) -> list[Check]:
        return [check for check, count in self.failures.items() if count]

    @property
    def is_sound(self) -> bool:
        """Return whether downstream tables may be built from this one."""
        return not self.blocked_by and self.waived.issuperset(self.failed_checks)

    @property
    def status(self) -> str:
        """Return ``passed``, ``failed``, ``skipped``, or ``warned`` if only waived checks failed."""
        if self.is_sound:
            return "warned" if self.failed_checks else "passed"
        return "skipped" if self.blocked_by else "failed"

    @property
    def reason(self) -> str | None:
        """Return a human-readable reason the table didn't pass, or ``None`` if it did."""
        if self.blocked_by:
            return f"held back by {', '.join(self.blocked_by)}"
        summaries = [
            f"{check.label} ({self.failures[check]})" for check in self.failed_checks
        ]
        return f"failed {', '.join(summaries)}" if summaries else None


def check_tables(
    warehouse: Warehouse, table_names: Sequence[str], reader: TableReader | None = None
) -> list[Outcome]:
    """Run each table's checks, loading it with ``reader`` if given. Tables without checks pass."""
    checks_by_table = {name: CHECKS.get(name, []) for name in table_names}
    reader, failure_counts, pending_checks = cache(reader or warehouse.read), {}, {}
    for name, checks in checks_by_table.items():
        for check in checks:
            # Sources nearly always contain duplicates, so skip the bitmap fast path for them.
            if name not in FEEDS and passes_bitmap_unique_check(reader(name), check):
                failure_counts[name, check.column, check.name] = 0
            else:
                pending_checks.setdefault(name, []).append(check)
    if pending_checks:
        results = count_failures(pending_checks, reader, warehouse.run.started_at)
        failure_counts |= {
            (row.table_name, row.column_name, row.check_name): row.failures
            for row in results.collect()
        }
    return [
        Outcome(
            name,
            failures={
                check: failure_counts[name, check.column, check.name]
                for check in checks
            },
            waived=frozenset(
                check for check in checks if warehouse.run.waives(name, check.label)
            ),
        )
        for name, checks in checks_by_table.items()
    ]


def record_outcomes(warehouse: Warehouse, outcomes: Sequence[Outcome]) -> None:
    """Log the tables that didn't pass and write this run's results to the ``outcomes`` audit table."""
    for outcome in outcomes:
        if outcome.reason:
            log.warning("%s: %s", outcome.table_name, outcome.reason)
    records = [
        {
            "table_name": outcome.table_name,
            "status": outcome.status,
            "reason": outcome.reason,
            "failures": [
                (check.label, count) for check, count in outcome.failures.items()
            ],
        }
        for outcome in outcomes
    ]
    df = warehouse.spark.createDataFrame(pa.Table.from_pylist(records, OUTCOME_SCHEMA))
    timestamped = df.select(
        timestamp_literal(warehouse.run.started_at).alias("checked_at"), "*"
    )
    _get_outcome_table(warehouse).replace_partitions(timestamped)


def read_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return one row per run and table. ``failures`` maps labels such as ``id.unique`` to counts."""
    return _get_outcome_table(warehouse).read()


def store_failures(
    warehouse: Warehouse, table_name: str, reader: TableReader | None = None
) -> Table:
    """Write a table's failing rows, with all columns, to the ``<table_name>_failures`` audit table.

    There is one partition per failed check, such as ``failed_check=email.not_null``. The audit
    table is overwritten, so a check that now passes has no rows. Data is read from the warehouse
    unless ``reader`` is given.
    """
    flagged = flag_failed_rows(
        table_name,
        CHECKS[table_name],
        reader or warehouse.read,
        warehouse.run.started_at,
    )
    failed_rows = flagged.withColumn("failed_check", explode("failed_checks")).drop(
        "failed_checks"
    )
    table = warehouse.table_in(
        "audit", f"{table_name}_failures", PartitionSpec("failed_check")
    )
    table.overwrite(failed_rows)
    return table


def _get_outcome_table(warehouse: Warehouse) -> Table:
    return warehouse.table_in("audit", "outcomes", BY_RUN)
