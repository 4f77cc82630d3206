"""Refresh tables in dependency order and run their data quality checks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import Future
from enum import Enum

from tallyhouse.plans.audit import Outcome, check_tables, record_outcomes
from tallyhouse.plans.catalog import MODELS
from tallyhouse.plans.selection import sort_topologically, get_parents
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import (
    PARQUET_BYTES_PER_PARTITION,
    JobPool,
    bounded_tasks,
    configure_shuffle_partitions,
)
from tallyhouse.sources.schemas import FEEDS

log = logging.getLogger(__name__)

# Small enough that the keys a check aggregates fit in one task, large enough to avoid small files.
BUILD_TASK_BYTES = 32 * 2**20


class Checking(Enum):
    """How a build handles the declared data quality checks."""

    SKIP = "skip"
    REPORT = "report"
    GATE = "gate"


def build(
    warehouse: Warehouse,
    tables: Sequence[str] | None = None,
    checking: Checking = Checking.REPORT,
    threads: int = 8,
) -> list[Outcome]:
    """Refresh the given tables, or all models by default. Sources are only checked.

    Handles the initial load, a full refresh, the daily run and the rerun of an interrupted
    build; ``warehouse.run`` and the stored tables determine which applies.

    With ``REPORT``, failed checks are logged and recorded, and the build continues. With
    ``GATE``, every table downstream of a failure is skipped and keeps its existing data.
    An exception while loading a table stops only its downstream tables and is raised at the end.
    """
    gated = checking is Checking.GATE
    table_names = sort_topologically(MODELS if tables is None else tables)
    _materialize_shared_views(warehouse, table_names, checking)
    if (max_feed_bytes := warehouse.feeds.largest_size()) > PARQUET_BYTES_PER_PARTITION:
        configure_shuffle_partitions(warehouse.spark, max_feed_bytes)
    # Parents are submitted first, so a task only waits on tasks that have already started.
    with (
        bounded_tasks(warehouse.spark, max_feed_bytes, BUILD_TASK_BYTES),
        JobPool(warehouse.spark, threads) as pool,
    ):
        futures: dict[str, Future[Outcome]] = {}
        for name in table_names:
            parents = [
                futures[parent] for parent in get_parents(name) if parent in futures
            ]
            futures[name] = pool.submit(_refresh_table, warehouse, name, parents, gated)
        if checking is Checking.REPORT:
            for name, future in futures.items():
                futures[name] = pool.submit(_check_when_built, warehouse, future)
    outcomes = [future.result() for future in futures.values()]
    if checking is not Checking.SKIP:
        record_outcomes(warehouse, outcomes)
    return outcomes


def _materialize_shared_views(
    warehouse: Warehouse, table_names: Sequence[str], checking: Checking
) -> None:
    """Compute a view's current source rows only once if multiple models or checks read it."""
    table_reads = [parent for name in table_names for parent in get_parents(name)]
    if checking is not Checking.SKIP:
        table_reads += table_names
    for name, model in MODELS.items():
        if model.is_view and table_reads.count(name) > 1:
            warehouse.feeds.share_current(FEEDS[model.parents[0]])


def _refresh_table(
    warehouse: Warehouse, name: str, parents: Sequence[Future[Outcome]], gated: bool
) -> Outcome:
    parent_outcomes = [parent.result() for parent in parents]
    blocked_by = tuple(
        parent.table_name for parent in parent_outcomes if not parent.is_sound
    )
    if blocked_by:
        return Outcome(name, blocked_by=blocked_by)
    if name in MODELS:
        warehouse.refresh(name)
        log.info("%s: up to date", name)
    return check_tables(warehouse, [name])[0] if gated else Outcome(name)


def _check_when_built(warehouse: Warehouse, built: Future[Outcome]) -> Outcome:
    return check_tables(warehouse, [built.result().table_name])[0]
