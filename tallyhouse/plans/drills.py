"""Fault injection for verifying that rerunning a build recovers from a crash."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from tallyhouse.plans.build import Checking, build
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.storage.tables import Table

log = logging.getLogger(__name__)


def simulate_interrupted_build(
    warehouse: Warehouse, tables: Sequence[str], stop_in: str
) -> None:
    """Run a build that fails while loading the stored table ``stop_in``.

    That table is left with its new rows staged but not published. Tables that don't depend
    on it are built normally.
    """
    failing_warehouse = _FailingWarehouse(
        warehouse.feeds,
        warehouse.root,
        warehouse.run,
        warehouse.lookup_location,
        stop_in=stop_in,
    )
    try:
        build(failing_warehouse, tables, Checking.SKIP)
    except _SimulatedInterruption:
        log.info("%s: load broken off, as planned", stop_in)


class _SimulatedInterruption(Exception):
    pass


class _FailingTable(Table):
    def publish(self, staged: str) -> None:
        raise _SimulatedInterruption


@dataclass(frozen=True, kw_only=True)
class _FailingWarehouse(Warehouse):
    stop_in: str

    def table(self, name: str) -> Table:
        table = super().table(name)
        return (
            _FailingTable(self.spark, table.path, table.layout)
            if name == self.stop_in
            else table
        )
