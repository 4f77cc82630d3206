"""Warehouse setup for queries that write tables, for a single run or a series of runs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import SparkSession

from tallyhouse.functions.dates import add_months
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.settings import Run
from tallyhouse.sources.feeds import Feeds
from tallyhouse.storage.scratch import create_scratch_dir


def open_warehouse(
    spark: SparkSession, source: str, run: Run, root: str | None = None
) -> Warehouse:
    return Warehouse(Feeds(spark, source), root or create_scratch_dir(spark), run)


def with_load_cutoff(warehouse: Warehouse, cutoff: date) -> Warehouse:
    """Return a copy of the warehouse with feeds limited to rows loaded before ``cutoff``."""
    return replace(warehouse, feeds=warehouse.feeds.before(cutoff))


def make_monthly_runs(warehouse: Warehouse, num_runs: int) -> list[Warehouse]:
    """Return runs cut off at the start of each preceding month, then one with the full feeds."""
    current_month = warehouse.run.day.replace(day=1)
    cutoffs = [add_months(current_month, offset) for offset in range(1 - num_runs, 0)]
    return [*(with_load_cutoff(warehouse, cutoff) for cutoff in cutoffs), warehouse]


def make_daily_runs(warehouse: Warehouse, num_runs: int) -> list[Warehouse]:
    """Return a run for each of the last ``num_runs`` days, cut off at the end of that day."""
    run_dates = [warehouse.run.days_ago(offset) for offset in reversed(range(num_runs))]
    return [
        with_load_cutoff(
            replace(warehouse, run=warehouse.run.on(day)), day + timedelta(days=1)
        )
        for day in run_dates
    ]
