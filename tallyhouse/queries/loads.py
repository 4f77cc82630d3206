"""Queries that replay each incremental load and snapshot over a series of runs.

The feeds retain every record version with its load timestamp, so earlier runs can be replayed.
This shows what each load strategy writes to its table, including the changes it misses.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.models.facts import fct_inventory
from tallyhouse.plans import loads, repairs, reporting, snapshots
from tallyhouse.plans.audit import check_tables, record_outcomes
from tallyhouse.plans.build import Checking, build
from tallyhouse.plans.selection import select_tables
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.queries.workspace import (
    make_daily_runs,
    make_monthly_runs,
    open_warehouse,
    with_load_cutoff,
)
from tallyhouse.reports.inventory import daily_sales_and_stock
from tallyhouse.settings import DEFAULT_RUN, Run
from tallyhouse.storage.tables import Table

BACKFILL_DAYS = 7


def status_lookups(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Load both status lookups from their seed files in ``source`` and return all statuses."""
    warehouse = open_warehouse(spark, source, run, root)
    build(warehouse, select_tables(["seeds"]), Checking.SKIP)
    order_statuses, payment_statuses = (
        warehouse.read(f"ref_{status_col}")
        .withColumnsRenamed({status_col: "status", f"{status_col}_label": "label"})
        .select(lit(status_col).alias("lookup_name"), "*")
        for status_col in ("order_status", "payment_status")
    )
    return order_statuses.unionByName(payment_statuses, allowMissingColumns=True)


def stg_payments_incremental(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Return staged payments after three monthly loads, each upserting newly loaded rows."""
    return _read_after_runs(
        make_monthly_runs(open_warehouse(spark, source, run, root), 3), "stg_payments"
    )


def stg_invoices_incremental(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Return staged invoices after three monthly loads, each upserting newly loaded rows."""
    return _read_after_runs(
        make_monthly_runs(open_warehouse(spark, source, run, root), 3), "stg_invoices"
    )


def stg_inventory_overwrite(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Return staged inventory after four daily loads, each overwriting the trailing days."""
    return _read_after_runs(
        make_daily_runs(open_warehouse(spark, source, run, root), 4), "stg_inventory"
    )


def fct_orders_merge(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Return the order fact after three monthly merges, which update only statuses and totals."""
    return (
        _merge_orders(open_warehouse(spark, source, run, root))
        .read()
        .drop("_loaded_at")
    )


def fct_payments_incremental(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Return the payment fact after three monthly loads, with lookups as of each row's last load."""
    return _load_payments(open_warehouse(spark, source, run, root)).read()


def fct_refunds(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Return every change in a payment's refunded amount after three monthly loads and an audit."""
    warehouse = open_warehouse(spark, source, run, root)
    table = warehouse.table("fct_refunds")
    for staging in (
        monthly_run.staging for monthly_run in make_monthly_runs(warehouse, 3)
    ):
        loads.load_refund_fact(
            table, staging.payment_deliveries, staging.customer_ids, run
        )

    def read_table(name: str) -> DataFrame:
        return table.read() if name == "fct_refunds" else warehouse.header(name)

    record_outcomes(warehouse, check_tables(warehouse, ["fct_refunds"], read_table))
    return table.read().drop("refund_key")


def fct_inventory_overwrite(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Return the inventory fact after four daily loads, each overwriting the trailing days."""
    warehouse = open_warehouse(spark, source, run, root)
    table = warehouse.table("fct_inventory_snapshots")
    for daily_run in make_daily_runs(warehouse, 4):
        inventory = daily_run.staging.inventory_deliveries
        products = daily_run.staging.erp_products
        loads.load_inventory_fact(table, inventory, products, daily_run.run)
    return table.read().drop("_loaded_at")


def fct_orders_drift_audit(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the orders that one monthly merge leaves missing or stale, and the affected columns."""
    warehouse = open_warehouse(spark, source, run)
    table = warehouse.table("fct_orders")
    staging = warehouse.staging
    # Customer keys aren't audited, so this scratch copy of the fact omits that column.
    for monthly_run in make_monthly_runs(warehouse, 2):
        loads.load_order_fact(table, monthly_run.staging, None, monthly_run.run)
    return repairs.audit_order_drift(table.read(), staging.orders, staging.order_items)


def fct_orders_repair(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Repair the order fact after three monthly merges and return the rows repaired per month."""
    warehouse = open_warehouse(spark, source, run, root)
    return repairs.repair_fact(
        _merge_orders(warehouse), warehouse.compute("fct_orders")
    )


def fct_payments_repair(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Repair the payment fact after three monthly loads and return the rows repaired per month."""
    warehouse = open_warehouse(spark, source, run, root)
    return repairs.repair_fact(
        _load_payments(warehouse), warehouse.compute("fct_payments")
    )


def inventory_backfill(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Backfill inventory last staged a week before the run and return the changes per date."""
    warehouse = open_warehouse(spark, source, run, root)
    start_date = run.days_ago(BACKFILL_DAYS)
    with_load_cutoff(warehouse, start_date).refresh("stg_inventory")
    return repairs.backfill_inventory(
        warehouse.table("stg_inventory"), warehouse.staging, start_date
    )


def inventory_fact_backfill(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Backfill both inventory facts after a week without builds and return the rows changed."""
    warehouse = open_warehouse(spark, source, run, root)
    start_date = run.days_ago(BACKFILL_DAYS)
    for load_run in (with_load_cutoff(warehouse, start_date), warehouse):
        load_run.refresh("stg_inventory")
        inventory = load_run.read("stg_inventory")
        products = load_run.staging.erp_products
        loads.load_inventory_fact(
            load_run.table("fct_inventory_snapshots"), inventory, products, run
        )
        _load_inventory_history(load_run, inventory)
    return repairs.backfill_inventory_facts(warehouse, start_date)


def warehouse_daily_series(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Return sales and stock per day from the two daily tables after four daily loads."""
    warehouse = open_warehouse(spark, source, run, root)
    for daily_run in make_daily_runs(warehouse, 4):
        daily_run.refresh("revenue_daily")
        _load_inventory_history(daily_run, daily_run.staging.inventory)
    return daily_sales_and_stock(
        *map(warehouse.read, ("revenue_daily", "fct_inventory_history"))
    )


def snapshot_customers(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Return customer email, name and country history from two January 1 snapshots and one now."""
    return _build_yearly_snapshots(
        open_warehouse(spark, source, run, root), snapshots.CUSTOMER_SNAPSHOT
    )


def snapshot_products(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Return product price, cost and status history from two January 1 snapshots and one now."""
    return _build_yearly_snapshots(
        open_warehouse(spark, source, run, root), snapshots.PRODUCT_SNAPSHOT
    )


def snapshot_history_report(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Return monthly customer, product, price and cost changes from the two snapshot tables."""
    warehouse = open_warehouse(spark, source, run, root)
    for snapshot in snapshots.SNAPSHOTS:
        _build_yearly_snapshots(warehouse, snapshot)
    return reporting.build_history_report(spark, warehouse.root, run)


def _read_after_runs(runs: list[Warehouse], table_name: str) -> DataFrame:
    for warehouse in runs:
        warehouse.refresh(table_name)
    return runs[-1].read(table_name)


def _load_inventory_history(warehouse: Warehouse, inventory: DataFrame) -> None:
    history = fct_inventory(inventory, warehouse.staging.erp_products, warehouse.run)
    loads.load_by_snapshot_date(
        warehouse.table("fct_inventory_history"), history, warehouse.run
    )


def _merge_orders(warehouse: Warehouse) -> Table:
    table = warehouse.table("fct_orders")
    for monthly_run in make_monthly_runs(warehouse, 3):
        loads.load_order_fact(
            table,
            monthly_run.staging,
            monthly_run.staging.customer_ids,
            monthly_run.run,
        )
    return table


def _load_payments(warehouse: Warehouse) -> Table:
    table = warehouse.table("fct_payments")
    for monthly_run in make_monthly_runs(warehouse, 3):
        build(monthly_run, ["stg_payments", "stg_invoices"], Checking.SKIP)
        payments = monthly_run.read("stg_payments")
        invoices = monthly_run.read("stg_invoices")
        loads.load_payment_fact(
            table, payments, invoices, monthly_run.staging.customer_ids, monthly_run.run
        )
    return table


def _build_yearly_snapshots(
    warehouse: Warehouse, snapshot: snapshots.Snapshot
) -> DataFrame:
    year = warehouse.run.day.year
    for cutoff in (date(year - 1, 1, 1), date(year, 1, 1), None):
        history = snapshots.take_snapshot(
            warehouse.feeds.before(cutoff), warehouse.root, snapshot
        )
    return history.read().drop(snapshots.CLOSED_IN_RUN)
