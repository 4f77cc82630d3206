"""End-to-end warehouse builds, each returning a summary of the tables it wrote."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    map_values,
    size,
)

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.money import MONEY_TYPE, sum_or_zero
from tallyhouse.plans.audit import Outcome, read_outcomes
from tallyhouse.plans.build import Checking, build
from tallyhouse.plans.drills import simulate_interrupted_build
from tallyhouse.plans.reporting import publish_reports
from tallyhouse.plans.selection import select_tables
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.failures import flag_failed_rows
from tallyhouse.queries.workspace import (
    make_daily_runs,
    make_monthly_runs,
    open_warehouse,
)
from tallyhouse.settings import DEFAULT_RUN, Run

# The column summed in each table as a control total for reconciliation with its source.
MART_CONTROL_COLUMNS = {
    "dim_date": "is_weekend",
    "dim_customers": "payments_lifetime_value",
    "dim_products": "list_price",
    "fct_orders": "items_net_amount",
    "fct_payments": "net_amount",
    "fct_inventory_snapshots": "inventory_value",
}
INCREMENTAL_CONTROL_COLUMNS = {
    "stg_payments": "amount",
    "stg_invoices": "amount_due",
    "stg_inventory": "inventory_value",
    "fct_orders": "total_price",
    "fct_payments": "net_amount",
    "fct_inventory_snapshots": "inventory_value",
}
# Summary spec per report: (row filter, grouping expression, item count expression, column to sum).
REPORT_SUMMARIES = {
    "revenue_by_segment": (
        "grain = 'month'",
        "country_code",
        "sum(orders_count)",
        "net_revenue",
    ),
    "cohort_retention_value": (
        "true",
        "left(cohort_month, 7)",
        "max(cohort_size)",
        "net_revenue",
    ),
    "stock_alerts": ("true", "string(warehouse_id)", "count(*)", "reorder_cost"),
    "margin_by_category": (
        "group_level = 'category'",
        "category_code",
        "sum(products)",
        "loss_products",
    ),
}


def warehouse_full_refresh(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Run a full refresh with checks and return each mart's row count and control total."""
    warehouse = open_warehouse(spark, source, replace(run, full_refresh=True), root)
    build(warehouse)
    return _compute_control_totals(warehouse, MART_CONTROL_COLUMNS)


def warehouse_reports(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Build the warehouse, publish the reports and return each report's totals by group."""
    warehouse = open_warehouse(spark, source, replace(run, full_refresh=True), root)
    build(warehouse, checking=Checking.SKIP)
    reports = publish_reports(spark, warehouse.root, run)
    summaries = [
        reports[name]
        .read()
        .filter(row_filter)
        .groupBy(lit(name).alias("report_name"), expr(group_expr).alias("group_name"))
        .agg(expr(items_expr).alias("items"), sum_or_zero(amount).alias("total"))
        for name, (
            row_filter,
            group_expr,
            items_expr,
            amount,
        ) in REPORT_SUMMARIES.items()
    ]
    return reduce(DataFrame.union, summaries)


def warehouse_daily_build(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Run the last four daily builds and return incremental table row counts and control totals."""
    warehouse = open_warehouse(spark, source, run, root)
    for daily_run in make_daily_runs(warehouse, 4):
        build(daily_run)
    return _compute_control_totals(warehouse, INCREMENTAL_CONTROL_COLUMNS)


def warehouse_build_restart(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Rerun a build interrupted in ``fct_payments`` and return both facts' totals by status."""
    previous_run, current_run = make_monthly_runs(
        open_warehouse(spark, source, run, root), 2
    )
    tables = select_tables(["fct_orders", "fct_payments"], upstream=True)
    build(previous_run, tables, Checking.SKIP)
    simulate_interrupted_build(current_run, tables, stop_in="fct_payments")

    restarted_run = open_warehouse(spark, source, run, current_run.root)
    build(restarted_run, tables, Checking.SKIP)
    order_totals = _compute_totals_by_status(
        restarted_run, "fct_orders", "order_status", "total_price", "updated_at"
    )
    return order_totals.union(
        _compute_totals_by_status(
            restarted_run, "fct_payments", "payment_status", "amount", "_loaded_at"
        )
    )


def warehouse_dev_build(
    spark: SparkSession,
    source: str,
    run: Run = DEFAULT_RUN,
    root: str | None = None,
    target: str = "dev",
) -> DataFrame:
    """Build the customer dimension in the dev target, which stages only new shop customers."""
    warehouse = open_warehouse(spark, source, replace(run, target=target), root)
    build(warehouse, select_tables(["dim_customers"], upstream=True), Checking.SKIP)
    return warehouse.read("dim_customers").select(
        "customer_id",
        "email",
        "total_orders",
        "total_payments",
        "payments_lifetime_value",
        "customer_tier",
    )


def warehouse_gated_build(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Check all sources and build all models, skipping tables downstream of a failure."""
    warehouse = open_warehouse(spark, source, run, root)
    build(warehouse, select_tables(sources=True), Checking.GATE)
    run_outcomes = read_outcomes(warehouse).filter(
        col("checked_at") == timestamp_literal(run.started_at)
    )
    return run_outcomes.select(
        "table_name",
        "status",
        size("failures").alias("checks_run"),
        size(array_remove(map_values("failures"), 0)).alias("checks_failed"),
        "reason",
    )


def supply_chain_gated_build(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Build suppliers and the inventory fact, skipping tables downstream of a failed check."""
    warehouse = open_warehouse(spark, source, run, root)
    tables = select_tables(["stg_suppliers", "fct_inventory_snapshots"], upstream=True)
    outcomes = build(warehouse, tables, Checking.GATE)
    return reduce(
        DataFrame.union,
        (_summarize_build_outcome(warehouse, outcome) for outcome in outcomes),
    )


def _compute_control_totals(
    warehouse: Warehouse, control_columns: dict[str, str]
) -> DataFrame:
    totals = [
        warehouse.read(table).agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            sum_or_zero(col(column).cast(MONEY_TYPE)).alias("control_total"),
        )
        for table, column in control_columns.items()
    ]
    return reduce(DataFrame.union, totals)


def _compute_totals_by_status(
    warehouse: Warehouse, table: str, status: str, amount: str, changed_at: str
) -> DataFrame:
    df = warehouse.read(table)
    return df.groupBy(lit(table).alias("table_name"), col(status).alias("status")).agg(
        count("*").alias("row_count"),
        count_distinct(df.columns[0]).alias("distinct_ids"),
        sum_or_zero(amount).alias("total_amount"),
        F.max(changed_at).alias("latest_change"),
    )


def _summarize_build_outcome(warehouse: Warehouse, outcome: Outcome) -> DataFrame:
    """Return a table's status with total and failing row counts, which are null if it was skipped."""
    table = outcome.table_name
    failed_checks = outcome.failed_checks
    if outcome.blocked_by:
        df = warehouse.spark.range(1, numPartitions=1)
        row_count = failing_rows = lit(None).cast("bigint")
    else:
        df = flag_failed_rows(
            table, failed_checks, warehouse.read, warehouse.run.started_at
        )
        row_count = count("*")
        failing_rows = count_if(size("failed_checks") > 0)
    return df.select(
        lit(table).alias("table_name"),
        lit(outcome.status).alias("status"),
        row_count.alias("row_count"),
        failing_rows.alias("failing_rows"),
    )
