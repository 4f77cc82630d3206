"""Data quality queries for each layer, run on tables computed directly from the feeds.

The ``check_`` queries return one row per check with its failure count.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from tallyhouse.plans.audit import store_failures
from tallyhouse.plans.selection import select_tables
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality import freshness, volume
from tallyhouse.quality.checks import Recency
from tallyhouse.quality.declared import CHECKS
from tallyhouse.quality.failures import CHECK_TASK_BYTES, TableReader, count_failures
from tallyhouse.queries.workspace import open_warehouse
from tallyhouse.session import JobPool, bounded_tasks
from tallyhouse.settings import DEFAULT_RUN, Run
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.schemas import FEEDS

TRANSACTION_TABLES = ("stg_orders", "stg_order_items", "stg_payments", "stg_invoices")
DIMENSIONS = ("dim_customers", "dim_products", "dim_date")


def source_freshness(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the age and freshness status of each feed's last load as of the run time."""
    return freshness.source_freshness(Feeds(spark, source), run.started_at)


def feed_volume_anomalies(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return past days when a feed's volume was zero, or under half or over twice its baseline."""
    return volume.feed_volume_anomalies(Feeds(spark, source), run.day)


def check_sources(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Check the primary and foreign keys of the raw feeds, without deduplicating redelivered rows."""
    warehouse = open_warehouse(spark, source, run)
    return _run_column_checks(warehouse, FEEDS, warehouse.read)


def check_shop_staging(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Check the staged shop customers, orders, order lines and products."""
    warehouse = open_warehouse(spark, source, run)
    return _run_column_checks(warehouse, select_tables(["shop"]), warehouse.compute)


def check_pay_staging(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Check the staged payment processor customers, payments and invoices."""
    warehouse = open_warehouse(spark, source, run)
    return _run_column_checks(warehouse, select_tables(["pay"]), warehouse.compute)


def check_erp_staging(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Check the staged ERP products, inventory and suppliers."""
    warehouse = open_warehouse(spark, source, run)
    return _run_column_checks(warehouse, select_tables(["erp"]), warehouse.compute)


def check_dimensions(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Rebuild the customer, product and date dimensions and check the stored tables' columns."""
    warehouse = open_warehouse(spark, source, run)
    with JobPool(spark) as pool:
        dimension_dfs = dict(
            zip(DIMENSIONS, pool.map(warehouse.rebuild, DIMENSIONS), strict=True)
        )
    return _run_column_checks(warehouse, DIMENSIONS, dimension_dfs.get)


def check_core_facts(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Check the order and payment facts' columns and their foreign keys to the dimensions."""
    warehouse = open_warehouse(spark, source, run)
    return _run_column_checks(
        warehouse, ["fct_orders", "fct_payments"], warehouse.header
    )


def check_inventory_fact(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Check the inventory fact's columns and its foreign key to the product dimension."""
    warehouse = open_warehouse(spark, source, run)
    return _run_column_checks(warehouse, ["fct_inventory_snapshots"], warehouse.header)


def check_recency(
    spark: SparkSession,
    source: str,
    run: Run = DEFAULT_RUN,
    again_after: timedelta = timedelta(hours=21),
) -> DataFrame:
    """Check that the core marts have data from the last day, at run time and ``again_after`` later."""
    warehouse = open_warehouse(spark, source, run)
    check_times = [run.started_at, run.started_at + again_after]
    return freshness.model_recency(warehouse.header, check_times)


def store_failing_rows(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Store the staged transactions that fail a check and return their IDs by check."""
    warehouse = open_warehouse(spark, source, run, root)

    def store_table_failures(table: str) -> DataFrame:
        failures_df = store_failures(warehouse, table, warehouse.compute).read()
        return failures_df.select(
            lit(table).alias("table_name"),
            substring_index("failed_check", ".", 1).alias("column_name"),
            substring_index("failed_check", ".", -1).alias("check_name"),
            col(failures_df.columns[0]).alias("record_id"),
        )

    max_feed_size = warehouse.feeds.largest_size()
    with bounded_tasks(spark, max_feed_size, CHECK_TASK_BYTES), JobPool(spark) as pool:
        return reduce(
            DataFrame.union, pool.map(store_table_failures, TRANSACTION_TABLES)
        )


def _run_column_checks(
    warehouse: Warehouse, tables: Iterable[str], read_table: TableReader
) -> DataFrame:
    """Run the checks eagerly so the task size limit applies. Only one row per check is collected."""
    checks = {
        table: [check for check in CHECKS[table] if not isinstance(check, Recency)]
        for table in tables
    }
    with bounded_tasks(
        warehouse.spark, warehouse.feeds.largest_size(), CHECK_TASK_BYTES
    ):
        failure_counts = count_failures(checks, read_table, warehouse.run.started_at)
        return warehouse.spark.createDataFrame(
            failure_counts.toArrow(), failure_counts.schema
        )
