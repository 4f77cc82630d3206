"""Business aggregates, and full rebuilds of each dimension and fact directly from the feeds.

Dimension and fact tables are overwritten and then read back. ``_loaded_at`` is dropped from
the result when it only holds the run timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import intermediate
from tallyhouse.models.staging import Staging
from tallyhouse.queries.workspace import open_warehouse
from tallyhouse.settings import DEFAULT_RUN, Run


def orders_with_items(spark: SparkSession, source: str) -> DataFrame:
    """Return every order with its line item count, units and amounts."""
    staging = Staging.of(spark, source)
    return intermediate.orders_with_items(staging.orders, staging.order_items)


def revenue_daily(spark: SparkSession, source: str) -> DataFrame:
    """Return orders, buyers, revenue and units per day, excluding cancelled orders."""
    staging = Staging.of(spark, source)
    return intermediate.revenue_daily(staging.orders, staging.order_items)


def customer_orders_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return order counts, revenue, units and purchase lifespan for each shop customer."""
    staging = Staging.of(spark, source)
    return intermediate.customer_orders_summary(
        staging.customers, staging.orders, staging.order_items
    )


def payments_by_customer(spark: SparkSession, source: str) -> DataFrame:
    """Return payment counts, lifetime value, and first and last payment per processor customer."""
    staging = Staging.of(spark, source)
    return intermediate.payments_by_customer(staging.pay_customers, staging.payments)


def stock_levels(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest stock level and status of each product in each warehouse."""
    staging = Staging.of(spark, source)
    return intermediate.stock_levels(staging.inventory_deliveries, staging.erp_products)


def dim_customers(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Rebuild the dimension of shop and processor customers with metrics, tier and lifecycle state."""
    warehouse = open_warehouse(spark, source, run, root)
    return warehouse.rebuild("dim_customers").drop("_loaded_at")


def dim_products(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Rebuild the dimension of ERP products with their shop listings and gross margin."""
    warehouse = open_warehouse(spark, source, run, root)
    return warehouse.rebuild("dim_products").drop("_loaded_at")


def fct_orders(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Rebuild the order fact with line item measures and customer and date keys."""
    warehouse = open_warehouse(spark, source, run, root)
    return warehouse.rebuild("fct_orders").drop("_loaded_at")


def fct_payments(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Rebuild the payment fact with net amount, invoice status, and customer and date keys."""
    warehouse = open_warehouse(spark, source, run, root)
    return warehouse.rebuild("fct_payments")


def fct_inventory_snapshots(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Rebuild the fact of latest stock levels per warehouse and product, with product keys."""
    warehouse = open_warehouse(spark, source, run, root)
    return warehouse.rebuild("fct_inventory_snapshots").drop("_loaded_at")


def fct_inventory_history(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Rebuild the fact of stock levels and statuses per snapshot date, with product keys."""
    warehouse = open_warehouse(spark, source, run, root)
    return warehouse.rebuild("fct_inventory_history").drop("_loaded_at")
