"""The seven staging views. Each is also published as ``<target>_staging__<name>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries.workspace import open_warehouse
from tallyhouse.settings import DEFAULT_RUN, Run


def stg_customers(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return current shop customers with lowercase email, full name and spend in dollars."""
    return open_warehouse(spark, source, run).publish("stg_customers")


def stg_orders(spark: SparkSession, source: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Return current order headers with standardised column names."""
    return open_warehouse(spark, source, run).publish("stg_orders")


def stg_order_items(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return current order lines with price, discount and net amount in dollars."""
    return open_warehouse(spark, source, run).publish("stg_order_items")


def stg_products(spark: SparkSession, source: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Return the shop's product catalogue with standardised column names."""
    return open_warehouse(spark, source, run).publish("stg_products")


def stg_pay_customers(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the payment processor's customers with lowercase email."""
    return open_warehouse(spark, source, run).publish("stg_pay_customers")


def stg_erp_products(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the current ERP product master with standardised column names."""
    return open_warehouse(spark, source, run).publish("stg_erp_products")


def stg_suppliers(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return ERP suppliers with standardised column names."""
    return open_warehouse(spark, source, run).publish("stg_suppliers")
