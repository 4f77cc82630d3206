"""Queries that replay the full feed history through each streaming job, with restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.staging import Staging
from tallyhouse.sources.feeds import Feeds
from tallyhouse.storage.scratch import create_scratch_dir
from tallyhouse.streaming.customers import CustomerHistory
from tallyhouse.streaming.inventory import StockAlerts
from tallyhouse.streaming.job import StreamJob, replay
from tallyhouse.streaming.orders import DailyRevenue, OrderTotals
from tallyhouse.streaming.payments import CurrentPayments, CustomerTiers


def stream_payments_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Return staged payments, upserted from the payment change stream."""
    return _replay_job(spark, source, CurrentPayments)


def stream_customer_tiers(spark: SparkSession, source: str) -> DataFrame:
    """Return each processor customer's lifetime value and tier, updated as payments change."""
    customer_totals = _replay_job(spark, source, CustomerTiers)
    return customer_totals.join(
        Staging.of(spark, source).pay_customers, "customer_id", "left_semi"
    )


def stream_revenue_daily(spark: SparkSession, source: str) -> DataFrame:
    """Return daily revenue, updated as orders are placed, restated and cancelled."""
    return _replay_job(spark, source, DailyRevenue)


def stream_orders_with_items(spark: SparkSession, source: str) -> DataFrame:
    """Return orders with their line totals, updated from the order and line item streams."""
    return _replay_job(spark, source, OrderTotals)


def stream_customer_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the full SCD Type 2 customer history, built from the change stream."""
    return _replay_job(spark, source, CustomerHistory)


def stream_stock_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return an event for each load that changed a product's stock status in a warehouse."""
    return _replay_job(spark, source, StockAlerts)


def _replay_job(spark: SparkSession, source: str, job: type[StreamJob]) -> DataFrame:
    scratch_dir = create_scratch_dir(spark)
    landing_feeds = Feeds(spark, f"{scratch_dir}/landing")
    return replay(job(spark, f"{scratch_dir}/job"), Feeds(spark, source), landing_feeds)
