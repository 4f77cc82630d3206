"""Business rules shared by batch models, reports and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, greatest, lit, to_date, when

from tallyhouse.functions.money import MONEY_TYPE, coalesce_zero

# Minimum lifetime payments, in dollars, for each customer tier.
HIGH_TIER_THRESHOLD = 1000
MEDIUM_TIER_THRESHOLD = 100

# Maximum days since the last order for each customer lifecycle state.
ACTIVE_DAYS = 90
AT_RISK_DAYS = 365


def customer_tier(lifetime_value: Column) -> Column:
    return (
        when(lifetime_value >= HIGH_TIER_THRESHOLD, "high")
        .when(lifetime_value >= MEDIUM_TIER_THRESHOLD, "medium")
        .otherwise("low")
    )


def customer_lifecycle(
    has_orders: Column, last_order_at: Column, as_of: Column
) -> Column:
    """Return the lifecycle state on ``as_of``. Customers with only undated orders are churned."""
    days_since_last_order = datediff(as_of, to_date(last_order_at))
    return (
        when(~has_orders, "no_orders")
        .when(days_since_last_order <= ACTIVE_DAYS, "active")
        .when(days_since_last_order <= AT_RISK_DAYS, "at_risk")
        .otherwise("churned")
    )


def stock_status() -> Column:
    """Return the stock status of a staged inventory row. Null quantities count as in stock."""
    available = col("quantity_available")
    return (
        when(available <= 0, "out_of_stock")
        .when(available <= col("reorder_point"), "low_stock")
        .otherwise("in_stock")
    )


def is_sale() -> Column:
    """Whether a staged order counts towards revenue. As a filter, it also drops null statuses."""
    return col("order_status") != "cancelled"


def is_dated_sale() -> Column:
    return is_sale() & col("created_at").isNotNull()


def order_net_amount() -> Column:
    """Return a staged order's price minus its discount, treating null amounts as 0."""
    return (coalesce_zero("total_price") - coalesce_zero("total_discount")).cast(
        MONEY_TYPE
    )


def order_spend() -> Column:
    """Return the customer spend for a staged order, treating a null or negative price as 0."""
    return greatest("total_price", lit(0))


def is_successful_payment() -> Column:
    return col("payment_status") == "succeeded"


def is_captured_payment() -> Column:
    """Whether a staged payment was captured, even if it was later refunded."""
    return col("payment_status").isin("succeeded", "refunded")
