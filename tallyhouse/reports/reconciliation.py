"""Source system reconciliation checks and load lag profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, datediff, lit, to_date, when

from tallyhouse.functions.money import MONEY_TYPE, coalesce_zero, safe_divide, total
from tallyhouse.functions.rules import is_captured_payment
from tallyhouse.models.intermediate import fill_nulls_with_zero
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.schemas import ERP_INVENTORY, SHOP_ORDERS, Feed


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find orders whose pre-discount header and line totals differ, or where either is missing."""
    headers = orders.select(
        "order_id",
        col("item_count").alias("header_amount"),
        lit(True).alias("has_header"),
    )
    line_amount = (col("quantity") * col("unit_price")).cast(MONEY_TYPE)
    line_totals = (
        items.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            total(line_amount).alias("lines_amount"),
            bool_or(line_amount.isNull()).alias("has_null_line"),
        )
    )
    joined = fill_nulls_with_zero(
        headers.join(line_totals, "order_id", "full"), "line_count", "lines_amount"
    )
    difference = (col("header_amount") - col("lines_amount")).cast(MONEY_TYPE)
    issue = (
        when(col("has_header").isNull(), "no_order")
        .when(col("line_count") == 0, "no_lines")
        .when(col("header_amount").isNull() | col("has_null_line"), "null_amount")
        .when(difference != 0, "mismatch")
    )
    return joined.filter(issue.isNotNull()).select(
        "order_id",
        issue.alias("issue"),
        "header_amount",
        "line_count",
        "lines_amount",
        difference.alias("difference"),
    )


def reconcile_invoice_payments(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Find invoices whose paid and captured amounts differ, and captures for unknown invoices."""
    invoice_amounts = invoices.select(
        "invoice_id",
        "invoice_status",
        coalesce_zero("amount_paid").alias("amount_paid"),
    )
    captured = (
        payments.filter(is_captured_payment() & col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(count("*").alias("payments"), total("amount").alias("captured_amount"))
    )
    joined = fill_nulls_with_zero(
        invoice_amounts.join(captured, "invoice_id", "full"),
        "payments",
        "captured_amount",
    )
    difference = (col("captured_amount") - col("amount_paid")).cast(MONEY_TYPE)
    issue = (
        when(difference.isNull(), "unknown_invoice")
        .when(difference > 0, "over_collected")
        .when(difference < 0, "under_collected")
    )
    return joined.filter(issue.isNotNull()).select(
        "invoice_id",
        issue.alias("issue"),
        "invoice_status",
        "amount_paid",
        "payments",
        "captured_amount",
        difference.alias("difference"),
    )


def load_lag_profile(feeds: Feeds, window_days: int) -> DataFrame:
    """Compute the distribution of load lag, in days, for order changes and inventory snapshots.

    Order changes are counted once, at their first load. Inventory reloads are counted separately,
    because the lookback window of ``window_days`` must be long enough to include them.
    """
    order_changes = (
        feeds.deliveries(SHOP_ORDERS)
        .dropna(subset="updated_at")
        .groupBy("id", "updated_at")
        .agg(F.min(SHOP_ORDERS.stamp).alias(SHOP_ORDERS.stamp))
    )
    inventory_loads = feeds.deliveries(ERP_INVENTORY).select(
        *ERP_INVENTORY.key, ERP_INVENTORY.stamp
    )
    lags = _compute_load_lags(SHOP_ORDERS, order_changes, "updated_at").union(
        _compute_load_lags(ERP_INVENTORY, inventory_loads.distinct(), "snapshot_date")
    )
    window = Window.partitionBy("table_name")
    delivery_count = F.sum("deliveries")
    cumulative_share = safe_divide(
        delivery_count.over(window.orderBy("lag_days")), delivery_count.over(window)
    )
    return (
        lags.groupBy("table_name", "lag_days")
        .agg(count("*").alias("deliveries"))
        .withColumns(
            {
                "cumulative_share": cumulative_share,
                "beyond_window": col("lag_days") > window_days,
            }
        )
    )


def _compute_load_lags(
    feed: Feed, deliveries: DataFrame, event_time_column: str
) -> DataFrame:
    lag_days = datediff(to_date(feed.stamp), to_date(event_time_column))
    return deliveries.select(
        lit(feed.name).alias("table_name"), lag_days.alias("lag_days")
    )
