"""Supplier selection and reorder planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, date_add, expr, greatest, lit, when

from tallyhouse.functions.money import MONEY_TYPE, coalesce_zero
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.latest import earliest_per_key

COVER_DAYS = 28
OFFER_COLUMNS = (
    "supplier_id",
    "lead_time_days",
    "purchase_price",
    "min_order_quantity",
)


def select_best_offers(offers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Select each product's best active offer from an active supplier, by price then lead time."""
    eligible_suppliers = suppliers.filter("is_active AND lead_time_days >= 0")
    eligible_offers = join_dimension(
        offers.filter("is_active AND purchase_price > 0"),
        eligible_suppliers.select("supplier_id", "lead_time_days"),
        "supplier_id",
        how="inner",
    )
    sort_keys = "purchase_price", "lead_time_days", "supplier_id"
    best_offers = earliest_per_key(eligible_offers, ["product_code"], *sort_keys)
    return best_offers.select("product_code", *OFFER_COLUMNS)


def reorder_plan(
    stock: DataFrame, demand: DataFrame, offers: DataFrame, as_of: date, cover_days: int
) -> DataFrame:
    """Plan an order per product in ``stock`` to cover demand until ``cover_days`` after delivery.

    ``demand`` holds each product's forecast ``daily_demand`` and ``offers`` its best offer. The
    quantity is rounded up and raised to the offer's minimum. ``order_by`` is the last date to order
    for delivery before a stock-out, and may be in the past. Order fields are null without an offer.
    """
    available, daily_demand, lead_time = map(
        col, ("quantity_available", "daily_demand", "lead_time_days")
    )
    shortfall = daily_demand * (lead_time + cover_days) - available
    quantity = when(shortfall > 0, greatest(ceil(shortfall), "min_order_quantity"))
    planned = (
        stock.join(demand, "product_code", "left")
        .select(
            "product_code",
            greatest(available, lit(0)).alias("quantity_available"),
            "units_28d",
            coalesce_zero(daily_demand).cast("decimal(18,4)").alias("daily_demand"),
        )
        .withColumn(
            "days_of_cover", expr("quantity_available div nullif(daily_demand, 0)")
        )
        .join(offers, "product_code", "left")
        .withColumn("order_quantity", quantity.when(shortfall <= 0, 0).cast("bigint"))
    )
    days_until_reorder = when(shortfall > 0, col("days_of_cover") - lead_time).cast(
        "int"
    )
    return planned.select(
        "*",
        (col("order_quantity") * col("purchase_price"))
        .cast(MONEY_TYPE)
        .alias("order_cost"),
        date_add(lit(as_of), days_until_reorder).alias("order_by"),
    )
