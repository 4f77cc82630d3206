"""The date, customer and product dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_format,
    dayofmonth,
    dayofweek,
    dayofyear,
    last_day,
    lit,
    month,
    quarter,
    trunc,
    weekday,
    weekofyear,
    year,
)

from tallyhouse.functions.dates import Calendar, timestamp_literal
from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.money import MONEY_TYPE, coalesce_zero, rounded_percent
from tallyhouse.functions.rules import customer_lifecycle, customer_tier
from tallyhouse.models.intermediate import orders_by_customer, payments_by_customer
from tallyhouse.operators.joins import join_dimension
from tallyhouse.settings import Run


def dim_date(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build the date dimension, one row per day. Weeks are ISO; ``day_of_week`` is 0 on Sunday."""
    day = col("date_day")
    return calendar.days(spark).select(
        day,
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        weekofyear(day).alias("week_of_year"),
        (dayofweek(day) - 1).alias("day_of_week"),
        dayofmonth(day).alias("day_of_month"),
        dayofyear(day).alias("day_of_year"),
        date_format(day, "MMMM").alias("month_name"),
        date_format(day, "EEEE").alias("day_name"),
        (weekday(day) >= 5).alias("is_weekend"),
        trunc(day, "month").alias("first_day_of_month"),
        last_day(day).alias("last_day_of_month"),
        trunc(day, "quarter").alias("first_day_of_quarter"),
        trunc(day, "year").alias("first_day_of_year"),
        (year(day) * 100 + quarter(day)).alias("year_quarter"),
        (year(day) * 100 + month(day)).alias("year_month"),
    )


def dim_customers(
    customers: DataFrame,
    orders: DataFrame,
    pay_customers: DataFrame,
    payments: DataFrame,
    run_config: Run,
) -> DataFrame:
    """Build the customer dimension, one row per shop or payment processor customer.

    Both sources use the same customer ids. Contact details come only from the shop, so they are
    null for processor-only customers.
    """
    order_stats = orders_by_customer(customers, orders)
    payment_stats = payments_by_customer(pay_customers, payments).drop(
        "email", "customer_created_at"
    )
    lifetime_value = coalesce_zero("lifetime_value")
    total_orders = coalesce_zero("total_orders")
    lifecycle = customer_lifecycle(
        total_orders > 0, col("last_order_at"), lit(run_config.day)
    )
    return order_stats.join(payment_stats, "customer_id", "full").select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        "email",
        "full_name",
        "country_code",
        col("shop_created_at").alias("customer_created_at"),
        coalesce_zero("total_payments").alias("total_payments"),
        coalesce_zero("successful_payments").alias("successful_payments"),
        lifetime_value.alias("payments_lifetime_value"),
        "first_payment_at",
        "last_payment_at",
        total_orders.alias("total_orders"),
        coalesce_zero("completed_orders").alias("completed_orders"),
        coalesce_zero("net_revenue").alias("orders_net_revenue"),
        "avg_order_value",
        "first_order_at",
        "last_order_at",
        "customer_lifespan_days",
        customer_tier(lifetime_value).alias("customer_tier"),
        lifecycle.alias("customer_lifecycle"),
        timestamp_literal(run_config.started_at).alias("_loaded_at"),
    )


def dim_products(
    erp_products: DataFrame, products: DataFrame, run_config: Run
) -> DataFrame:
    """Build the product dimension with margins, one row per ERP product and shop listing.

    Listings join on handle = product code, and an unlisted product gets a single row. Listed and
    unlisted products are computed separately, because Spark can't split a left join that is
    skewed on the handle.
    """
    listings = products.select(
        col("product_handle").alias("product_code"),
        col("product_id").alias("shop_product_id"),
        "product_type",
        "product_status",
    )
    listed = join_dimension(listings, erp_products, "product_code", how="inner")
    listed_codes = listings.select("product_code").distinct()
    unlisted = erp_products.join(listed_codes, "product_code", "left_anti")
    margin = (col("list_price") - col("unit_cost")).cast(MONEY_TYPE)
    return listed.unionByName(unlisted, allowMissingColumns=True).select(
        surrogate_key("product_code").alias("product_key"),
        "product_code",
        col("product_id").alias("erp_product_id"),
        "shop_product_id",
        "product_name",
        "category_code",
        "subcategory_code",
        "brand",
        "product_type",
        "product_status",
        "unit_cost",
        "list_price",
        margin.alias("gross_margin"),
        rounded_percent(margin, col("list_price")).alias("margin_pct"),
        "weight_kg",
        "is_active",
        "created_at",
        timestamp_literal(run_config.started_at).alias("_loaded_at"),
    )


def build_dimension_keys(
    members: DataFrame, natural_key: str, key: str, run_config: Run
) -> DataFrame:
    """Return only the surrogate key, natural key and load timestamp for these dimension members."""
    loaded_at = timestamp_literal(run_config.started_at).alias("_loaded_at")
    return members.select(surrogate_key(natural_key).alias(key), natural_key, loaded_at)
