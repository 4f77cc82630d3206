"""Revenue over time, by segment, by status and by the customer's country at order time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    dayofmonth,
    explode,
    lit,
    sequence,
    when,
)

from tallyhouse.functions.dates import Calendar, explode_periods, month_start
from tallyhouse.functions.money import coalesce_zero, total, sum_or_zero
from tallyhouse.functions.rules import (
    customer_tier,
    is_dated_sale,
    is_sale,
    order_net_amount,
)
from tallyhouse.models.dimensions import dim_date
from tallyhouse.models.intermediate import payments_by_customer, fill_nulls_with_zero
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.latest import latest_per_key

# Exactly 52 weeks, so the prior-year comparison falls on the same weekday.
PRIOR_YEAR_DAYS = 364
MAX_DAYS_IN_MONTH = 31


def revenue_by_segment(
    orders: DataFrame,
    customers: DataFrame,
    pay_customers: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Aggregate daily and monthly sales by tier and country.

    Guests and unmatched customer ids get the tier ``unknown``.
    """
    lifetime_values = payments_by_customer(pay_customers, payments)
    segments = customers.join(lifetime_values, "customer_id", "full").select(
        "customer_id",
        "country_code",
        customer_tier(coalesce_zero("lifetime_value")).alias("tier"),
    )
    return revenue_by_segment_from_dim(
        orders, segments.withColumnRenamed("tier", "customer_tier")
    )


def revenue_by_segment_from_dim(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute ``revenue_by_segment`` from precomputed tiers, as in the customer dimension."""
    segments = customers.select(
        "customer_id", "country_code", col("customer_tier").alias("tier")
    )
    sales = join_dimension(
        orders.filter(is_dated_sale()), segments, "customer_id"
    ).select(
        explode_periods("created_at", "day", "month"),
        coalesce("tier", lit("unknown")).alias("customer_tier"),
        "country_code",
        "customer_id",
        "total_price",
        "total_discount",
    )
    return sales.groupBy("grain", "period_start", "customer_tier", "country_code").agg(
        count("*").alias("orders_count"),
        count_distinct("customer_id").alias("unique_customers"),
        sum_or_zero("total_price").alias("gross_revenue"),
        total(order_net_amount()).alias("net_revenue"),
    )


def sales_calendar(orders: DataFrame, calendar: Calendar) -> DataFrame:
    """Join daily sales to the date dimension for slicing by week, weekday or quarter."""
    days = dim_date(orders.sparkSession, calendar)
    with_sales = days.join(_aggregate_daily_sales(orders, calendar), "date_day", "left")
    return fill_nulls_with_zero(with_sales, "orders_count", "net_revenue")


def revenue_trend(orders: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute net revenue per calendar day, with trailing, month-to-date and prior-year totals.

    Each daily total is exploded to the dates whose metrics include it, with ``age`` as the offset
    in days. Days without sales therefore need no placeholder rows in the input.
    """
    daily_sales = _aggregate_daily_sales(orders, calendar).toDF(
        "sold_on", "orders", "revenue"
    )
    day_offsets = array_append(
        sequence(lit(0), lit(MAX_DAYS_IN_MONTH - 1)), PRIOR_YEAR_DAYS
    )
    exploded_sales = daily_sales.withColumn("age", explode(day_offsets)).withColumn(
        "date_day", date_add("sold_on", "age")
    )

    def sum_revenue_if(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("revenue")))

    age_days = col("age")
    has_prior_year = date_sub("date_day", PRIOR_YEAR_DAYS) >= calendar.first_day
    prior_year_revenue = when(
        has_prior_year, sum_revenue_if(age_days == PRIOR_YEAR_DAYS)
    )
    return (
        calendar.days(orders.sparkSession)
        .join(exploded_sales, "date_day", "left")
        .groupBy("date_day")
        .agg(
            coalesce_zero(F.sum(when(age_days == 0, col("orders")))).alias(
                "orders_count"
            ),
            sum_revenue_if(age_days == 0).alias("net_revenue"),
            sum_revenue_if(age_days < 7).alias("revenue_7d"),
            sum_revenue_if(age_days < 28).alias("revenue_28d"),
            sum_revenue_if(age_days < dayofmonth("date_day")).alias("month_to_date"),
            prior_year_revenue.alias("prior_year_revenue"),
        )
    )


def _aggregate_daily_sales(orders: DataFrame, calendar: Calendar) -> DataFrame:
    return (
        orders.filter(is_sale())
        .groupBy(calendar.key_of("created_at").alias("date_day"))
        .agg(
            count("*").alias("orders_count"),
            total(order_net_amount()).alias("net_revenue"),
        )
    )


def orders_by_status(
    orders: DataFrame, order_statuses: DataFrame, payment_statuses: DataFrame
) -> DataFrame:
    """Aggregate monthly orders by status.

    The lookup tables define which statuses count as recognised, collected and settled.
    """
    monthly = orders.groupBy(
        month_start("created_at").alias("month_start"), "order_status", "payment_status"
    ).agg(
        count("*").alias("orders_count"),
        sum_or_zero("total_price").alias("total_price"),
    )
    order_lookup = order_statuses.withColumnRenamed("is_terminal", "order_is_final")
    payment_lookup = payment_statuses.withColumnRenamed(
        "is_terminal", "payment_is_final"
    )
    price = col("total_price")
    is_settled = col("order_is_final") & col("payment_is_final")
    return (
        monthly.join(order_lookup, "order_status", "left")
        .join(payment_lookup, "payment_status", "left")
        .select(
            "month_start",
            "order_status",
            "payment_status",
            "order_status_label",
            "payment_status_label",
            "orders_count",
            "total_price",
            coalesce_zero(when(col("is_revenue"), price)).alias("recognised_revenue"),
            coalesce_zero(when(col("is_successful"), price)).alias("collected_revenue"),
            coalesce(is_settled, lit(False)).alias("is_settled"),
        )
    )


def revenue_by_historic_country(
    orders: DataFrame, customer_versions: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by the customer's country at order time.

    ``moved_orders`` counts orders where that differs from the customer's current country.
    """
    addresses = customer_versions.select("customer_id", "valid_from", "country_code")
    current_countries = latest_per_key(addresses, ["customer_id"], "valid_from").select(
        "customer_id", col("country_code").alias("country_today")
    )
    has_moved = ~col("country_code").eqNullSafe(col("country_today"))
    flagged_addresses = join_dimension(
        addresses, current_countries, "customer_id"
    ).withColumn("has_moved", has_moved)
    sales_with_country = as_of_join(
        orders.filter(is_dated_sale()), flagged_addresses, "customer_id", "created_at"
    )
    return sales_with_country.groupBy(
        month_start("created_at").alias("month_start"), "country_code"
    ).agg(
        count("*").alias("orders_count"),
        total(order_net_amount()).alias("net_revenue"),
        count_if("has_moved").alias("moved_orders"),
    )
