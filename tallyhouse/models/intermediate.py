"""Business aggregates between staging and the star schema.

Each model aggregates its large side before joining, so a skewed key, such as the walk-in
customer or a very large order, is reduced to a single row before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    size,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.money import MONEY_TYPE, mean, coalesce_zero, total
from tallyhouse.functions.rules import is_sale, is_successful_payment, stock_status
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.latest import latest_per_key

STOCK_KEY = ("warehouse_id", "product_code")


def orders_with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return every order with its line item totals, which are 0 for orders without items."""
    measures = {
        "line_items_count": count("*"),
        "total_units": F.sum("quantity"),
        "items_net_amount": total("net_amount"),
        "items_total_discount": total("item_discount"),
        "distinct_products": size(collect_set("product_id")).cast("bigint"),
    }
    per_order = items.groupBy("order_id").agg(*_alias_measures(measures))
    headers = orders.drop("item_count", "_loaded_at")
    return fill_nulls_with_zero(headers.join(per_order, "order_id", "left"), *measures)


def revenue_daily(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate sales by creation date. Orders with a null ``created_at`` share a null-date row."""
    sales = orders_with_items(_get_sales_with_revenue_date(orders), items)
    return sales.groupBy("revenue_date").agg(*_alias_measures(_daily_measures()))


def revenue_daily_multi_pass(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute ``revenue_daily`` in three scans of stored orders, to avoid shuffling row amounts."""
    sales = _get_sales_with_revenue_date(orders)
    amount_measures = _daily_measures()
    customer_measures = {"unique_customers": amount_measures.pop("unique_customers")}
    unit_measures = {"units_sold": amount_measures.pop("units_sold")}

    def aggregate_by_day(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
        # Wrap the date in a struct to make the join key null-safe.
        daily = df.groupBy("revenue_date").agg(*_alias_measures(measures))
        return daily.select(struct("revenue_date").alias("day"), *measures)

    return (
        aggregate_by_day(sales, amount_measures)
        .join(aggregate_by_day(sales, customer_measures), "day")
        .join(aggregate_by_day(orders_with_items(sales, items), unit_measures), "day")
        .select("day.revenue_date", *_daily_measures())
    )


def orders_by_customer(
    customers: DataFrame, orders: DataFrame, **extra_measures: Column
) -> DataFrame:
    """Return every shop customer with aggregates over their order headers, regardless of status.

    ``extra_measures`` adds named aggregates, which are 0 for customers without orders.
    """
    count_measures = {
        "total_orders": count("*"),
        "completed_orders": count_if(col("order_status") == "closed"),
        "cancelled_orders": count_if(col("order_status") == "cancelled"),
    }
    revenue_measures = _revenue_measures()
    first_order_at = F.min("created_at")
    last_order_at = F.max("created_at")
    per_customer = orders.groupBy("customer_id").agg(
        *_alias_measures(count_measures),
        *_alias_measures(revenue_measures),
        mean("total_price").alias("avg_order_value"),
        *_alias_measures(extra_measures),
        first_order_at.alias("first_order_at"),
        last_order_at.alias("last_order_at"),
        datediff(to_date(last_order_at), to_date(first_order_at)).alias(
            "customer_lifespan_days"
        ),
    )
    profiles = customers.select(
        "customer_id",
        "email",
        "full_name",
        "country_code",
        col("created_at").alias("shop_created_at"),
    )
    return fill_nulls_with_zero(
        profiles.join(per_customer, "customer_id", "left"),
        *count_measures,
        *revenue_measures,
        *extra_measures,
    )


def customer_orders_summary(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Extend ``orders_by_customer`` with units purchased, which requires scanning the line items."""
    return orders_by_customer(
        customers,
        orders_with_items(orders, items),
        total_units_purchased=F.sum("total_units"),
    )


def payments_by_customer(pay_customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate payments for every processor customer. Lifetime value sums successful payments."""
    measures = {
        "total_payments": count("*"),
        "successful_payments": count_if(is_successful_payment()),
        "lifetime_value": total(when(is_successful_payment(), col("amount"))),
    }
    per_customer = payments.groupBy("customer_id").agg(
        *_alias_measures(measures),
        F.min("created_at").alias("first_payment_at"),
        F.max("created_at").alias("last_payment_at"),
    )
    profiles = pay_customers.select(
        "customer_id", "email", col("created_at").alias("customer_created_at")
    )
    return fill_nulls_with_zero(
        profiles.join(per_customer, "customer_id", "left"), *measures
    )


def stock_key_window() -> WindowSpec:
    """Return a window partitioned by product and warehouse. Putting product first sorts faster."""
    return Window.partitionBy(*reversed(STOCK_KEY))


def get_latest_stock(inventory: DataFrame) -> DataFrame:
    """Return the latest snapshot for each warehouse and product, breaking ties by load time."""
    return latest_per_key(inventory, STOCK_KEY, "snapshot_date", "_loaded_at")


def stock_levels(inventory: DataFrame, erp_products: DataFrame) -> DataFrame:
    """Return the latest stock per warehouse and product, with its status and product attributes.

    ``unit_cost`` comes from the product master, while ``inventory_value`` uses the warehouse's cost.
    """
    attributes = ["product_id", "product_name", "category_code", "brand"]
    products = erp_products.select("product_code", *attributes, "unit_cost")
    return join_dimension(
        get_latest_stock(inventory).drop("unit_cost"), products, "product_code"
    ).select(
        *STOCK_KEY,
        *attributes,
        "snapshot_date",
        "quantity_on_hand",
        "quantity_available",
        "quantity_reserved",
        "reorder_point",
        "reorder_quantity",
        "inventory_value",
        "unit_cost",
        stock_status().alias("stock_status"),
    )


def fill_nulls_with_zero(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: coalesce_zero(name) for name in columns})


def _get_sales_with_revenue_date(orders: DataFrame) -> DataFrame:
    return orders.filter(is_sale()).withColumn("revenue_date", to_date("created_at"))


def _daily_measures() -> dict[str, Column]:
    return {
        "orders_count": count("*"),
        "unique_customers": count_distinct("customer_id"),
        **_revenue_measures(),
        "units_sold": F.sum("total_units"),
        "avg_order_value": mean("total_price"),
    }


def _revenue_measures() -> dict[str, Column]:
    gross = total("total_price")
    discounts = total("total_discount")
    return {
        "gross_revenue": gross,
        "total_discounts": discounts,
        "net_revenue": (gross - discounts).cast(MONEY_TYPE),
    }


def _alias_measures(measures: dict[str, Column]) -> list[Column]:
    return [measure.alias(name) for name, measure in measures.items()]
