"""Stock alerts and transfers, stock-outs, days of cover and daily valuation.

Window partitions are bounded by the calendar or by the number of warehouses: they contain one
row per day for a warehouse and product, or one row per warehouse for a product.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    sequence,
    to_date,
    when,
)

from tallyhouse.functions.money import MONEY_TYPE, coalesce_zero, safe_divide, total
from tallyhouse.functions.rules import stock_status
from tallyhouse.models.intermediate import (
    STOCK_KEY,
    get_latest_stock,
    stock_key_window,
    fill_nulls_with_zero,
)
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.overall import with_global_aggregate
from tallyhouse.reports.products import get_sales_lines

SALES_RATE_DAYS = 28


def stock_alerts(inventory: DataFrame, erp_products: DataFrame) -> DataFrame:
    """List low or out-of-stock products per warehouse, with reorder details and stock elsewhere."""
    available = greatest("quantity_available", lit(0))
    available_elsewhere = (
        F.sum(available).over(Window.partitionBy("product_code")) - available
    )
    alerts = (
        get_latest_stock(inventory)
        .withColumns(
            {"stock_status": stock_status(), "available_elsewhere": available_elsewhere}
        )
        .filter(col("stock_status") != "in_stock")
        .drop("unit_cost")
    )
    products = erp_products.select(
        "product_code", "product_name", "is_active", "unit_cost"
    )
    return alerts.join(products, "product_code", "left").select(
        *STOCK_KEY,
        "snapshot_date",
        "stock_status",
        "quantity_available",
        "reorder_point",
        "reorder_quantity",
        "product_name",
        "is_active",
        (col("reorder_quantity") * col("unit_cost"))
        .cast(MONEY_TYPE)
        .alias("reorder_cost"),
        "available_elsewhere",
    )


def daily_sales_and_stock(
    revenue_daily: DataFrame, inventory_history: DataFrame
) -> DataFrame:
    """Full outer join daily sales and stock totals. Only ``net_revenue`` can be null."""
    sales = revenue_daily.select(
        col("revenue_date").alias("date_day"),
        "orders_count",
        "net_revenue",
        "units_sold",
    )
    stock = inventory_history.groupBy(col("snapshot_date").alias("date_day")).agg(
        count("*").alias("stock_rows"),
        count_if(col("stock_status") == "out_of_stock").alias("out_of_stock_rows"),
        count_if(isnull("product_key")).alias("unkeyed_rows"),
        total("inventory_value").alias("inventory_value"),
    )
    joined = sales.join(stock, "date_day", "full").dropna(subset="date_day")
    return fill_nulls_with_zero(
        joined, "orders_count", "units_sold", *stock.columns[1:]
    )


def stock_transfers(inventory: DataFrame) -> DataFrame:
    """Plan transfers that raise low stock above its reorder point and keep the source above its own.

    For each product, surpluses and shortfalls are accumulated separately, largest first, so each
    covers a range of its running total. Units are allocated wherever a surplus range overlaps a
    shortfall range.
    """
    surplus = col("quantity_available") - greatest("reorder_point", lit(0)) - 1
    size_window = Window.partitionBy("product_code", "gives").orderBy(
        desc("size"), "warehouse_id"
    )
    running_totals = (
        get_latest_stock(inventory)
        .filter(surplus != 0)
        .select(*STOCK_KEY, (surplus > 0).alias("gives"), F.abs(surplus).alias("size"))
        .repartition("product_code")
        .withColumn("top", F.sum("size").over(size_window))
    )
    allocation_window = Window.partitionBy("product_code").orderBy(desc("top"))

    def find_warehouse_for_range(condition: Column) -> Column:
        return min_by("warehouse_id", when(condition, col("top"))).over(
            allocation_window
        )

    allocations = running_totals.select(
        "product_code",
        find_warehouse_for_range(col("gives")).alias("from_warehouse_id"),
        find_warehouse_for_range(~col("gives")).alias("to_warehouse_id"),
        (col("top") - lead("top", default=0).over(allocation_window)).alias("units"),
    )
    return allocations.dropna().filter("units > 0")


def stockout_episodes(inventory: DataFrame) -> DataFrame:
    """Return one row per continuous out-of-stock period.

    Out-of-stock snapshots are grouped by their next restock date, so only a snapshot with stock
    ends an episode; missing snapshots do not.
    """
    available = col("quantity_available")
    lookahead_window = stock_key_window().orderBy(desc("snapshot_date"))
    restocked_on = F.min(when(available > 0, col("snapshot_date"))).over(
        lookahead_window
    )
    start = F.min("snapshot_date")
    end = F.max("snapshot_date")
    return (
        inventory.filter(available.isNotNull())
        .withColumn("restocked_on", restocked_on)
        .filter(available <= 0)
        .groupBy(*STOCK_KEY, "restocked_on")
        .agg(
            start.alias("start_date"),
            end.alias("end_date"),
            count("*").alias("snapshots"),
            (datediff(end, start) + 1).alias("duration_days"),
        )
        .select(
            *STOCK_KEY,
            "start_date",
            "end_date",
            "snapshots",
            "duration_days",
            "restocked_on",
        )
    )


def stock_days_of_cover(
    inventory: DataFrame, orders: DataFrame, items: DataFrame, as_of: date
) -> DataFrame:
    """Compute days of cover per product from its sales rate in the 28 days before ``as_of``."""
    stock = (
        get_latest_stock(inventory)
        .groupBy("product_code")
        .agg(
            count("*").alias("warehouses"),
            F.sum("quantity_available").alias("quantity_available"),
        )
    )
    age_days = datediff(lit(as_of), to_date("created_at"))
    recent_sales = (
        get_sales_lines(
            orders.filter(age_days.between(1, SALES_RATE_DAYS)),
            items.filter("quantity > 0"),
        )
        .groupBy("product_code")
        .agg(F.sum("quantity").alias("units_28d"))
    )
    joined = fill_nulls_with_zero(
        stock.join(recent_sales, "product_code", "left"),
        "quantity_available",
        "units_28d",
    )
    sellable = greatest("quantity_available", lit(0))
    return joined.withColumn(
        "days_of_cover", safe_divide(sellable * SALES_RATE_DAYS, col("units_28d"))
    )


def inventory_valuation_daily(
    inventory: DataFrame, erp_products: DataFrame
) -> DataFrame:
    """Compute daily units and value by warehouse and category, forward-filling missing snapshots.

    Each snapshot is converted to a delta from the previous one. Deltas are aggregated and
    accumulated per category, so missing days are filled after aggregation rather than per product.
    """
    deltas = with_global_aggregate(
        _compute_daily_deltas(inventory, erp_products),
        "last_date",
        F.max("snapshot_date"),
    )
    window = Window.partitionBy("warehouse_id", "category_code").orderBy(
        "snapshot_date"
    )
    valid_through = coalesce(
        date_sub(lead("snapshot_date").over(window), 1), "last_date"
    )
    stock_levels = deltas.select(
        "*",
        valid_through.alias("stands_through"),
        F.sum("first_reports").over(window).alias("products"),
        F.sum("units_change").over(window).alias("quantity_on_hand"),
        F.sum("value_change").over(window).cast(MONEY_TYPE).alias("inventory_value"),
    )
    daily_levels = stock_levels.withColumn(
        "stock_date", explode(sequence("snapshot_date", "stands_through"))
    )
    reported_count = when(
        col("stock_date") == col("snapshot_date"), col("reports")
    ).otherwise(0)
    return daily_levels.select(
        "stock_date",
        "warehouse_id",
        "category_code",
        "products",
        (col("products") - reported_count).alias("carried_products"),
        "quantity_on_hand",
        "inventory_value",
    )


def _compute_daily_deltas(inventory: DataFrame, erp_products: DataFrame) -> DataFrame:
    window = stock_key_window().orderBy("snapshot_date")
    units = coalesce_zero("quantity_on_hand")
    value = coalesce_zero("inventory_value")
    deltas = inventory.select(
        *STOCK_KEY,
        "snapshot_date",
        lag("snapshot_date").over(window).isNull().alias("is_first"),
        (units - coalesce_zero(lag(units).over(window))).alias("units_change"),
        (value - coalesce_zero(lag(value).over(window)))
        .cast(MONEY_TYPE)
        .alias("value_change"),
    )
    categories = erp_products.select("product_code", "category_code")
    return (
        join_dimension(deltas, categories, "product_code")
        .groupBy("warehouse_id", "category_code", "snapshot_date")
        .agg(
            count("*").alias("reports"),
            count_if("is_first").alias("first_reports"),
            F.sum("units_change").alias("units_change"),
            F.sum("value_change").alias("value_change"),
        )
    )
