"""Product margins, price history, ABC classification and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import (
    MONEY_TYPE,
    mean,
    coalesce_zero,
    safe_divide,
    total,
    sum_or_zero,
)
from tallyhouse.functions.rules import is_dated_sale, is_sale
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.co_occurrence import find_frequent_pairs
from tallyhouse.operators.history import with_valid_to
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.neighbours import with_previous
from tallyhouse.operators.running import RunningTotal, with_running_totals
from tallyhouse.storage.scratch import materialize

# A product qualifies for a class if higher-ranked products total under this percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def get_sales_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return sales line items, with the order time as ``ordered_at`` and sku as ``product_code``."""
    return _add_order_time(items, orders.filter(is_sale()), "inner")


def _add_order_time(items: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    order_times = orders.select("order_id", col("created_at").alias("ordered_at"))
    return join_dimension(
        items.withColumnRenamed("sku", "product_code"), order_times, "order_id", how=how
    )


def _select_prices(product_versions: DataFrame) -> DataFrame:
    return product_versions.select(
        "product_code", "valid_from", "list_price", "unit_cost"
    )


def margin_by_category(erp_products: DataFrame) -> DataFrame:
    """Roll up catalogue margins by brand, category and overall, averaging over priced products."""
    price = col("list_price")
    cost = col("unit_cost")
    margin = when(price != 0, price - cost)
    group_level = (
        when(grouping("category_code") == 1, "total")
        .when(grouping("brand") == 1, "category")
        .otherwise("brand")
    )
    # A rollup of empty input has no grand total, so add an all-null row that the counts ignore.
    null_row = erp_products.sparkSession.range(1, numPartitions=1).select()
    padded = erp_products.unionByName(null_row, allowMissingColumns=True)
    groups = padded.rollup("category_code", "brand").agg(
        count("product_code").alias("products"),
        count(margin).alias("priced_products"),
        count_if(margin < 0).alias("loss_products"),
        mean(margin).alias("avg_gross_margin"),
        avg(safe_divide(margin * 100, price)).alias("avg_margin_pct"),
        group_level.alias("group_level"),
    )
    filtered = groups.filter("products > 0 OR group_level = 'total'")
    return filtered.select("group_level", *groups.drop("group_level").columns)


def price_as_of(
    orders: DataFrame, items: DataFrame, product_versions: DataFrame
) -> DataFrame:
    """Return every order line with the list price and cost in effect at order time."""
    lines = _add_order_time(items, orders, "left")
    return as_of_join(
        lines, _select_prices(product_versions), "product_code", "ordered_at"
    ).select(
        "order_item_id",
        "order_id",
        col("product_code").alias("sku"),
        "ordered_at",
        "unit_price",
        "valid_from",
        "list_price",
        "unit_cost",
        (col("unit_price") - col("list_price")).cast(MONEY_TYPE).alias("price_gap"),
    )


def product_profitability(
    orders: DataFrame,
    items: DataFrame,
    erp_products: DataFrame,
    product_versions: DataFrame,
) -> DataFrame:
    """Compute monthly margin per product, using the unit cost in effect at order time.

    Lines without a known cost count towards units and revenue, but not cost or margin.
    """
    priced_items = items.dropna(subset=["quantity", "unit_price"])
    lines = get_sales_lines(orders.filter(is_dated_sale()), priced_items)
    revenue = (
        col("quantity") * col("unit_price") - coalesce_zero("item_discount")
    ).cast(MONEY_TYPE)
    cost = (col("quantity") * col("unit_cost")).cast(MONEY_TYPE)
    monthly = (
        as_of_join(
            lines, _select_prices(product_versions), "product_code", "ordered_at"
        )
        .groupBy("product_code", month_start("ordered_at").alias("month_start"))
        .agg(
            F.sum("quantity").alias("units"),
            total(revenue).alias("revenue"),
            count_if(cost.isNull()).alias("uncosted_lines"),
            sum_or_zero(cost).alias("cost"),
            sum_or_zero(revenue - cost).alias("gross_margin"),
        )
    )
    return monthly.join(erp_products.select("product_code"), "product_code")


def price_change_history(product_versions: DataFrame) -> DataFrame:
    """Return each product's periods of constant price and cost, with changes from the prior one."""
    tracked_columns = ("list_price", "unit_cost")
    previous = col("previous")
    lagged = with_previous(
        _select_prices(product_versions),
        ["product_code"],
        ["valid_from"],
        *tracked_columns,
    )
    changes = lagged.filter(~previous.eqNullSafe(struct(*tracked_columns)))
    price_change = (col("list_price") - previous["list_price"]).cast(MONEY_TYPE)
    return with_valid_to(changes, "product_code").select(
        "product_code",
        "valid_from",
        "valid_to",
        "list_price",
        "unit_cost",
        price_change.alias("price_change"),
        (col("unit_cost") - previous["unit_cost"])
        .cast(MONEY_TYPE)
        .alias("cost_change"),
        safe_divide(price_change * 100, previous["list_price"]).alias(
            "price_change_pct"
        ),
    )


def product_abc_classes(
    orders: DataFrame, items: DataFrame, erp_products: DataFrame
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    product_revenue = (
        get_sales_lines(orders, items)
        .groupBy("product_code")
        .agg(total("net_amount").alias("revenue"))
        .filter("revenue > 0")
        .join(erp_products.select("product_code", "category_code"), "product_code")
    )
    ranked = with_running_totals(
        product_revenue,
        [desc("revenue"), asc("product_code")],
        RunningTotal("earned", col("revenue")),
        RunningTotal("revenue_rank", lit(1)),
        RunningTotal("category_rank", lit(1), within=("category_code",)),
    )
    running_revenue = col("earned")
    total_revenue = col("earned_overall")
    preceding_revenue_x100 = (running_revenue - col("revenue")) * 100
    abc_class = (
        when(preceding_revenue_x100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue_x100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_code",
        "category_code",
        "revenue",
        "revenue_rank",
        "category_rank",
        safe_divide(running_revenue, total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def products_bought_together(
    orders: DataFrame, items: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Find shop product pairs that share at least ``min_orders`` sales, with confidence and lift."""
    order_products = (
        items.filter(col("quantity") > 0)
        .select("order_id", "product_id")
        .dropna()
        .distinct()
    )
    sales = orders.filter(is_sale()).select("order_id")
    basket_items = materialize(
        join_dimension(order_products, sales, "order_id", how="inner").toDF(
            "basket", "item"
        )
    )
    support = basket_items.groupBy("item").count()
    basket_count = basket_items.select(count_distinct("basket")).scalar()

    pairs = find_frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    pairs = join_dimension(pairs, support.toDF("product_a", "orders_a"), "product_a")
    pairs = join_dimension(pairs, support.toDF("product_b", "orders_b"), "product_b")
    pair_orders = col("pair_orders")
    orders_a = col("orders_a")
    orders_b = col("orders_b")
    return pairs.select(
        "*",
        safe_divide(pair_orders, orders_a).alias("confidence_a_to_b"),
        safe_divide(pair_orders, orders_b).alias("confidence_b_to_a"),
        (
            safe_divide(pair_orders, orders_a) * safe_divide(basket_count, orders_b)
        ).alias("lift"),
    )
