"""Approximate distinct counts and quantiles, using sketches that stay small at any order volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    to_date,
)

from tallyhouse.functions.dates import explode_periods, month_start
from tallyhouse.functions.rules import is_dated_sale

# 2^14 HyperLogLog buckets: about 8 KB per sketch, with a standard error of 0.8%.
SKETCH_BUCKETS_LOG2 = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return each day's sales count and a mergeable HyperLogLog sketch of its customer ids."""
    return (
        orders.filter(is_dated_sale())
        .groupBy(to_date("created_at").alias("order_date"))
        .agg(
            count("*").alias("orders_count"),
            hll_sketch_agg("customer_id", SKETCH_BUCKETS_LOG2).alias("customers"),
        )
    )


def unique_customers(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per day, month and year without rescanning the orders."""
    return (
        daily_sketches.select(
            "*", explode_periods("order_date", "day", "month", "year")
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("orders_count").alias("orders_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("unique_customers"),
        )
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate order value quantiles per month, plus a grand total row with a null month."""
    priced_sales = orders.filter(is_dated_sale() & col("total_price").isNotNull())
    estimates = percentile_approx(
        "total_price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        priced_sales.withColumn("month_start", month_start("created_at"))
        .rollup("month_start")
        .agg(
            count("*").alias("orders_count"),
            F.min("total_price").alias("min_value"),
            F.max("total_price").alias("max_value"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
