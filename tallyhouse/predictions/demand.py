"""Weekly demand forecast per product, used for reordering."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tallyhouse.functions.money import coalesce_zero
from tallyhouse.functions.rules import is_dated_sale
from tallyhouse.predictions.backtest import (
    HistorySpan,
    period_index,
    predict_latest,
    expand_by_cutoff,
)
from tallyhouse.reports.products import get_sales_lines
from tallyhouse.storage.scratch import materialize

HORIZON_WEEKS = 4
# Lookback windows, in weeks, for a product's historical sales rate.
RATE_WEEKS = (4, 13, 52)
TRAINING_HORIZONS = 3


def forecast_demand(
    orders: DataFrame, items: DataFrame, erp_products: DataFrame, cutoff: date
) -> DataFrame:
    """Return forecast and actual units per horizon week for products sold before ``cutoff``.

    Most products sell too rarely for a per-product model, so a single regression learns to
    combine monthly, quarterly and yearly sales rates across all products. Errors grow with the
    rate, so examples are inversely weighted by it to keep best sellers from dominating the fit.
    """
    rates = [col(f"rate_{weeks}") for weeks in RATE_WEEKS]
    weight = 1 / (greatest(*rates) + 1 / HORIZON_WEEKS)
    predictions = predict_latest(
        _build_demand_examples(orders, items, erp_products, cutoff).withColumn(
            "weight", weight
        ),
        GeneralizedLinearRegression(fitIntercept=False, weightCol="weight"),
        rates,
        label=col("next_rate"),
        prior=rates[0],
    )
    return predictions.select(
        "*", posexplode("next_weeks").alias("week", "actual_units")
    ).select(
        "product_code",
        date_add(lit(cutoff), col("week") * 7).alias("week_start"),
        "last_week_units",
        "actual_units",
        greatest("prediction", lit(0.0)).alias("forecast_units"),
    )


def _build_demand_examples(
    orders: DataFrame, items: DataFrame, erp_products: DataFrame, cutoff: date
) -> DataFrame:
    """Build one example per cutoff and product with sales before that cutoff.

    Rates are per observed week, so they stay accurate for short histories and their shorter
    horizons.
    """
    days_before = period_index(cutoff, "ordered_at", 1)
    weekly_sales = materialize(
        get_sales_lines(orders.filter(is_dated_sale()), items.filter("quantity > 0"))
        .groupBy("product_code", period_index(cutoff, "ordered_at", 7).alias("period"))
        .agg(F.sum("quantity").alias("units"), F.max(days_before).alias("days_before"))
        .join(erp_products, "product_code", "left_semi")
    )

    def sum_units(min_age: int, max_age: int) -> Column:
        return coalesce_zero(
            F.sum(when(col("age").between(min_age, max_age), col("units")))
        )

    history = HistorySpan.of(weekly_sales, "product_code", "days_before")
    horizon = min(HORIZON_WEEKS, max(history.median_days // 14, 1))
    observed_weeks = greatest(history.days / 7 - col("periods_back"), lit(1.0))

    def sales_rate(weeks: int) -> Column:
        return (sum_units(1, weeks) / least(observed_weeks, lit(weeks))).alias(
            f"rate_{weeks}"
        )

    cutoff_offsets = [i * horizon for i in range(TRAINING_HORIZONS + 1)]
    examples = (
        expand_by_cutoff(weekly_sales, cutoff_offsets)
        .groupBy("product_code", "periods_back")
        .agg(
            F.max("age").alias("weeks_on_sale"),
            sum_units(1, 1).alias("last_week_units"),
            *map(sales_rate, RATE_WEEKS),
            (sum_units(1 - horizon, 0) / horizon).alias("next_rate"),
            array(*(sum_units(-week, -week) for week in range(HORIZON_WEEKS))).alias(
                "next_weeks"
            ),
        )
    )
    return materialize(examples.filter("weeks_on_sale > 0"))
