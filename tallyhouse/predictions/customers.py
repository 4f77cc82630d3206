"""Predict customer churn and spend over the next 90 days.

Both models train on the four periods before the cutoff. These span a year, so no single season
biases the baseline. With a short history the training periods are shorter, and predictions are
scaled up to 90 days.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, greatest, least, lit, log1p, when

from tallyhouse.functions.money import coalesce_zero, safe_divide, total, sum_or_zero
from tallyhouse.functions.rules import is_dated_sale, order_spend
from tallyhouse.predictions.backtest import (
    HistorySpan,
    period_index,
    predict_latest,
    expand_by_cutoff,
)
from tallyhouse.reports.customers import filter_known_customers
from tallyhouse.storage.scratch import materialize

PERIOD_DAYS = 90
PERIODS_PER_YEAR = 4
YEAR_DAYS = PERIODS_PER_YEAR * PERIOD_DAYS
# Keeps coefficients finite when features are collinear, as they are in a short history.
RIDGE_PENALTY = 1e-3
# Order count at which a customer's average order value and the global average get equal weight.
AVERAGE_PRIOR_ORDERS = 20


def predict_churn(orders: DataFrame, customers: DataFrame, cutoff: date) -> DataFrame:
    """Return each past buyer's churn probability and actual outcome.

    Churn means placing no order in the period starting at ``cutoff``.
    """
    churned = col("next_orders") == 0
    examples, exposure = _build_customer_examples(orders, customers, cutoff)
    predictions = predict_latest(
        examples,
        GeneralizedLinearRegression(family="binomial", regParam=RIDGE_PENALTY),
        _feature_columns(),
        label=churned,
        prior=exp(-col("prior_orders") / exposure),
    )
    return predictions.select(
        "customer_id",
        "prior_orders",
        "recency_days",
        churned.alias("churned"),
        F.pow("prediction", exposure).alias("churn_probability"),
    )


def predict_spend(orders: DataFrame, customers: DataFrame, cutoff: date) -> DataFrame:
    """Return each past buyer's predicted and actual spend for the period starting at ``cutoff``.

    A Poisson regression predicts the order count. This is multiplied by the customer's average
    order value, which is shrunk towards the global average when they have few orders.
    """
    examples, exposure = _build_customer_examples(orders, customers, cutoff)
    predictions = predict_latest(
        examples,
        GeneralizedLinearRegression(family="poisson", regParam=RIDGE_PENALTY),
        _feature_columns(),
        label=col("next_orders"),
        prior=col("prior_orders") / exposure,
    )
    global_avg_order_value = (
        examples.filter("periods_back = 0")
        .select(safe_divide(F.sum("prior_spend"), F.sum("prior_orders")))
        .scalar()
    )
    smoothed_order_value = safe_divide(
        col("prior_spend") + global_avg_order_value * AVERAGE_PRIOR_ORDERS,
        col("prior_orders") + AVERAGE_PRIOR_ORDERS,
    )
    return predictions.select(
        "customer_id",
        "recent_spend",
        col("next_spend").alias("actual_spend"),
        (col("prediction") * exposure * smoothed_order_value).alias("predicted_spend"),
    )


def _build_customer_examples(
    orders: DataFrame, customers: DataFrame, cutoff: date
) -> tuple[DataFrame, float]:
    """Build one example per cutoff and customer with a prior order, using one-day periods.

    Also returns the exposure: the ratio of the prediction horizon to the training period length.
    """
    daily_totals = (
        orders.filter(is_dated_sale())
        .groupBy("customer_id", period_index(cutoff, "created_at", 1).alias("period"))
        .agg(count("*").alias("orders"), total(order_spend()).alias("spend"))
    )
    customer_days = materialize(filter_known_customers(daily_totals, customers))
    history_span = HistorySpan.of(customer_days, "customer_id", "period")
    step_days = min(PERIOD_DAYS, max(history_span.median_days // 2, 1))

    age = col("age")
    periods_back = col("periods_back")
    in_label_window = age.between(
        1 - when(periods_back == 0, PERIOD_DAYS).otherwise(step_days), 0
    )
    is_recent = age.between(1, PERIOD_DAYS)

    def value_if(condition: Column, column: str) -> Column:
        return when(condition, col(column))

    examples = (
        expand_by_cutoff(
            customer_days, range(0, PERIODS_PER_YEAR * step_days + 1, step_days)
        )
        .groupBy("customer_id", "periods_back")
        .agg(
            F.sum(value_if(age > 0, "orders")).alias("prior_orders"),
            total(value_if(age > 0, "spend")).alias("prior_spend"),
            F.min(value_if(age > 0, "age")).cast("int").alias("recency_days"),
            F.max(age).alias("tenure_days"),
            coalesce_zero(F.sum(value_if(age.between(1, YEAR_DAYS), "orders"))).alias(
                "year_orders"
            ),
            coalesce_zero(F.sum(value_if(is_recent, "orders"))).alias("recent_orders"),
            sum_or_zero(value_if(is_recent, "spend")).alias("recent_spend"),
            coalesce_zero(F.sum(value_if(in_label_window, "orders"))).alias(
                "next_orders"
            ),
            sum_or_zero(value_if(in_label_window, "spend")).alias("next_spend"),
        )
        .withColumn("observed_days", greatest(history_span.days - periods_back, lit(1)))
    )
    return materialize(examples.filter("prior_orders > 0")), PERIOD_DAYS / step_days


def _feature_columns() -> list[Column]:
    def extrapolate_count(column: str, window_days: int) -> Column:
        """Scale a partially observed count to the full window, damped since short spans are noisy."""
        observed_days = least("observed_days", lit(window_days))
        return col(column) * (window_days + PERIOD_DAYS) / (observed_days + PERIOD_DAYS)

    windows = {
        "prior_orders": YEAR_DAYS,
        "year_orders": YEAR_DAYS,
        "recent_orders": PERIOD_DAYS,
    }
    counts = [
        extrapolate_count(column, window_days)
        for column, window_days in windows.items()
    ]
    return [log1p(feature) for feature in (*counts, "recency_days", "tenure_days")]
