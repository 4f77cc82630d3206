"""ML queries. Predictive models use an earlier cutoff so results can be compared with actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.staging import Staging
from tallyhouse.predictions.customers import PERIOD_DAYS, predict_churn, predict_spend
from tallyhouse.predictions.demand import HORIZON_WEEKS, forecast_demand
from tallyhouse.predictions.segments import cluster_customers
from tallyhouse.settings import DEFAULT_RUN, Run


def churn_prediction(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each buyer's churn probability (no order in the last 90 days) and actual outcome."""
    staging = Staging.of(spark, source)
    return predict_churn(staging.orders, staging.customers, run.days_ago(PERIOD_DAYS))


def customer_value_prediction(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each buyer's predicted and actual spend over the last 90 days."""
    staging = Staging.of(spark, source)
    return predict_spend(staging.orders, staging.customers, run.days_ago(PERIOD_DAYS))


def customer_clusters(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spend."""
    staging = Staging.of(spark, source)
    return cluster_customers(staging.orders, staging.customers, run.day)


def product_demand_forecast(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each product's forecast and actual units sold for the last four weeks."""
    staging = Staging.of(spark, source)
    cutoff = run.days_ago(7 * HORIZON_WEEKS)
    return forecast_demand(
        staging.orders, staging.order_items, staging.erp_products, cutoff
    )
