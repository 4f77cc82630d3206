"""Tests for the physical plan properties that jobs need to scale to large, skewed data."""

import re

import pytest
from pyspark.sql.functions import col

from tallyhouse.models.facts import fct_orders, fct_payments
from tallyhouse.models.intermediate import revenue_daily
from tallyhouse.models.staging import Staging
from tallyhouse.reports.products import price_as_of
from tallyhouse.reports.revenue import revenue_by_historic_country, revenue_by_segment
from tallyhouse.settings import DEFAULT_RUN
from tests.plans import get_final_plan

# Simulate large tables on the sample data: disable broadcast joins and lower the skew thresholds.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 48,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}
SKEWED_JOINS = {
    "fct_orders": lambda s: fct_orders(
        s.orders, s.order_items, s.customer_ids, DEFAULT_RUN
    ),
    "fct_payments": lambda s: fct_payments(
        s.payments, s.invoices, s.customer_ids, DEFAULT_RUN
    ),
    "by_segment": lambda s: revenue_by_segment(
        s.orders, s.customers, s.pay_customers, s.payments
    ),
    "by_country": lambda s: revenue_by_historic_country(s.orders, s.customer_versions),
    "price_as_of": lambda s: price_as_of(s.orders, s.order_items, s.product_versions),
}


@pytest.mark.parametrize("name", SKEWED_JOINS)
def test_aqe_splits_skewed_customer_and_product_partitions(
    spark, configure, large_sample_feeds, name
):
    configure(LARGE_DATA_CONF)

    plan = get_final_plan(SKEWED_JOINS[name](Staging.of(spark, large_sample_feeds)))

    assert "skew=true" in plan
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_partial_deduplication_runs_before_shuffle(spark, sample_feeds):
    plan = get_final_plan(Staging.of(spark, sample_feeds).orders)

    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan
    )
    assert plan.count("Exchange") == 1


def test_daily_revenue_prunes_unused_order_line_columns(spark, sample_feeds):
    staging = Staging.of(spark, sample_feeds)

    plan = get_final_plan(revenue_daily(staging.orders, staging.order_items))

    assert "struct<id:bigint,order_id:bigint,quantity:bigint,_fivetran_synced:" in plan


def test_reload_window_filter_is_pushed_down_to_inventory_scan(spark, sample_feeds):
    inventory = Staging.of(spark, sample_feeds).inventory

    plan = get_final_plan(
        inventory.filter(col("snapshot_date") >= DEFAULT_RUN.reload_since)
    )

    assert "GreaterThanOrEqual(snapshot_date,2025-06-28)" in plan
