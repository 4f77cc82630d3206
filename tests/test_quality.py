"""Tests for data quality checks, failure reporting, source freshness and volume anomalies."""

import re
from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, xxhash64

from tallyhouse.plans.audit import store_failures
from tallyhouse.quality.checks import (
    AcceptedValues,
    Expression,
    NotNull,
    Recency,
    Relationships,
    Unique,
)
from tallyhouse.quality.failures import count_failures, flag_failed_rows
from tallyhouse.quality.freshness import source_freshness
from tallyhouse.quality.volume import feed_volume_anomalies
from tallyhouse.queries.checks import check_sources
from tallyhouse.sources.feeds import Feeds
from tests.compare import assert_rows, create_df
from tests.feeds import write_feed_file
from tests.plans import get_final_plan

NOW = datetime(2025, 7, 1, 6)
CHECKS = [
    NotNull("code"),
    Unique("code"),
    AcceptedValues("code", ("a", "")),
    Relationships("code", "parent", "key"),
    Expression("amount", "> 0"),
    Recency("seen_at", timedelta(days=1)),
]


def make_table_reader(spark, child_rows):
    schema = "id int, code string, amount int, seen_at timestamp_ntz"
    parent = create_df(spark, "key string", [("",), ("",), ("A",), (None,)])
    return {"child": create_df(spark, schema, child_rows), "parent": parent}.get


def dirty_reader(spark):
    one_day_ago = NOW - timedelta(days=1)
    rows = [
        ("a", 1, one_day_ago),
        ("a", 1, None),
        ("a", 0, None),
        ("A", None, None),
        ("", 1, None),
    ]
    null_code_rows = [(None, 1, None), (None, -1, None)]
    return make_table_reader(
        spark, [(row_id, *row) for row_id, row in enumerate([*rows, *null_code_rows])]
    )


def count_failures_by_check(read_table):
    counts = count_failures({"child": CHECKS}, read_table, NOW)
    return dict(counts.select("check_name", "failures").collect())


def test_nulls_fail_only_not_null_and_duplicate_value_counts_once(spark):
    assert count_failures_by_check(dirty_reader(spark)) == {
        "not_null": 2,
        "unique": 1,
        "accepted_values": 1,
        "relationships": 3,
        "expression": 2,
        "recency": 0,
    }


def test_empty_table_fails_only_recency(spark):
    expected = {check.name: 0 for check in CHECKS} | {"recency": 1}

    assert count_failures_by_check(make_table_reader(spark, [])) == expected


def test_rows_are_flagged_with_all_failed_checks(spark):
    flagged = flag_failed_rows("child", CHECKS, dirty_reader(spark), NOW).orderBy("id")

    assert [set(row.failed_checks) for row in flagged.collect()] == [
        {"code.unique", "code.relationships"},
        {"code.unique", "code.relationships"},
        {"code.unique", "code.relationships", "amount.expression"},
        {"code.accepted_values"},
        set(),
        {"code.not_null"},
        {"code.not_null", "amount.expression"},
    ]


def test_store_failures_writes_full_rows_and_clears_corrected_rows(
    spark, source, next_run
):
    write_feed_file(
        source, "shop_orders", [{"id": 1, "status": "Open", "total_price": "5.00"}]
    )
    failures = store_failures(next_run(), "stg_orders")

    status_failures = spark.read.parquet(
        f"{failures.path}/failed_check=order_status.accepted_values"
    )
    assert status_failures.collect() == next_run().read("stg_orders").collect()

    write_feed_file(
        source, "shop_orders", [{"id": 1, "status": "open", "loaded": "2025-02-01"}]
    )
    assert store_failures(next_run(), "stg_orders").read().isEmpty()


def test_feed_is_stale_only_past_its_source_system_thresholds(spark, source):
    cases = {
        "shop_orders": (timedelta(hours=12), "pass"),
        "shop_customers": (timedelta(hours=12, microseconds=1), "warn"),
        "pay_payments": (timedelta(hours=24), "warn"),
        "pay_invoices": (timedelta(hours=25), "error"),
        "erp_products": (timedelta(hours=26), "pass"),
        "erp_suppliers": (timedelta(hours=-1), "pass"),
    }
    for name, (age, _) in cases.items():
        write_feed_file(source, name, [{"loaded": NOW - age}])

    report = source_freshness(Feeds(spark, source), NOW)

    for name, status in report.select("table_name", "status").collect():
        assert status == (cases[name][1] if name in cases else "error"), name


def test_volume_anomalies_use_same_weekday_baseline(spark, source):
    days = [date(2025, 5, 1) + timedelta(days=offset) for offset in range(61)]
    volumes = {day: 400 if day.weekday() >= 5 else 100 for day in days}
    volumes |= {date(2025, 6, 24): 0, date(2025, 6, 25): 40, date(2025, 6, 26): 250}
    rows = [
        {"loaded": day.isoformat()}
        for day, count in volumes.items()
        for _ in range(count)
    ]
    write_feed_file(source, "shop_orders", rows)

    assert_rows(
        feed_volume_anomalies(Feeds(spark, source), NOW.date()),
        [
            ("shop_orders", date(2025, 6, 24), "missing", 0, 100),
            ("shop_orders", date(2025, 6, 25), "low", 40, 100),
            ("shop_orders", date(2025, 6, 26), "high", 250, 100),
        ],
    )


def test_detects_every_outage_day_regardless_of_duration(spark, source):
    days = [date(2025, 4, 10) + timedelta(days=offset) for offset in range(82)]
    temporary_outage = [*days[21:42], days[56]]
    incidental_gap = [days[15]]
    ongoing_outage = days[30:]
    for feed, rows_per_day, missing_days in (
        ("shop_orders", 50, temporary_outage),
        ("erp_suppliers", 2, ongoing_outage),
    ):
        missing_days = missing_days + incidental_gap * (rows_per_day == 2)
        write_feed_file(
            source,
            feed,
            [{"loaded": str(day)} for day in days if day not in missing_days]
            * rows_per_day,
        )

    assert_rows(
        feed_volume_anomalies(Feeds(spark, source), NOW.date()),
        [("shop_orders", day, "missing", 0, 50) for day in temporary_outage]
        + [("erp_suppliers", day, "missing", 0, 2) for day in ongoing_outage],
    )


def test_check_on_missing_column_raises(next_run):
    with pytest.raises(AnalysisException, match="total_units"):
        count_failures({"fct_orders": [NotNull("total_units")]}, next_run().header, NOW)


def test_regular_gaps_in_sparse_feed_are_not_outages(spark, source):
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(0, 181, 20)]
    write_feed_file(source, "erp_suppliers", [{"loaded": str(day)} for day in days])

    assert feed_volume_anomalies(Feeds(spark, source), NOW.date()).isEmpty()


def test_large_source_checks_scale_partitions_despite_low_shuffle_setting(
    spark, source
):
    session = spark.newSession()
    path = f"{source}/pay_customers.parquet"
    session.conf.set("spark.sql.shuffle.partitions", 1)
    null_columns = {
        name: lit(None).cast(dtype) for name, dtype in spark.read.parquet(path).dtypes
    }
    customers = spark.range(2_000_000).withColumns(
        null_columns | {"id": xxhash64("id")}
    )
    customers.write.mode("append").parquet(path)
    plans = []

    def count_and_explain(*args):
        counts = count_failures(*args)
        plans.append(get_final_plan(counts))
        return counts

    with patch("tallyhouse.queries.checks.count_failures", count_and_explain):
        assert [row.passed for row in check_sources(session, source).collect()] == [
            True
        ] * 30

    partition_match = re.search(
        r"hashpartitioning\(number#\d+, value#\d+, (\d+)\)", plans[0]
    )
    assert int(partition_match[1]) >= 4
