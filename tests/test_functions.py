"""Boundary tests for money, date, surrogate key and business rule functions."""

import hashlib
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import Calendar, add_months, seconds_between
from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.money import cents_to_dollars, rounded_percent, total
from tallyhouse.functions.rules import customer_lifecycle, customer_tier, stock_status
from tallyhouse.settings import Run
from tests.compare import create_df


def assert_expression_results(spark, schema, expression, cases):
    """Check ``expression`` against ``cases``, which maps each input row to its expected value."""
    results = create_df(spark, schema, cases).select(expression).collect()
    assert dict(zip(cases, (row[0] for row in results))) == cases


def test_cents_to_dollars_is_exact_beyond_double_precision(spark):
    cases = {
        (-1,): Decimal("-0.01"),
        (900719925474099301,): Decimal("9007199254740993.01"),
        (None,): None,
    }
    assert_expression_results(spark, "cents bigint", cents_to_dollars("cents"), cases)


def test_total_is_exact_up_to_max_amount(spark):
    amounts = [
        (Decimal("9999999999999999.99"),),
        (Decimal("0.01"),),
        (Decimal("-0.02"),),
        (None,),
    ]

    total_df = create_df(spark, "amount decimal(18,2)", amounts).agg(total("amount"))

    assert total_df.first()[0] == Decimal("9999999999999999.98")


def test_cents_to_dollars_rounds_half_away_from_zero(spark):
    cases = {(149,): 1, (250,): 3, (-250,): -3}
    assert_expression_results(
        spark, "cents bigint", cents_to_dollars("cents", precision=0), cases
    )


def test_percentages_round_half_away_from_zero(spark):
    cent = Decimal("0.01")
    cases = {
        (cent, Decimal("8.00")): Decimal("0.13"),
        (-cent, Decimal("8.00")): Decimal("-0.13"),
        (cent, Decimal("0.00")): None,
    }
    percent_expr = rounded_percent(col("part"), col("whole"))
    assert_expression_results(
        spark, "part decimal(18,2), whole decimal(18,2)", percent_expr, cases
    )


def test_single_column_surrogate_key_is_md5_of_value(spark):
    cases = {("Ñ-1",): hashlib.md5("Ñ-1".encode()).hexdigest()}
    assert_expression_results(spark, "code string", surrogate_key("code"), cases)


def test_surrogate_key_distinguishes_nulls_empty_strings_and_column_position(spark):
    df = create_df(
        spark, "a string, b string", [("x", None), (None, "x"), ("x", ""), ("", "x")]
    )
    assert df.select(surrogate_key("a", "b")).distinct().count() == 4


def test_customer_tier_lower_bounds_are_inclusive(spark):
    tiers = {"99.99": "low", "100": "medium", "999.99": "medium", "1000": "high"}
    cases = {(Decimal(value),): tier for value, tier in tiers.items()}
    assert_expression_results(
        spark, "value decimal(18,2)", customer_tier(col("value")), cases
    )


def test_customer_lifecycle_changes_at_midnight(spark):
    cases = {
        (True, datetime(2025, 4, 2)): "active",
        (True, datetime(2025, 4, 1, 23, 59)): "at_risk",
        (True, datetime(2024, 7, 1)): "at_risk",
        (True, datetime(2024, 6, 30, 23, 59)): "churned",
        (True, None): "churned",
        (False, None): "no_orders",
    }
    lifecycle_expr = customer_lifecycle(
        col("ordered"), col("last"), lit(date(2025, 7, 1))
    )
    assert_expression_results(
        spark, "ordered boolean, last timestamp_ntz", lifecycle_expr, cases
    )


def test_stock_status_defaults_to_in_stock_for_null_quantities(spark):
    cases = {
        (0, None): "out_of_stock",
        (5, 5): "low_stock",
        (6, 5): "in_stock",
        (1, None): "in_stock",
        (None, 5): "in_stock",
    }
    assert_expression_results(
        spark, "quantity_available bigint, reorder_point bigint", stock_status(), cases
    )


def test_durations_ignore_daylight_saving(spark):
    cases = {
        (datetime(2025, 3, 9), datetime(2025, 3, 10, microsecond=1)): 86_400.000001
    }
    seconds_expr = seconds_between(col("start"), col("end"))
    assert_expression_results(
        spark, "start timestamp_ntz, end timestamp_ntz", seconds_expr, cases
    )


def test_date_key_is_null_outside_calendar_range(spark):
    calendar = Calendar(date(2024, 1, 1), date(2024, 12, 31))
    cases = {
        (datetime(2023, 12, 31, 23, 59),): None,
        (datetime(2024, 12, 31, 23, 59),): date(2024, 12, 31),
        (datetime(2025, 1, 1),): None,
    }
    assert_expression_results(
        spark, "moment timestamp_ntz", calendar.key_of("moment"), cases
    )


def test_add_months_clamps_to_month_end():
    assert add_months(date(2024, 2, 29), 24) == date(2026, 2, 28)
    assert add_months(date(2025, 1, 31), -2) == date(2024, 11, 30)


def test_calendar_ends_two_years_minus_one_day_after_run_date():
    assert Run(datetime(2025, 7, 1)).calendar == Calendar(
        date(2020, 1, 1), date(2027, 6, 30)
    )


def test_run_config_rejects_timezone_aware_times_and_path_targets():
    with pytest.raises(ValueError, match="time zone"):
        Run(datetime(2025, 7, 1, tzinfo=UTC))
    with pytest.raises(ValueError, match="plain name"):
        Run(datetime(2025, 7, 1), target="../prod")
