"""Tests for error-prone business rules, using small inputs and hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

from tallyhouse.functions.dates import Calendar
from tallyhouse.models.dimensions import dim_date
from tallyhouse.queries import marts, reports, staging
from tests.compare import assert_rows
from tests.feeds import write_feed_file, stock_key


def make_rows_with_ids(rows, **defaults):
    return [
        {"id": row_id, **defaults, **row} for row_id, row in enumerate(rows, start=1)
    ]


def month(month_number):
    return date(2025, month_number, 1)


def june_date(day):
    return date(2025, 6, day)


def make_stock_row(day, units, **overrides):
    return {
        **stock_key(june_date(day)),
        "quantity_on_hand": units,
        "quantity_reserved": 0,
        **overrides,
    }


def test_dim_date_uses_iso_weeks_and_numbers_weekdays_from_sunday(spark):
    dates_df = dim_date(spark, Calendar(date(2021, 1, 1), date(2021, 1, 4)))

    assert_rows(
        dates_df.select(
            "day_name", "day_of_week", "is_weekend", "week_of_year", "year_quarter"
        ),
        [
            ("Friday", 5, False, 53, 202101),
            ("Saturday", 6, True, 53, 202101),
            ("Sunday", 0, True, 53, 202101),
            ("Monday", 1, False, 1, 202101),
        ],
    )


def test_full_name_is_null_when_first_name_is_null_but_not_when_empty(spark, source):
    # These customer records are synthetic.
    customers = [
        {"email": " ÉVA@Example.com", "first_name": " Éva ", "last_name": "Paz "},
        {"first_name": "", "last_name": "Paz"},
        {"last_name": "Paz"},
    ]
    write_feed_file(source, "shop_customers", make_rows_with_ids(customers))

    staged_df = staging.stg_customers(spark, source).select("email", "full_name")

    assert_rows(
        staged_df, [(" éva@example.com", "Éva  Paz"), (None, "Paz"), (None, None)]
    )


def test_daily_revenue_counts_each_order_once_and_filters_cancelled_case_sensitively(
    spark, source
):
    orders = [{"status": status} for status in ("open", "Cancelled", "cancelled", None)]
    write_feed_file(
        source,
        "shop_orders",
        make_rows_with_ids(orders, total_price="10", created_at="2025-06-01"),
    )
    write_feed_file(
        source,
        "shop_order_line",
        make_rows_with_ids([{"quantity": 2}, {"quantity": 3}], order_id=1),
    )

    expected = (june_date(1), 2, 0, 20, None, None, 5, 10.0)
    assert_rows(marts.revenue_daily(spark, source), [expected])


def test_duplicate_product_listing_fans_out_dimension_but_not_inventory_fact(
    spark, source
):
    write_feed_file(
        source,
        "erp_products",
        [{"product_code": "A", "unit_cost": "1", "unit_price": "3"}],
    )
    write_feed_file(
        source,
        "shop_products",
        make_rows_with_ids([{"handle": "A"}, {"handle": "A"}, {"handle": "a"}]),
    )
    write_feed_file(
        source, "erp_inventory_snapshots", [make_stock_row(1, 5), make_stock_row(2, 7)]
    )

    products_df = marts.dim_products(spark, source).select(
        "shop_product_id", "margin_pct"
    )

    assert_rows(products_df, [(1, Decimal("66.67")), (2, Decimal("66.67"))])
    assert_rows(
        marts.fct_inventory_snapshots(spark, source).select("quantity_on_hand"), [(7,)]
    )


def test_cohort_value_carries_forward_through_month_without_orders(spark, source):
    purchases = [
        (1, "2025-01-31"),
        (2, "2025-01-01"),
        (1, "2025-03-01"),
        (99, "2025-05-01"),
    ]
    orders = [
        {"customer_id": customer_id, "created_at": order_date}
        for customer_id, order_date in purchases
    ]
    write_feed_file(
        source,
        "shop_orders",
        make_rows_with_ids(orders, status="closed", total_price="10"),
    )
    write_feed_file(source, "shop_customers", [{"id": 1}, {"id": 2}])

    cohorts_df = reports.cohort_retention_value(spark, source)

    expected = [(0, 1.0, 10.0), (1, 0.0, 10.0), (2, 0.5, 15.0)]
    assert_rows(
        cohorts_df.select("months_since", "retention", "value_per_customer"), expected
    )


def test_paused_subscription_is_classified_as_lost_then_resumed(spark, source):
    cents_by_month = {1: 1000, 2: 1500, 5: 1500, 6: 500}
    invoices = [
        {"period_start": str(month(n)), "amount_due": cents}
        for n, cents in cents_by_month.items()
    ]
    write_feed_file(
        source,
        "pay_invoices",
        make_rows_with_ids(invoices, subscription_id=1, status="paid"),
    )

    movements_df = reports.subscription_revenue_movements(spark, source)

    assert_rows(
        movements_df.select("month_start", "movement", "billed_change"),
        [
            (month(1), "new", 10),
            (month(2), "expanded", 5),
            (month(3), "lost", -15),
            (month(5), "resumed", 15),
            (month(6), "contracted", -10),
        ],
    )


def test_matching_charge_within_fifteen_minutes_is_flagged_as_duplicate(spark, source):
    charges = [
        {"created": "2025-06-01 23:55"},
        {"created": "2025-06-02 00:10", "amount_refunded": 400},
        {"created": "2025-06-02 00:11", "status": "failed"},
        {"created": "2025-06-02 00:12", "amount": 999},
        {"created": "2025-06-02 00:25:01"},
    ]
    payments = make_rows_with_ids(
        charges, customer_id=1, amount=1000, status="succeeded"
    )
    write_feed_file(source, "pay_payments", payments)

    expected = (2, 1, None, 10, datetime(2025, 6, 2, 0, 10), 1, 900, 6)
    assert_rows(reports.duplicate_charges(spark, source), [expected])


def test_stockout_ends_only_on_snapshot_with_positive_quantity(spark, source):
    units_by_day = {1: 0, 2: None, 5: -1, 6: 4, 7: 0}
    write_feed_file(
        source,
        "erp_inventory_snapshots",
        [make_stock_row(*item) for item in units_by_day.items()],
    )

    assert_rows(
        reports.stockout_episodes(spark, source).drop("warehouse_id", "product_code"),
        [
            (june_date(1), june_date(5), 2, 5, june_date(6)),
            (june_date(7), june_date(7), 1, 1, None),
        ],
    )


def test_inventory_valuation_forward_fills_missing_days(spark, source):
    snapshots = [
        make_stock_row(1, 5),
        make_stock_row(4, 2),
        make_stock_row(2, 10, product_code="B"),
    ]
    write_feed_file(source, "erp_inventory_snapshots", snapshots)

    valuation_df = reports.inventory_valuation_daily(spark, source)

    assert_rows(
        valuation_df.select(
            "stock_date", "products", "carried_products", "quantity_on_hand"
        ),
        [
            (june_date(1), 1, 0, 5),
            (june_date(2), 2, 1, 15),
            (june_date(3), 2, 2, 15),
            (june_date(4), 2, 1, 12),
        ],
    )


def test_transfers_fill_largest_shortfall_first_and_keep_source_warehouses_in_stock(
    spark, source
):
    units_by_warehouse = {1: 16, 2: 9, 3: 6, 4: -2, 5: 0}
    snapshots = [
        make_stock_row(1, units, warehouse_id=warehouse_id, reorder_point=5)
        for warehouse_id, units in units_by_warehouse.items()
    ]
    write_feed_file(source, "erp_inventory_snapshots", snapshots)

    expected = [("A", 1, 4, 8), ("A", 1, 5, 2), ("A", 2, 5, 3)]
    assert_rows(reports.stock_transfers(spark, source), expected)
