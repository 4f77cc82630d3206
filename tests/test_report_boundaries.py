"""Boundary condition tests for each report, with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.queries import reports
from tallyhouse.reports.purchasing import select_best_offers, reorder_plan
from tests.compare import assert_rows, create_df
from tests.feeds import write_feed_file
from tests.test_worked_examples import june_date, month, make_rows_with_ids

BASE_SALE = {"status": "closed", "created_at": "2025-06-01"}


def test_customer_is_active_for_exactly_ninety_days(spark, source):
    write_feed_file(
        source,
        "shop_customers",
        make_rows_with_ids([{}, {}, {"created_at": "2025-06-01"}]),
    )
    times = ["2025-04-02", "2025-04-01 23:59:59", "2025-07-01"]
    orders = [
        {"customer_id": n, "created_at": time} for n, time in enumerate(times, start=1)
    ]
    write_feed_file(source, "shop_orders", make_rows_with_ids(orders))

    transitions = (
        reports.lifecycle_transitions(spark, source)
        .where("as_of = '2025-07-01'")
        .drop("as_of")
    )

    assert_rows(
        transitions,
        [("active", "active", 1), ("active", "at_risk", 1), ("new", "no_orders", 1)],
    )


def test_tied_spend_gets_same_rfm_score(spark, source):
    write_feed_file(source, "shop_customers", make_rows_with_ids([{}] * 5))
    orders = [
        {"customer_id": n, "total_price": price}
        for n, price in enumerate("12229", start=1)
    ]
    write_feed_file(source, "shop_orders", make_rows_with_ids(orders, **BASE_SALE))

    scores = reports.customer_rfm_scores(spark, source).select(
        "recency_score", "monetary_score"
    )

    assert_rows(scores, [(1, 1), (1, 2), (1, 2), (1, 2), (1, 5)])


def test_rolling_sums_drop_sale_at_window_boundary(spark, source):
    write_feed_file(
        source, "shop_orders", make_rows_with_ids([{"total_price": "5"}], **BASE_SALE)
    )

    trend = reports.revenue_trend(spark, source).drop("orders_count", "net_revenue")

    boundary_days = trend.where(
        trend.date_day.isin(june_date(7), june_date(8), june_date(29), month(7))
    ).drop("date_day")
    assert_rows(boundary_days, [(5, 5, 5, 0), (0, 5, 5, 0), (0, 0, 5, 0), (0, 0, 0, 0)])


def test_tier_lower_bounds_are_inclusive(spark, source):
    write_feed_file(source, "pay_customers", make_rows_with_ids([{}] * 3))
    payments = [
        {"customer_id": n, "amount": a}
        for n, a in enumerate([99_99, 100_00, 1000_00], 1)
    ]
    write_feed_file(
        source, "pay_payments", make_rows_with_ids(payments, status="succeeded")
    )
    write_feed_file(
        source,
        "shop_orders",
        make_rows_with_ids([{"customer_id": n} for n in (1, 2, 3, 4)], **BASE_SALE),
    )

    daily_revenue = reports.revenue_by_segment(spark, source).where("grain = 'day'")

    tiers = ("low", "medium", "high", "unknown")
    assert_rows(
        daily_revenue, [("day", june_date(1), tier, None, 1, 1, 0, 0) for tier in tiers]
    )


def test_revenue_status_match_is_case_sensitive(spark, source):
    write_feed_file(
        source,
        "shop_orders",
        make_rows_with_ids([{}, {"status": "Closed"}], total_price="7", **BASE_SALE),
    )

    assert_rows(
        reports.orders_by_status(spark, source),
        [
            (june_date(1), "closed", None, "Completed", None, 1, 7, 7, 0, False),
            (june_date(1), "Closed", None, None, None, 1, 7, 0, 0, False),
        ],
    )


def test_products_with_zero_price_or_null_cost_have_no_margin(spark, source):
    products = [
        ("a", "10", "15"),
        ("b", "10", "10"),
        ("c", "0", "1"),
        ("d", "10", None),
    ]
    columns = "product_code", "unit_price", "unit_cost"
    write_feed_file(
        source, "erp_products", [dict(zip(columns, row)) for row in products]
    )

    assert_rows(
        reports.margin_by_category(spark, source),
        [
            (level, None, None, 4, 2, 1, -2.5, -25)
            for level in ("brand", "category", "total")
        ],
    )


def test_abc_classes_change_at_exactly_eighty_and_ninety_five_percent(spark, source):
    write_feed_file(source, "shop_orders", make_rows_with_ids([BASE_SALE]))
    write_feed_file(source, "erp_products", [{"product_code": code} for code in "xyz"])
    lines = [{"sku": code, "price": price} for code, price in zip("xyz", (80, 15, 5))]
    write_feed_file(
        source,
        "shop_order_line",
        make_rows_with_ids(lines, order_id=1, quantity=1, total_discount=0),
    )

    classes = reports.product_abc_classes(spark, source).select(
        "product_code", "abc_class"
    )

    assert_rows(classes, zip("xyz", "ABC"))


def test_unit_cost_is_effective_from_update_timestamp(spark, source):
    write_feed_file(
        source,
        "shop_orders",
        make_rows_with_ids([{}, {"created_at": "2025-06-02"}], **BASE_SALE),
    )
    product = {"product_code": "x", "unit_cost": "4", "updated_date": "2025-06-02"}
    write_feed_file(source, "erp_products", [product])
    lines = make_rows_with_ids(
        [{"order_id": 1}, {"order_id": 2}], sku="x", quantity=1, price=10_00
    )
    write_feed_file(source, "shop_order_line", lines)

    assert_rows(
        reports.product_profitability(spark, source),
        [("x", june_date(1), 2, 20, 1, 4, 6)],
    )


def test_receivables_aging_uses_calendar_days(spark, source):
    due_dates = [
        "2025-07-01",
        "2025-06-01",
        "2025-05-31 23:59",
        "2025-04-02",
        "2025-04-01",
    ]
    invoices = [
        {"due_date": day, "amount_remaining": 100 * n}
        for n, day in enumerate(due_dates, 1)
    ]
    write_feed_file(source, "pay_invoices", make_rows_with_ids(invoices, status="open"))

    assert_rows(
        reports.receivables_aging(spark, source),
        [(None, None, 5, 15, 1, 2, 3, 4, 5, 91)],
    )


def test_order_reconciliation_flags_one_cent_mismatch(spark, source):
    write_feed_file(
        source, "shop_orders", make_rows_with_ids([{}] * 4, total_line_items_price="1")
    )
    lines = [
        {"order_id": n, "price": p} for n, p in [(1, 100), (2, 99), (3, None), (9, 100)]
    ]
    write_feed_file(source, "shop_order_line", make_rows_with_ids(lines, quantity=1))

    issues = reports.reconcile_order_totals(spark, source).select("order_id", "issue")

    assert_rows(
        issues, [(2, "mismatch"), (3, "null_amount"), (4, "no_lines"), (9, "no_order")]
    )


def test_invoice_reconciliation_counts_refunded_payment_as_collected(spark, source):
    write_feed_file(
        source,
        "pay_invoices",
        make_rows_with_ids([{}, {}, {"amount_paid": None}], amount_paid=100),
    )
    statuses = enumerate(["refunded", "failed", "succeeded", "succeeded"], start=1)
    payments = [{"invoice_id": n, "status": status} for n, status in statuses]
    write_feed_file(source, "pay_payments", make_rows_with_ids(payments, amount=100))

    issues = reports.reconcile_invoice_payments(spark, source).select(
        "invoice_id", "issue"
    )

    assert_rows(
        issues, [(2, "under_collected"), (3, "over_collected"), (4, "unknown_invoice")]
    )


def test_payment_matches_orders_within_inclusive_one_day_lookback(spark, source):
    times = [
        "2025-05-31 23:59:59",
        "2025-06-01",
        "2025-06-02",
        "2025-06-02",
        "2025-06-02 00:01",
    ]
    orders = make_rows_with_ids(
        [{"created_at": time} for time in times], customer_id=1, total_price="5"
    )
    updated_order = {**orders[3], "total_price": "4", "loaded": "2025-06-09"}
    write_feed_file(source, "shop_orders", [*orders, updated_order])
    payment = {
        "customer_id": 1,
        "amount": 500,
        "status": "succeeded",
        "created": "2025-06-02",
    }
    write_feed_file(
        source,
        "pay_payments",
        make_rows_with_ids([{}, {"amount": 400}, {"created": None}], **payment),
    )

    matched_order = (4, datetime(2025, 6, 2), None, 2)
    assert_rows(
        reports.match_payments_to_orders(spark, source),
        [
            (1, 1, 5, 3, *matched_order),
            (2, 1, 4, 1, *matched_order),
            (3, 1, 5, 0, *[None] * 4),
        ],
    )


def test_reorder_plan_uses_cheapest_active_offer_and_allows_for_lead_time(spark):
    stock = [("short", 20, 0), ("minimum", 70, 0), ("idle", 5, 0), ("unoffered", 0, 0)]
    demand = [("short", 2.51), ("minimum", 2.5), ("unoffered", 1.0)]
    suppliers = [(1, 9, True), (2, 2, True), (3, 1, False)]
    offers = [
        (n, "short", Decimal(price), None, True)
        for n, price in [(1, 3), (2, 3), (3, 1)]
    ]
    offers += [(2, "minimum", Decimal(1), 50, True), (2, "idle", Decimal(1), 50, True)]
    terms_schema = (
        "purchase_price decimal(18,2), min_order_quantity long, is_active boolean"
    )

    plan = reorder_plan(
        create_df(
            spark, "product_code string, quantity_available long, units_28d long", stock
        ),
        create_df(spark, "product_code string, daily_demand double", demand),
        select_best_offers(
            create_df(
                spark, f"supplier_id long, product_code string, {terms_schema}", offers
            ),
            create_df(
                spark,
                "supplier_id long, lead_time_days int, is_active boolean",
                suppliers,
            ),
        ),
        june_date(1),
        cover_days=28,
    )

    assert_rows(
        plan.select("product_code", "days_of_cover", "supplier_id", *plan.columns[-3:]),
        [
            ("short", 7, 2, 56, 168, june_date(6)),
            ("minimum", 28, 2, 50, 50, june_date(27)),
            ("idle", None, 2, 0, 0, None),
            ("unoffered", 0, None, None, None, None),
        ],
    )


def test_planned_demand_approximates_recent_sales(spark, large_sample_feeds):
    plan = reports.reorder_plan(spark, large_sample_feeds).toPandas()

    forecast = plan.daily_demand.astype(float) * 28
    assert forecast.sum() == pytest.approx(plan.units_28d.sum(), rel=0.3)
    assert (forecast - plan.units_28d).abs().sum() < 0.6 * plan.units_28d.sum()
