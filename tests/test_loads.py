"""Tests for incremental loads, snapshots and repairs across consecutive runs."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from tallyhouse.plans.build import Checking, build
from tallyhouse.plans.loads import load_order_fact
from tallyhouse.plans.repairs import (
    audit_order_drift,
    backfill_inventory,
    backfill_inventory_facts,
    repair_fact,
)
from tallyhouse.plans.selection import select_tables
from tallyhouse.plans.snapshots import CUSTOMER_SNAPSHOT, take_snapshot
from tallyhouse.settings import DEFAULT_RUN
from tallyhouse.storage.tables import TableUnavailableError
from tests.compare import assert_rows, list_data_files, collect_rows
from tests.feeds import write_feed_file, stock_key
from tests.plans import written_plans

NEXT_DAY_RUN = DEFAULT_RUN.on(date(2025, 7, 2))


def refresh_table(warehouse, name):
    warehouse.refresh(name)
    return warehouse.table(name)


def run_orders_merge(warehouse):
    table = warehouse.table("fct_orders")
    staging = warehouse.staging
    load_order_fact(table, staging, staging.customer_ids, warehouse.run)
    return table


def make_order(order_id, day, **columns):
    return {
        "id": order_id,
        "created_at": "2025-01-01",
        "updated_at": day,
        "loaded": day,
        **columns,
    }


def test_payments_load_from_watermark_unless_full_refresh(source, next_run):
    write_feed_file(
        source, "pay_payments", [{"id": 1, "status": "pending", "loaded": "2025-06-01"}]
    )
    refresh_table(next_run(), "stg_payments")
    row_at_watermark = {"id": 2, "status": "failed", "loaded": "2025-06-01"}
    write_feed_file(
        source, "pay_payments", [{"id": 1, "loaded": "2025-06-02"}, row_at_watermark]
    )

    table = refresh_table(next_run(), "stg_payments")
    assert_rows(table.read().select("payment_id", "payment_status"), [(1, None)])

    files_before = list_data_files(table.path)
    assert (
        list_data_files(refresh_table(next_run(), "stg_payments").path) == files_before
    )

    refresh_table(next_run(replace(DEFAULT_RUN, full_refresh=True)), "stg_payments")
    assert_rows(
        table.read().select("payment_id", "payment_status"), [(1, None), (2, "failed")]
    )


def test_incremental_load_into_empty_table(source, next_run):
    refresh_table(next_run(), "stg_invoices")
    write_feed_file(source, "pay_invoices", [{"id": 1}])

    assert refresh_table(next_run(), "stg_invoices").read().count() == 1


def test_merge_preserves_other_columns_and_timestamps_changed_rows(source, next_run):
    write_feed_file(
        source,
        "shop_orders",
        [make_order(n, "2025-06-01", status="open") for n in (1, 2)],
    )
    early_lines = [{"id": n, "order_id": 3, "loaded": "2024-01-01"} for n in (1, 2)]
    write_feed_file(source, "shop_order_line", early_lines)
    run_orders_merge(next_run())
    cancelled = make_order(2, "2025-06-02", status="cancelled", cancel_reason="fraud")
    write_feed_file(
        source, "shop_orders", [cancelled, make_order(3, "2025-06-02", status="open")]
    )
    write_feed_file(
        source, "shop_order_line", [{"id": 2, "order_id": 2, "loaded": "2025-06-02"}]
    )

    table = run_orders_merge(next_run(NEXT_DAY_RUN))

    columns = [
        "order_id",
        "order_status",
        "cancel_reason",
        "line_items_count",
        "_loaded_at",
    ]
    expected = [
        (1, "open", None, 0, DEFAULT_RUN.started_at),
        (2, "cancelled", None, 0, NEXT_DAY_RUN.started_at),
        (3, "open", None, 1, NEXT_DAY_RUN.started_at),
    ]
    assert_rows(table.read().select(*columns), expected)
    files_before = list_data_files(table.path)
    assert (
        list_data_files(run_orders_merge(next_run(NEXT_DAY_RUN)).path) == files_before
    )


def test_repair_fixes_drift_and_skips_unaffected_partitions(source, next_run):
    unchanged_order = make_order(1, "2025-06-01", created_at="2024-03-01")
    write_feed_file(
        source, "shop_orders", [unchanged_order, make_order(2, "2025-06-01")]
    )
    run_orders_merge(next_run())
    late_order = make_order(3, "2025-05-01", loaded="2025-06-02")
    write_feed_file(
        source, "shop_orders", [make_order(2, "2025-06-02", customer_id=9), late_order]
    )
    warehouse = next_run()
    table = run_orders_merge(warehouse)
    staging = warehouse.staging
    files_before = list_data_files(f"{table.path}/year_month=202403")

    drift = audit_order_drift(table.read(), staging.orders, staging.order_items)
    assert_rows(drift, [(2, "customer_id"), (3, "missing")])
    repaired = repair_fact(table, warehouse.compute("fct_orders"))

    assert_rows(repaired, [(date(2025, 1, 1), 1, 1)])
    assert collect_rows(table.read()) == collect_rows(warehouse.compute("fct_orders"))
    assert (
        files_before
        and list_data_files(f"{table.path}/year_month=202403") == files_before
    )


def test_daily_partitioning_requires_full_refresh_then_rewrites_only_changed_days(
    source, next_run
):
    created_dates = ["2025-01-01", "2025-01-02", None]
    orders = [
        make_order(n, "2025-06-01", created_at=day)
        for n, day in enumerate(created_dates)
    ]
    write_feed_file(source, "shop_orders", orders)
    monthly_files = list_data_files(run_orders_merge(next_run()).path)
    write_feed_file(source, "shop_orders", [make_order(0, "2025-06-02", status="open")])
    daily_run = replace(NEXT_DAY_RUN, daily_partitions=True)
    path = next_run().table("fct_orders").path

    with pytest.raises(ValueError, match="full refresh"):
        run_orders_merge(next_run(daily_run))
    assert list_data_files(path) == monthly_files

    daily_files = list_data_files(
        run_orders_merge(next_run(replace(daily_run, full_refresh=True))).path
    )
    write_feed_file(
        source, "shop_orders", [make_order(0, "2025-06-03", status="closed")]
    )
    run_orders_merge(next_run(daily_run))

    assert {file.parent.name for file in list_data_files(path) ^ daily_files} == {
        "year_month_day=20250101"
    }
    stored = next_run().read("fct_orders").select("order_id", "order_status")
    assert_rows(stored, [(0, "closed"), (1, None), (2, None)])


def test_recount_before_reload_window_requires_backfill(source, next_run):
    def make_inventory_rows(units, loaded, *days):
        return [
            {**stock_key(day), "quantity_on_hand": units, "loaded": loaded}
            for day in days
        ]

    old_day = date(2025, 6, 1)
    before_window = date(2025, 6, 27)
    in_window = date(2025, 6, 28)
    write_feed_file(
        source,
        "erp_inventory_snapshots",
        make_inventory_rows(5, "2025-06-29", old_day, before_window, in_window),
    )
    table = refresh_table(next_run(), "stg_inventory")
    files_before = list_data_files(f"{table.path}/snapshot_date={old_day}")
    write_feed_file(
        source,
        "erp_inventory_snapshots",
        make_inventory_rows(7, "2025-07-01", before_window, in_window),
    )

    def read_stored_units():
        return table.read().select("snapshot_date", "quantity_on_hand")

    refresh_table(next_run(), "stg_inventory")
    assert_rows(read_stored_units(), [(old_day, 5), (before_window, 5), (in_window, 7)])

    backfill_inventory(table, next_run().staging, date(2025, 7, 1))
    assert_rows(read_stored_units(), [(old_day, 5), (before_window, 7), (in_window, 7)])
    assert (
        files_before
        and list_data_files(f"{table.path}/snapshot_date={old_day}") == files_before
    )


def test_snapshot_never_rewrites_closed_versions(source, next_run):
    def update_and_snapshot(country, updated_at, loaded):
        version = {
            "id": 1,
            "country_code": country,
            "updated_at": updated_at,
            "loaded": loaded,
        }
        write_feed_file(source, "shop_customers", [version])
        warehouse = next_run()
        return take_snapshot(warehouse.feeds, warehouse.root, CUSTOMER_SNAPSHOT)

    january, march, may = (datetime(2025, month, 1) for month in (1, 3, 5))
    update_and_snapshot("MX", january, "2025-06-01")
    history = update_and_snapshot("US", march, "2025-06-02")
    closed_files = list_data_files(f"{history.path}/closed_in_run=2")
    initial_version_ids = collect_rows(history.read(), "version_id")

    update_and_snapshot("not later", march, "2025-06-03")
    update_and_snapshot("ES", may, "2025-06-04")

    expected = [("MX", january, march), ("US", march, may), ("ES", may, None)]
    assert_rows(
        history.read().select("country_code", "valid_from", "valid_to"), expected
    )
    assert (
        closed_files
        and list_data_files(f"{history.path}/closed_in_run=2") == closed_files
    )
    assert set(initial_version_ids) < set(collect_rows(history.read(), "version_id"))


def test_merge_loads_nothing_when_stored_orders_have_null_updated_at(source, next_run):
    write_feed_file(source, "shop_orders", [{"id": 1, "customer_id": 7}])
    run_orders_merge(next_run())
    write_feed_file(
        source,
        "shop_orders",
        [{"id": 1, "customer_id": 8, "loaded": "2025-06-01"}, {"id": 2}],
    )

    assert_rows(
        run_orders_merge(next_run()).read().select("order_id", "customer_id"), [(1, 7)]
    )


def test_backfill_applies_late_recount_to_both_facts_idempotently(source, next_run):
    inventory_row = {
        **stock_key("2025-06-01"),
        "quantity_on_hand": 5,
        "quantity_reserved": 0,
    }
    write_feed_file(source, "erp_inventory_snapshots", [inventory_row])
    build(next_run(), select_tables(["supply_chain"], upstream=True), Checking.SKIP)
    recount = {**inventory_row, "quantity_on_hand": 0, "loaded": "2025-06-30"}
    write_feed_file(source, "erp_inventory_snapshots", [recount])
    warehouse = next_run()

    assert backfill_inventory_facts(warehouse, date(2025, 6, 30)).count() == 2

    for name in select_tables(["supply_chain"]):
        assert_rows(warehouse.read(name).select("stock_status"), [("out_of_stock",)])
    backfilled_files = list_data_files(f"{warehouse.root}/prod_supply_chain")
    assert backfill_inventory_facts(warehouse, date(2025, 6, 30)).isEmpty()
    assert list_data_files(f"{warehouse.root}/prod_supply_chain") == backfilled_files


def test_backfill_shuffles_only_compared_columns(source, next_run):
    inventory_row = {
        **stock_key("2025-06-01"),
        "quantity_on_hand": 5,
        "quantity_reserved": 0,
    }
    write_feed_file(source, "erp_inventory_snapshots", [inventory_row])
    build(next_run(), select_tables(["supply_chain"], upstream=True), Checking.SKIP)
    recount = {**inventory_row, "quantity_on_hand": 0, "loaded": "2025-06-30"}
    write_feed_file(source, "erp_inventory_snapshots", [recount])

    with written_plans() as plans:
        backfill_inventory_facts(next_run(), date(2025, 6, 30))

    join_subplans = [
        plan.partition("FullOuter")[2] for plan in plans if "FullOuter" in plan
    ]
    assert len(join_subplans) == 2
    assert not any(
        "Join" in subplan or "struct(" in subplan for subplan in join_subplans
    )
    assert (
        sum("Window" in plan and "_batch_loaded_at" not in plan for plan in plans) == 1
    )


def test_backfill_handles_duplicates_null_keys_and_null_measures(source, next_run):
    null_measures_row = stock_key("2025-06-01")
    null_key_row = stock_key("2025-06-02", None)
    write_feed_file(
        source,
        "erp_inventory_snapshots",
        [null_measures_row, null_measures_row, null_key_row],
    )
    build(next_run(), select_tables(["supply_chain"], upstream=True), Checking.SKIP)
    late_rows = [
        {**null_measures_row, "reorder_quantity": 9},
        stock_key("2025-06-02"),
        stock_key("2025-06-02"),
    ]
    write_feed_file(
        source,
        "erp_inventory_snapshots",
        [{**row, "loaded": "2025-06-30"} for row in late_rows],
    )
    warehouse = next_run()

    changes = backfill_inventory_facts(warehouse, date(2025, 6, 30))

    fact_tables = "fct_inventory_history", "fct_inventory_snapshots"
    common_changes = [("A", 2, "added"), (None, 2, "added"), (None, 2, "removed")]
    assert_rows(
        changes.selectExpr(
            "table_name", "product_code", "day(snapshot_date) AS day", "change"
        ),
        [
            (fact_tables[1], "A", 1, "removed"),
            *((name, *row) for name in fact_tables for row in common_changes),
        ],
    )
    assert_rows(
        warehouse.read(fact_tables[0]).select("reorder_quantity"),
        [(9,), (None,), (None,)],
    )


def test_backfill_does_not_create_missing_staging_table(clean_source, next_run):
    with pytest.raises(TableUnavailableError):
        backfill_inventory_facts(next_run(), date(2025, 6, 1))

    assert not next_run().table("stg_inventory").exists()
