"""End-to-end build tests: table selection, quality gates, targets and reruns."""

from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from tallyhouse.plans.audit import read_outcomes
from tallyhouse.plans.build import Checking, build
from tallyhouse.plans.catalog import MODELS
from tallyhouse.plans.drills import simulate_interrupted_build
from tallyhouse.plans.reporting import publish_reports
from tallyhouse.plans.selection import get_parents, select_tables
from tallyhouse.queries.builds import warehouse_gated_build
from tallyhouse.queries.plain_sql import load_sql
from tallyhouse.queries.workspace import open_warehouse
from tallyhouse.settings import DEFAULT_RUN
from tallyhouse.sources import feeds
from tallyhouse.sources.feeds import MissingColumnsError
from tallyhouse.storage.tables import TableUnavailableError
from tests.compare import assert_matches_sql, assert_rows, list_data_files, run_sql
from tests.feeds import write_feed_file
from tests.plans import get_final_plan

SUPPLY_CHAIN_TABLES = select_tables(["supply_chain"], upstream=True)
ZERO_PRICE_PRODUCT = {
    "product_code": "B",
    "unit_cost": "0",
    "unit_price": "0",
    "loaded": "2025-07-01",
}


def get_statuses(outcomes):
    return {outcome.table_name: outcome.status for outcome in outcomes}


def test_models_are_topologically_sorted():
    build_order = select_tables(sources=True)
    for name, model in MODELS.items():
        assert all(
            build_order.index(parent) < build_order.index(name)
            for parent in model.parents
        )


def test_selection_by_name_layer_tag_and_lineage():
    assert select_tables(["seeds"]) == ["ref_order_status", "ref_payment_status"]
    assert select_tables(["erp"]) == [
        "stg_erp_products",
        "stg_inventory",
        "stg_suppliers",
    ]
    assert select_tables(["stg_invoices"], downstream=True) == [
        "stg_invoices",
        "fct_payments",
    ]
    assert select_tables(["dim_products"], upstream=True, sources=True) == [
        "shop_products",
        "erp_products",
        "stg_products",
        "stg_erp_products",
        "dim_products",
    ]
    with pytest.raises(ValueError, match="fct_order"):
        select_tables(["fct_order"])


def test_clean_feeds_pass_all_quality_gates(spark, clean_source, next_run):
    warehouse = next_run()

    outcomes = build(warehouse, select_tables(sources=True), Checking.GATE)

    assert set(get_statuses(outcomes).values()) == {"passed"}
    assert sum(len(outcome.failures) for outcome in outcomes) == 126
    layers = {
        "prod_staging",
        "prod_seeds",
        "prod_analytics",
        "prod_supply_chain",
        "prod_audit",
    }
    assert {folder.name for folder in Path(warehouse.root).iterdir()} == layers
    assert_rows(
        spark.sql("SELECT unit_price FROM prod_staging__stg_order_items"), [(10,)]
    )


def test_gated_build_matches_reference_sql_checks(spark, hostile_feeds):
    suites = [
        "sources",
        "shop_staging",
        "pay_staging",
        "erp_staging",
        "dimensions",
        "core_facts",
    ]
    failed_checks = Counter(
        result["table_name"]
        for suite in [*suites, "inventory_fact"]
        for result in run_sql(load_sql(f"check_{suite}"), hostile_feeds)
        if not result["passed"]
    )
    expected = {}
    for name in select_tables(sources=True):
        if any(expected[parent] != ("passed", 0) for parent in get_parents(name)):
            expected[name] = ("skipped", 0)
        else:
            expected[name] = (
                "failed" if failed_checks[name] else "passed",
                failed_checks[name],
            )

    report_df = warehouse_gated_build(spark, hostile_feeds)

    assert {status for status, _ in expected.values()} == {
        "passed",
        "failed",
        "skipped",
    }
    assert_rows(
        report_df.select("table_name", "status", "checks_failed"),
        [(name, *outcome) for name, outcome in expected.items()],
    )


def test_failed_check_skips_only_downstream_tables_until_waived(clean_source, next_run):
    build(next_run(), SUPPLY_CHAIN_TABLES, Checking.GATE)
    write_feed_file(clean_source, "erp_products", [ZERO_PRICE_PRODUCT])
    warehouse = next_run(DEFAULT_RUN.on(date(2025, 7, 2)))

    assert get_statuses(build(warehouse, SUPPLY_CHAIN_TABLES, Checking.GATE)) == {
        "stg_products": "passed",
        "stg_erp_products": "failed",
        "stg_inventory": "passed",
        "dim_products": "skipped",
        "fct_inventory_snapshots": "skipped",
        "fct_inventory_history": "skipped",
    }
    assert_rows(warehouse.read("dim_products").select("product_code"), [("A",)])

    waiver_config = replace(
        DEFAULT_RUN.on(date(2025, 7, 3)), waived_checks=("stg_erp_*.expression",)
    )
    assert get_statuses(
        build(next_run(waiver_config), SUPPLY_CHAIN_TABLES, Checking.GATE)
    ) == {
        **dict.fromkeys(SUPPLY_CHAIN_TABLES, "passed"),
        "stg_erp_products": "warned",
    }
    assert_rows(warehouse.read("dim_products").select("product_code"), [("A",), ("B",)])

    audit_df = read_outcomes(warehouse).filter("table_name = 'stg_erp_products'")
    assert_rows(
        audit_df.selectExpr(
            "day(checked_at) d", "status", "failures['unit_cost.expression'] n"
        ),
        [(1, "passed", 0), (2, "failed", 1), (3, "warned", 1)],
    )


def test_report_mode_continues_after_failed_checks(clean_source, next_run):
    write_feed_file(clean_source, "erp_products", [ZERO_PRICE_PRODUCT])
    warehouse = next_run()

    statuses = get_statuses(build(warehouse, SUPPLY_CHAIN_TABLES, Checking.REPORT))

    assert statuses == {
        **dict.fromkeys(SUPPLY_CHAIN_TABLES, "passed"),
        "stg_erp_products": "failed",
    }
    assert warehouse.read("dim_products").count() == 2


def test_invalid_feed_schema_fails_build_after_independent_tables_finish(
    spark, source, next_run
):
    spark.range(1).write.mode("overwrite").parquet(f"{source}/erp_products.parquet")
    warehouse = next_run()

    with pytest.raises(MissingColumnsError):
        build(warehouse, SUPPLY_CHAIN_TABLES, Checking.SKIP, threads=1)

    assert warehouse.table("stg_inventory").exists()
    assert not warehouse.table("fct_inventory_snapshots").exists()


def test_dev_target_stages_only_recent_customers_and_is_isolated_from_prod(
    clean_source, next_run
):
    write_feed_file(
        clean_source, "shop_customers", [{"id": 2, "created_at": "2025-06-27 23:59"}]
    )
    tables = select_tables(["dim_customers"], upstream=True)
    prod = next_run()
    dev = next_run(replace(DEFAULT_RUN, target="dev"))
    build(prod, tables, Checking.SKIP)
    prod_files = list_data_files(prod.root)

    build(dev, tables, Checking.SKIP)

    assert_rows(dev.read("dim_customers").select("customer_id"), [(1,)])
    assert_rows(prod.read("dim_customers").select("customer_id"), [(1,), (2,)])
    assert prod_files < list_data_files(prod.root)


@pytest.mark.parametrize("stop_in", ["stg_payments", "dim_customers", "fct_payments"])
def test_rerun_after_interruption_does_not_lose_or_duplicate_rows(
    clean_source, next_run, stop_in
):
    tables = select_tables(["fct_payments"], upstream=True)
    build(next_run(), tables, Checking.SKIP)
    changes = [
        {"id": n, "status": "refunded", "loaded": "2025-07-01 05:00"} for n in (1, 2)
    ]
    write_feed_file(clean_source, "pay_payments", changes)

    simulate_interrupted_build(next_run(), tables, stop_in)
    with pytest.raises(TableUnavailableError):
        next_run().read(stop_in)
    build(next_run(), tables, Checking.SKIP)

    payments_df = next_run().read("fct_payments").select("payment_id", "payment_status")
    assert_rows(payments_df, [(1, "refunded"), (2, "refunded")])


def test_build_deduplicates_each_versioned_feed_once(clean_source, next_run):
    warehouse = next_run()

    with patch.object(feeds, "_current_rows", wraps=feeds._current_rows) as spy:
        build(warehouse)

    call_counts = Counter(
        call.args[0].name for call in spy.call_args_list if call.args[0].versioned
    )
    assert len(call_counts) == 7 and set(call_counts.values()) == {1}
    views = [warehouse.read(name) for name, model in MODELS.items() if model.is_view]
    assert not any("Window" in get_final_plan(view) for view in views)


def test_published_reports_match_reference_sql_on_feeds(spark, hostile_feeds, tmp_path):
    with pytest.raises(TableUnavailableError):
        publish_reports(spark, str(tmp_path), DEFAULT_RUN)
    build(
        open_warehouse(spark, hostile_feeds, DEFAULT_RUN, str(tmp_path)),
        checking=Checking.SKIP,
    )
    files_before_publish = list_data_files(tmp_path)

    reports = publish_reports(spark, str(tmp_path), DEFAULT_RUN)

    assert files_before_publish < list_data_files(tmp_path) and len(reports) == 4
    for name, table in reports.items():
        assert_matches_sql(table.read().collect(), load_sql(name), hostile_feeds)
