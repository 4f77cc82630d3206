"""End-to-end CLI tests covering arguments, output tables and exit codes."""

import pytest

from tallyhouse import cli
from tests.compare import assert_rows
from tests.feeds import write_feed_file, stock_key


@pytest.fixture
def tallyhouse(spark, clean_source, tmp_path, monkeypatch):
    """Provide a CLI runner that uses the test feeds and warehouse and returns the exit code."""
    monkeypatch.setattr(cli, "create_session", spark.newSession)

    def run_command(command, *args, at="2025-07-01T06:00"):
        root_args = (
            []
            if command in ("freshness", "query")
            else ["--root", str(tmp_path / "tables")]
        )
        return cli.main(
            [command, *args, "--source", clean_source, "--run-at", at, *root_args]
        )

    return run_command


def test_list_shows_tables_with_their_parents(capsys):
    assert cli.main(["list", "--select", "dim_products", "--upstream"]) == 0

    last_line = capsys.readouterr().out.splitlines()[-1]
    assert last_line.split() == ["dim_products", "stg_erp_products,", "stg_products"]


def test_exit_code_reflects_failed_checks(tallyhouse, clean_source, tmp_path, capsys):
    write_feed_file(clean_source, "erp_suppliers", [{"supplier_id": 1}])
    select_args = ("--select", "stg_suppliers")

    assert tallyhouse("build", *select_args) == 0
    assert "failed supplier_id.unique (1)" in capsys.readouterr().out
    assert tallyhouse("build", *select_args, "--checks", "gate") == 1
    assert tallyhouse("check", *select_args, "--waive", "*.unique") == 0
    assert tallyhouse("check", *select_args, "--store-failures") == 1
    assert (tmp_path / "tables/prod_audit/stg_suppliers_failures").exists()


def test_freshness_fails_when_feed_exceeds_error_threshold(tallyhouse):
    assert tallyhouse("freshness") == 0
    assert tallyhouse("freshness", at="2025-07-02T00:01") == 1


def test_tables_can_be_repaired_and_queried(
    spark, tallyhouse, clean_source, tmp_path, capsys
):
    assert tallyhouse("build", "--checks", "skip") == 0
    write_feed_file(clean_source, "shop_orders", [{"id": 2, "total_price": "5.00"}])
    inventory_update = {
        **stock_key("2025-06-01"),
        "quantity_on_hand": 3,
        "loaded": "2025-07-01 05:00",
    }
    write_feed_file(clean_source, "erp_inventory_snapshots", [inventory_update])

    assert tallyhouse("drift") == 0
    assert "missing" in capsys.readouterr().out
    assert tallyhouse("repair", "fct_orders") == 0
    assert tallyhouse("backfill", "--since", "2025-07-01T04:00") == 0

    totals_sql = (
        "SELECT sum(total_price) AS total FROM prod_analytics__fct_orders "
        "UNION ALL SELECT sum(quantity_on_hand) FROM prod_staging__stg_inventory"
    )
    assert tallyhouse("sql", totals_sql, "--output", str(tmp_path / "totals")) == 0
    assert_rows(spark.read.parquet(str(tmp_path / "totals")), [(25,), (12,)])


def test_query_runs_as_of_given_time(spark, tallyhouse, tmp_path):
    output_path = str(tmp_path / "customers")

    assert (
        tallyhouse("query", "dim_customers", "--output", output_path, at="2026-01-01")
        == 0
    )

    assert_rows(
        spark.read.parquet(output_path).select("customer_lifecycle"), [("at_risk",)]
    )


def test_snapshots_are_shared_across_targets_and_streams_are_per_target(
    tallyhouse, tmp_path
):
    assert tallyhouse("snapshot", "--target", "dev") == 0
    assert tallyhouse("stream", "payments", "--target", "dev") == 0
    assert tallyhouse("sql", "SELECT * FROM snapshots__scd_products") == 0

    assert {path.name for path in (tmp_path / "tables").iterdir()} == {
        "snapshots",
        "dev_streams",
    }
