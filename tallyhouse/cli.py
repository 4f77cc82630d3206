"""Build, check and query the retail warehouse."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from tallyhouse.plans.audit import (
    Outcome,
    check_tables,
    record_outcomes,
    store_failures,
)
from tallyhouse.plans.build import Checking, build
from tallyhouse.plans.repairs import (
    audit_order_drift,
    backfill_inventory_facts,
    repair_fact,
)
from tallyhouse.plans.reporting import build_history_report, publish_reports
from tallyhouse.plans.selection import LABELS, get_parents, select_tables
from tallyhouse.plans.snapshots import SNAPSHOTS, register_snapshot_views, take_snapshot
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.declared import CHECKS
from tallyhouse.quality.failures import CHECK_TASK_BYTES
from tallyhouse.quality.freshness import source_freshness
from tallyhouse.queries.index import QUERIES
from tallyhouse.session import (
    bounded_tasks,
    create_session,
    configure_shuffle_partitions,
)
from tallyhouse.settings import Run
from tallyhouse.sources.feeds import Feeds
from tallyhouse.streaming.customers import CustomerHistory
from tallyhouse.streaming.inventory import StockAlerts
from tallyhouse.streaming.orders import DailyRevenue, OrderTotals
from tallyhouse.streaming.payments import CurrentPayments, CustomerTiers

STREAM_JOBS = {
    "payments": CurrentPayments,
    "customer_tiers": CustomerTiers,
    "revenue_daily": DailyRevenue,
    "order_totals": OrderTotals,
    "customer_history": CustomerHistory,
    "stock_alerts": StockAlerts,
}
PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return args.command(args) or 0


def _build(args: Namespace) -> int:
    """Bring tables up to date and check them. A gated build exits with 1 after a failure."""
    checking = Checking(args.checks)
    outcomes = build(
        _create_warehouse(args), _get_selected_tables(args), checking, args.threads
    )
    if checking is not Checking.SKIP:
        _print_outcomes(outcomes)
    return _get_exit_code(outcomes) if checking is Checking.GATE else 0


def _check(args: Namespace) -> int:
    """Check the tables as they are stored. Exits with 1 if any check fails."""
    warehouse = _create_warehouse(args)
    with bounded_tasks(
        warehouse.spark, warehouse.feeds.largest_size(), CHECK_TASK_BYTES
    ):
        outcomes = check_tables(
            warehouse, [name for name in _get_selected_tables(args) if name in CHECKS]
        )
        record_outcomes(warehouse, outcomes)
        if args.store_failures:
            for outcome in outcomes:
                store_failures(warehouse, outcome.table_name)
    _print_outcomes(outcomes)
    return _get_exit_code(outcomes)


def _list(args: Namespace) -> None:
    """Show the selected tables in build order, with their parents."""
    for name in _get_selected_tables(args):
        print(f"{name:26}{', '.join(get_parents(name))}".rstrip())


def _snapshot(args: Namespace) -> None:
    """Add the current customers and products to their type 2 histories."""
    feeds = _create_feeds(args)
    for snapshot in SNAPSHOTS:
        print(take_snapshot(feeds, args.root, snapshot).path)


def _freshness(args: Namespace) -> int:
    """Show the age of each feed. Exits with 1 if one is past its error limit."""
    feeds = source_freshness(_create_feeds(args), args.run_at).collect()
    for feed in feeds:
        print(
            f"{feed.table_name:26}{feed.status:9}last loaded {feed.last_loaded_at or 'never'}"
        )
    return int(any(feed.status == "error" for feed in feeds))


def _backfill(args: Namespace) -> None:
    """Carry inventory loaded since a given time through staging into both inventory facts."""
    changes = backfill_inventory_facts(_create_warehouse(args), args.since)
    _write_or_preview(changes.orderBy("table_name", "snapshot_date"), args)


def _drift(args: Namespace) -> None:
    """Count the orders in which the stored order fact differs from a full refresh."""
    read = _create_warehouse(args).read
    issues = audit_order_drift(
        read("fct_orders"), read("stg_orders"), read("stg_order_items")
    )
    _write_or_preview(issues.groupBy("issue").count(), args)


def _repair(args: Namespace) -> None:
    """Rewrite the partitions in which a stored fact differs from a full refresh."""
    warehouse = _create_warehouse(args)
    repaired = repair_fact(warehouse.table(args.name), warehouse.compute(args.name))
    _write_or_preview(repaired.orderBy("month_start"), args)


def _sql(args: Namespace) -> None:
    """Run Spark SQL on the views <target>_<layer>__<model> and snapshots__<history>."""
    warehouse = _create_warehouse(args)
    warehouse.publish_all()
    register_snapshot_views(warehouse.spark, warehouse.root)
    _write_or_preview(warehouse.spark.sql(args.statement), args)


def _report(args: Namespace) -> None:
    """Publish the revenue, cohort, stock and margin reports from the stored tables."""
    published = publish_reports(
        create_session(), args.root, Run(args.run_at, args.target)
    )
    for table in published.values():
        print(table.path)


def _history(args: Namespace) -> None:
    """Show monthly moves in customers, products, prices and costs from the stored histories."""
    moves = build_history_report(
        create_session(), args.root, Run(args.run_at), args.months
    )
    _write_or_preview(moves.orderBy("table_name", "as_of", "group_name"), args)


def _query(args: Namespace) -> None:
    """Run a ready-made query on the feeds."""
    query = QUERIES[args.name]
    options = (
        {"run": _create_run(args)}
        if "run" in inspect.signature(query).parameters
        else {}
    )
    _write_or_preview(query(_create_feeds(args).spark, args.source, **options), args)


def _stream(args: Namespace) -> None:
    """Run a streaming job on the feed folders, resuming where it last stopped."""
    landing = _create_feeds(args)
    folder = f"{args.root}/{_create_run(args).schema('streams')}/{args.name}"
    job = STREAM_JOBS[args.name](landing.spark, folder)
    job.start(landing, args.every, args.files_per_batch).awaitTermination()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.set_defaults(
        full_refresh=False,
        daily_partitions=False,
        loaded_before=None,
        lookups=None,
        waive=(),
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *shared: Callable[[ArgumentParser], None]) -> Callable:
        sub = commands.add_parser(command.__name__.lstrip("_"), help=command.__doc__)
        sub.set_defaults(command=command)
        for add_options in shared:
            add_options(sub)
        return sub.add_argument

    option = add(
        _build, _warehouse_options, _selection_options, _waive_option, _partition_option
    )
    option("--full-refresh", action="store_true", help="rebuild the incremental tables")
    option(
        "--checks",
        choices=[mode.value for mode in Checking],
        default=Checking.REPORT.value,
    )
    option("--lookups", help="folder of the status lookups (default: beside the feeds)")
    option("--threads", type=int, default=8, help="tables to work on at once")

    option = add(_check, _warehouse_options, _selection_options, _waive_option)
    option("--store-failures", action="store_true", help="keep the failing rows")

    option = add(_backfill, _warehouse_options, _output_option)
    option(
        "--since", required=True, type=datetime.fromisoformat, help="earliest load time"
    )

    option = add(_repair, _warehouse_options, _output_option, _partition_option)
    option("name", choices=["fct_orders", "fct_payments"])

    option = add(_sql, _warehouse_options, _output_option)
    option("statement")

    option = add(_query, _run_options, _output_option)
    option("name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s")

    option = add(_stream, _run_options, _root_option)
    option("name", choices=STREAM_JOBS)
    option("--every", help='interval such as "5 minutes" (default: catch up and stop)')
    option(
        "--files-per-batch",
        type=int,
        help="work off a backlog in steps (default: at once)",
    )

    option = add(_history, _time_and_target_options, _root_option, _output_option)
    option(
        "--months",
        type=int,
        default=18,
        help="month starts to show (default: %(default)s)",
    )

    add(_report, _time_and_target_options, _root_option)
    add(_snapshot, _warehouse_options)
    add(_freshness, _run_options)
    add(_drift, _warehouse_options, _output_option)
    add(_list, _selection_options)
    return parser


def _time_and_target_options(parser: ArgumentParser) -> None:
    option = parser.add_argument
    now = datetime.now(UTC).replace(tzinfo=None)
    option(
        "--run-at",
        type=datetime.fromisoformat,
        default=now,
        help="UTC time (default: now)",
    )
    option("--target", default=Run.target, help="environment (default: %(default)s)")


def _run_options(parser: ArgumentParser) -> None:
    _time_and_target_options(parser)
    option = parser.add_argument
    option("--source", required=True, help="folder of the raw feeds")
    option(
        "--start-date",
        type=date.fromisoformat,
        default=Run.start_date,
        help="of the calendar",
    )
    option(
        "--dev-days",
        type=int,
        default=Run.dev_days,
        help="days of new customers in dev",
    )
    option(
        "--reload-days",
        type=int,
        default=Run.reload_days,
        help="inventory days to reload",
    )


def _root_option(parser: ArgumentParser) -> None:
    parser.add_argument("--root", required=True, help="folder of the warehouse")


def _warehouse_options(parser: ArgumentParser) -> None:
    _run_options(parser)
    _root_option(parser)
    parser.add_argument(
        "--loaded-before", type=datetime.fromisoformat, help="ignore later rows"
    )


def _output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for the whole result (default: preview it)"
    )


def _partition_option(parser: ArgumentParser) -> None:
    hint = "keep orders, payments, invoices and refunds by day instead of by month"
    parser.add_argument("--daily-partitions", action="store_true", help=hint)


def _waive_option(parser: ArgumentParser) -> None:
    hint = "checks that only warn, such as 'shop_*.id.unique'"
    parser.add_argument("--waive", nargs="+", default=(), metavar="PATTERN", help=hint)


def _selection_options(parser: ArgumentParser) -> None:
    option = parser.add_argument
    hint = "model names, layers or tags (default: all)"
    option(
        "--select", nargs="+", default=[], choices=LABELS, metavar="LABEL", help=hint
    )
    option("--upstream", action="store_true", help="add what they are built from")
    option("--downstream", action="store_true", help="add what is built from them")
    option(
        "--with-sources", action="store_true", help="add the raw feeds that they read"
    )


def _create_run(args: Namespace) -> Run:
    return Run(
        started_at=args.run_at,
        target=args.target,
        start_date=args.start_date,
        full_refresh=args.full_refresh,
        dev_days=args.dev_days,
        reload_days=args.reload_days,
        waived_checks=tuple(args.waive),
        daily_partitions=args.daily_partitions,
    )


def _create_feeds(args: Namespace) -> Feeds:
    feeds = Feeds(create_session(), args.source, args.loaded_before)
    configure_shuffle_partitions(feeds.spark, feeds.largest_size())
    return feeds


def _create_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_create_feeds(args), args.root, _create_run(args), args.lookups)


def _get_selected_tables(args: Namespace) -> list[str]:
    return select_tables(
        args.select,
        upstream=args.upstream,
        downstream=args.downstream,
        sources=args.with_sources,
    )


def _print_outcomes(outcomes: Sequence[Outcome]) -> None:
    for outcome in outcomes:
        print(
            f"{outcome.table_name:26}{outcome.status:9}{outcome.reason or ''}".rstrip()
        )


def _get_exit_code(outcomes: Sequence[Outcome]) -> int:
    return 0 if all(outcome.is_sound for outcome in outcomes) else 1


def _write_or_preview(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(PREVIEW_ROWS, truncate=40)
