"""What spares a build shuffles and writes must leave every row as it is."""

from datetime import date, datetime
from hashlib import md5

import pytest

from tallyhouse.models.facts import find_unknown_customers, with_customer_key
from tallyhouse.models.intermediate import revenue_daily, revenue_daily_multi_pass
from tallyhouse.models.staging import Staging
from tallyhouse.plans.build import Checking, build
from tallyhouse.plans.loads import load_order_fact
from tallyhouse.plans.selection import select_tables
from tallyhouse.quality.checks import Unique
from tallyhouse.quality.failures import count_failures, passes_bitmap_unique_check
from tallyhouse.queries.workspace import with_load_cutoff
from tallyhouse.settings import DEFAULT_RUN
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.schemas import SHOP_ORDER_LINE, SHOP_ORDERS
from tallyhouse.storage.tables import PartitionSpec, Table
from tests.compare import assert_rows, create_df, collect_rows
from tests.feeds import write_feed_file
from tests.plans import get_final_plan, written_plans


def get_shared_order_lines(feeds):
    feeds.share_current(SHOP_ORDER_LINE)
    return feeds.current(SHOP_ORDER_LINE)


def test_a_later_build_stores_only_the_deliveries_since_an_earlier_one(spark, source):
    old = [{"id": n, "quantity": 1, "loaded": "2025-01-01"} for n in (1, 2, 3)]
    new = [{"id": n, "quantity": 2, "loaded": "2025-01-02"} for n in (3, 4, 4)]
    write_feed_file(source, "shop_order_line", old + new)
    feeds = Feeds(spark, source)

    first = get_shared_order_lines(feeds.before(date(2025, 1, 2))).select(
        "id", "quantity"
    )
    second = get_shared_order_lines(feeds.before(date(2025, 1, 3))).select(
        "id", "quantity"
    )

    added = set(second.inputFiles()) - set(first.inputFiles())
    assert_rows(spark.read.parquet(*added).select("id"), [(3,), (4,)])
    assert_rows(second, [(1, 1), (2, 1), (3, 2), (4, 2)])


def test_shared_rows_are_the_current_ones_at_any_series_of_times(spark, source):
    loads = [
        (1, "2025-01-01"),
        (1, "2025-01-03"),
        (None, "2025-01-01"),
        (None, "2025-01-02"),
    ]
    lines = [{"id": key, "title": day, "loaded": day} for key, day in loads]
    write_feed_file(
        source,
        "shop_order_line",
        [*lines, {"id": 2, "title": "unstamped", "loaded": None}],
    )
    feeds = Feeds(spark, source)

    for moment in (date(2025, 1, 2), datetime(2025, 1, 3, 12), None, date(2025, 1, 1)):
        expected = Feeds(spark, source, moment).current(SHOP_ORDER_LINE)
        assert collect_rows(
            get_shared_order_lines(feeds.before(moment))
        ) == collect_rows(expected)


def test_details_cost_no_shuffle_unless_they_are_read(spark, clean_source):
    lines = get_shared_order_lines(Feeds(spark, clean_source))

    assert "Exchange" not in get_final_plan(lines.select("order_id", "quantity"))


def test_keys_are_stored_as_given_whether_or_not_they_are_hashes(spark, tmp_path):
    hashed = md5(b"1").hexdigest()
    rows = [
        (hashed, 1, 0),
        (hashed, 2, 0),
        (None, 1, 0),
        ("", None, 1),
        (None, None, 1),
    ]
    table = Table(
        spark, str(tmp_path / "table"), PartitionSpec("part"), ["id"], {"key": "id"}
    )

    table.overwrite(create_df(spark, "key string, id bigint, part int", rows))

    assert_rows(table.read(), rows)


def test_unknown_customers_give_the_same_keys_as_known_ones(spark):
    rows = create_df(spark, "customer_id bigint", [(1,), (2,), (2,), (None,)])
    known = create_df(spark, "customer_id bigint", [(1,), (3,), (None,)])

    keyed = with_customer_key(rows, find_unknown_customers(rows, known))

    expected = [(1, md5(b"1").hexdigest()), (2, None), (2, None), (None, None)]
    assert_rows(keyed.select("customer_id", "customer_key"), expected)


def test_daily_revenue_is_the_same_in_passes(spark, hostile_feeds):
    staging = Staging.of(spark, hostile_feeds)
    parents = staging.orders, staging.order_items

    assert collect_rows(revenue_daily_multi_pass(*parents)) == collect_rows(
        revenue_daily(*parents)
    )


def test_checks_tell_apart_texts_that_look_alike_as_numbers(spark):
    texts = [
        "",
        "0",
        "00",
        "1",
        "01",
        "001",
        "10",
        "a",
        "A",
        "0a",
        "a\n",
        "\x01",
        "\0",
        "é",
        "-1",
    ]
    table = {
        "t": create_df(spark, "code string", [(text,) for text in [*texts, "0a", "é"]])
    }

    counts = count_failures({"t": [Unique("code")]}, table.get, DEFAULT_RUN.started_at)

    assert_rows(counts.select("failures"), [(2,)])


@pytest.mark.parametrize(("again", "passes"), [(None, True), (63, False), (-1, False)])
def test_bitmaps_notice_any_repeated_number(spark, again, passes):
    numbers = [*range(-70, 70), -(2**63), 2**63 - 1, None, again]

    rows = create_df(spark, "id bigint", [(number,) for number in numbers])

    assert passes_bitmap_unique_check(rows, Unique("id")) is passes


def test_a_later_build_loads_its_facts_from_rows_that_it_has_read(
    clean_source, next_run
):
    tables = select_tables(
        ["fct_orders", "fct_refunds", "revenue_daily"], upstream=True
    )
    refund = {"id": 1, "amount_refunded": 1_00, "loaded": "2025-07-01 12:00"}
    write_feed_file(clean_source, "pay_payments", [refund])
    late = {"loaded": "2025-07-02"}
    write_feed_file(
        clean_source, "shop_orders", [{"id": 2, "updated_at": "2025-07-02", **late}]
    )
    write_feed_file(clean_source, "shop_order_line", [{"id": 2, "order_id": 2, **late}])
    raised = {"id": 1, "amount_refunded": 3_00, **late}
    write_feed_file(
        clean_source, "pay_payments", [raised, raised, {**raised, "id": None}]
    )
    warehouse = next_run()
    build(with_load_cutoff(warehouse, date(2025, 7, 2)), tables, Checking.SKIP)

    with written_plans() as plans:
        build(with_load_cutoff(warehouse, date(2025, 7, 3)), tables, Checking.SKIP)

    steps = [step for plan in plans for step in plan.splitlines()]
    feed_scans = [
        step for step in steps if "FileScan" in step and "_fivetran_synced#" in step
    ]
    # Each feed is known by a column. Refunded amounts are read for staging and for the refunds.
    expected = {"financial_status#": 1, "order_id#": 1, "amount_refunded#": 2}
    assert {
        name: sum(name in scan for scan in feed_scans) for name in expected
    } == expected
    assert_rows(warehouse.read("fct_refunds").select("refund_amount"), [(1,), (2,)])


@pytest.mark.parametrize("cut_off", [date(2025, 2, 1), None])
def test_a_merge_from_shared_rows_with_copies_nulls_and_moved_lines(
    source, next_run, cut_off
):
    def order(key, day, updated=None):
        return {
            "id": key,
            "updated_at": f"2025-01-0{updated or day}",
            "loaded": f"2025-01-0{day}",
        }

    def line(key, order_id, day):
        return {"id": key, "order_id": order_id, "loaded": f"2025-01-0{day}"}

    def merged(orders, lines):
        write_feed_file(source, "shop_orders", orders)
        write_feed_file(source, "shop_order_line", lines)
        warehouse = with_load_cutoff(next_run(), cut_off)
        for feed in (SHOP_ORDERS, SHOP_ORDER_LINE):
            warehouse.feeds.share_current(feed)
        load_order_fact(
            warehouse.table("fct_orders"), warehouse.staging, None, warehouse.run
        )
        return warehouse.read("fct_orders").select("order_id", "line_items_count")

    merged([order(1, 2)], [line(1, 1, 2), line(2, 2, 2), line(3, 2, 2)])
    taken_back = [order(4, 3), order(4, 4, updated=1)]
    unstamped = {**order(5, 3), "loaded": None}
    orders = [order(1, 3), order(2, 3), order(2, 3), order(3, 3), order(None, 3)]
    lines = [
        line(3, 3, 3),
        line(3, 3, 3),
        line(4, 1, 3),
        line(None, 3, 3),
        line(5, None, 3),
    ]

    expected = [(1, 1), (2, 1), (3, 2), (None, 0)]
    assert_rows(merged([*orders, *taken_back, unstamped], lines), expected)
    assert_rows(merged([], []), expected)
