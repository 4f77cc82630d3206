"""Tests that streaming output is unaffected by arrival order, micro-batch boundaries and crashes."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.queries.plain_sql import load_sql
from tallyhouse.sources.feeds import Feeds
from tallyhouse.storage.logs import BatchLog, KeyedLog
from tallyhouse.streaming.customers import CustomerHistory
from tallyhouse.streaming.inventory import StockAlerts
from tallyhouse.streaming.orders import DailyRevenue, OrderTotals
from tallyhouse.streaming.payments import CurrentPayments, CustomerTiers
from tests.compare import assert_matches_sql, assert_rows, list_data_files
from tests.crashes import crash_after, crashing_at
from tests.feeds import write_feed_file, stock_key
from tests.plans import written_plans


def run_stream_to_completion(job, source):
    job.start(Feeds(job.spark, source)).awaitTermination()


def get_crash_points(job):
    """After the log is written, while staging, while publishing, and before the checkpoint."""
    return [
        crash_after(BatchLog, "append"),
        crashing_at(1),
        crashing_at(2),
        crash_after(type(job), "apply"),
    ]


def crash_and_recover(job, source, crash_point):
    with crash_point, pytest.raises(StreamingQueryException, match="SimulatedCrash"):
        run_stream_to_completion(job, source)
    run_stream_to_completion(type(job)(job.spark, job.folder), source)


def write_shuffled_landing_files(job, source_dir, landing_dir, files):
    for feed in job.inputs:
        arrow_table = pq.read_table(f"{source_dir}/{feed.name}.parquet")
        shuffled_indices = random.Random(0).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        feed_dir = Path(landing_dir, f"{feed.name}.parquet")
        feed_dir.mkdir()
        for file_index in range(files):
            pq.write_table(
                arrow_table.take(shuffled_indices[file_index::files]),
                feed_dir / f"{file_index}.parquet",
            )


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (CurrentPayments, "stream_payments_upsert"),
        (CustomerTiers, "stream_customer_tiers"),
        (DailyRevenue, "stream_revenue_daily"),
        (OrderTotals, "stream_orders_with_items"),
        (CustomerHistory, "stream_customer_history"),
    ],
)
def test_output_matches_sql_when_rows_arrive_out_of_order(
    spark, hostile_feeds, tmp_path, kind, statement
):
    job = kind(spark, str(tmp_path / "job"), compact_every=2)
    write_shuffled_landing_files(job, hostile_feeds, tmp_path, files=3)

    query = job.start(Feeds(spark, str(tmp_path)), files_per_batch=1)
    query.awaitTermination()

    assert query.lastProgress.batchId == 2
    assert_matches_sql(job.read().collect(), load_sql(statement), hostile_feeds)


def test_payments_are_counted_exactly_once_after_crash_at_any_write(
    spark, source, tmp_path
):
    def make_payment(payment_id, status, load_day):
        version_fields = {"status": status, "loaded": f"2025-01-0{load_day}"}
        return {"id": payment_id, "customer_id": 1, "amount": 600_00, **version_fields}

    job = CustomerTiers(spark, str(tmp_path / "job"))
    write_feed_file(source, "pay_customers", [{"id": 1}])
    write_feed_file(
        source,
        "pay_payments",
        [make_payment(0, "succeeded", 1), make_payment(1, "succeeded", 1)],
    )
    run_stream_to_completion(job, source)

    for step, crash_point in enumerate(get_crash_points(job), start=1):
        updates = [
            make_payment(step, "refunded", step + 1),
            make_payment(step + 1, "succeeded", step + 1),
        ]
        write_feed_file(source, "pay_payments", updates)
        crash_and_recover(job, source, crash_point)

        assert_rows(job.read(), [(1, step + 2, 2, 1200, "high")])


def test_alerts_are_logged_exactly_once_after_crash_at_any_write(
    spark, source, tmp_path
):
    def make_snapshot(day, units):
        quantities = {"quantity_on_hand": units, "quantity_reserved": 0}
        return {
            **stock_key(f"2025-01-0{day}"),
            **quantities,
            "loaded": f"2025-01-0{day} 23:00",
        }

    job = StockAlerts(spark, str(tmp_path / "job"))
    write_feed_file(source, "erp_inventory_snapshots", [make_snapshot(1, 0)])
    run_stream_to_completion(job, source)

    after_alerts = crash_after(BatchLog, "append")
    during_levels = crashing_at(1)
    after_levels = crash_after(KeyedLog, "write")
    after_apply = crash_after(StockAlerts, "apply")
    for step, crash_point in enumerate(
        [after_alerts, during_levels, after_levels, after_apply], start=1
    ):
        write_feed_file(
            source, "erp_inventory_snapshots", [make_snapshot(step + 1, step % 2)]
        )
        crash_and_recover(job, source, crash_point)

    expected = [(day, "out_of_stock" if day % 2 else "in_stock") for day in range(1, 6)]
    assert_rows(
        job.read().selectExpr("day(loaded_at) AS day", "stock_status"), expected
    )


def make_stock_snapshot(snapshot_day, units, load_day, product_code="A"):
    quantities = {"quantity_on_hand": units, "quantity_reserved": 0}
    return {
        **stock_key(f"2025-01-0{snapshot_day}", product_code),
        **quantities,
        "loaded": f"2025-01-0{load_day}",
    }


def test_load_split_across_batches_emits_no_false_alert(spark, source, tmp_path):
    # The January 4 load has two out-of-stock snapshots, but its latest snapshot is in stock.
    backlog = [(1, 0, 4), (2, 0, 4), (3, 9, 4), (4, 0, 5)]
    for mtime, snapshot_args in enumerate(backlog, start=1):
        write_feed_file(
            source,
            "erp_inventory_snapshots",
            [make_stock_snapshot(*snapshot_args)],
            file_time=mtime,
        )
    job = StockAlerts(spark, str(tmp_path / "job"), compact_every=2)
    feeds = Feeds(spark, source)

    with crash_after(BatchLog, "append"), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        job.start(feeds, files_per_batch=1).awaitTermination()
    query = job.start(feeds, files_per_batch=1)
    query.awaitTermination()

    assert query.lastProgress.batchId >= 3
    alerts_df = job.read().selectExpr("day(loaded_at) AS day", "stock_status")
    assert_rows(alerts_df, [(5, "out_of_stock")])


def test_batch_writes_only_changed_stock_levels(spark, source, tmp_path):
    def ingest_and_list_files(snapshots):
        write_feed_file(source, "erp_inventory_snapshots", snapshots)
        run_stream_to_completion(job, source)
        return list_data_files(job.levels.path)

    job = StockAlerts(spark, str(tmp_path / "job"))
    files_before = ingest_and_list_files(
        [make_stock_snapshot(2, 9, 3, f"P{n}") for n in range(5000)]
    )
    stale_snapshots = [make_stock_snapshot(1, 0, 4, f"P{n}") for n in range(100, 200)]
    files_after = ingest_and_list_files(
        [make_stock_snapshot(3, 0, 4, f"P{n}") for n in range(100)] + stale_snapshots
    )

    assert files_before < files_after
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        == 100
    )
    assert (job.read().count(), job.levels.read().count()) == (100, 5000)


def test_daily_revenue_drops_day_when_all_orders_are_cancelled(spark, source, tmp_path):
    job = DailyRevenue(spark, str(tmp_path / "job"))
    order = {
        "id": 1,
        "status": "open",
        "total_price": "5.00",
        "created_at": "2025-01-01",
    }
    write_feed_file(source, "shop_orders", [order])
    run_stream_to_completion(job, source)
    assert_rows(job.read().select("orders_count", "gross_revenue"), [(1, 5)])

    write_feed_file(
        source,
        "shop_orders",
        [{**order, "status": "cancelled", "loaded": "2025-02-01"}],
    )
    run_stream_to_completion(job, source)

    assert job.read().isEmpty()


def test_new_file_with_old_modification_time_is_processed(spark, source, tmp_path):
    job = CurrentPayments(spark, str(tmp_path / "job"))
    write_feed_file(source, "pay_payments", [{"id": 1}])
    run_stream_to_completion(job, source)

    write_feed_file(source, "pay_payments", [{"id": 2}], file_time=1)
    run_stream_to_completion(job, source)

    assert_rows(job.read().select("payment_id"), [(1,), (2,)])


@pytest.mark.parametrize(
    ("kind", "feed", "log", "rows_each"),
    [
        (CustomerTiers, "pay_payments", "totals", 1),
        (CustomerHistory, "shop_customers", "history", 2),
    ],
)
def test_batch_writes_only_affected_customers(
    spark, source, tmp_path, kind, feed, log, rows_each
):
    def ingest_and_list_files(customer_ids, load_date):
        feed_fields = [
            {"customer_id": n} if log == "totals" else {"updated_at": load_date}
            for n in customer_ids
        ]
        write_feed_file(
            source,
            feed,
            [
                {"id": n, "loaded": load_date, **row}
                for n, row in zip(customer_ids, feed_fields)
            ],
        )
        run_stream_to_completion(job, source)
        return list_data_files(getattr(job, log).path)

    job = kind(spark, str(tmp_path / "job"))
    files_before = ingest_and_list_files(range(5000), "2025-01-01")
    files_after = ingest_and_list_files(range(0, 5000, 50), "2025-01-02")

    assert files_before < files_after
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        == 100 * rows_each
    )


def make_charge(payment_id, customer_id, load_day, amount=60_00, status="succeeded"):
    version_fields = {
        "amount": amount,
        "status": status,
        "loaded": f"2025-01-0{load_day}",
    }
    return {"id": payment_id, "customer_id": customer_id, **version_fields}


def test_large_batch_is_shuffled_once_and_aggregated_once(
    spark, configure, source, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    job = CustomerTiers(spark, str(tmp_path / "job"))
    write_feed_file(source, "pay_payments", [make_charge(n, n, 1) for n in range(10)])
    run_stream_to_completion(job, source)
    write_feed_file(
        source, "pay_payments", [make_charge(n, n, 2) for n in (5, *range(10, 20))]
    )

    with written_plans() as plans:
        run_stream_to_completion(job, source)

    changes_plan, totals_plan = plans[0], plans[-1]
    assert changes_plan.count("Exchange") == 2 and "LeftSemi" not in changes_plan
    assert sum("partial_sum" in line for line in totals_plan.splitlines()) == 1


@pytest.mark.parametrize("threshold", [-1, "10m"])
def test_customer_tiers_handle_duplicates_nulls_and_reassigned_payments(
    spark, configure, source, tmp_path, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    job = CustomerTiers(spark, str(tmp_path / "job"))
    first_batch = [
        make_charge(1, 1, 2),
        make_charge(2, 1, 2),
        make_charge(3, 2, 2),
        make_charge(4, None, 2),
        make_charge(5, 3, 2),
    ]
    reassigned_charge = make_charge(1, 2, 3)
    stale_charge = make_charge(3, 2, 1, status="failed")
    second_batch = [
        reassigned_charge,
        reassigned_charge,
        stale_charge,
        make_charge(6, 1, 3, amount=None),
        make_charge(None, None, 3),
    ]
    wide_key_range_batch = [make_charge(0, 1, 4, status=None), make_charge(7, 9, 4)]

    for payments, customer_ids in (
        (first_batch, [1, 2]),
        (second_batch, [None]),
        (wide_key_range_batch, []),
        ([], [3]),
    ):
        write_feed_file(source, "pay_payments", payments)
        write_feed_file(
            source,
            "pay_customers",
            [{"id": customer_id} for customer_id in customer_ids],
        )
        run_stream_to_completion(job, source)

    assert_rows(
        job.read(),
        [(1, 3, 2, 60, "low"), (2, 2, 2, 120, "medium"), (3, 1, 1, 60, "low")],
    )
