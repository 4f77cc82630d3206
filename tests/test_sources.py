"""Tests for reading raw feeds and status lookup tables."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tallyhouse.sources.feeds import (
    COPY_COUNT_COLUMN,
    Feeds,
    MissingColumnsError,
    read_with_schema,
)
from tallyhouse.sources.lookups import ORDER_STATUS
from tallyhouse.sources.schemas import SHOP_ORDER_LINE, SHOP_ORDERS
from tests.compare import assert_rows
from tests.feeds import write_feed_file
from tests.plans import count_files_read

ORDER_STATUS_HEADER = "order_status,order_status_label,is_terminal,is_revenue\n"


def test_read_with_schema_drops_extra_columns_and_raises_on_missing_columns(
    spark, tmp_path
):
    path = str(tmp_path / "feed.parquet")
    pq.write_table(pa.table({"extra": [True], "ID": [7]}), path)

    assert_rows(read_with_schema(spark, path, "id bigint"), [(7,)])
    with pytest.raises(MissingColumnsError, match="email"):
        read_with_schema(spark, path, "id bigint, email string")


def test_last_loaded_row_is_current_even_if_it_restores_older_version(spark, source):
    newer_row = {
        "id": 1,
        "status": "closed",
        "updated_at": "2025-02-01",
        "loaded": "2025-02-01",
    }
    restored_row = {
        "id": 1,
        "status": "open",
        "updated_at": "2025-01-01",
        "loaded": "2025-03-01",
    }
    write_feed_file(source, "shop_orders", [restored_row, newer_row, restored_row])
    feeds = Feeds(spark, source)

    assert_rows(feeds.current(SHOP_ORDERS).select("status"), [("open",)])
    assert_rows(
        feeds.current_with_copies(SHOP_ORDERS).select("status", COPY_COUNT_COLUMN),
        [("open", 2)],
    )
    feeds_before_restore = feeds.before(datetime(2025, 3, 1))
    assert_rows(
        feeds_before_restore.current(SHOP_ORDERS).select("status"), [("closed",)]
    )


def test_feeds_ignore_files_added_during_run(spark, source):
    feeds = Feeds(spark, source)
    assert feeds.current(SHOP_ORDERS).isEmpty()

    write_feed_file(source, "shop_orders", [{"id": 1}])

    assert feeds.current(SHOP_ORDERS).isEmpty()
    assert Feeds(spark, source).current(SHOP_ORDERS).count() == 1


def test_current_since_returns_latest_version_of_superseded_row(spark, source):
    write_feed_file(
        source, "shop_order_line", [{"id": 1, "order_id": 10, "loaded": "2025-01-01"}]
    )
    write_feed_file(
        source, "shop_order_line", [{"id": 1, "order_id": 20, "loaded": "2025-01-02"}]
    )
    feeds = Feeds(spark, source)

    superseded_df = feeds.deliveries(SHOP_ORDER_LINE).filter("order_id = 10")

    assert_rows(
        feeds.current_since(SHOP_ORDER_LINE, superseded_df).select("order_id"), [(20,)]
    )


@pytest.mark.parametrize(
    ("file_times", "files_needed"),
    [((1, 2, 3, 4), 2), ((4, 3, 2, 1), 4), ((1, 3, 2, 4), 3)],
)
def test_files_older_than_batch_are_pruned(spark, tmp_path, file_times, files_needed):
    for day, modification_time in enumerate(file_times, start=1):
        write_feed_file(
            tmp_path,
            "shop_orders",
            [{"id": day, "loaded": f"2025-01-0{day}"}],
            modification_time,
        )

    batch_df = Feeds(spark, str(tmp_path)).current_after(
        SHOP_ORDERS, datetime(2025, 1, 2)
    )

    assert_rows(batch_df.select("id"), [(3,), (4,)])
    assert count_files_read(batch_df) == files_needed


def test_lookup_strings_are_read_verbatim(spark, tmp_path):
    csv_body = 'a," Pagó, ""twice""\nover ",true,false\n NULL ,,FALSE,True\n'
    Path(tmp_path, "ref_order_status.csv").write_text(
        ORDER_STATUS_HEADER + csv_body, "utf-8"
    )

    expected = [
        ("a", ' Pagó, "twice"\nover ', True, False),
        (" NULL ", "", False, True),
    ]
    assert_rows(ORDER_STATUS.read(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "content",
    [
        "order_status,order_status_label,is_revenue,is_terminal\nopen,Open,true,false\n",
        ORDER_STATUS_HEADER + "open,Open,perhaps,false\n",
    ],
    ids=["swapped columns", "flag that is no boolean"],
)
def test_malformed_lookup_raises(spark, tmp_path, content):
    Path(tmp_path, "ref_order_status.csv").write_text(content)

    with pytest.raises(Py4JJavaError, match="ref_order_status.csv"):
        ORDER_STATUS.read(spark, str(tmp_path)).collect()
