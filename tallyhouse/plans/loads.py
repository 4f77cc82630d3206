"""Load strategies for the incremental tables.

A table is built in full if it doesn't exist or a full refresh is requested. Otherwise the batch
is selected based on the table's own state, so a load is safe to rerun at any point.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.models.facts import (
    fct_inventory,
    fct_orders,
    fct_payments,
    fct_refunds,
    find_unknown_customers,
)
from tallyhouse.models.intermediate import get_latest_stock
from tallyhouse.models.staging import Staging
from tallyhouse.operators.merge import delete_insert, upsert_columns
from tallyhouse.settings import Run
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.schemas import Feed
from tallyhouse.storage.incremental import (
    get_high_water_mark,
    get_partition_values,
    rewrite_partitions,
    upsert,
)
from tallyhouse.storage.pruning import where_key_in, filter_with_file_pruning
from tallyhouse.storage.scratch import scratch_copy
from tallyhouse.storage.tables import Table

log = logging.getLogger(__name__)

# Columns that a merge may update on an existing order. All others keep their initial values.
MUTABLE_ORDER_COLUMNS = (
    "order_status",
    "fulfillment_status",
    "payment_status",
    "total_price",
    "total_discount",
    "updated_at",
    "_loaded_at",
)


def load_staged_feed(
    table: Table,
    feeds: Feeds,
    feed: Feed,
    transform: Callable[[DataFrame], DataFrame],
    run: Run,
) -> None:
    """Upsert the rows loaded after the table's watermark, using the first column as the key."""
    watermark = _get_watermark(table, "_loaded_at", run)
    if watermark is None:
        table.overwrite(transform(feeds.current(feed)))
        return
    with scratch_copy(
        table.spark, transform(feeds.current_after(feed, watermark))
    ) as batch:
        upsert(table, batch, batch.columns[0], delete_insert)


def load_payment_fact(
    table: Table,
    payments: DataFrame,
    invoices: DataFrame,
    customers: DataFrame,
    run: Run,
) -> None:
    """Upsert the rows of the stored ``payments`` that were loaded after the watermark.

    All other rows keep their existing customer key and invoice status.
    """
    watermark = _get_watermark(table, "_loaded_at", run)
    if watermark is None:
        with scratch_copy(
            table.spark, find_unknown_customers(payments, customers)
        ) as unknown_customers:
            table.overwrite(fct_payments(payments, invoices, unknown_customers, run))
        return
    new_payments = filter_with_file_pruning(
        payments, col("_loaded_at") > timestamp_literal(watermark)
    )
    with scratch_copy(
        table.spark, fct_payments(new_payments, invoices, customers, run)
    ) as batch:
        upsert(table, batch, "payment_id", delete_insert)


def load_order_fact(
    table: Table, staging: Staging, customers: DataFrame | None, run: Run
) -> None:
    """Merge the orders updated after the table's ``updated_at`` watermark.

    Late-arriving orders with an older ``updated_at`` are missed; ``plans.repairs`` detects and
    repairs them. If ``updated_at`` is null in every stored row, there is no watermark to compare
    against and nothing is loaded.
    """
    watermark = _get_watermark(table, "updated_at", run)
    if watermark is None:
        if _is_incremental(table, run) and not table.read().isEmpty():
            log.warning("%s has no update time to continue from; repair it", table.path)
        elif customers is None:
            table.overwrite(fct_orders(staging.orders, staging.order_items, None, run))
        else:
            with scratch_copy(
                table.spark, find_unknown_customers(staging.orders, customers)
            ) as unknown_customers:
                table.overwrite(
                    fct_orders(
                        staging.orders, staging.order_items, unknown_customers, run
                    )
                )
        return
    updated_orders = staging.recent_orders(
        col("updated_at") > timestamp_literal(watermark)
    )
    # The fact uses neither column, and shared rows would have to re-read the feed to get them.
    updated_orders = updated_orders.drop("item_count", "_loaded_at")
    stored_keys = table.read().select("order_id", "created_at")
    with (
        scratch_copy(table.spark, updated_orders) as orders,
        scratch_copy(
            table.spark, where_key_in(stored_keys, orders, "order_id")
        ) as matched_keys,
    ):
        # Existing orders keep their line item measures, so only new orders need their items.
        items = staging.items_covering(
            orders.join(matched_keys, "order_id", "left_anti")
        )
        batch = fct_orders(orders, items, customers, run)

        def merge_batch(existing_df: DataFrame) -> DataFrame:
            # The merge shuffles its entire input, so unchanged orders bypass it.
            matched_df = existing_df.join(matched_keys, "order_id", "left_semi")
            merged_df = upsert_columns(
                matched_df, batch, "order_id", MUTABLE_ORDER_COLUMNS
            )
            return merged_df.unionByName(
                existing_df.join(matched_keys, "order_id", "left_anti")
            )

        rewrite_partitions(
            table, get_partition_values(table, orders, matched_keys), merge_batch
        )


def load_refund_fact(
    table: Table, deliveries: DataFrame, customers: DataFrame, run: Run
) -> None:
    """Append missing refund entries for payments redelivered at or after the watermark.

    Only those payments' histories are compared. Existing entries are never updated.
    """
    watermark = _get_watermark(table, "recorded_at", run)
    if watermark is None:
        table.overwrite(fct_refunds(deliveries, customers, run))
        return
    recent_ids = deliveries.filter(
        col("_loaded_at") >= timestamp_literal(watermark)
    ).select("payment_id")
    with (
        scratch_copy(table.spark, recent_ids) as payment_ids,
        scratch_copy(
            table.spark, where_key_in(deliveries, payment_ids, "payment_id")
        ) as histories,
    ):
        refunds = fct_refunds(histories, customers, run)
        existing_refunds = where_key_in(table.read(), payment_ids, "payment_id")
        with scratch_copy(
            table.spark, refunds.join(existing_refunds, "refund_key", "left_anti")
        ) as batch:
            rewrite_partitions(
                table, get_partition_values(table, batch), batch.unionByName
            )


def load_by_snapshot_date(table: Table, inventory: DataFrame, run: Run) -> None:
    """Overwrite the partitions in the reload window. Corrections to older dates need a backfill."""
    if _is_incremental(table, run):
        table.replace_partitions(_filter_reload_window(inventory, run))
    else:
        table.overwrite(inventory)


def load_inventory_fact(
    table: Table, inventory: DataFrame, products: DataFrame, run: Run
) -> None:
    """Overwrite the partitions in the reload window with the latest stock levels dated within it.

    A product-warehouse pair's latest row is in the window if and only if any of its rows is, so
    the date filter can be applied first and older partitions pruned.
    """
    if _is_incremental(table, run):
        latest_stock = get_latest_stock(_filter_reload_window(inventory, run))
        table.replace_partitions(fct_inventory(latest_stock, products, run))
    else:
        table.overwrite(fct_inventory(get_latest_stock(inventory), products, run))


def _is_incremental(table: Table, run: Run) -> bool:
    table.recover()
    return table.exists() and not run.full_refresh


def _get_watermark(table: Table, column: str, run: Run) -> datetime | None:
    """Return the high-water mark of ``column``, or None if the table needs a full build."""
    return get_high_water_mark(table, column) if _is_incremental(table, run) else None


def _filter_reload_window(inventory: DataFrame, run: Run) -> DataFrame:
    return inventory.filter(col("snapshot_date") >= run.reload_since)
