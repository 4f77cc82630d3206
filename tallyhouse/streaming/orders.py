"""Streaming jobs that aggregate order and order line updates."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date, when

from tallyhouse.functions.money import MONEY_TYPE, coalesce_zero
from tallyhouse.functions.rules import is_sale
from tallyhouse.models.staging import stage_order_items, stage_orders
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.merge import join_old_and_new
from tallyhouse.sources.schemas import SHOP_ORDER_LINE, SHOP_ORDERS
from tallyhouse.storage.incremental import upsert
from tallyhouse.storage.scratch import scratch_copy
from tallyhouse.storage.tables import PartitionSpec, Table, partition_by_month
from tallyhouse.streaming.changes import merge_totals, indicator, record_changes
from tallyhouse.streaming.job import StreamJob

REVENUE_YEAR_PARTITION_SPEC = PartitionSpec(
    "year", "revenue_date", "coalesce(year(revenue_date), 0)"
)

HEADER_COLUMNS = ("customer_id", "order_status", "total_price", "_loaded_at")
LINE_COLUMNS = ("order_item_id", "quantity", "net_amount", "_loaded_at")
LINE_TOTALS = {
    "line_items_count": "bigint",
    "total_units": "bigint",
    "items_net_amount": MONEY_TYPE,
}


class DailyRevenue(StreamJob):
    """Aggregate sales by day, retracting the previous amounts of cancelled or restated orders."""

    inputs = (SHOP_ORDERS,)

    @cached_property
    def days(self) -> Table:
        return self.table("revenue_daily", REVENUE_YEAR_PARTITION_SPEC)

    def stage(self, orders_df: DataFrame) -> DataFrame:
        return stage_orders(orders_df).select(
            "order_id",
            "order_status",
            "total_price",
            "total_discount",
            "created_at",
            "_loaded_at",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changes = record_changes(
            self.keyed_log("order_changes", "order_id"), batch, batch_id
        )
        increments_df = changes.net_effect(
            to_date("created_at").alias("revenue_date"),
            counted=is_sale(),
            orders_count=lit(1).cast("bigint"),
            gross_revenue=col("total_price"),
            total_discounts=col("total_discount"),
            known_prices=indicator(col("total_price").isNotNull()),
            known_discounts=indicator(col("total_discount").isNotNull()),
        )
        upsert(self.days, increments_df, "revenue_date", _merge_daily_totals, batch_id)

    def read(self) -> DataFrame:
        return self.days.read().drop("known_prices", "known_discounts")


class OrderTotals(StreamJob):
    """Join each order header to its line totals, regardless of which arrives first.

    Lines are aggregated immediately, but ``read`` only returns an order once it has a header.
    """

    inputs = (SHOP_ORDERS, SHOP_ORDER_LINE)

    @cached_property
    def totals(self) -> Table:
        return self.table("order_totals", partition_by_month("_loaded_at"))

    def stage(self, orders_df: DataFrame, order_lines_df: DataFrame) -> DataFrame:
        headers_df = stage_orders(orders_df).select("order_id", *HEADER_COLUMNS)
        lines_df = stage_order_items(order_lines_df).select("order_id", *LINE_COLUMNS)
        return headers_df.unionByName(lines_df, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_line = col("order_item_id").isNotNull()
        lines_df = batch.filter(is_line).select("order_id", *LINE_COLUMNS)
        headers_df = batch.filter(~is_line).select("order_id", *HEADER_COLUMNS)
        changes = record_changes(
            self.keyed_log("line_changes", "order_item_id"), lines_df, batch_id
        )
        increments_df = changes.net_effect(
            col("order_id"),
            counted=col("order_id").isNotNull(),
            line_items_count=lit(1).cast("bigint"),
            total_units=col("quantity"),
            items_net_amount=col("net_amount"),
        )
        latest_df = latest_per_key(headers_df, ["order_id"], "_loaded_at")
        with scratch_copy(
            self.spark, latest_df.join(increments_df, "order_id", "full")
        ) as updates_df:
            upsert(self.totals, updates_df, "order_id", _merge_order_updates, batch_id)

    def read(self) -> DataFrame:
        return self.totals.read().dropna(subset="_loaded_at").drop("_loaded_at")


def _merge_daily_totals(
    stored: DataFrame, increments: DataFrame, key: str
) -> DataFrame:
    """Add increments to the daily totals. A sum reverts to null when no non-null amounts remain."""
    gross = when(col("known_prices") > 0, col("gross_revenue")).cast(MONEY_TYPE)
    discounts = when(col("known_discounts") > 0, col("total_discounts")).cast(
        MONEY_TYPE
    )
    net = (gross - discounts).cast(MONEY_TYPE)
    return (
        merge_totals(stored, increments, key)
        .filter("orders_count > 0")
        .withColumns(
            {"gross_revenue": gross, "total_discounts": discounts, "net_revenue": net}
        )
    )


def _merge_order_updates(stored: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Keep the most recently loaded header and add the increments to the line totals."""
    old, new = col("old"), col("new")
    is_newer = old["_loaded_at"].isNull() | (new["_loaded_at"] > old["_loaded_at"])
    header = when(is_newer, new).otherwise(old)
    return join_old_and_new(stored, updates, key).select(
        key,
        *(header[name].alias(name) for name in HEADER_COLUMNS),
        *(
            (coalesce_zero(old[name]) + coalesce_zero(new[name]))
            .cast(dtype)
            .alias(name)
            for name, dtype in LINE_TOTALS.items()
        ),
    )
