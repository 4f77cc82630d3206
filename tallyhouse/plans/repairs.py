"""Audits, repairs and backfills for changes that incremental loads miss."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import month_start, timestamp_literal
from tallyhouse.functions.money import sum_or_zero
from tallyhouse.models.facts import fct_inventory
from tallyhouse.models.intermediate import (
    STOCK_KEY,
    get_latest_stock,
    orders_with_items,
)
from tallyhouse.models.staging import Staging
from tallyhouse.operators.merge import delete_insert, join_old_and_new
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.storage.incremental import (
    get_partition_values,
    rewrite_partitions,
    upsert,
)
from tallyhouse.storage.scratch import materialize, scratch_copy
from tallyhouse.storage.tables import Table

AUDITED_ORDER_COLUMNS = (
    "order_status",
    "total_price",
    "customer_id",
    "cancelled_at",
    "closed_at",
    "line_items_count",
)
DAILY_STOCK_KEY = (*STOCK_KEY, "snapshot_date")
# These reflect the product master or the run at write time rather than stock levels.
NON_METRIC_COLUMNS = ("product_key", "unit_cost", "_loaded_at")
REPORTED_METRICS = {
    "available": "quantity_available",
    "value": "inventory_value",
    "status": "stock_status",
}


def audit_order_drift(
    stored_df: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Compare the incremental order fact with a rebuild, returning one row per order and ``issue``.

    The issue is ``missing`` if the order is not in the fact, otherwise a mismatched column's name.
    """
    columns = ["order_id", *AUDITED_ORDER_COLUMNS]
    rebuilt_df = orders_with_items(orders, items).select(*columns)
    joined_df = join_old_and_new(stored_df.select(*columns), rebuilt_df, "order_id")
    old, new = col("old"), col("new")
    mismatches = [
        when(~old[name].eqNullSafe(new[name]), name) for name in AUDITED_ORDER_COLUMNS
    ]
    issues = when(old.isNull(), array(lit("missing"))).otherwise(array(*mismatches))
    return (
        joined_df.filter(new.isNotNull())
        .select("order_id", explode(issues).alias("issue"))
        .dropna()
    )


def repair_fact(table: Table, rebuilt_df: DataFrame) -> DataFrame:
    """Reconcile the order or payment fact with ``rebuilt_df``, its full refresh output.

    Only partitions with missing or stale rows are rewritten, and unchanged rows keep their
    ``_loaded_at``. Returns the number of rows added and replaced per month.
    """
    table.recover()
    key = rebuilt_df.columns[0]
    old = col("old")
    new = col("new")
    is_unchanged = old.dropFields("_loaded_at").eqNullSafe(new.dropFields("_loaded_at"))
    drifted_df = materialize(
        join_old_and_new(table.read(), rebuilt_df, key)
        .filter(new.isNotNull() & ~is_unchanged)
        .select("new.*", old.isNull().alias("was_missing"))
    )
    upsert(table, drifted_df.drop("was_missing"), key, delete_insert)
    return drifted_df.groupBy(month_start("created_at").alias("month_start")).agg(
        count_if("was_missing").alias("rows_added"),
        count_if(~col("was_missing")).alias("rows_replaced"),
    )


def backfill_inventory(
    table: Table, staging: Staging, loaded_since: date, summarize: bool = True
) -> DataFrame | None:
    """Rebuild the staged inventory partitions that received rows on or after ``loaded_since``.

    Other partitions are untouched. With ``summarize``, returns each rebuilt date's row count and
    value before and after, at the cost of an extra shuffle of the old and new rows.
    """
    table.recover()
    dates = _get_reloaded_dates(table, staging, loaded_since)
    # Raises if the table hasn't been built, so a backfill can't create it with only these dates.
    stored_df = table.read(dates)
    current_df = staging.inventory.filter(col("snapshot_date").isin(dates))
    if not summarize:
        table.replace_partitions(current_df)
        return None
    with scratch_copy(table.spark, current_df) as rebuilt_df:
        summary_df = materialize(_summarize_inventory_changes(stored_df, rebuilt_df))
        table.replace_partitions(rebuilt_df)
    return summary_df


def backfill_inventory_facts(warehouse: Warehouse, loaded_since: date) -> DataFrame:
    """Backfill staged inventory, then reconcile both inventory facts' metrics with a full refresh.

    Only partitions that differ are rewritten, regardless of age, using keys and costs from the
    current ERP products. Facts that haven't been built are skipped. Returns each fact row that
    was ``added``, ``removed`` or ``corrected``, with its metrics before and after.
    """
    staged_table = warehouse.table("stg_inventory")
    staging = warehouse.staging
    backfill_inventory(staged_table, staging, loaded_since, summarize=False)
    reloaded_dates = _get_reloaded_dates(staged_table, staging, loaded_since)
    products = materialize(staging.erp_products.select("product_code", "unit_cost"))

    def reconcile_fact(
        table_name: str, stock: DataFrame, dates: list[date] | None
    ) -> DataFrame:
        table = warehouse.table(table_name)
        rebuilt_df = fct_inventory(stock, products, warehouse.run)
        table.recover()
        # No stock metric depends on the products, so the comparison can skip that join.
        expected_df = fct_inventory(stock, products.limit(0), warehouse.run)
        stored_df = table.read(dates) if table.exists() else expected_df
        diff_df = materialize(_diff_stock_metrics(stored_df, expected_df))
        affected_dates = get_partition_values(table, diff_df)
        rewrite_partitions(
            table,
            affected_dates,
            lambda _: rebuilt_df.filter(col("snapshot_date").isin(affected_dates)),
        )
        return _format_fact_changes(table_name, diff_df)

    history_changes = reconcile_fact(
        "fct_inventory_history", staged_table.read(reloaded_dates), reloaded_dates
    )
    # A product-warehouse pair's latest row can move out of any partition, so compare the full table.
    with scratch_copy(
        warehouse.spark, get_latest_stock(staged_table.read())
    ) as latest_stock:
        return history_changes.union(
            reconcile_fact("fct_inventory_snapshots", latest_stock, None)
        )


def _get_reloaded_dates(
    table: Table, staging: Staging, loaded_since: date
) -> list[date]:
    reloaded_df = staging.inventory_deliveries.filter(
        col("_loaded_at") >= timestamp_literal(loaded_since)
    )
    return get_partition_values(table, reloaded_df)


def _diff_stock_metrics(stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return the daily stock rows that differ, with each side's metrics as ``old`` and ``new``.

    Fields are selected individually, since using a whole struct would shuffle its key twice.
    """
    old_df, new_df = (
        df.withColumn("is_present", lit(True)) for df in (stored_df, rebuilt_df)
    )

    def build_metrics_struct(side: str, df: DataFrame) -> Column:
        row = col(side)
        metric_columns = df.drop(*DAILY_STOCK_KEY, *NON_METRIC_COLUMNS).columns
        return when(
            row["is_present"], struct(*(row[c].alias(c) for c in metric_columns))
        ).alias(side)

    return (
        join_old_and_new(old_df, new_df, *DAILY_STOCK_KEY)
        .select(
            *DAILY_STOCK_KEY,
            build_metrics_struct("old", stored_df),
            build_metrics_struct("new", rebuilt_df),
        )
        .filter("NOT old <=> new")
    )


def _format_fact_changes(table_name: str, diff_df: DataFrame) -> DataFrame:
    old, new = col("old"), col("new")
    before, after = (
        struct(*(row[c] for c in REPORTED_METRICS.values())) for row in (old, new)
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("corrected")
    )
    return diff_df.filter(~before.eqNullSafe(after)).select(
        lit(table_name).alias("table_name"),
        *DAILY_STOCK_KEY,
        change_type.alias("change"),
        *(
            row[column].alias(f"{metric}_{suffix}")
            for metric, column in REPORTED_METRICS.items()
            for row, suffix in ((old, "before"), (new, "after"))
        ),
    )


def _summarize_inventory_changes(
    before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    join_keys = ["product_code", "warehouse_id", "snapshot_date"]
    compared_values = struct(
        "quantity_on_hand", "quantity_reserved", "unit_cost"
    ).alias("counted")
    old_df, new_df = (
        df.select(*join_keys, compared_values, "inventory_value")
        for df in (before_df, after_df)
    )
    return (
        join_old_and_new(old_df, new_df, *join_keys)
        .groupBy("snapshot_date")
        .agg(
            count("old").alias("rows_before"),
            count("new").alias("rows_after"),
            count_if(col("old.counted") != col("new.counted")).alias("rows_changed"),
            sum_or_zero("old.inventory_value").alias("value_before"),
            sum_or_zero("new.inventory_value").alias("value_after"),
        )
    )
