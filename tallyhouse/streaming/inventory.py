"""Streaming job that generates stock alerts from inventory reports."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.rules import stock_status
from tallyhouse.models.intermediate import STOCK_KEY, get_latest_stock, stock_key_window
from tallyhouse.models.staging import stage_inventory
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.neighbours import with_previous
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.schemas import ERP_INVENTORY
from tallyhouse.storage.logs import BatchLog, KeyedLog
from tallyhouse.storage.pruning import file_modification_time
from tallyhouse.streaming.job import StreamJob


class StockAlerts(StreamJob):
    """Log an alert whenever a load changes a product's stock status in a warehouse.

    Loads must land complete and in order. Every product's initial status is ``in_stock``. A load
    can still span micro-batches when a backlog is processed with ``files_per_batch``. A partial
    load could trigger false alerts, so its reports are buffered until the rest have been read.
    """

    inputs = (ERP_INVENTORY,)

    @cached_property
    def levels(self) -> KeyedLog:
        return self.keyed_log("stock_levels", "product_code", "warehouse_id")

    @cached_property
    def alerts(self) -> BatchLog:
        return self.log("stock_alerts")

    @cached_property
    def held(self) -> BatchLog:
        return self.log("held_reports")

    def start(
        self,
        landing: Feeds,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        self._landing = landing.location
        return super().start(landing, interval, files_per_batch)

    def stage(self, reports_df: DataFrame) -> DataFrame:
        return stage_inventory(reports_df).select(
            *STOCK_KEY,
            "snapshot_date",
            "quantity_available",
            stock_status().alias("stock_status"),
            "_loaded_at",
            file_modification_time().alias("_landed_at"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Append alerts and update stock levels.

        Only state from earlier batches is read, so a retried batch logs the same rows.
        """
        reports_df = self._whole_loads(batch, batch_id).drop("_landed_at")
        levels_df = (
            self.levels.before(batch_id, reports_df)
            if batch_id > 0
            else reports_df.limit(0)
        )
        self.alerts.append(batch_id, detect_status_changes(levels_df, reports_df))
        updated_df = get_latest_stock(
            _union_stock_levels(levels_df, reports_df)
        ).filter("is_new")
        self.levels.write(batch_id, updated_df.drop("is_new"))

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _whole_loads(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Add the previous batch's buffered reports, buffer any partial load, return the rest."""
        if (buffered_df := self.held.batch(batch_id - 1)) is not None:
            batch = batch.unionByName(buffered_df)
        load_stats_df = batch.groupBy("_loaded_at").agg(count("*"), F.min("_landed_at"))
        latest_load = load_stats_df.orderBy(desc("_loaded_at")).first()
        if latest_load is None:
            return batch
        loaded_at, received_count, first_landed_at = latest_load
        if self._landed_reports(loaded_at, first_landed_at) <= received_count:
            return batch
        is_partial_load = col("_loaded_at") == timestamp_literal(loaded_at)
        self.held.append(batch_id, batch.filter(is_partial_load))
        return batch.filter(~is_partial_load)

    def _landed_reports(self, loaded_at: datetime, first_landed_at: int) -> int:
        """Count a load's rows in the landing zone, pruning files older than its first file."""
        landed_df = Feeds(self.spark, self._landing).deliveries(ERP_INVENTORY)
        in_load = col(ERP_INVENTORY.stamp) == timestamp_literal(loaded_at)
        return landed_df.filter(
            in_load & (file_modification_time() >= first_landed_at)
        ).count()


def detect_status_changes(levels_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Return the status changes per load in ``reports_df``, starting from ``levels_df``."""
    effective_df = _drop_stale_reports(
        _union_stock_levels(levels_df, reports_df)
    ).distinct()
    return (
        with_previous(
            effective_df,
            ["product_code", "warehouse_id"],
            ["_loaded_at"],
            "stock_status",
        )
        .withColumn(
            "previous_status", coalesce("previous.stock_status", lit("in_stock"))
        )
        .filter("is_new AND stock_status != previous_status")
        .select(
            *STOCK_KEY,
            col("_loaded_at").alias("loaded_at"),
            "snapshot_date",
            "previous_status",
            "stock_status",
            "quantity_available",
        )
    )


def _union_stock_levels(levels_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    return levels_df.withColumn("is_new", lit(False)).unionByName(
        reports_df.withColumn("is_new", lit(True))
    )


def _drop_stale_reports(reports_df: DataFrame) -> DataFrame:
    """Drop reports loaded with or after a report for the same key with a later snapshot date.

    Reports are aggregated first, so the window sees one row per key and date regardless of reloads.
    """
    later_dates_window = (
        stock_key_window()
        .orderBy(desc("snapshot_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_df = (
        reports_df.groupBy(*STOCK_KEY, "snapshot_date")
        .agg(
            F.min("_loaded_at").alias("first_load"),
            F.max("_loaded_at").alias("last_load"),
        )
        .withColumn("outdated_at", F.min("first_load").over(later_dates_window))
        .filter("last_load >= outdated_at")
    )
    is_stale = col("_loaded_at") >= col("outdated_at")
    return join_dimension(
        reports_df,
        superseded_df,
        *STOCK_KEY,
        "snapshot_date",
        how="left_anti",
        where=is_stale,
    )
