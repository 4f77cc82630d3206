"""Periodic snapshots that maintain SCD Type 2 history for customers and products.

Snapshots run separately from the build and are shared by all targets. History can't be rebuilt
from current rows, so a full refresh must never modify it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.models.staging import Staging
from tallyhouse.operators.history import apply_scd2_changes, create_open_versions
from tallyhouse.sources.feeds import Feeds
from tallyhouse.storage.tables import PartitionSpec, Table

# History tables are partitioned by the batch ID of the run that closed each version.
CLOSED_IN_RUN = "closed_in_run"
OPEN_PARTITION = 0


@dataclass(frozen=True)
class Snapshot:
    name: str
    rows: Callable[[Staging], DataFrame]
    key: str
    tracked: tuple[str, ...]

    def history(self, spark: SparkSession, root: str) -> Table:
        return Table(
            spark, f"{root}/snapshots/{self.name}", PartitionSpec(CLOSED_IN_RUN)
        )


CUSTOMER_SNAPSHOT = Snapshot(
    "scd_customers",
    lambda staging: staging.customers,
    key="customer_id",
    tracked=("email", "full_name", "country_code"),
)
PRODUCT_SNAPSHOT = Snapshot(
    "scd_products",
    lambda staging: staging.erp_products,
    key="product_code",
    tracked=("product_name", "category_code", "unit_cost", "list_price", "is_active"),
)
SNAPSHOTS = (CUSTOMER_SNAPSHOT, PRODUCT_SNAPSHOT)


def take_snapshot(feeds: Feeds, root: str, snapshot: Snapshot) -> Table:
    """Merge the current rows into the history table at ``<root>/snapshots/<name>``.

    Each run reads and overwrites the open versions and adds a partition for those it closes.
    Previously closed versions are neither read nor rewritten.
    """
    history = snapshot.history(feeds.spark, root)
    history.recover()
    current_df = snapshot.rows(Staging(feeds)).select(
        snapshot.key, *snapshot.tracked, "updated_at"
    )
    if history.exists():
        versions = apply_scd2_changes(
            history.read([OPEN_PARTITION]), current_df, snapshot.key
        )
    else:
        versions = create_open_versions(current_df, snapshot.key)

    batch_id = (history.last_batch_id() or 0) + 1
    partition_value = when(col("valid_to").isNull(), OPEN_PARTITION).otherwise(batch_id)
    history.replace_partitions(
        versions.withColumn(CLOSED_IN_RUN, partition_value), batch_id=batch_id
    )
    return history


def register_snapshot_views(spark: SparkSession, root: str) -> None:
    """Register each existing history table as the temp view ``snapshots__<name>``."""
    for snapshot in SNAPSHOTS:
        history = snapshot.history(spark, root)
        if history.exists():
            history.read().createOrReplaceTempView(f"snapshots__{snapshot.name}")
