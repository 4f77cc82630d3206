"""Streaming job that tracks the history of shop customer records."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from tallyhouse.models.staging import stage_customers
from tallyhouse.operators.history import with_valid_to
from tallyhouse.operators.latest import earliest_per_key
from tallyhouse.sources.schemas import SHOP_CUSTOMERS
from tallyhouse.storage.logs import KeyedLog
from tallyhouse.streaming.job import StreamJob


class CustomerHistory(StreamJob):
    """Maintain an SCD Type 2 history of every version, including those between snapshots.

    A late-arriving version is inserted by ``valid_from`` and shortens the previous version's
    validity interval.
    """

    inputs = (SHOP_CUSTOMERS,)

    @cached_property
    def history(self) -> KeyedLog:
        return self.keyed_log("customer_history", "customer_id", "valid_from")

    def stage(self, customers_df: DataFrame) -> DataFrame:
        return (
            stage_customers(customers_df)
            .dropna(subset="updated_at")
            .withColumnRenamed("updated_at", "valid_from")
            .select(
                "customer_id",
                "email",
                "full_name",
                "country_code",
                "valid_from",
                "_loaded_at",
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Recompute validity intervals for the batch's customers.

        Duplicate versions are resolved by keeping the earliest loaded record.
        """
        if batch_id > 0:
            batch = batch.union(
                self.history.before(batch_id, batch).select(*batch.columns)
            )
        versions_df = earliest_per_key(batch, self.history.keys, "_loaded_at")
        self.history.write(batch_id, with_valid_to(versions_df, "customer_id"))

    def read(self) -> DataFrame:
        return self.history.read().drop("_loaded_at")
