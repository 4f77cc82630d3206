"""Streaming jobs that process payment updates."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.money import MONEY_TYPE, coalesce_zero
from tallyhouse.functions.rules import customer_tier, is_successful_payment
from tallyhouse.models.staging import stage_pay_customers, stage_payments
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.sources.schemas import PAY_CUSTOMERS, PAY_PAYMENTS
from tallyhouse.storage.incremental import upsert
from tallyhouse.storage.logs import KeyedLog
from tallyhouse.storage.scratch import scratch_copy
from tallyhouse.storage.tables import Table, partition_by_month
from tallyhouse.streaming.changes import ChangeSet, indicator, record_changes
from tallyhouse.streaming.job import StreamJob


class CurrentPayments(StreamJob):
    """Upsert staged payments, keeping the most recently loaded version of each."""

    inputs = (PAY_PAYMENTS,)

    @cached_property
    def payments(self) -> Table:
        return self.table("payments", partition_by_month("created_at"))

    def stage(self, payments_df: DataFrame) -> DataFrame:
        return stage_payments(payments_df)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        upsert(self.payments, batch, "payment_id", _merge_latest_loaded)

    def read(self) -> DataFrame:
        return self.payments.read()


class CustomerTiers(StreamJob):
    """Maintain each paying customer's lifetime value and tier, retracting refunded payments.

    Totals are tracked for every customer ID, since a payment may arrive before its customer
    record. ``read`` only returns them once that record has arrived from the payment processor.
    Each batch writes totals only for the customers it affects.
    """

    inputs = (PAY_PAYMENTS, PAY_CUSTOMERS)

    @cached_property
    def totals(self) -> KeyedLog:
        return self.keyed_log("customer_totals", "customer_id")

    def stage(self, payments_df: DataFrame, customers_df: DataFrame) -> DataFrame:
        charges_df = stage_payments(payments_df).select(
            "payment_id", "customer_id", "amount", "payment_status", "_loaded_at"
        )
        accounts_df = stage_pay_customers(customers_df).select("customer_id")
        return charges_df.unionByName(accounts_df, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        change_log = self.keyed_log("payment_changes", "payment_id")
        changes = record_changes(
            change_log, batch.dropna(subset="payment_id"), batch_id
        )
        batch_accounts_df = batch.filter("payment_id IS NULL").selectExpr(
            "customer_id", "1L AS accounts"
        )
        # Materialize: a micro-batch gets no predicate pushdown, so each read decodes all its files.
        with scratch_copy(self.spark, batch_accounts_df) as accounts_df:
            totals_df = changes.net_effect(
                col("customer_id"),
                counted=col("customer_id").isNotNull(),
                onto=self._with_stored_totals(accounts_df, changes, batch_id),
                total_payments=lit(1).cast("bigint"),
                successful_payments=indicator(is_successful_payment()),
                lifetime_value=coalesce_zero(
                    when(is_successful_payment(), col("amount"))
                ),
                accounts=lit(None).cast("bigint"),
            )
            self.totals.write(batch_id, totals_df)

    def read(self) -> DataFrame:
        ltv = col("lifetime_value").cast(MONEY_TYPE)
        payers_df = (
            self.totals.read()
            .filter("accounts > 0 AND total_payments > 0")
            .drop("accounts")
        )
        return payers_df.withColumns(
            {"lifetime_value": ltv, "customer_tier": customer_tier(ltv)}
        )

    def _with_stored_totals(
        self, accounts_df: DataFrame, changes: ChangeSet, batch_id: int
    ) -> DataFrame:
        """Union the batch's accounts with the stored totals of all customers the batch affects."""
        if batch_id == 0:
            return accounts_df
        key_dfs = (
            df.select("customer_id")
            for df in (changes.added, changes.removed, accounts_df)
        )
        stored_df = self.totals.before(batch_id, reduce(DataFrame.union, key_dfs))
        return stored_df.unionByName(accounts_df, allowMissingColumns=True)


def _merge_latest_loaded(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    return latest_per_key(stored.unionByName(batch), [key], "_loaded_at")
