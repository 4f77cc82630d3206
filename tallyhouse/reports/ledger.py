"""Accounting reports: revenue restatements for closed months and payment-to-order matching."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_sub,
    greatest,
    isnull,
    lead,
    lit,
    to_date,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import MONEY_TYPE, total
from tallyhouse.functions.rules import (
    is_captured_payment,
    is_dated_sale,
    order_net_amount,
)
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.running import RunningTotal, with_running_totals
from tallyhouse.storage.scratch import materialize

# Tie-break order for equal timestamps, so a payment's lookback window includes both endpoints.
OPENS, ORDER, CLOSES = range(3)


def revenue_restatements(
    deliveries: DataFrame, first_close: date, last_close: date
) -> DataFrame:
    """Return each month's revenue at its initial close and at every later close that restated it.

    Books close on the first of each month and include data loaded by the end of that day. Each
    order version is posted at the first close that includes it and reversed at the close that
    supersedes it, so the cost scales with the number of versions rather than closes.
    """
    close_date = add_months(month_start(date_sub(to_date("_loaded_at"), 1)), 1)
    with_close_date = deliveries.withColumn(
        "seen", greatest(close_date, lit(first_close))
    )
    versions = latest_per_key(
        with_close_date, ["order_id", "seen"], "_loaded_at"
    ).withColumn(
        "replaced", lead("seen").over(Window.partitionBy("order_id").orderBy("seen"))
    )
    month = month_start("created_at")
    postings = (
        versions.filter(is_dated_sale())
        .withColumn("posted", greatest("seen", add_months(month, 1)))
        .filter("replaced IS NULL OR posted < replaced")
        .selectExpr("*", "stack(2, posted, 1, replaced, -1) AS (closed_on, sign)")
        .filter(col("closed_on") <= last_close)
    )
    order_delta = col("orders")
    revenue_delta = col("revenue")
    changes = (
        postings.groupBy("order_id", month.alias("month_start"), "closed_on")
        .agg(
            F.sum("sign").alias("orders"),
            total(order_net_amount() * col("sign")).alias("revenue"),
        )
        .filter((order_delta != 0) | (revenue_delta != 0))
        .groupBy("month_start", "closed_on")
        .agg(
            count_if(order_delta > 0).alias("orders_added"),
            count_if(order_delta < 0).alias("orders_removed"),
            count_if(order_delta == 0).alias("orders_repriced"),
            total(revenue_delta).alias("revenue_change"),
        )
    )
    window = Window.partitionBy("month_start").orderBy("closed_on")
    return changes.select(
        *changes.columns[:-1],
        F.sum(col("orders_added") - col("orders_removed"))
        .over(window)
        .alias("orders_count"),
        F.sum("revenue_change").over(window).cast(MONEY_TYPE).alias("net_revenue"),
        "revenue_change",
    )


def match_payments_to_orders(
    payments: DataFrame,
    orders: DataFrame,
    order_deliveries: DataFrame,
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Match each captured direct charge to its latest candidate order.

    ``candidates`` counts the customer's orders in the preceding ``lookback`` whose total, in any
    delivered version, equals the charge. ``order_payments`` counts the charges matched to the order.

    Orders are numbered by customer, total and time, so a charge's candidates are the range of
    numbers between its window's start and end. This avoids a many-to-many join on busy accounts.
    """
    charges = materialize(
        payments.filter(isnull("invoice_id") & is_captured_payment()).select(
            "payment_id", "customer_id", "amount", "created_at"
        )
    )
    order_totals = order_deliveries.select(
        "order_id", col("total_price").alias("amount")
    ).distinct()
    sort_keys = ["customer_id", "amount", "moment"]
    created_at = col("created_at")

    def build_events(
        df: DataFrame,
        event_type: int,
        event_time: Column,
        id_column: str,
        *extra_columns: str,
    ) -> DataFrame:
        events = df.withColumns(
            {"moment": event_time, "kind": lit(event_type), "id": col(id_column)}
        )
        return events.select(*sort_keys, "kind", "id", *extra_columns).dropna(
            subset=sort_keys
        )

    start_events = build_events(
        charges, OPENS, created_at - lit(lookback), "payment_id"
    )
    end_events = build_events(charges, CLOSES, created_at, "payment_id")
    order_events = build_events(
        orders.join(order_totals, "order_id"),
        ORDER,
        created_at,
        "order_id",
        "order_status",
    )
    event_type = col("kind")
    numbered_events = materialize(
        with_running_totals(
            order_events.unionByName(
                start_events.union(end_events), allowMissingColumns=True
            ),
            [col(name) for name in (*sort_keys, "kind", "id")],
            RunningTotal("number", (event_type == ORDER).cast("int")),
        )
    )
    candidate_ranges = (
        numbered_events.filter(event_type != ORDER)
        .groupBy(col("id").alias("payment_id"))
        .agg(
            (F.max("number") - F.min("number")).alias("candidates"),
            F.max("number").alias("last"),
        )
    )
    numbered_orders = numbered_events.filter(event_type == ORDER).selectExpr(
        "number AS last", "id AS order_id", "moment AS ordered_at", "order_status"
    )
    matched = materialize(
        join_dimension(
            candidate_ranges.filter("candidates > 0"), numbered_orders, "last"
        ).drop("last")
    )
    payment_counts = matched.groupBy("order_id").agg(count("*").alias("order_payments"))
    all_charges = charges.join(
        join_dimension(matched, payment_counts, "order_id"), "payment_id", "left"
    )
    return all_charges.drop("created_at").fillna(0, "candidates")
