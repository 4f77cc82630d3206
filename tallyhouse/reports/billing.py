"""Payment outcomes, duplicate charges, overdue invoices and subscriptions, in billed currencies."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    lag,
    lead,
    lit,
    lower,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.dates import month_start, seconds_between
from tallyhouse.functions.money import (
    MONEY_TYPE,
    coalesce_zero,
    safe_divide,
    total,
    sum_or_zero,
)
from tallyhouse.functions.rules import is_captured_payment, is_successful_payment
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.neighbours import with_previous
from tallyhouse.operators.overall import with_global_aggregate

# Statuses of invoices that have been issued and not voided.
BILLED_STATUSES = ("open", "paid", "uncollectible")


def payment_outcomes_monthly(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return monthly payment success rate, captures and refunds by invoice status and currency."""
    invoice_lookup = invoices.select("invoice_id", "invoice_status", "currency")
    attempt_count = count("*")
    success_count = count_if(is_successful_payment())
    captured_amount = sum_or_zero(when(is_captured_payment(), col("amount")))
    refunded_amount = sum_or_zero(when(is_captured_payment(), col("amount_refunded")))
    return (
        join_dimension(payments, invoice_lookup, "invoice_id")
        .groupBy(
            month_start("created_at").alias("month_start"), "invoice_status", "currency"
        )
        .agg(
            attempt_count.alias("payments"),
            success_count.alias("succeeded"),
            count_if(col("payment_status") == "failed").alias("failed"),
            count_if(col("amount_refunded") > 0).alias("with_refund"),
            safe_divide(success_count, attempt_count).alias("success_rate"),
            captured_amount.alias("captured_amount"),
            refunded_amount.alias("refunded_amount"),
            (captured_amount - refunded_amount).cast(MONEY_TYPE).alias("net_amount"),
        )
    )


def duplicate_charges(
    payments: DataFrame,
    max_gap: timedelta = timedelta(minutes=15),
    shared_accounts: tuple[int, ...] = (),
) -> DataFrame:
    """Return captured payments that repeat a customer, invoice and amount within ``max_gap``.

    Direct charges have a null invoice ID, and nulls are treated as equal. This causes false
    positives on accounts used by many people; list those in ``shared_accounts`` to exclude them.
    ``unrefunded`` is the amount still owed to the customer.
    """
    is_personal = ~col("customer_id").isin(*shared_accounts)
    charges = payments.filter(
        is_captured_payment() & (col("amount") > 0) & is_personal
    ).dropna(subset=["customer_id", "created_at"])
    order_cols = ["created_at", "payment_id"]
    lagged = with_previous(
        charges, ["customer_id", "invoice_id", "amount"], order_cols, *order_cols
    )
    gap_seconds = seconds_between(col("previous.created_at"), col("created_at"))
    unrefunded = greatest(col("amount") - coalesce_zero("amount_refunded"), lit(0))
    return lagged.filter(gap_seconds <= max_gap.total_seconds()).select(
        "payment_id",
        "customer_id",
        "invoice_id",
        "amount",
        "created_at",
        col("previous.payment_id").alias("repeats_payment_id"),
        gap_seconds.alias("seconds_later"),
        unrefunded.cast(MONEY_TYPE).alias("unrefunded"),
    )


def receivables_aging(invoices: DataFrame, as_of: date) -> DataFrame:
    """Bucket open amounts per customer and currency by days past due date (or creation, if null)."""
    days_overdue = coalesce_zero(
        datediff(lit(as_of), to_date(coalesce("due_date", "created_at")))
    )
    buckets = {
        "not_due": days_overdue <= 0,
        "overdue_1_30": days_overdue.between(1, 30),
        "overdue_31_60": days_overdue.between(31, 60),
        "overdue_61_90": days_overdue.between(61, 90),
        "overdue_over_90": days_overdue > 90,
    }
    remaining = col("amount_remaining")
    return (
        invoices.filter((col("invoice_status") == "open") & (remaining > 0))
        .groupBy("customer_id", lower("currency").alias("currency"))
        .agg(
            count("*").alias("open_invoices"),
            total(remaining).alias("outstanding"),
            *(
                sum_or_zero(when(condition, remaining)).alias(name)
                for name, condition in buckets.items()
            ),
            F.max(days_overdue).alias("max_days_overdue"),
        )
    )


def subscription_revenue_movements(invoices: DataFrame) -> DataFrame:
    """Return the monthly change in subscription billing by currency and movement type."""
    monthly_billing = (
        invoices.dropna(subset=["subscription_id", "period_start"])
        .filter((col("amount_due") > 0) & col("invoice_status").isin(*BILLED_STATUSES))
        .groupBy(
            "subscription_id",
            lower("currency").alias("currency"),
            month_start("period_start").alias("month"),
        )
        .agg(total("amount_due").alias("amount"))
    )
    movements = (
        _compute_monthly_movements(monthly_billing)
        .groupBy("month_start", "currency", "movement")
        .agg(
            count("*").alias("subscriptions"),
            total("billed").alias("billed"),
            total("billed_change").alias("billed_change"),
        )
    )
    # Drop the month after the last billed month: with no data yet, every subscription looks lost.
    last_billed = F.max(when(col("movement") != "lost", col("month_start")))
    with_last_billed = with_global_aggregate(movements, "last_billed", last_billed)
    return with_last_billed.filter("month_start <= last_billed").drop("last_billed")


def _compute_monthly_movements(monthly_billing: DataFrame) -> DataFrame:
    """Emit a movement for each billed month, plus a "lost" row if the next month is unbilled."""
    window = Window.partitionBy("subscription_id", "currency").orderBy("month")
    month, amount = col("month"), col("amount")
    is_consecutive = lag(month).over(window) == add_months(month, -1)
    with_adjacent_months = monthly_billing.select(
        "*",
        lag(month).over(window).isNull().alias("is_first"),
        coalesce_zero(when(is_consecutive, lag(amount).over(window))).alias("before"),
        lead(month).over(window).eqNullSafe(add_months(month, 1)).alias("goes_on"),
    )

    previous_amount = col("before")
    movement = (
        when(col("is_first"), "new")
        .when(previous_amount == 0, "resumed")
        .when(amount > previous_amount, "expanded")
        .when(amount < previous_amount, "contracted")
        .otherwise("unchanged")
    )
    billed_event = struct(
        month.alias("month_start"),
        movement.alias("movement"),
        amount.alias("billed"),
        (amount - previous_amount).cast(MONEY_TYPE).alias("billed_change"),
    )
    churn_event = struct(
        add_months(month, 1).alias("month_start"),
        lit("lost").alias("movement"),
        lit(0).cast(MONEY_TYPE).alias("billed"),
        (-amount).alias("billed_change"),
    )
    events = when(col("goes_on"), array(billed_event)).otherwise(
        array(billed_event, churn_event)
    )
    return with_adjacent_months.select("currency", inline(events))
