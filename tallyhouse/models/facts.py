"""The order, payment and inventory facts. Foreign keys are null if no dimension row matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, isnotnull, isnull, lit, to_date, when

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.money import MONEY_TYPE, coalesce_zero
from tallyhouse.functions.rules import is_successful_payment, stock_status
from tallyhouse.models.intermediate import orders_with_items
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.neighbours import with_previous
from tallyhouse.settings import Run

LINE_MEASURES = (
    "line_items_count",
    "total_units",
    "items_net_amount",
    "distinct_products",
)
IS_UNKNOWN_COLUMN = "_is_unknown"


def fct_orders(
    orders: DataFrame, items: DataFrame, customers: DataFrame | None, run_config: Run
) -> DataFrame:
    """Build the order fact, one row per order, with dimension keys and line item measures."""
    return build_order_headers(
        orders_with_items(orders, items), customers, run_config, *LINE_MEASURES
    )


def build_order_headers(
    orders: DataFrame, customers: DataFrame | None, run_config: Run, *measures: str
) -> DataFrame:
    """Select the order fact's header columns, plus any ``measures`` already on ``orders``.

    ``customers`` must be unique on ``customer_id``. If it is None, ``customer_key`` is omitted.
    """
    keyed_orders = orders if customers is None else with_customer_key(orders, customers)
    return keyed_orders.select(
        "order_id",
        *([] if customers is None else ["customer_key"]),
        "customer_id",
        run_config.calendar.key_of("created_at").alias("order_date_key"),
        "order_status",
        "payment_status",
        "fulfillment_status",
        "cancel_reason",
        "subtotal",
        "tax",
        "shipping",
        "total_price",
        "total_discount",
        *measures,
        "created_at",
        "updated_at",
        "cancelled_at",
        "closed_at",
        timestamp_literal(run_config.started_at).alias("_loaded_at"),
    )


def fct_payments(
    payments: DataFrame, invoices: DataFrame, customers: DataFrame, run_config: Run
) -> DataFrame:
    """Build the payment fact, one row per charge attempt, keeping each payment's ``_loaded_at``."""
    with_invoice_status = join_dimension(
        payments, invoices.select("invoice_id", "invoice_status"), "invoice_id"
    )
    return build_payment_headers(
        with_invoice_status, customers, run_config, "invoice_status"
    )


def build_payment_headers(
    payments: DataFrame, customers: DataFrame, run_config: Run, *extra_columns: str
) -> DataFrame:
    """Select the payment fact's base columns, plus any ``extra_columns`` already on ``payments``."""
    return with_customer_key(payments, customers).select(
        "payment_id",
        "customer_key",
        "customer_id",
        "invoice_id",
        run_config.calendar.key_of("created_at").alias("payment_date_key"),
        "amount",
        "amount_refunded",
        (col("amount") - col("amount_refunded")).cast(MONEY_TYPE).alias("net_amount"),
        "payment_status",
        *extra_columns,
        is_successful_payment().alias("is_successful"),
        (col("amount_refunded") > 0).alias("has_refund"),
        "created_at",
        "_loaded_at",
    )


def fct_refunds(
    payment_versions: DataFrame, customers: DataFrame, run_config: Run
) -> DataFrame:
    """Build the refund fact, one row per load that changed a payment's refunded amount.

    Reversals are negative, and versions with a null refunded amount are skipped. A payment's
    rows sum to its latest refunded amount.
    """
    amount_refunded = col("amount_refunded")
    payment_id = col("payment_id")
    # Payments that were never refunded produce no rows, so skip comparing their versions.
    refunded_ids = payment_versions.filter(amount_refunded != 0).select(
        payment_id.alias("_refunded_id")
    )
    versions = (
        payment_versions.dropna(subset="amount_refunded")
        .join(
            refunded_ids.distinct(),
            payment_id.eqNullSafe(col("_refunded_id")),
            "left_semi",
        )
        .distinct()
    )
    refund_delta = (amount_refunded - coalesce_zero("previous.amount_refunded")).cast(
        MONEY_TYPE
    )
    lagged_versions = with_previous(
        versions, ["payment_id"], ["_loaded_at"], "amount_refunded"
    )
    return with_customer_key(
        lagged_versions.filter(refund_delta != 0), customers
    ).select(
        surrogate_key("payment_id", "_loaded_at").alias("refund_key"),
        "payment_id",
        col("_loaded_at").alias("recorded_at"),
        run_config.calendar.key_of("_loaded_at").alias("refund_date_key"),
        "customer_key",
        "customer_id",
        "invoice_id",
        col("amount").alias("payment_amount"),
        refund_delta.alias("refund_amount"),
        amount_refunded.alias("refunded_to_date"),
        (amount_refunded > col("amount")).alias("exceeds_payment"),
        datediff(to_date("_loaded_at"), to_date("created_at")).alias(
            "days_since_payment"
        ),
    )


def fct_inventory(
    inventory: DataFrame, products: DataFrame, run_config: Run
) -> DataFrame:
    """Build the inventory fact, one row per input row.

    Pass the latest snapshot for current stock, or all daily snapshots for a history.
    ``products`` must be unique on ``product_code`` and carry the product master's ``unit_cost``.
    """
    costs = products.select("product_code", "unit_cost", lit(True).alias("is_known"))
    return join_dimension(inventory.drop("unit_cost"), costs, "product_code").select(
        when(col("is_known"), surrogate_key("product_code")).alias("product_key"),
        "product_code",
        "warehouse_id",
        "snapshot_date",
        "quantity_on_hand",
        "quantity_available",
        "quantity_reserved",
        "unit_cost",
        "inventory_value",
        "reorder_point",
        "reorder_quantity",
        stock_status().alias("stock_status"),
        timestamp_literal(run_config.started_at).alias("_loaded_at"),
    )


def find_unknown_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the customer ids in ``df`` that have no match in ``customers``.

    The result can replace ``customers`` when calling ``with_customer_key`` on the same rows.
    Unknown ids are few, so they can be broadcast even when the known customers are too many.
    """
    referenced_ids = df.select("customer_id").dropna().distinct()
    return referenced_ids.join(customers, "customer_id", "left_anti").withColumn(
        IS_UNKNOWN_COLUMN, lit(True)
    )


def with_customer_key(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_key``, recomputed after the join so that only ids are shuffled or broadcast.

    ``customers`` is either the known customers or the ``find_unknown_customers`` result for ``df``.
    """
    customer_ids = customers.select("customer_id", lit(True).alias("is_listed"))
    is_known = col("is_listed")
    if IS_UNKNOWN_COLUMN in customers.columns:
        is_known = isnotnull("customer_id") & isnull("is_listed")
    customer_key = when(is_known, surrogate_key("customer_id"))
    return join_dimension(df, customer_ids, "customer_id").withColumn(
        "customer_key", customer_key
    )
