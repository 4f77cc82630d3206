"""Data quality check definitions for each source and model."""

from __future__ import annotations

from datetime import timedelta

from tallyhouse.quality.checks import (
    AcceptedValues,
    Check,
    Expression,
    NotNull,
    Recency,
    Relationships,
    Unique,
)

# Accepted values: status codes documented by the source systems and labels derived by the models.
ORDER_STATUSES = ("open", "closed", "cancelled", "archived")
PRODUCT_STATUSES = ("active", "archived", "draft")
PAYMENT_STATUSES = ("succeeded", "pending", "failed", "canceled", "refunded")
INVOICE_STATUSES = ("draft", "open", "paid", "uncollectible", "void")
CUSTOMER_TIERS = ("high", "medium", "low")
LIFECYCLE_STATES = ("active", "at_risk", "churned", "no_orders")
STOCK_STATUSES = ("in_stock", "low_stock", "out_of_stock")

ONE_DAY = timedelta(days=1)


def primary_key_checks(column: str) -> list[Check]:
    return [Unique(column), NotNull(column)]


def foreign_key_checks(
    column: str, parent: str, parent_column: str | None = None
) -> list[Check]:
    return [NotNull(column), Relationships(column, parent, parent_column or column)]


def not_null_checks(*columns: str) -> list[Check]:
    return [NotNull(column) for column in columns]


def non_negative_checks(*columns: str) -> list[Check]:
    return [Expression(column, ">= 0") for column in columns]


def positive_checks(*columns: str) -> list[Check]:
    return [Expression(column, "> 0") for column in columns]


CHECKS: dict[str, list[Check]] = {
    "shop_customers": [*primary_key_checks("id"), NotNull("email")],
    "shop_orders": primary_key_checks("id"),
    "shop_order_line": [
        *primary_key_checks("id"),
        *foreign_key_checks("order_id", "shop_orders", "id"),
    ],
    "shop_products": primary_key_checks("id"),
    "pay_customers": primary_key_checks("id"),
    "pay_payments": [
        *primary_key_checks("id"),
        *foreign_key_checks("customer_id", "pay_customers", "id"),
    ],
    "pay_invoices": [
        *primary_key_checks("id"),
        *foreign_key_checks("customer_id", "pay_customers", "id"),
    ],
    "erp_products": [
        *primary_key_checks("product_code"),
        *primary_key_checks("product_id"),
    ],
    "erp_inventory_snapshots": not_null_checks(
        "warehouse_id", "product_code", "snapshot_date"
    ),
    "erp_suppliers": primary_key_checks("supplier_id"),
    "stg_customers": [*primary_key_checks("customer_id"), NotNull("email")],
    "stg_orders": [
        *primary_key_checks("order_id"),
        AcceptedValues("order_status", ORDER_STATUSES),
        *non_negative_checks("total_price"),
    ],
    "stg_order_items": [
        *primary_key_checks("order_item_id"),
        *foreign_key_checks("order_id", "stg_orders"),
        *positive_checks("quantity"),
        *non_negative_checks("unit_price"),
    ],
    "stg_products": [
        *primary_key_checks("product_id"),
        AcceptedValues("product_status", PRODUCT_STATUSES),
    ],
    "stg_pay_customers": [*primary_key_checks("customer_id"), NotNull("email")],
    "stg_payments": [
        *primary_key_checks("payment_id"),
        *foreign_key_checks("customer_id", "stg_pay_customers"),
        AcceptedValues("payment_status", PAYMENT_STATUSES),
        *non_negative_checks("amount", "amount_refunded"),
    ],
    "stg_invoices": [
        *primary_key_checks("invoice_id"),
        *foreign_key_checks("customer_id", "stg_pay_customers"),
        AcceptedValues("invoice_status", INVOICE_STATUSES),
        *non_negative_checks("amount_due"),
    ],
    "stg_erp_products": [
        *primary_key_checks("product_code"),
        *positive_checks("unit_cost", "list_price"),
    ],
    "stg_inventory": [
        *not_null_checks("warehouse_id", "product_code", "snapshot_date"),
        *non_negative_checks("quantity_on_hand", "quantity_available"),
    ],
    "stg_suppliers": primary_key_checks("supplier_id"),
    "dim_date": primary_key_checks("date_day"),
    "dim_customers": [
        *primary_key_checks("customer_key"),
        *primary_key_checks("customer_id"),
        NotNull("email"),
        AcceptedValues("customer_tier", CUSTOMER_TIERS),
        AcceptedValues("customer_lifecycle", LIFECYCLE_STATES),
        *non_negative_checks("payments_lifetime_value", "orders_net_revenue"),
        Recency("_loaded_at", ONE_DAY),
    ],
    "dim_products": [
        *primary_key_checks("product_key"),
        *primary_key_checks("product_code"),
        *non_negative_checks("gross_margin", "margin_pct"),
    ],
    "fct_orders": [
        *primary_key_checks("order_id"),
        *foreign_key_checks("customer_key", "dim_customers"),
        *foreign_key_checks("order_date_key", "dim_date", "date_day"),
        AcceptedValues("order_status", ORDER_STATUSES),
        *non_negative_checks("total_price", "total_discount"),
        Recency("created_at", ONE_DAY),
    ],
    "fct_payments": [
        *primary_key_checks("payment_id"),
        *foreign_key_checks("customer_key", "dim_customers"),
        *foreign_key_checks("payment_date_key", "dim_date", "date_day"),
        AcceptedValues("payment_status", PAYMENT_STATUSES),
        *non_negative_checks("amount", "net_amount"),
        Recency("created_at", ONE_DAY),
    ],
    "fct_refunds": [
        *primary_key_checks("refund_key"),
        *foreign_key_checks("customer_key", "dim_customers"),
        *foreign_key_checks("refund_date_key", "dim_date", "date_day"),
    ],
    "fct_inventory_snapshots": [
        *foreign_key_checks("product_key", "dim_products"),
        *not_null_checks("warehouse_id", "product_code", "snapshot_date"),
        AcceptedValues("stock_status", STOCK_STATUSES),
        *non_negative_checks(
            "quantity_on_hand", "quantity_available", "inventory_value"
        ),
    ],
}
