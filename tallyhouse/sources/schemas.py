"""Definitions and schemas of the raw feeds from the shop, the payment processor and the ERP."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SourceSystem:
    """A source system, with its load timestamp column and freshness thresholds in hours."""

    name: str
    stamp: str
    warn_after_hours: int
    error_after_hours: int


@dataclass(frozen=True)
class Feed:
    """A raw source table. Versioned feeds retain every load, so a key can have multiple rows.

    The attributes below optimize the cached current rows and do not affect results.

    Attributes:
        details: Columns unused by builds and checks, which are only loaded on demand.
        grouped_by: The usual aggregation key, used to cluster the cached rows.
    """

    name: str
    system: SourceSystem
    key: tuple[str, ...]
    versioned: bool
    columns: str
    details: tuple[str, ...] = ()
    grouped_by: str | None = None

    @property
    def stamp(self) -> str:
        return self.system.stamp

    @property
    def schema(self) -> str:
        return f"{self.columns}, {self.stamp} timestamp_ntz"


SHOP = SourceSystem(
    "shop", "_fivetran_synced", warn_after_hours=12, error_after_hours=24
)
PAY = SourceSystem("pay", "_fivetran_synced", warn_after_hours=12, error_after_hours=24)
ERP = SourceSystem("erp", "_batch_loaded_at", warn_after_hours=26, error_after_hours=48)

SHOP_CUSTOMERS = Feed(
    "shop_customers",
    SHOP,
    key=("id",),
    versioned=True,
    columns="""
        id bigint, email string, first_name string, last_name string, phone string,
        city string, province string, country string, country_code string,
        orders_count bigint, total_spent bigint,
        accepts_marketing boolean, verified_email boolean, tax_exempt boolean, tags string,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    details=("phone", "city", "province", "country", "total_spent", "tags", SHOP.stamp),
)
SHOP_ORDERS = Feed(
    "shop_orders",
    SHOP,
    key=("id",),
    versioned=True,
    columns="""
        id bigint, customer_id bigint,
        status string, financial_status string, fulfillment_status string, cancel_reason string,
        subtotal_price decimal(18,2), total_tax decimal(18,2),
        total_shipping_price_set decimal(18,2), total_price decimal(18,2),
        total_discounts decimal(18,2), total_line_items_price decimal(18,2),
        created_at timestamp_ntz, updated_at timestamp_ntz,
        cancelled_at timestamp_ntz, closed_at timestamp_ntz""",
    details=("total_line_items_price", SHOP.stamp),
)
SHOP_ORDER_LINE = Feed(
    "shop_order_line",
    SHOP,
    key=("id",),
    versioned=True,
    columns="""
        id bigint, order_id bigint, product_id bigint, variant_id bigint,
        title string, vendor string, sku string,
        quantity bigint, price bigint, total_discount bigint,
        fulfillment_status string, requires_shipping boolean, taxable boolean""",
    details=(
        "variant_id",
        "title",
        "vendor",
        "sku",
        "fulfillment_status",
        "requires_shipping",
        "taxable",
        SHOP.stamp,
    ),
    grouped_by="order_id",
)
SHOP_PRODUCTS = Feed(
    "shop_products",
    SHOP,
    key=("id",),
    versioned=False,
    columns="""
        id bigint, title string, vendor string, product_type string,
        handle string, status string, tags string,
        created_at timestamp_ntz, updated_at timestamp_ntz, published_at timestamp_ntz""",
)
PAY_CUSTOMERS = Feed(
    "pay_customers",
    PAY,
    key=("id",),
    versioned=False,
    columns="id bigint, email string, name string, created timestamp_ntz",
)
PAY_PAYMENTS = Feed(
    "pay_payments",
    PAY,
    key=("id",),
    versioned=True,
    columns="""
        id bigint, customer_id bigint, invoice_id bigint,
        amount bigint, amount_refunded bigint, status string, created timestamp_ntz""",
)
PAY_INVOICES = Feed(
    "pay_invoices",
    PAY,
    key=("id",),
    versioned=True,
    columns="""
        id bigint, customer_id bigint, subscription_id bigint,
        amount_due bigint, amount_paid bigint, amount_remaining bigint,
        status string, currency string, created timestamp_ntz,
        period_start timestamp_ntz, period_end timestamp_ntz,
        due_date timestamp_ntz, paid_at timestamp_ntz""",
)
ERP_PRODUCTS = Feed(
    "erp_products",
    ERP,
    key=("product_code",),
    versioned=True,
    columns="""
        product_code string, product_id bigint, product_name string,
        category_code string, subcategory_code string, brand string,
        unit_cost decimal(18,2), unit_price decimal(18,2), weight_kg double, is_active boolean,
        created_date timestamp_ntz, updated_date timestamp_ntz""",
)
ERP_INVENTORY = Feed(
    "erp_inventory_snapshots",
    ERP,
    key=("warehouse_id", "product_code", "snapshot_date"),
    versioned=True,
    columns="""
        warehouse_id bigint, product_code string, snapshot_date date,
        quantity_on_hand bigint, quantity_reserved bigint,
        reorder_point bigint, reorder_quantity bigint, unit_cost decimal(18,2)""",
)
ERP_SUPPLIERS = Feed(
    "erp_suppliers",
    ERP,
    key=("supplier_id",),
    versioned=False,
    columns="""
        supplier_id bigint, supplier_name string, country_code string,
        lead_time_days int, payment_terms_days int, is_active boolean,
        created_date timestamp_ntz""",
)
# Only used by the reorder plan. No model depends on it, so it is excluded from ``FEEDS``.
ERP_OFFERS = Feed(
    "erp_product_suppliers",
    ERP,
    key=("supplier_id", "product_code"),
    versioned=True,
    columns="""
        supplier_id bigint, product_code string, purchase_price decimal(18,2),
        min_order_quantity bigint, is_active boolean""",
)

FEEDS = {
    feed.name: feed
    for feed in (
        SHOP_CUSTOMERS,
        SHOP_ORDERS,
        SHOP_ORDER_LINE,
        SHOP_PRODUCTS,
        PAY_CUSTOMERS,
        PAY_PAYMENTS,
        PAY_INVOICES,
        ERP_PRODUCTS,
        ERP_INVENTORY,
        ERP_SUPPLIERS,
    )
}
