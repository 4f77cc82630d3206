"""Staging models: rename raw columns to the warehouse schema and convert amounts to dollars.

Each ``stage_*`` function maps one raw row to one staged row. Invalid values are neither dropped
nor fixed here; the data quality checks detect them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, lower, trim

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.money import MONEY_TYPE, cents_to_dollars
from tallyhouse.operators.latest import earliest_per_key
from tallyhouse.sources import schemas
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.schemas import ERP, PAY, SHOP
from tallyhouse.storage.pruning import where_key_in


def stage_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        col("id").alias("customer_id"),
        lower("email").alias("email"),
        "first_name",
        "last_name",
        trim(concat("first_name", lit(" "), "last_name")).alias("full_name"),
        "phone",
        "city",
        "province",
        "country",
        "country_code",
        "orders_count",
        cents_to_dollars("total_spent").alias("total_spent"),
        "accepts_marketing",
        "verified_email",
        "tax_exempt",
        col("tags").alias("customer_tags"),
        "created_at",
        "updated_at",
        col(SHOP.stamp).alias("_loaded_at"),
    )


def stage_orders(raw: DataFrame) -> DataFrame:
    """Stage orders. Amounts are already in dollars; ``item_count`` is an amount, not a count."""
    return raw.select(
        col("id").alias("order_id"),
        "customer_id",
        col("status").alias("order_status"),
        col("financial_status").alias("payment_status"),
        "fulfillment_status",
        "cancel_reason",
        col("subtotal_price").alias("subtotal"),
        col("total_tax").alias("tax"),
        col("total_shipping_price_set").alias("shipping"),
        "total_price",
        col("total_discounts").alias("total_discount"),
        col("total_line_items_price").alias("item_count"),
        "created_at",
        "updated_at",
        "cancelled_at",
        "closed_at",
        col(SHOP.stamp).alias("_loaded_at"),
    )


def stage_order_items(raw: DataFrame) -> DataFrame:
    net_cents = col("quantity") * col("price") - col("total_discount")
    return raw.select(
        col("id").alias("order_item_id"),
        "order_id",
        "product_id",
        "variant_id",
        col("title").alias("item_title"),
        "vendor",
        "sku",
        "quantity",
        cents_to_dollars("price").alias("unit_price"),
        cents_to_dollars("total_discount").alias("item_discount"),
        cents_to_dollars(net_cents).alias("net_amount"),
        "fulfillment_status",
        "requires_shipping",
        "taxable",
        col(SHOP.stamp).alias("_loaded_at"),
    )


def stage_products(raw: DataFrame) -> DataFrame:
    return raw.select(
        col("id").alias("product_id"),
        col("title").alias("product_title"),
        "vendor",
        "product_type",
        col("handle").alias("product_handle"),
        col("status").alias("product_status"),
        col("tags").alias("product_tags"),
        "created_at",
        "updated_at",
        "published_at",
        col(SHOP.stamp).alias("_loaded_at"),
    )


def stage_pay_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        col("id").alias("customer_id"),
        lower("email").alias("email"),
        col("name").alias("customer_name"),
        col("created").alias("created_at"),
        col(PAY.stamp).alias("_loaded_at"),
    )


def stage_payments(raw: DataFrame) -> DataFrame:
    return raw.select(
        col("id").alias("payment_id"),
        "customer_id",
        "invoice_id",
        cents_to_dollars("amount").alias("amount"),
        cents_to_dollars("amount_refunded").alias("amount_refunded"),
        col("status").alias("payment_status"),
        col("created").alias("created_at"),
        col(PAY.stamp).alias("_loaded_at"),
    )


def stage_invoices(raw: DataFrame) -> DataFrame:
    """Stage invoices with amounts in major currency units. No exchange rate is applied."""
    return raw.select(
        col("id").alias("invoice_id"),
        "customer_id",
        "subscription_id",
        cents_to_dollars("amount_due").alias("amount_due"),
        cents_to_dollars("amount_paid").alias("amount_paid"),
        cents_to_dollars("amount_remaining").alias("amount_remaining"),
        col("status").alias("invoice_status"),
        "currency",
        col("created").alias("created_at"),
        "period_start",
        "period_end",
        "due_date",
        "paid_at",
        col(PAY.stamp).alias("_loaded_at"),
    )


def stage_erp_products(raw: DataFrame) -> DataFrame:
    return raw.select(
        "product_code",
        "product_id",
        "product_name",
        "category_code",
        "subcategory_code",
        "brand",
        "unit_cost",
        col("unit_price").alias("list_price"),
        "weight_kg",
        "is_active",
        col("created_date").alias("created_at"),
        col("updated_date").alias("updated_at"),
        col(ERP.stamp).alias("_loaded_at"),
    )


def stage_inventory(raw: DataFrame) -> DataFrame:
    on_hand = col("quantity_on_hand")
    return raw.select(
        "warehouse_id",
        "product_code",
        "snapshot_date",
        "quantity_on_hand",
        "quantity_reserved",
        (on_hand - col("quantity_reserved")).alias("quantity_available"),
        "reorder_point",
        "reorder_quantity",
        "unit_cost",
        (on_hand * col("unit_cost")).cast(MONEY_TYPE).alias("inventory_value"),
        col(ERP.stamp).alias("_loaded_at"),
    )


def stage_suppliers(raw: DataFrame) -> DataFrame:
    return raw.select(
        "supplier_id",
        "supplier_name",
        "country_code",
        "lead_time_days",
        "payment_terms_days",
        "is_active",
        col("created_date").alias("created_at"),
        col(ERP.stamp).alias("_loaded_at"),
    )


def get_all_customer_ids(customers: DataFrame, pay_customers: DataFrame) -> DataFrame:
    return (
        customers.select("customer_id")
        .union(pay_customers.select("customer_id"))
        .distinct()
    )


def deduplicate_versions(df: DataFrame, key: str) -> DataFrame:
    """Keep the first-loaded row per key and non-null ``updated_at``, renamed to ``valid_from``."""
    versions = df.dropna(subset="updated_at").withColumnRenamed(
        "updated_at", "valid_from"
    )
    return earliest_per_key(versions, [key, "valid_from"], "_loaded_at")


@dataclass(frozen=True)
class Staging:
    """Lazy access to the staged current rows of each feed.

    ``customers_since`` keeps development runs small by filtering out older shop customers.
    """

    feeds: Feeds
    customers_since: date | None = None

    @classmethod
    def of(cls, spark: SparkSession, source: str) -> Staging:
        return cls(Feeds(spark, source))

    @property
    def customers(self) -> DataFrame:
        customers = stage_customers(self.feeds.current(schemas.SHOP_CUSTOMERS))
        if self.customers_since is None:
            return customers
        return customers.filter(
            col("created_at") >= timestamp_literal(self.customers_since)
        )

    @property
    def orders(self) -> DataFrame:
        return stage_orders(self.feeds.current(schemas.SHOP_ORDERS))

    @property
    def order_items(self) -> DataFrame:
        return stage_order_items(self.feeds.current(schemas.SHOP_ORDER_LINE))

    @cached_property
    def products(self) -> DataFrame:
        return stage_products(self.feeds.current(schemas.SHOP_PRODUCTS))

    @cached_property
    def pay_customers(self) -> DataFrame:
        return stage_pay_customers(self.feeds.current(schemas.PAY_CUSTOMERS))

    @cached_property
    def payments(self) -> DataFrame:
        return stage_payments(self.feeds.current(schemas.PAY_PAYMENTS))

    @cached_property
    def invoices(self) -> DataFrame:
        return stage_invoices(self.feeds.current(schemas.PAY_INVOICES))

    @property
    def erp_products(self) -> DataFrame:
        return stage_erp_products(self.feeds.current(schemas.ERP_PRODUCTS))

    @cached_property
    def inventory(self) -> DataFrame:
        return stage_inventory(self.feeds.current(schemas.ERP_INVENTORY))

    @cached_property
    def suppliers(self) -> DataFrame:
        return stage_suppliers(self.feeds.current(schemas.ERP_SUPPLIERS))

    @cached_property
    def customer_ids(self) -> DataFrame:
        """Return the customer dimension's IDs without computing its measures."""
        if self.customers_since is not None:
            return get_all_customer_ids(self.customers, self.pay_customers)
        all_versions = stage_customers(self.feeds.deliveries(schemas.SHOP_CUSTOMERS))
        return get_all_customer_ids(all_versions, self.pay_customers)

    @cached_property
    def inventory_deliveries(self) -> DataFrame:
        """Return inventory with reloads and duplicates. Saves a shuffle if deduplicated later."""
        return stage_inventory(self.feeds.deliveries(schemas.ERP_INVENTORY))

    @cached_property
    def offers(self) -> DataFrame:
        return self.feeds.current(schemas.ERP_OFFERS).withColumnRenamed(
            ERP.stamp, "_loaded_at"
        )

    @cached_property
    def order_deliveries(self) -> DataFrame:
        return stage_orders(self.feeds.deliveries(schemas.SHOP_ORDERS))

    @cached_property
    def payment_deliveries(self) -> DataFrame:
        return stage_payments(self.feeds.deliveries(schemas.PAY_PAYMENTS))

    @cached_property
    def customer_versions(self) -> DataFrame:
        deliveries = stage_customers(self.feeds.deliveries(schemas.SHOP_CUSTOMERS))
        return deduplicate_versions(deliveries, "customer_id")

    @cached_property
    def product_versions(self) -> DataFrame:
        deliveries = stage_erp_products(self.feeds.deliveries(schemas.ERP_PRODUCTS))
        return deduplicate_versions(deliveries, "product_code")

    def recent_orders(self, is_recent: Column) -> DataFrame:
        """Optimize ``orders.where(is_recent)`` for a bound on ``created_at`` or ``updated_at``."""
        feed = schemas.SHOP_ORDERS
        candidates = self.feeds.current_since(feed, lambda df: df.filter(is_recent))
        return stage_orders(candidates).filter(is_recent)

    def items_covering(self, orders: DataFrame) -> DataFrame:
        """Return all line items of ``orders``. May include items of other, equally recent orders."""
        feed = schemas.SHOP_ORDER_LINE
        filter_by_order_id = partial(where_key_in, batch=orders, key="order_id")
        return stage_order_items(self.feeds.current_since(feed, filter_by_order_id))
