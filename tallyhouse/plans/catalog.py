"""Model catalog: each model's dependencies, storage layout and load strategy."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import attrgetter
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from tallyhouse.models.dimensions import (
    dim_customers,
    dim_date,
    dim_products,
    build_dimension_keys,
)
from tallyhouse.models.facts import (
    fct_inventory,
    fct_orders,
    fct_payments,
    fct_refunds,
    build_order_headers,
    build_payment_headers,
)
from tallyhouse.models.intermediate import (
    get_latest_stock,
    revenue_daily,
    revenue_daily_multi_pass,
)
from tallyhouse.models.staging import stage_invoices, stage_payments
from tallyhouse.plans import loads
from tallyhouse.sources.lookups import LOOKUPS, Lookup
from tallyhouse.sources.schemas import FEEDS, PAY_INVOICES, PAY_PAYMENTS
from tallyhouse.storage.tables import PartitionSpec, Table, partition_by_month

if TYPE_CHECKING:
    from tallyhouse.plans.warehouse import Warehouse

BY_CREATION_MONTH = partition_by_month("created_at")
BY_SNAPSHOT_DATE = PartitionSpec("snapshot_date")
# Sort order within each partition, by partition spec.
SORT_COLUMNS_BY_LAYOUT = {
    BY_CREATION_MONTH: ("created_at",),
    BY_SNAPSHOT_DATE: ("product_code", "warehouse_id"),
}
# Maps each surrogate key in the fact tables to the natural key it is hashed from.
DIMENSION_KEYS = {"customer_key": "customer_id", "product_key": "product_code"}


@dataclass(frozen=True)
class Model:
    """Definition of a warehouse view or table.

    Attributes:
        rows: Computes the full model from the source feeds.
        load: Updates the stored table. If unset, the table is overwritten with ``rows``.
        header: Computes only the keys and base columns, skipping the feeds used for enrichment.
    """

    name: str
    layer: str
    parents: tuple[str, ...]
    rows: Callable[[Warehouse], DataFrame]
    load: Callable[[Table, Warehouse], None] | None = None
    layout: PartitionSpec | None = None
    is_view: bool = False
    tags: tuple[str, ...] = ()
    header: Callable[[Warehouse], DataFrame] | None = None

    @property
    def labels(self) -> tuple[str, ...]:
        """The labels that select this model: its name, layer and tags."""
        return (self.name, self.layer, *self.tags)


def _load_payments(table: Table, warehouse: Warehouse) -> None:
    loads.load_staged_feed(
        table, warehouse.feeds, PAY_PAYMENTS, stage_payments, warehouse.run
    )


def _load_invoices(table: Table, warehouse: Warehouse) -> None:
    loads.load_staged_feed(
        table, warehouse.feeds, PAY_INVOICES, stage_invoices, warehouse.run
    )


def _load_inventory(table: Table, warehouse: Warehouse) -> None:
    loads.load_by_snapshot_date(table, warehouse.staging.inventory, warehouse.run)


def _compute_dim_date(warehouse: Warehouse) -> DataFrame:
    return dim_date(warehouse.spark, warehouse.run.calendar)


def _compute_dim_products(warehouse: Warehouse) -> DataFrame:
    return dim_products(
        warehouse.staging.erp_products, warehouse.staging.products, warehouse.run
    )


def _compute_product_keys(warehouse: Warehouse) -> DataFrame:
    products = warehouse.staging.erp_products
    return build_dimension_keys(products, "product_code", "product_key", warehouse.run)


def _compute_customer_keys(warehouse: Warehouse) -> DataFrame:
    customers = warehouse.staging.customer_ids
    return build_dimension_keys(customers, "customer_id", "customer_key", warehouse.run)


def _compute_dim_customers(warehouse: Warehouse) -> DataFrame:
    return dim_customers(
        *map(warehouse.compute, MODELS["dim_customers"].parents), warehouse.run
    )


def _load_dim_customers(table: Table, warehouse: Warehouse) -> None:
    parents = map(warehouse.read, MODELS["dim_customers"].parents)
    table.overwrite(dim_customers(*parents, warehouse.run))


def _compute_order_fact(warehouse: Warehouse) -> DataFrame:
    staging = warehouse.staging
    return fct_orders(
        staging.orders, staging.order_items, staging.customer_ids, warehouse.run
    )


def _compute_order_headers(warehouse: Warehouse) -> DataFrame:
    return build_order_headers(
        warehouse.staging.orders, warehouse.staging.customer_ids, warehouse.run
    )


def _load_order_fact(table: Table, warehouse: Warehouse) -> None:
    loads.load_order_fact(
        table, warehouse.staging, warehouse.read("dim_customers"), warehouse.run
    )


def _compute_payment_fact(warehouse: Warehouse) -> DataFrame:
    staging = warehouse.staging
    return fct_payments(
        staging.payments, staging.invoices, staging.customer_ids, warehouse.run
    )


def _compute_payment_headers(warehouse: Warehouse) -> DataFrame:
    staging = warehouse.staging
    return build_payment_headers(staging.payments, staging.customer_ids, warehouse.run)


def _load_payment_fact(table: Table, warehouse: Warehouse) -> None:
    parents = map(warehouse.read, ("stg_payments", "stg_invoices", "dim_customers"))
    loads.load_payment_fact(table, *parents, warehouse.run)


def _compute_refund_fact(warehouse: Warehouse) -> DataFrame:
    staging = warehouse.staging
    return fct_refunds(staging.payment_deliveries, staging.customer_ids, warehouse.run)


def _load_refund_fact(table: Table, warehouse: Warehouse) -> None:
    deliveries = warehouse.staging.payment_deliveries
    customers = warehouse.read("dim_customers")
    loads.load_refund_fact(table, deliveries, customers, warehouse.run)


def _compute_inventory_fact(warehouse: Warehouse) -> DataFrame:
    latest_stock = get_latest_stock(warehouse.staging.inventory_deliveries)
    return fct_inventory(latest_stock, warehouse.staging.erp_products, warehouse.run)


def _load_inventory_fact(table: Table, warehouse: Warehouse) -> None:
    loads.load_inventory_fact(
        table, *_read_inventory_and_costs(warehouse), warehouse.run
    )


def _compute_inventory_history(warehouse: Warehouse) -> DataFrame:
    return fct_inventory(
        warehouse.staging.inventory, warehouse.staging.erp_products, warehouse.run
    )


def _load_inventory_history(table: Table, warehouse: Warehouse) -> None:
    history = fct_inventory(*_read_inventory_and_costs(warehouse), warehouse.run)
    loads.load_by_snapshot_date(table, history, warehouse.run)


def _read_inventory_and_costs(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    # Deduplicate: a product listed twice has two dimension rows, which would fan out the stock join.
    products = (
        warehouse.read("dim_products").select("product_code", "unit_cost").distinct()
    )
    return warehouse.read("stg_inventory"), products


def _compute_daily_revenue(warehouse: Warehouse) -> DataFrame:
    return revenue_daily(warehouse.staging.orders, warehouse.staging.order_items)


def _load_daily_revenue(table: Table, warehouse: Warehouse) -> None:
    staging = warehouse.staging
    table.overwrite(revenue_daily_multi_pass(staging.orders, staging.order_items))


def _create_seed_model(lookup: Lookup) -> Model:
    def read_lookup(warehouse: Warehouse) -> DataFrame:
        return lookup.read(
            warehouse.spark, warehouse.lookup_location or warehouse.feeds.location
        )

    return Model(lookup.name, "seeds", (), read_lookup)


def _create_staging_model(
    entity: str,
    feed_name: str,
    load: Callable[[Table, Warehouse], None] | None = None,
    layout: PartitionSpec | None = None,
) -> Model:
    """Define ``stg_<entity>`` from ``Staging.<entity>``. It is a view unless ``load`` is given."""
    get_rows = attrgetter(f"staging.{entity}")
    tags = (FEEDS[feed_name].system.name,)
    return Model(
        f"stg_{entity}",
        "staging",
        (feed_name,),
        get_rows,
        load,
        layout,
        load is None,
        tags,
    )


# In topological order: every model comes after its parents.
_MODELS = (
    _create_staging_model("customers", "shop_customers"),
    _create_staging_model("orders", "shop_orders"),
    _create_staging_model("order_items", "shop_order_line"),
    _create_staging_model("products", "shop_products"),
    _create_staging_model("pay_customers", "pay_customers"),
    _create_staging_model(
        "payments", "pay_payments", _load_payments, BY_CREATION_MONTH
    ),
    _create_staging_model(
        "invoices", "pay_invoices", _load_invoices, BY_CREATION_MONTH
    ),
    _create_staging_model("erp_products", "erp_products"),
    _create_staging_model(
        "inventory", "erp_inventory_snapshots", _load_inventory, BY_SNAPSHOT_DATE
    ),
    _create_staging_model("suppliers", "erp_suppliers"),
    *map(_create_seed_model, LOOKUPS),
    Model(
        "dim_date", "analytics", parents=(), rows=_compute_dim_date, tags=("critical",)
    ),
    Model(
        "dim_products",
        "analytics",
        parents=("stg_erp_products", "stg_products"),
        rows=_compute_dim_products,
        header=_compute_product_keys,
        tags=("critical",),
    ),
    Model(
        "dim_customers",
        "analytics",
        parents=("stg_customers", "stg_orders", "stg_pay_customers", "stg_payments"),
        rows=_compute_dim_customers,
        header=_compute_customer_keys,
        load=_load_dim_customers,
        tags=("critical",),
    ),
    Model(
        "fct_orders",
        "analytics",
        parents=("stg_orders", "stg_order_items", "dim_customers", "dim_date"),
        rows=_compute_order_fact,
        header=_compute_order_headers,
        load=_load_order_fact,
        layout=BY_CREATION_MONTH,
        tags=("critical",),
    ),
    Model(
        "fct_payments",
        "analytics",
        parents=("stg_payments", "stg_invoices", "dim_customers", "dim_date"),
        rows=_compute_payment_fact,
        header=_compute_payment_headers,
        load=_load_payment_fact,
        layout=BY_CREATION_MONTH,
        tags=("critical",),
    ),
    Model(
        "fct_refunds",
        "analytics",
        parents=("pay_payments", "dim_customers", "dim_date"),
        rows=_compute_refund_fact,
        load=_load_refund_fact,
        layout=partition_by_month("recorded_at"),
    ),
    Model(
        "fct_inventory_snapshots",
        "supply_chain",
        parents=("stg_inventory", "dim_products"),
        rows=_compute_inventory_fact,
        load=_load_inventory_fact,
        layout=BY_SNAPSHOT_DATE,
    ),
    Model(
        "fct_inventory_history",
        "supply_chain",
        parents=("stg_inventory", "dim_products"),
        rows=_compute_inventory_history,
        load=_load_inventory_history,
        layout=BY_SNAPSHOT_DATE,
    ),
    Model(
        "revenue_daily",
        "analytics",
        parents=("stg_orders", "stg_order_items"),
        rows=_compute_daily_revenue,
        load=_load_daily_revenue,
    ),
)
MODELS = {model.name: model for model in _MODELS}
