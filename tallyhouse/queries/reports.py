"""Report queries, each run against the current feed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from tallyhouse.functions.dates import Calendar, add_months, timestamp_literal
from tallyhouse.models.staging import Staging
from tallyhouse.predictions.demand import forecast_demand
from tallyhouse.queries.workspace import open_warehouse
from tallyhouse.reports import (
    billing,
    customers,
    estimates,
    inventory,
    ledger,
    products,
    purchasing,
    reconciliation,
    revenue,
)
from tallyhouse.settings import DEFAULT_RUN, Run
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.lookups import ORDER_STATUS, PAYMENT_STATUS
from tallyhouse.storage.scratch import materialize


def revenue_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Return daily and monthly revenue by customer tier and country."""
    staging = Staging.of(spark, source)
    return revenue.revenue_by_segment(
        staging.orders, staging.customers, staging.pay_customers, staging.payments
    )


def sales_calendar(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return every day in the date dimension with its calendar attributes and sales."""
    return revenue.sales_calendar(Staging.of(spark, source).orders, run.calendar)


def revenue_trend(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return daily revenue up to the run date with rolling, month-to-date and prior-year totals."""
    calendar = Calendar(run.start_date, run.day)
    return revenue.revenue_trend(Staging.of(spark, source).orders, calendar)


def revenue_restatements(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, closes: int = 30
) -> DataFrame:
    """Return each month's revenue at its first close and the restatement at each later close."""
    deliveries = Staging.of(spark, source).order_deliveries
    last_close = run.day.replace(day=1)
    return ledger.revenue_restatements(
        deliveries, add_months(last_close, 1 - closes), last_close
    )


def orders_by_status(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly orders and recognised revenue by labelled order and payment status."""
    return revenue.orders_by_status(
        Staging.of(spark, source).orders,
        ORDER_STATUS.read(spark, source),
        PAYMENT_STATUS.read(spark, source),
    )


def revenue_by_historic_country(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly revenue by the customer's country at the time of the order."""
    staging = Staging.of(spark, source)
    return revenue.revenue_by_historic_country(
        staging.orders, staging.customer_versions
    )


def approx_unique_customers(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, root: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per day, month and year from stored daily sketches."""
    warehouse = open_warehouse(spark, source, run, root)
    sketch_table = warehouse.table_in("analytics", "daily_customer_sketches")
    sketch_table.overwrite(estimates.daily_customer_sketches(warehouse.staging.orders))
    return estimates.unique_customers(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value, per month and overall."""
    return estimates.order_value_quantiles(Staging.of(spark, source).orders)


def cohort_retention_value(spark: SparkSession, source: str) -> DataFrame:
    """Return customer retention and cumulative value by first-order month cohort."""
    staging = Staging.of(spark, source)
    return customers.cohort_retention_value(staging.orders, staging.customers)


def lifecycle_transitions(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN, months: int = 30
) -> DataFrame:
    """Return customer transitions between lifecycle states at the last ``months`` month starts."""
    staging = Staging.of(spark, source)
    last_month = run.day.replace(day=1)
    return customers.lifecycle_transitions(
        staging.orders,
        staging.customers,
        add_months(last_month, 1 - months),
        last_month,
    )


def customer_rfm_scores(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    staging = Staging.of(spark, source)
    return customers.customer_rfm_scores(staging.orders, staging.customers, run.day)


def customer_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts into identities, linked transitively by shared emails and phone numbers."""
    staging = Staging.of(spark, source)
    return customers.customer_identity_groups(staging.customers, staging.pay_customers)


def margin_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Return catalogue gross margin by category and brand, with subtotals."""
    return products.margin_by_category(Staging.of(spark, source).erp_products)


def product_profitability(spark: SparkSession, source: str) -> DataFrame:
    """Return realised monthly margin per product, using the cost in effect at order time."""
    staging = Staging.of(spark, source)
    return products.product_profitability(
        staging.orders,
        staging.order_items,
        staging.erp_products,
        staging.product_versions,
    )


def price_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Return every order line with the list price and cost in effect at order time."""
    staging = Staging.of(spark, source)
    return products.price_as_of(
        staging.orders, staging.order_items, staging.product_versions
    )


def price_change_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's periods of constant price and cost, with the size of each change."""
    return products.price_change_history(Staging.of(spark, source).product_versions)


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C by cumulative share."""
    staging = Staging.of(spark, source)
    return products.product_abc_classes(
        staging.orders, staging.order_items, staging.erp_products
    )


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with confidence and lift."""
    staging = Staging.of(spark, source)
    return products.products_bought_together(staging.orders, staging.order_items)


def stock_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return low or out-of-stock products per warehouse, with reorder size and stock elsewhere."""
    staging = Staging.of(spark, source)
    return inventory.stock_alerts(staging.inventory_deliveries, staging.erp_products)


def stock_transfers(spark: SparkSession, source: str) -> DataFrame:
    """Return warehouse transfers that use surplus stock to clear alerts before reordering."""
    return inventory.stock_transfers(Staging.of(spark, source).inventory_deliveries)


def stockout_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Return each stockout period per product and warehouse, including when it ended."""
    return inventory.stockout_episodes(Staging.of(spark, source).inventory)


def stock_days_of_cover(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Estimate how many days each product's stock will last at its recent sales rate."""
    staging = Staging.of(spark, source)
    lookback_start = timestamp_literal(run.days_ago(inventory.SALES_RATE_DAYS))
    orders = materialize(staging.recent_orders(col("created_at") >= lookback_start))
    return inventory.stock_days_of_cover(
        staging.inventory_deliveries, orders, staging.items_covering(orders), run.day
    )


def reorder_plan(
    spark: SparkSession,
    source: str,
    run: Run = DEFAULT_RUN,
    cover_days: int = purchasing.COVER_DAYS,
) -> DataFrame:
    """Plan the reorder quantity, supplier and date for each active product from forecast demand."""
    staging = Staging.of(spark, source)
    orders = materialize(
        staging.orders.select("order_id", "order_status", "created_at")
    )
    items = materialize(staging.order_items.select("order_id", "sku", "quantity"))
    active_products = materialize(
        staging.erp_products.filter("is_active").select("product_code")
    )
    stock_cover = inventory.stock_days_of_cover(
        staging.inventory_deliveries, orders, items, run.day
    )
    forecast_by_product = forecast_demand(
        orders, items, active_products, run.day
    ).groupBy("product_code")
    return purchasing.reorder_plan(
        stock_cover.join(active_products, "product_code", "left_semi"),
        forecast_by_product.agg((avg("forecast_units") / 7).alias("daily_demand")),
        purchasing.select_best_offers(staging.offers, staging.suppliers),
        run.day,
        cover_days,
    )


def inventory_valuation_daily(spark: SparkSession, source: str) -> DataFrame:
    """Return daily inventory units and value by warehouse and category, forward-filling gaps."""
    staging = Staging.of(spark, source)
    return inventory.inventory_valuation_daily(staging.inventory, staging.erp_products)


def payment_outcomes_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly payment success rate, captures and refunds by invoice status and currency."""
    staging = Staging.of(spark, source)
    return billing.payment_outcomes_monthly(staging.payments, staging.invoices)


def duplicate_charges(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate payments captured within 15 minutes, with their unrefunded amounts."""
    return billing.duplicate_charges(Staging.of(spark, source).payments)


def match_payments_to_orders(spark: SparkSession, source: str) -> DataFrame:
    """Match direct charges to their orders, including unmatched and ambiguous charges."""
    staging = Staging.of(spark, source)
    return ledger.match_payments_to_orders(
        staging.payments, staging.orders, staging.order_deliveries
    )


def receivables_aging(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return unpaid invoice amounts per customer and currency, bucketed by days overdue."""
    return billing.receivables_aging(Staging.of(spark, source).invoices, run.day)


def subscription_revenue_movements(spark: SparkSession, source: str) -> DataFrame:
    """Split monthly subscription billing into new, expanded, contracted, lost and resumed."""
    return billing.subscription_revenue_movements(Staging.of(spark, source).invoices)


def reconcile_order_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return orders whose totals don't match their lines, orders without lines and orphan lines."""
    staging = Staging.of(spark, source)
    return reconciliation.reconcile_order_totals(staging.orders, staging.order_items)


def reconcile_invoice_payments(spark: SparkSession, source: str) -> DataFrame:
    """Return invoices that don't match their captured payments, and captures for unknown invoices."""
    staging = Staging.of(spark, source)
    return reconciliation.reconcile_invoice_payments(staging.invoices, staging.payments)


def load_lag_profile(
    spark: SparkSession, source: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Profile the load lag of order changes and inventory counts against the reload window."""
    return reconciliation.load_lag_profile(Feeds(spark, source), run.reload_days)
