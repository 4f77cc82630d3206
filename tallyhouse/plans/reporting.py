"""Reports on a built warehouse. They read only its stored tables, never the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.latest import earliest_per_key
from tallyhouse.plans.catalog import MODELS
from tallyhouse.plans.snapshots import CUSTOMER_SNAPSHOT, PRODUCT_SNAPSHOT, Snapshot
from tallyhouse.reports.customers import cohort_retention_value
from tallyhouse.reports.histories import monthly_movements
from tallyhouse.reports.inventory import stock_alerts
from tallyhouse.reports.products import margin_by_category
from tallyhouse.reports.revenue import revenue_by_segment_from_dim
from tallyhouse.session import JobPool
from tallyhouse.settings import Run
from tallyhouse.storage.tables import Table


def publish_reports(spark: SparkSession, root: str, run: Run) -> dict[str, Table]:
    """Overwrite the four standard reports in ``<root>/<target>_reports`` and return their tables.

    Nothing is written if any input table hasn't been built.
    """

    def read_table(name: str) -> DataFrame:
        return Table(spark, f"{root}/{run.schema(MODELS[name].layer)}/{name}").read()

    orders = read_table("fct_orders")
    customers = read_table("dim_customers")
    products = earliest_per_key(
        read_table("dim_products"), ["product_code"], "shop_product_id"
    )
    # The dimension counts orders only for shop customers, which matches the cohort definition.
    buyers = customers.filter("total_orders > 0")
    reports = {
        "revenue_by_segment": revenue_by_segment_from_dim(orders, customers),
        "cohort_retention_value": cohort_retention_value(orders, buyers),
        "stock_alerts": stock_alerts(read_table("fct_inventory_snapshots"), products),
        "margin_by_category": margin_by_category(products),
    }
    tables = {
        name: Table(spark, f"{root}/{run.schema('reports')}/{name}") for name in reports
    }
    with JobPool(spark) as pool:
        list(pool.map(Table.overwrite, tables.values(), reports.values()))
    return tables


def build_history_report(
    spark: SparkSession, root: str, run: Run, months: int = 18
) -> DataFrame:
    """Report monthly changes in customers by country, and in products, prices and costs by category."""

    def compute_movements(
        snapshot: Snapshot, group_column: str, **ratio_columns: str
    ) -> DataFrame:
        history = snapshot.history(spark, root).read()
        current_month = run.day.replace(day=1)
        movements = monthly_movements(
            history, snapshot.key, group_column, current_month, months, **ratio_columns
        )
        return movements.select(lit(snapshot.name).alias("table_name"), "*")

    customers = compute_movements(CUSTOMER_SNAPSHOT, "country_code")
    products = compute_movements(
        PRODUCT_SNAPSHOT,
        "category_code",
        price_ratio="list_price",
        cost_ratio="unit_cost",
    )
    return customers.unionByName(products, allowMissingColumns=True)
