"""Cohort retention, lifecycle transitions, RFM scores and customer identity resolution.

Per-customer windows run over monthly aggregates rather than individual orders, so the
high-volume walk-in account does not cause skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    months_between,
    regexp_replace,
    sequence,
    to_date,
    trim,
    when,
)

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import coalesce_zero, safe_divide, total
from tallyhouse.functions.rules import (
    customer_lifecycle,
    is_dated_sale,
    order_net_amount,
)
from tallyhouse.models.intermediate import fill_nulls_with_zero
from tallyhouse.models.staging import get_all_customer_ids
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.overall import with_global_aggregate
from tallyhouse.operators.running import RunningTotal, with_running_totals
from tallyhouse.storage.scratch import materialize

NUM_SCORE_BUCKETS = 5


def filter_known_customers(per_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """Drop guests and unknown ids from rows that are already aggregated by customer."""
    return per_customer.join(customers, "customer_id", "left_semi")


def cohort_retention_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative customer value for each first-order cohort."""
    customer_months = (
        orders.filter(is_dated_sale())
        .groupBy("customer_id", month_start("created_at").alias("month"))
        .agg(total(order_net_amount()).alias("revenue"))
    )
    activity = with_global_aggregate(
        filter_known_customers(customer_months, customers)
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(
            count("*").alias("active_customers"), total("revenue").alias("net_revenue")
        ),
        "last_month",
        F.max("month"),
    )

    month_range = sequence("cohort_month", "last_month", expr("INTERVAL 1 MONTH"))
    month_spine = activity.filter("month = cohort_month").select(
        "cohort_month",
        col("active_customers").alias("cohort_size"),
        explode(month_range).alias("month"),
    )
    filled = fill_nulls_with_zero(
        month_spine.join(activity, ["cohort_month", "month"], "left"),
        "active_customers",
        "net_revenue",
    )
    cohort_size = col("cohort_size")
    running_revenue = F.sum("net_revenue").over(
        Window.partitionBy("cohort_month").orderBy("month")
    )
    return filled.select(
        "cohort_month",
        months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "active_customers",
        safe_divide(col("active_customers"), cohort_size).alias("retention"),
        "net_revenue",
        safe_divide(running_revenue, cohort_size).alias("value_per_customer"),
    )


def lifecycle_transitions(
    orders: DataFrame, customers: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count month-over-month lifecycle state transitions as of the first day of each month.

    Customers who did not exist a month earlier have a ``from_state`` of ``new``.
    """
    accounts = customers.select(
        "customer_id", add_months(month_start("created_at"), 1).alias("exists_from")
    )
    intervals = accounts.join(
        _build_last_order_intervals(orders, customers), "customer_id"
    )
    start = greatest(lit(first_month), "exists_from", "holds_from")
    end = least(lit(last_month), "holds_through")
    customer_months = intervals.filter(start <= end).withColumn(
        "as_of", explode(sequence(start, end, expr("INTERVAL 1 MONTH")))
    )

    as_of = col("as_of")
    last_order = col("last_order")
    is_interval_start = as_of == col("holds_from")
    previous_order = when(is_interval_start, col("order_before")).otherwise(last_order)
    previous_state = customer_lifecycle(
        previous_order.isNotNull(), previous_order, add_months(as_of, -1)
    )
    return customer_months.groupBy(
        "as_of",
        when(as_of == col("exists_from"), "new")
        .otherwise(previous_state)
        .alias("from_state"),
        customer_lifecycle(last_order.isNotNull(), last_order, as_of).alias("to_state"),
    ).agg(count("*").alias("customers"))


def _build_last_order_intervals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the intervals of month starts over which a customer's last order date is unchanged.

    Each customer's first interval has a null order date and start; the last has a null end.
    """
    order_months = (
        orders.dropna(subset="created_at")
        .groupBy(
            "customer_id", add_months(month_start("created_at"), 1).alias("holds_from")
        )
        .agg(F.max(to_date("created_at")).alias("last_order"))
    )
    intervals = order_months.unionByName(
        customers.select("customer_id"), allowMissingColumns=True
    )
    window = Window.partitionBy("customer_id").orderBy("holds_from")
    return intervals.select(
        "*",
        add_months(lead("holds_from").over(window), -1).alias("holds_through"),
        lag("last_order").over(window).alias("order_before"),
    )


def customer_rfm_scores(
    orders: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend by percentile rank.

    Scores are exact and ties get the same score. Only distinct values are ranked and only each
    bucket's lower bound is collected to the driver, so scoring needs no sort or join of customers.
    """
    per_customer = (
        orders.filter(is_dated_sale())
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max(to_date("created_at"))).alias("recency_days"),
            count("*").alias("frequency"),
            total(order_net_amount()).alias("monetary"),
        )
    )
    buyers = materialize(filter_known_customers(per_customer, customers))
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("frequency"),
        "monetary_score": col("monetary"),
    }
    scores = dict.fromkeys(metrics, lit(1))
    thresholds = _compute_score_thresholds(buyers.withColumns(metrics).select(*metrics))
    for name, score, lower_bound in sorted(thresholds.collect()):
        scores[name] = when(metrics[name] >= lower_bound, score).otherwise(scores[name])
    return buyers.withColumns(scores)


def _compute_score_thresholds(metrics: DataFrame) -> DataFrame:
    """Return the minimum value in each non-empty score bucket of each metric column."""
    histogram = (
        metrics.unpivot([], None, "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked = with_running_totals(
        histogram,
        [col("measure"), col("value")],
        RunningTotal("buyers", col("count"), within=("measure",)),
    )
    score = expr(f"1 + {NUM_SCORE_BUCKETS} * (buyers - count) div buyers_overall")
    return ranked.groupBy("measure", score.alias("score")).agg(F.min("value"))


def customer_identity_groups(
    customers: DataFrame, pay_customers: DataFrame
) -> DataFrame:
    """Group accounts that are transitively connected by shared emails or phone numbers.

    Each account is linked to the lowest customer id sharing the contact rather than pairwise, so
    the edge count stays linear even for a placeholder email used by a million accounts.
    """
    email = trim("email").alias("email")
    phone = regexp_replace("phone", "[^0-9]", "").alias("phone")
    contacts = materialize(
        customers.select("customer_id", email, phone)
        .unionByName(
            pay_customers.select("customer_id", email), allowMissingColumns=True
        )
        .unpivot("customer_id", None, "kind", "contact")
        .filter(col("contact") != "")
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(
            F.min("customer_id").alias("first_holder"),
            F.max("customer_id").alias("last_holder"),
        )
        .filter("first_holder < last_holder")
    )
    edges = join_dimension(contacts, shared_contacts, "kind", "contact", how="inner")
    roots = connected_components(edges, "customer_id", "first_holder")

    members = roots.select(col("node").alias("customer_id"), "root")
    group_sizes = roots.groupBy(col("root").alias("group_id")).agg(
        count("*").alias("others")
    )
    customer_groups = (
        get_all_customer_ids(customers, pay_customers)
        .join(members, "customer_id", "left")
        .select("customer_id", coalesce("root", "customer_id").alias("group_id"))
    )
    return join_dimension(customer_groups, group_sizes, "group_id").select(
        "customer_id", "group_id", (coalesce_zero("others") + 1).alias("group_size")
    )
