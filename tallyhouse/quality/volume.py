"""Detect anomalies in the daily row count of each feed.

Freshness checks only confirm that some data arrived. A connector that drops half its rows or
resends a week of data still passes them.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    dayofweek,
    explode,
    get,
    lead,
    lit,
    reverse,
    row_number,
    sequence,
    shiftright,
    size,
    sqrt,
    to_date,
    when,
)

from tallyhouse.functions.money import coalesce_zero
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.schemas import FEEDS, Feed

# Number of prior loads in the baseline. Uses the same weekday to account for weekly seasonality.
BASELINE_WEEKS = 4
# An anomaly must exceed both thresholds; the deviation threshold filters out noise in small feeds.
ANOMALY_RATIO_THRESHOLD = 2
ANOMALY_DEVIATION_THRESHOLD = 4


def feed_volume_anomalies(feeds: Feeds, end_date: date) -> DataFrame:
    """Return the load dates before ``end_date`` whose volume is ``missing``, ``low`` or ``high``.

    Every day since a feed's first load is evaluated. ``usual_rows`` is the median of the most
    recent non-empty loads on the same weekday, so outages do not lower the baseline; a weekday
    with no prior loads is expected to be empty. For empty days, the expected count is summed over
    the whole gap and scaled by the fraction of earlier days with a load, which distinguishes an
    outage from a small feed's normal gaps. Window partitions hold only one row per day.
    """
    daily_counts = reduce(
        DataFrame.union, (_count_daily_rows(feeds, feed) for feed in FEEDS.values())
    )
    feed_window = Window.partitionBy("table_name").orderBy("loaded_on")
    first_load = F.min("loaded_on").over(feed_window)
    next_load = lead("loaded_on").over(feed_window)
    load_frequency = row_number().over(feed_window) / (
        datediff("loaded_on", first_load) + 1
    )
    dates_until_next_load = sequence(
        "loaded_on", date_sub(coalesce(next_load, lit(end_date)), 1)
    )
    date_spine = (
        daily_counts.filter(col("loaded_on") < end_date)
        .withColumns({"days": dates_until_next_load, "regularity": load_frequency})
        .withColumn("load_date", explode("days"))
        .withColumn("rows", when(col("load_date") == col("loaded_on"), col("rows")))
    )
    weekday_window = Window.partitionBy("table_name", dayofweek("load_date")).orderBy(
        "load_date"
    )
    prior_counts = collect_list("rows").over(
        weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline = col("baseline")
    baseline_size = size("baseline")
    middle_values = [
        get(baseline, shiftright(i, 1)) for i in (baseline_size - 1, baseline_size)
    ]
    baseline_df = date_spine.withColumn(
        "baseline", array_sort(F.slice(reverse(prior_counts), 1, BASELINE_WEEKS))
    ).withColumns(
        {"rows_loaded": coalesce_zero("rows"), "usual_rows": sum(middle_values) / 2}
    )

    actual = col("rows_loaded")
    median = col("usual_rows")
    expected = F.sum(median).over(
        Window.partitionBy("table_name", "loaded_on", actual == 0)
    )
    expected *= when(actual == 0, col("regularity")).otherwise(1)
    anomaly = (
        when(
            F.abs(actual - expected) <= ANOMALY_DEVIATION_THRESHOLD * sqrt(expected),
            None,
        )
        .when((actual == 0) & (median > 0), "missing")
        .when(actual < median / ANOMALY_RATIO_THRESHOLD, "low")
        .when(actual > median * ANOMALY_RATIO_THRESHOLD, "high")
    )
    classified_df = baseline_df.select(
        "table_name", "load_date", anomaly.alias("anomaly"), actual, median
    )
    return classified_df.dropna(subset="anomaly")


def _count_daily_rows(feeds: Feeds, feed: Feed) -> DataFrame:
    return (
        feeds.deliveries(feed)
        .groupBy(
            lit(feed.name).alias("table_name"), to_date(feed.stamp).alias("loaded_on")
        )
        .agg(count("*").alias("rows"))
    )
