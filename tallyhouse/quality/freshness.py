"""Freshness checks that detect stale feeds and models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tallyhouse.functions.dates import seconds_between, timestamp_literal
from tallyhouse.quality.checks import Recency
from tallyhouse.quality.declared import CHECKS
from tallyhouse.quality.failures import TableReader
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.schemas import FEEDS, Feed


def source_freshness(feeds: Feeds, checked_at: datetime) -> DataFrame:
    """Return each feed's last load time, age and pass/warn/error status. Empty feeds are errors."""
    return reduce(
        DataFrame.union,
        (_check_feed_freshness(feeds, feed, checked_at) for feed in FEEDS.values()),
    )


def model_recency(
    read_table: TableReader, check_times: Sequence[datetime]
) -> DataFrame:
    """Run the declared recency checks at each check time, reporting the latest timestamp found."""
    results = [
        _check_table_recency(table, read_table(table), check, check_times)
        for table, checks in CHECKS.items()
        for check in checks
        if isinstance(check, Recency)
    ]
    return reduce(DataFrame.union, results)


def _check_feed_freshness(feeds: Feeds, feed: Feed, checked_at: datetime) -> DataFrame:
    last_loaded_at = F.max(feed.stamp)
    age_hours = seconds_between(last_loaded_at, timestamp_literal(checked_at)) / 3600
    status = (
        when(age_hours <= feed.system.warn_after_hours, "pass")
        .when(age_hours <= feed.system.error_after_hours, "warn")
        .otherwise("error")
    )
    return feeds.deliveries(feed).agg(
        lit(feed.name).alias("table_name"),
        last_loaded_at.alias("last_loaded_at"),
        age_hours.alias("age_hours"),
        status.alias("status"),
    )


def _check_table_recency(
    table: str, df: DataFrame, check: Recency, check_times: Sequence[datetime]
) -> DataFrame:
    results = [
        struct(
            timestamp_literal(checked_at).alias("checked_at"),
            lit(table).alias("table_name"),
            lit(check.column).alias("column_name"),
            "most_recent",
            check.is_recent(col("most_recent"), checked_at).alias("passed"),
        )
        for checked_at in check_times
    ]
    return df.agg(F.max(check.column).alias("most_recent")).select(
        inline(array(*results))
    )
