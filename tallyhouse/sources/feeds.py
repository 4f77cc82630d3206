"""Read the raw feeds, either in full or deduplicated to the latest row per key."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lit, max_by, struct

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.session import get_parquet_codec
from tallyhouse.sources.schemas import FEEDS, Feed
from tallyhouse.storage import files
from tallyhouse.storage.pruning import filter_with_file_pruning
from tallyhouse.storage.scratch import materialize

# Number of identical raw rows represented by each row of ``Feeds.current_with_copies``.
COPY_COUNT_COLUMN = "_copies"


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns declared in its schema."""


def read_with_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read only the columns in ``schema`` from a Parquet file or directory.

    Raises ``MissingColumnsError`` for missing columns, which Spark would otherwise fill with nulls.
    """
    df = spark.read.schema(schema).parquet(path)
    actual_columns = {name.lower() for name in spark.read.parquet(path).columns}
    missing_columns = [name for name in df.columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
    return df


@dataclass
class _CacheEntry:
    lock: Lock = field(default_factory=Lock)
    rows: DataFrame | None = None


@dataclass(frozen=True)
class Feeds:
    """Reader for the feeds under ``location``, each a file or directory named ``<name>.parquet``.

    A feed's files are listed once, on first use, so all models in a run see a consistent snapshot
    even as new data arrives. ``loaded_before`` excludes rows loaded at or after that time.
    """

    spark: SparkSession
    location: str
    loaded_before: date | None = None
    _scans: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )
    _stored: dict[str, tuple[datetime, DataFrame]] = field(
        default_factory=dict, repr=False, compare=False
    )
    _shared: dict[str, _CacheEntry] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def before(self, moment: date | None) -> Feeds:
        """Return a point-in-time view of rows loaded before ``moment``. None means no cutoff."""
        return replace(self, loaded_before=moment)

    def path(self, feed: Feed) -> str:
        return f"{self.location}/{feed.name}.parquet"

    def largest_size(self) -> int:
        """Return the size in bytes of the largest feed, which drives the largest shuffle."""
        return max(files.size(self.spark, self.path(feed)) for feed in FEEDS.values())

    def deliveries(self, feed: Feed) -> DataFrame:
        """Return all raw rows, including superseded versions and duplicates."""
        if feed.name not in self._scans:
            scan = read_with_schema(self.spark, self.path(feed), feed.schema)
            self._scans.setdefault(feed.name, scan)
        raw_df = self._scans[feed.name]
        if self.loaded_before is None:
            return raw_df
        return raw_df.filter(col(feed.stamp) < timestamp_literal(self.loaded_before))

    def current(self, feed: Feed) -> DataFrame:
        """Return the most recently loaded row for each key."""
        cache_entry = self._shared.get(feed.name)
        if cache_entry is None:
            return _current_rows(feed, self.deliveries(feed))
        with cache_entry.lock:
            if cache_entry.rows is None:
                cache_entry.rows = self._with_details(feed, self._store_current(feed))
        return cache_entry.rows

    def share_current(self, feed: Feed) -> None:
        """Enable caching of a feed's current rows, which are materialized on the next read."""
        if feed.versioned:
            self._shared.setdefault(feed.name, _CacheEntry())

    def current_after(self, feed: Feed, high_water_mark: date) -> DataFrame:
        """Return the current rows loaded strictly after ``high_water_mark``."""
        return self._current_among_recent(
            feed, col(feed.stamp) > timestamp_literal(high_water_mark)
        )

    def current_since(
        self, feed: Feed, subset: DataFrame | Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the current rows loaded at or after the earliest load timestamp in ``subset``.

        The result includes every row of ``subset`` that is still current. Filtering the feed to
        ``subset`` before deduplicating would instead bring back superseded versions.

        ``subset`` is either a DataFrame of raw rows or a filter function. Given a function and a
        cached feed, only the matching cached rows are returned, which avoids rescanning the feed.
        This requires ``loaded_before``; otherwise cached rows may have null load timestamps.
        """
        if callable(subset):
            filter_fn = subset
            if feed.name in self._shared and self.loaded_before is not None:
                return filter_fn(self.current(feed))
            subset = filter_fn(self.deliveries(feed))
        min_loaded_at = subset.agg(F.min(feed.stamp)).first()[0]
        if min_loaded_at is None:
            return self.deliveries(feed).limit(0)
        return self._current_among_recent(
            feed, col(feed.stamp) >= timestamp_literal(min_loaded_at)
        )

    def current_with_copies(self, feed: Feed) -> DataFrame:
        """Return the current row for each key, with its occurrence count in ``_copies``."""
        raw_df = self.deliveries(feed)
        if not feed.versioned:
            return raw_df.withColumn(COPY_COUNT_COLUMN, lit(1))
        version_key = [*feed.key, feed.stamp]
        first_exprs = [
            first(name).alias(name)
            for name in raw_df.columns
            if name not in version_key
        ]
        versions_df = raw_df.groupBy(*version_key).agg(
            *first_exprs, count("*").alias(COPY_COUNT_COLUMN)
        )
        value_columns = [name for name in versions_df.columns if name not in feed.key]
        latest_exprs = [max_by(name, feed.stamp).alias(name) for name in value_columns]
        return (
            versions_df.groupBy(*feed.key)
            .agg(*latest_exprs)
            .select(*raw_df.columns, COPY_COUNT_COLUMN)
        )

    def stream(self, feed: Feed, files_per_batch: int | None = None) -> DataFrame:
        """Read the feed's directory as a stream of all rows, regardless of load timestamp."""
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = self.spark.readStream.schema(feed.schema).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(self.path(feed))

    def _store_current(self, feed: Feed) -> DataFrame:
        """Materialize and return the current rows, excluding the detail columns.

        If a snapshot of the same files exists for an earlier cutoff, only the rows loaded since
        then are deduplicated, and they replace the snapshot rows with matching keys.
        """
        raw_df = self.deliveries(feed)
        if self.loaded_before is None:
            return _materialize_current_rows(feed, raw_df)
        cutoff = datetime.fromisoformat(self.loaded_before.isoformat())
        snapshot_cutoff, snapshot_df = self._stored.get(feed.name, (None, None))
        if snapshot_cutoff is None or snapshot_cutoff > cutoff:
            current_df = _materialize_current_rows(feed, raw_df)
            self._stored[feed.name] = cutoff, current_df
            return current_df
        updates_df = _materialize_current_rows(
            feed, raw_df.filter(col(feed.stamp) >= timestamp_literal(snapshot_cutoff))
        )
        updated_keys_df = updates_df.select(
            *(col(key).alias(f"_replaced_{key}") for key in feed.key)
        )
        join_condition = [
            col(key).eqNullSafe(col(f"_replaced_{key}")) for key in feed.key
        ]
        return snapshot_df.join(
            updated_keys_df, join_condition, "left_anti"
        ).unionByName(updates_df)

    def _with_details(self, feed: Feed, current_df: DataFrame) -> DataFrame:
        """Join the detail columns back on. Spark eliminates the join if a query uses none."""
        if not feed.details:
            return current_df
        raw_df = self.deliveries(feed)
        join_key = struct(*feed.key).alias("_key")
        # Wrapping in structs makes the join null-safe and sorts null load timestamps first.
        latest_exprs = [
            max_by(name, struct(feed.stamp)).alias(name) for name in feed.details
        ]
        details_df = raw_df.groupBy(join_key).agg(*latest_exprs)
        return (
            current_df.select("*", join_key)
            .join(details_df, "_key", "left")
            .select(raw_df.columns)
        )

    def _current_among_recent(self, feed: Feed, is_recent: Column) -> DataFrame:
        raw_df = self.deliveries(feed)
        if files.is_file(self.spark, self.path(feed)):
            return _current_rows(feed, raw_df.filter(is_recent))
        return _current_rows(feed, filter_with_file_pruning(raw_df, is_recent))


def _materialize_current_rows(feed: Feed, rows: DataFrame) -> DataFrame:
    current_df = _current_rows(feed, rows).drop(*feed.details)
    if feed.grouped_by:
        sort_columns = feed.grouped_by, *feed.key
        current_df = current_df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
    return materialize(current_df, get_parquet_codec(rows.sparkSession))


def _current_rows(feed: Feed, rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, feed.key, feed.stamp) if feed.versioned else rows
