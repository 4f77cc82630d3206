"""Crash-safe Parquet tables.

Spark's overwrite deletes the old files before all new ones are in place, so writes to an existing
table go to a sibling staging directory first. Publishing truncates the affected partitions and
moves the staged files in, so rows are encoded only once. A failure during staging leaves the table
unchanged, and an interrupted publish is completed by ``Table.recover``. Concurrent writers are
not supported.
"""

from __future__ import annotations

import fnmatch
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when
from pyspark.sql.types import StructType

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.session import get_parquet_codec
from tallyhouse.storage import files

# Commit marker, written last: a table or staging directory is complete once this is readable.
METADATA_FILE = "_table.json"
# Written to the staging directory after the target is truncated and before any file is moved.
EMPTIED_FILE = "_emptied.json"
# Written to an earlier run's staging directory once ``recover`` has published it.
PUBLISHED_FILE = "_published.json"


class TableUnavailableError(RuntimeError):
    """The table has not been built, or a load is halfway through replacing its files."""


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column: either an existing one, or derived from ``source`` by ``expression``."""

    column: str
    source: str | None = None
    expression: str | None = None

    def value(self) -> Column:
        return expr(self.expression or self.column).alias(self.column)


def partition_by_month(time_col: str) -> PartitionSpec:
    """Return a monthly spec, e.g. ``year_month=202506``. Null timestamps go to partition 0."""
    return PartitionSpec(
        "year_month",
        time_col,
        f"coalesce(year({time_col}) * 100 + month({time_col}), 0)",
    )


def partition_by_day(time_col: str) -> PartitionSpec:
    """Return a daily spec, e.g. ``year_month_day=20250630``. Null timestamps go to partition 0."""
    date_key_expr = (
        f"year({time_col}) * 10000 + month({time_col}) * 100 + day({time_col})"
    )
    return PartitionSpec("year_month_day", time_col, f"coalesce({date_key_expr}, 0)")


class Table:
    """An optionally partitioned Parquet directory, readable by any Parquet reader.

    Two options make partitioned writes cheaper without changing the data. ``sorted_by`` lists
    the columns to sort files by for better compression. ``hashed`` maps each surrogate key to
    its source column, so the long keys can be recomputed instead of shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: PartitionSpec | None = None,
        sorted_by: Sequence[str] = (),
        hashed: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self.sorted_by = sorted_by
        self.hashed = hashed or {}
        self._listed: tuple[str, DataFrame] | None = None

    def exists(self) -> bool:
        return self._description(self.path) is not None

    def last_batch_id(self) -> int | None:
        """Return the last write's ``batch_id``, which is committed together with its rows."""
        return (self._description(self.path) or {}).get("batch_id")

    def read(self, partitions: Sequence[Any] | None = None) -> DataFrame:
        """Read the table or the given partitions. The file listing is cached per write."""
        if self._unpublished():
            raise TableUnavailableError(
                f"a load of {self.path} is unfinished; run it again"
            )
        metadata = self._description(self.path)
        if metadata is None:
            raise TableUnavailableError(f"{self.path} has not been built")
        if self._listed is None or self._listed[0] != metadata["write_id"]:
            self._listed = metadata["write_id"], self._scan(self.path, metadata)
        df = self._listed[1]
        if partitions is not None:
            self._require_layout(metadata)
            df = df.filter(col(self.layout.column).isin(list(partitions)))
        return df.select(*metadata["columns"])

    def overwrite(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the entire table."""
        self._write(df, {"mode": "static", "cleared": [], "batch_id": batch_id})

    def replace_partitions(
        self, df: DataFrame, clear: Sequence[Any] = (), batch_id: int | None = None
    ) -> None:
        """Overwrite the partitions present in ``df`` and leave the others untouched.

        Partitions listed in ``clear`` are truncated even if ``df`` has no rows for them.
        """
        if metadata := self._description(self.path):
            self._require_layout(metadata)
        cleared_partitions = [f"{self.layout.column}={value}" for value in clear]
        self._write(
            df, {"mode": "dynamic", "cleared": cleared_partitions, "batch_id": batch_id}
        )

    def recover(self) -> None:
        """Finish a load that stopped while publishing. Loads call this before they read."""
        for staging_path in self._unpublished():
            self.publish(staging_path)
            files.write_json(self.spark, f"{staging_path}/{PUBLISHED_FILE}", {})

    def publish(self, staging_path: str) -> None:
        """Move a fully staged write into the table. This is idempotent."""
        metadata = self._description(staging_path)
        self._require_layout(metadata)
        partitions = (
            files.list_data_entries(self.spark, staging_path) if self.layout else [""]
        )
        if not files.exists(self.spark, f"{staging_path}/{EMPTIED_FILE}"):
            self._empty(sorted({*partitions, *metadata["cleared"]}), metadata["mode"])
            files.write_json(self.spark, f"{staging_path}/{EMPTIED_FILE}", {})
        for partition in partitions:
            files.move_contents(
                self.spark, f"{staging_path}/{partition}", f"{self.path}/{partition}"
            )
        files.write_json(self.spark, f"{self.path}/{METADATA_FILE}", metadata)

    def _require_layout(self, metadata: dict[str, Any]) -> None:
        """Reject a changed partition column, since mixing partition schemes duplicates rows."""
        stored_columns = [field["name"] for field in metadata["schema"]["fields"]]
        if self.layout and self.layout.column not in stored_columns:
            raise ValueError(
                f"{self.path} was not written with partitions by {self.layout.column}; "
                "keep its earlier ones, or change them in a full refresh"
            )

    def _empty(self, partitions: list[str], overwrite_mode: str) -> None:
        """Truncate partitions in one Spark job: overwrite with placeholders, then delete those."""
        placeholder_df = self.spark.range(1, numPartitions=1).select(
            lit("").alias("_placeholder")
        )
        if self.layout:
            values = lit([unquote(name.partition("=")[2]) for name in partitions])
            partition_value = explode(values.cast("array<string>"))
            placeholder_df = placeholder_df.withColumn(
                self.layout.column, partition_value
            )
        self._writer(placeholder_df, overwrite_mode).text(self.path, compression="none")
        for directory in (f"{self.path}/{partition}" for partition in partitions):
            for filename in fnmatch.filter(
                files.list_data_entries(self.spark, directory), "part-*.txt"
            ):
                fs, hadoop_path = files.locate(self.spark, f"{directory}/{filename}")
                fs.delete(hadoop_path, False)

    def _write(self, df: DataFrame, write_metadata: dict[str, Any]) -> None:
        self.recover()
        output_df = self._lay_out(df)
        write_id = uuid.uuid4().hex
        metadata = {
            "write_id": write_id,
            "columns": df.columns,
            "schema": output_df.schema.jsonValue(),
            **write_metadata,
        }
        if not self.exists():
            self._create(self.path, output_df, metadata)
            return
        staging_path = f"{self.path}.staged-{write_id}"
        self._create(staging_path, output_df, metadata)
        self.publish(staging_path)
        # Delete the metadata first so a partially deleted staging directory is never republished.
        for cleanup_path in (f"{staging_path}/{METADATA_FILE}", staging_path):
            fs, hadoop_path = files.locate(self.spark, cleanup_path)
            fs.delete(hadoop_path, True)

    def _lay_out(self, df: DataFrame) -> DataFrame:
        if self.layout is None:
            return df
        if self.layout.expression:
            df = df.select("*", self.layout.value())
        columns = df.columns
        pre_shuffle_cols = {}
        restored_keys = {}
        for key, source in self.hashed.items():
            if key in columns and source in columns:
                is_hash = col(key).eqNullSafe(surrogate_key(source))
                pre_shuffle_cols |= {
                    key: when(~is_hash, col(key)),
                    f"_is_hash_{key}": is_hash,
                }
                recomputed_key = when(col(f"_is_hash_{key}"), surrogate_key(source))
                restored_keys[key] = coalesce(key, recomputed_key)
        # Rebalance to avoid small files and to split skewed partitions across tasks.
        df = df.withColumns(pre_shuffle_cols).hint("rebalance", self.layout.column)
        if self.sorted_by:
            df = df.sortWithinPartitions(self.layout.column, *self.sorted_by)
        return df.withColumns(restored_keys).drop(
            *(f"_is_hash_{key}" for key in restored_keys)
        )

    def _create(self, path: str, df: DataFrame, metadata: dict[str, Any]) -> None:
        self._writer(df, "static").parquet(
            path, compression=get_parquet_codec(self.spark)
        )
        files.write_json(self.spark, f"{path}/{METADATA_FILE}", metadata)

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        return writer.partitionBy(self.layout.column) if self.layout else writer

    def _scan(self, path: str, metadata: dict[str, Any]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            path
        )

    def _description(self, path: str) -> dict[str, Any] | None:
        return files.read_json(self.spark, f"{path}/{METADATA_FILE}")

    def _unpublished(self) -> list[str]:
        return [
            staging_path
            for staging_path in files.glob(self.spark, f"{self.path}.staged-*")
            if self._description(staging_path)
            and not files.exists(self.spark, f"{staging_path}/{PUBLISHED_FILE}")
        ]
