"""Parquet logs for streaming jobs, with one partition per micro-batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators.latest import latest_per_key
from tallyhouse.storage import files
from tallyhouse.storage.pruning import rows_covering, where_key_in
from tallyhouse.storage.tables import TableUnavailableError

# Commit marker holding the batch ID, written last to each ``KeyedLog`` partition.
BATCH_FILE = "_batch.json"


@dataclass(frozen=True)
class BatchLog:
    """A log with idempotent appends: a batch replayed after a restart overwrites its partition."""

    spark: SparkSession
    path: str

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch to its partition and return the rows read back from storage."""
        partition_path = f"{self.path}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(partition_path)
        return self.spark.read.schema(df.schema).parquet(partition_path)

    def batch(self, batch_id: int) -> DataFrame | None:
        """Return the rows of a batch, or None if its partition doesn't exist."""
        partition_path = f"{self.path}/batch_id={batch_id}"
        return (
            self.spark.read.parquet(partition_path)
            if files.exists(self.spark, partition_path)
            else None
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return all logged rows, optionally limited to batch IDs less than ``before``."""
        df = self.spark.read.parquet(self.path)
        if before is not None:
            df = df.filter(col("batch_id") < before)
        return df.drop("batch_id")


@dataclass(frozen=True)
class KeyedLog:
    """A merge-on-read table keyed by ``keys``, where each batch writes only its changed rows.

    Reads return the latest row per key. Every ``compact_every`` batches, the log is compacted into
    a full snapshot, so a read scans at most that many partitions. Partitions are reused as a ring
    buffer of twice that size, which bounds storage and gives readers a full cycle to finish.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    compact_every: int

    def write(self, batch_id: int, changes_df: DataFrame) -> DataFrame:
        """Write a batch with one row per key and return it as read back. Batch IDs start at 0."""
        df = changes_df.withColumn("_batch", lit(batch_id).cast("long"))
        if batch_id > 0 and batch_id % self.compact_every == 0:
            df = latest_per_key(
                df.unionByName(self._scan(batch_id - 1)), self.keys, "_batch"
            )
        written_df = BatchLog(self.spark, self.path).append(self._slot(batch_id), df)
        files.write_json(
            self.spark, f"{self._folder(batch_id)}/{BATCH_FILE}", {"id": batch_id}
        )
        return written_df.filter(col("_batch") == batch_id).drop("_batch")

    def before(
        self, batch_id: int, keys_df: DataFrame, exact: bool = True
    ) -> DataFrame:
        """Return the state before ``batch_id`` for rows whose first key column is in ``keys_df``.

        If ``exact`` is False, other keys may be included when that is cheaper than filtering.
        """
        filter_fn = where_key_in if exact else rows_covering
        df = filter_fn(self._scan(batch_id - 1), keys_df, self.keys[0])
        return latest_per_key(df, self.keys, "_batch").drop("_batch")

    def read(self) -> DataFrame:
        """Return the latest row per key as of the last committed batch."""
        marker_paths = files.glob(self.spark, f"{self.path}/*/{BATCH_FILE}")
        committed_ids = [
            marker["id"]
            for path in marker_paths
            if (marker := files.read_json(self.spark, path))
        ]
        if not committed_ids:
            raise TableUnavailableError(f"{self.path} has not been built")
        return latest_per_key(self._scan(max(committed_ids)), self.keys, "_batch").drop(
            "_batch"
        )

    def _scan(self, end_batch_id: int) -> DataFrame:
        ids_since_compaction = range(
            end_batch_id - end_batch_id % self.compact_every, end_batch_id + 1
        )
        return self.spark.read.parquet(*map(self._folder, ids_since_compaction))

    def _slot(self, batch_id: int) -> int:
        return batch_id % (2 * self.compact_every)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={self._slot(batch_id)}"
