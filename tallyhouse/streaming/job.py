"""Base class for streaming jobs, and a helper to replay archived feeds through them."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import datetime
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.schemas import Feed
from tallyhouse.storage.logs import BatchLog, KeyedLog
from tallyhouse.storage.tables import PartitionSpec, Table


class StreamJob(ABC):
    """Incrementally process new files from the ``inputs`` feeds into tables under ``folder``.

    The checkpoint is stored in the same folder because it must stay consistent with the
    tables. Keyed logs are compacted every ``compact_every`` batches; this value must not change
    once the job has run.
    """

    inputs: ClassVar[tuple[Feed, ...]]

    def __init__(
        self, spark: SparkSession, folder: str, compact_every: int = 30
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.compact_every = compact_every

    @abstractmethod
    def stage(self, *streams: DataFrame) -> DataFrame:
        """Transform the raw ``inputs`` streams into the single stream processed by ``apply``."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. The last batch may be retried after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self,
        landing: Feeds,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query from its checkpoint, with a trigger ``interval`` such as "5 minutes".

        Without an interval, the job processes all available data and stops. ``files_per_batch``
        limits the micro-batch size, so a backlog is processed in chunks.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stage(*(landing.stream(feed, files_per_batch) for feed in self.inputs))
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def table(self, name: str, layout: PartitionSpec | None = None) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", layout)

    def log(self, name: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/{name}")

    def keyed_log(self, name: str, *keys: str) -> KeyedLog:
        return KeyedLog(self.spark, f"{self.folder}/{name}", keys, self.compact_every)


def replay(
    job: StreamJob, archive: Feeds, landing: Feeds, num_batches: int = 3
) -> DataFrame:
    """Replay archived feeds through a new job in load order and return its output.

    The archive is copied to ``landing`` in chunks of similar size, keeping rows with the same
    load timestamp together. The job runs to completion after each chunk.
    """
    boundaries = _compute_load_time_quantiles(archive, job.inputs[0], num_batches)
    for since, until in pairwise([None, *boundaries, None]):
        for feed in job.inputs:
            chunk_df = archive.before(until).deliveries(feed)
            if since is not None:
                chunk_df = chunk_df.filter(col(feed.stamp) >= timestamp_literal(since))
            chunk_df.write.mode("append").parquet(landing.path(feed))
        job.start(landing).awaitTermination()
    return job.read()


def _compute_load_time_quantiles(
    archive: Feeds, feed: Feed, num_chunks: int
) -> list[datetime]:
    fractions = [i / num_chunks for i in range(num_chunks)]
    quantiles = (
        archive.deliveries(feed)
        .agg(percentile_approx(feed.stamp, fractions, 100))
        .first()
    )
    return sorted(set(quantiles[0] or ()))[1:]
