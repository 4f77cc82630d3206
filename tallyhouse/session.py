"""Spark session configuration for the warehouse, and a thread pool for concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A build runs hundreds of stages; these settings reduce the per-stage overhead.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARQUET_BYTES_PER_PARTITION = 128 * 2**20
# Above this limit, tracking shuffle blocks costs more than spilling larger partitions.
MAX_PARTITIONS = 100_000

# Settings that control the input size per task for file scans and shuffle reads.
TASK_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
# Approximate upper bound on total shuffle size across all feeds, relative to the largest feed.
SHUFFLE_EXPANSION_FACTOR = 4


def create_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SPARK_CONF, **(extra_conf or {})}).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count to the input size, unless it is already set.

    Adaptive query execution coalesces small partitions, but never splits those of an
    aggregation or window. If the session's default count is sufficient, the setting is left
    unset, so a later call can still configure it for a larger input.
    """
    required_partitions = min(
        input_bytes // PARQUET_BYTES_PER_PARTITION, MAX_PARTITIONS
    )
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if (
        required_partitions > default_partitions
        and spark.conf.get(INITIAL_PARTITIONS_KEY, None) is None
    ):
        spark.conf.set(INITIAL_PARTITIONS_KEY, required_partitions)


@contextmanager
def bounded_tasks(
    spark: SparkSession, input_bytes: int, task_bytes: int
) -> Iterator[None]:
    """Temporarily cap task input size at ``task_bytes``, so larger inputs use more tasks.

    Spark sizes tasks by compressed bytes, but a key that compresses to a few bytes takes about
    100 bytes in an aggregation hash table. Existing settings that yield smaller tasks are kept.
    The overrides are session-wide, so they also affect other threads until the block exits.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        name: min(parse_bytes(spark.conf.get(name)), task_bytes)
        for name in TASK_SIZE_KEYS
    }
    required_partitions = min(
        SHUFFLE_EXPANSION_FACTOR * input_bytes // task_bytes, MAX_PARTITIONS
    )
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    if required_partitions > int(
        spark.conf.get(INITIAL_PARTITIONS_KEY, None) or default_partitions
    ):
        overrides[INITIAL_PARTITIONS_KEY] = required_partitions
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet compression codec, defaulting to Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


class JobPool(ThreadPoolExecutor):
    """Thread pool whose Spark jobs inherit the caller's job group, tags and scheduler pool."""

    def __init__(self, spark: SparkSession, threads: int = 8) -> None:
        super().__init__(threads)
        self._spark = spark

    def submit(self, fn: Callable[..., Any], /, *args: Any, **kwargs: Any) -> Future:
        # Copy the caller's local properties per call. Spark mutates them, so they can't be shared.
        return super().submit(
            inheritable_thread_target(self._spark)(fn), *args, **kwargs
        )
