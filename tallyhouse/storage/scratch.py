"""Working data, kept under the shared folder named by ``spark.checkpoint.dir``.

An intermediate result written there outlives any executor and starts a fresh lineage. Being
Parquet, it also tells Spark its true size, which decides whether a join may broadcast it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage import files


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory that is deleted when the Spark application exits."""
    path = _generate_scratch_path(spark)
    fs, hadoop_path = files.locate(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they are computed only once."""
    return _write_and_read_back(
        rows.sparkSession, rows, f"{create_scratch_dir(rows.sparkSession)}/rows", codec
    )


@contextmanager
def scratch_copy(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, then delete the files."""
    path = _generate_scratch_path(spark)
    try:
        yield _write_and_read_back(spark, rows, path)
    finally:
        fs, hadoop_path = files.locate(spark, path)
        fs.delete(hadoop_path, True)


def _write_and_read_back(
    spark: SparkSession, rows: DataFrame, path: str, codec: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


def _generate_scratch_path(spark: SparkSession) -> str:
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return f"{base_dir.rstrip('/')}/tallyhouse-{uuid.uuid4().hex}"
