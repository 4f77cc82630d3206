"""Helpers for paths and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local, HDFS or object store path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file or directory in bytes, or 0 if it doesn't exist."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength() if exists(spark, path) else 0


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_data_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the partitions or data files in a directory, excluding marker and checksum files."""
    fs, hadoop_path = locate(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return [name for name in names if "=" in name or not name.startswith(("_", "."))]


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    for name in list_data_entries(spark, source):
        fs, hadoop_path = locate(spark, f"{source}/{name}")
        if not fs.rename(hadoop_path, locate(spark, f"{target}/{name}")[1]):
            raise OSError(f"could not move {name} from {source} to {target}")


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Parse a JSON file, returning None if it is missing or invalid, as after a partial write."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
