"""Surrogate keys. Hashing lets every task derive a key without a shared sequence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5

NULL_PLACEHOLDER = "<null>"


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 of the hyphen-joined values. Nulls and empty strings hash differently."""
    parts = [
        coalesce(col(name).cast("string"), lit(NULL_PLACEHOLDER)) for name in columns
    ]
    return md5(concat_ws("-", *parts))
