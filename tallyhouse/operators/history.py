"""SCD Type 2 history: contiguous validity intervals per key, with the latest version left open."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.operators.merge import join_old_and_new
from tallyhouse.operators.neighbours import with_next


def create_open_versions(source: DataFrame, key: str) -> DataFrame:
    """Convert source rows to open versions, using ``updated_at`` as ``valid_from``."""
    versions = source.withColumnRenamed("updated_at", "valid_from")
    return versions.select(
        "*",
        lit(None).cast("timestamp_ntz").alias("valid_to"),
        surrogate_key(key, "valid_from").alias("version_id"),
    )


def apply_scd2_changes(
    open_versions: DataFrame, source: DataFrame, key: str
) -> DataFrame:
    """Merge ``source``, which must have one row per key, into the stored open versions.

    A strictly later ``updated_at`` closes the open version and opens a new one. An equal, earlier
    or null value is ignored, and a key deleted from the source stays open.
    """
    old, new = col("old"), col("new")
    is_superseded = new["valid_from"] > old["valid_from"]
    output_versions = array(
        old.withField("valid_to", when(is_superseded, new["valid_from"])),
        when(is_superseded | old.isNull(), new),
    )
    candidates = create_open_versions(source, key)
    joined = join_old_and_new(
        open_versions.select(*candidates.columns), candidates, key
    )
    return (
        joined.select(explode(output_versions).alias("version"))
        .dropna()
        .select("version.*")
    )


def with_valid_to(versions: DataFrame, key: str) -> DataFrame:
    """Add ``valid_to`` as the key's next ``valid_from``, which must be distinct and non-null."""
    versions_with_next = with_next(versions, [key], ["valid_from"], "valid_from")
    return versions_with_next.withColumn("valid_to", col("next.valid_from")).drop(
        "next"
    )
