"""Document keys for working on narrow projections and joining the results back to full rows.

A document is identified by its ``doc_id`` and a hash of its text, so different texts stay distinct
even with null or duplicate ids. Rows with the same key are duplicates, counted in ``deliveries``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from tallyhouse.llm.columns import coalesce_empty
from tallyhouse.operators.latest import earliest_per_key
from tallyhouse.storage.scratch import materialize


def document_key() -> Column:
    """Build the ``key`` column as a struct, so it matches in joins even when the id is null."""
    return struct("doc_id", xxhash64(coalesce_empty("text")).alias("text_hash")).alias(
        "key"
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each row as ``key`` and a ``row`` struct, which avoids column name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def join_document_rows(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Join the full ``row`` onto ``selected``, which holds each ``key`` and its ``deliveries`` count.

    Rows that share a key are deduplicated, keeping the one that sorts first by its non-text
    columns. This requires an extra shuffle of the text, so it is skipped if there are no duplicates.
    """
    materialized = materialize(selected)
    rows = to_keyed_rows(docs)
    if not materialized.filter("deliveries > 1").isEmpty():
        tiebreaker = col("row").dropFields("text").cast("string")
        rows = earliest_per_key(
            rows.withColumn("others", tiebreaker), ["key"], "others"
        ).drop("others")
    return rows.join(materialized.drop("deliveries"), "key")
