"""Queries that run the operators with default settings. Each takes ``(spark, source)``.

``source`` is a directory with the tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations``, each stored as a Parquet file or directory named ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from tallyhouse.llm import (
    chats,
    credentials,
    curriculum,
    quality,
    simhash,
    toxicity,
    urls,
)
from tallyhouse.llm.decontamination import measure_contamination
from tallyhouse.llm.positional_index import build_index
from tallyhouse.session import configure_shuffle_partitions
from tallyhouse.storage import files

URL_RULES = (
    urls.Rule(urls.ALLOW, "org"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)

# Weights at the start, middle and end of training. They average 3, 1 and 2.
FADING = (4, 3, 2)
RISING = (0.5, 0.75, 2)
PEAKING = (1, 3, 1)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table and configure the session's shuffle partitions for its size."""
    path = f"{source.rstrip('/')}/{name}.parquet"
    configure_shuffle_partitions(spark, files.size(spark, path))
    return spark.read.parquet(path)


def default_curriculum() -> curriculum.Curriculum:
    """Return a curriculum with a budget of 1.5x the corpus and at most two epochs per source."""
    schedules = curriculum.round_robin_schedules(FADING, RISING, PEAKING)
    return curriculum.Curriculum(schedules, budget=1.5, max_epochs=2)


def fit_default_toxicity_model(
    docs: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Fit a toxicity model, holding out a quarter of the labels for evaluation."""
    return toxicity.fit_toxicity(docs, labels.filter(~_is_toxicity_holdout()))


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash in hex and its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, source, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def formatted_chats(spark: SparkSession, source: str) -> DataFrame:
    """Format the maximal conversations as ChatML, with assistant spans as ``start:end,...``."""
    formatted_df = chats.format_chats(read_table(spark, source, "conversations"))
    return formatted_df.withColumn(
        "trained_spans", _format_spans(col("trained_spans"), "start", "end")
    )


def curriculum_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's sampled word count and its first and last positions in the mix."""
    plan_df = curriculum.plan_mix(
        read_table(spark, source, "documents"), default_curriculum()
    )
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        array_min("positions").alias("first_position"),
        array_max("positions").alias("last_position"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    docs = read_table(spark, source, "documents")
    model = fit_default_toxicity_model(docs, read_table(spark, source, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        "predicted",
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality and flag the holdout set (a third of the labels)."""
    docs = read_table(spark, source, "documents")
    is_holdout = _is_in_fold(1, of=3)
    model = quality.fit_quality(
        docs, read_table(spark, source, "labels").filter(~is_holdout)
    )
    scored_df = quality.score_quality(docs, model)
    return scored_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule or terms."""
    return urls.classify_pages(read_table(spark, source, "pages"), URL_RULES)


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and hash the matched ids."""
    index = build_index(read_table(spark, source, "documents"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return measure_contamination(index, read_table(spark, source, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secrets_found(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end,...``, with counts by kind.

    Also includes a digest of the pattern spans. A pattern span covers the full match, so for an
    assignment it includes the variable name.
    """
    docs = read_table(spark, source, "documents")
    model = credentials.fit_secret_model(docs)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    fields = "kind", "start", "end"
    return credentials.scan_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *map(count_spans, credentials.PATTERNS),
        sha2(_format_spans(filter_spans(*credentials.PATTERNS), *fields), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), *fields).alias("spans"),
        count_spans(credentials.LEARNED),
    )


def _is_toxicity_holdout() -> Column:
    return _is_in_fold(2, of=4)


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _format_spans(spans: Column, *fields: str) -> Column:
    span_strings = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(span_strings, ",")
