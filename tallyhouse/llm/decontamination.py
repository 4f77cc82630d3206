"""Detect benchmark contamination in training documents using a positional index.

Words are runs of a-z, 0-9 and non-ASCII characters, after lower-casing A-Z. Each benchmark item
(``item_id``, ``text``) is searched for as sliding windows of words (n-grams). An item shorter than
the window size forms a single window. Null and empty texts have no words, in either input.

Build the index once with ``positional_index.build_index`` and reuse it for any benchmark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
)

from tallyhouse.llm.batches import WORD_PATTERN
from tallyhouse.llm.columns import ascii_lower, bind_once, coalesce_empty
from tallyhouse.llm.identity import to_keyed_rows
from tallyhouse.llm.positional_index import (
    find_phrases,
    build_index_rows,
    get_indexed_documents,
)
from tallyhouse.storage.scratch import materialize, scratch_copy

WINDOW_WORDS = 10
DOCUMENT_KEY_COLUMNS = ["segment", "document"]


def extract_benchmark_windows(
    items: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item_id`` and ``phrase`` for each item's distinct word windows."""
    if window_words < 1:
        raise ValueError("a window has at least one word")

    def build_windows(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - window_words, lit(0)))
        offsets = range(window_words)
        return transform(
            starts, lambda i: concat_ws(" ", *(get(words, i + n) for n in offsets))
        )

    phrases = bind_once(
        regexp_extract_all(ascii_lower(coalesce_empty("text")), lit(WORD_PATTERN), 0),
        build_windows,
    )
    windows = items.select("item_id", explode(phrases).alias("phrase"))
    return windows.filter("phrase != ''").distinct()


def find_benchmark_matches(
    index: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return matches as ``doc_id``, ``item_id``, ``phrase``, ``start``, ``end`` and ``exact``.

    Emits one row per occurrence of a window with at most ``slop`` extra words inside it, which
    catches padded or lightly reworded passages. ``exact`` matches contain no extra words.
    """
    windows = materialize(extract_benchmark_windows(items, window_words))
    is_exact = col("end") - col("start") == size(split("phrase", " "))
    return (
        find_phrases(index, windows, slop)
        .join(get_indexed_documents(index), DOCUMENT_KEY_COLUMNS)
        .join(windows, "phrase")
        .select(
            "key.doc_id", "item_id", "phrase", "start", "end", is_exact.alias("exact")
        )
    )


def measure_contamination(
    index: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and a sorted ``item_ids`` array per indexed row.

    ``n_hit`` counts the word positions covered by at least one match. Duplicate documents and those
    with null ids each get their own row. Items with the same id are treated as one; items with a
    null id count towards ``n_hit`` but are omitted from ``item_ids``. An empty index produces an
    empty result, and an empty benchmark produces no hits.
    """
    windows = materialize(extract_benchmark_windows(items, window_words))
    matches = materialize(find_phrases(index, windows, slop))

    by_position = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    hits = (
        matches.withColumn("new", new_hit_count)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.sum("new").alias("n_hit"))
    )
    matched_items = (
        matches.select(*DOCUMENT_KEY_COLUMNS, "phrase")
        .distinct()
        .join(windows, "phrase")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return (
        get_indexed_documents(index)
        .join(
            hits.join(matched_items, DOCUMENT_KEY_COLUMNS), DOCUMENT_KEY_COLUMNS, "left"
        )
        .select(
            "key.doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows that contain a benchmark window, preserving all columns and clean duplicates."""
    with scratch_copy(docs.sparkSession, build_index_rows(docs)) as index:
        matches = find_phrases(
            index, extract_benchmark_windows(items, window_words), slop
        )
        matched_docs = get_indexed_documents(index).join(
            matches.select(*DOCUMENT_KEY_COLUMNS).distinct(), DOCUMENT_KEY_COLUMNS
        )
        contaminated_keys = materialize(matched_docs.select("key").distinct())
    return (
        to_keyed_rows(docs).join(contaminated_keys, "key", "left_anti").select("row.*")
    )
