"""A positional inverted index stored as a Spark table, with phrase and proximity search.

Documents are indexed within their partitions, without a shuffle, in segments of a few megabytes.
The table has one row per segment and term, holding the term's positions in that segment. Posting
lists are therefore bounded by the segment size, however frequent the term. A start token precedes
each text, so positions can be mapped back to documents.

A search routes each phrase only to the segments that contain its rarest term. Within a segment,
that term's positions are shifted by its offset in the phrase and intersected with the other terms'
posting lists, rarest first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    octet_length,
    pmod,
    split,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import (
    BATCH_BYTES,
    START_TOKEN,
    as_bytes,
    map_slices,
    slice_by_size,
    tokenize,
)
from tallyhouse.llm.columns import coalesce_empty
from tallyhouse.llm.identity import document_key
from tallyhouse.operators.joins import join_dimension
from tallyhouse.storage.scratch import materialize

SEGMENT_BYTES = BATCH_BYTES
BLOCK_BYTES = 16 * 2**20
CANDIDATE_BATCH_SIZE = 2**19
POSITION_BITS = 32

_MATCHES_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "document": pa.int64(),
        "phrase": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Write ``build_index_rows`` output to a new ``path`` or scratch storage and read it back."""
    index = build_index_rows(docs, segment_bytes)
    if path is None:
        return materialize(index)
    index.write.parquet(path)
    return docs.sparkSession.read.schema(index.schema).parquet(path)


def build_index_rows(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index every word of every row. Materialize the result before use to keep segments stable.

    Posting rows have ``segment``, ``term``, ``count`` and ``gaps`` (delta-encoded positions, as
    32-bit integers). Rows with a null term hold document metadata instead: ``key``, ``document``
    (the index within the segment) and ``count`` (the word count).
    """
    texts = docs.select(document_key(), coalesce_empty("text").alias("text"))

    def index_partition(segments: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_id, segment in enumerate(
            segments, TaskContext.get().partitionId() << 32
        ):
            yield from _build_segment_index(segment_id, segment).to_batches()

    columns = "segment long, term string, count long, gaps binary, document long"
    schema = StructType.fromDDL(columns).add(
        "key", texts.schema.toNullable()["key"].dataType
    )
    return map_slices(texts, index_partition, schema, segment_bytes)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``segment``, ``document``, ``key`` and ``n_words`` for every indexed row."""
    documents = index.filter(col("term").isNull())
    return documents.select("segment", "document", "key", col("count").alias("n_words"))


def find_phrases(
    index: DataFrame, phrases: DataFrame, slop: int = 0, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find all occurrences of each distinct ``phrase``, a string of words joined by single spaces.

    The words must occur in order, with at most ``slop`` extra words between them in total. Returns
    ``segment``, ``document``, ``phrase``, ``start`` and ``end`` for the shortest match at each
    start position. Positions are word offsets within the document.

    Phrases are searched in blocks of about ``block_bytes``, so a task holds one block and one
    segment at a time. They are broadcast if they fit in one block, and shuffled otherwise.
    """
    if slop < 0:
        raise ValueError("slop can't be negative")
    distinct_phrases = materialize(
        phrases.select("phrase").filter("phrase != ''").distinct()
    )
    total_bytes = distinct_phrases.agg(F.sum(octet_length("phrase"))).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    maybe_broadcast = broadcast if n_blocks == 1 else lambda rows: rows

    block = pmod(xxhash64("phrase"), lit(n_blocks)).alias("block")
    words = array_append(split("phrase", " "), START_TOKEN)
    block_terms = distinct_phrases.select(
        block, explode(words).alias("term")
    ).distinct()
    posting_lists = index.join(maybe_broadcast(block_terms), "term").select(
        "segment", "block", "term", "gaps"
    )

    phrase_terms = distinct_phrases.select(
        "phrase", explode(split("phrase", " ")).alias("term")
    )
    segment_terms = materialize(
        index.select("segment", "term", "count").join(
            maybe_broadcast(phrase_terms.select("term").distinct()), "term", "left_semi"
        )
    )
    frequencies = segment_terms.groupBy("term").agg(F.sum("count").alias("frequency"))
    rarest_terms = (
        join_dimension(phrase_terms, frequencies, "term")
        .groupBy("phrase")
        .agg(min_by("term", coalesce("frequency", lit(0))).alias("term"))
    )
    probes = segment_terms.join(maybe_broadcast(rarest_terms), "term").select(
        "segment", block, "phrase"
    )

    def search(queries: pa.Table, postings: pa.Table) -> pa.Table:
        matches = (
            _search_segment(queries, _Postings(postings), slop) if len(queries) else ()
        )
        return pa.Table.from_batches(matches, _MATCHES_SCHEMA)

    return (
        probes.groupBy("segment", "block")
        .cogroup(posting_lists.groupBy("segment", "block"))
        .applyInArrow(
            search, "segment long, document long, phrase string, start long, end long"
        )
    )


def _build_segment_index(segment_id: int, segment: pa.RecordBatch) -> pa.Table:
    tokens = tokenize(segment["text"])
    entries = tokens.codes.astype(np.int64) << POSITION_BITS | np.arange(
        len(tokens.codes)
    )
    positions = np.sort(entries).astype("<u4")
    counts = np.bincount(tokens.codes)
    bounds = np.append(0, np.cumsum(counts))
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[bounds[:-1]] = positions[bounds[:-1]]
    buffers = [
        None,
        pa.py_buffer((bounds * gaps.itemsize).astype(np.int32)),
        pa.py_buffer(gaps),
    ]

    postings = {
        "segment": np.full(len(counts), segment_id),
        "term": tokens.terms,
        "count": counts,
        "gaps": pa.Array.from_buffers(pa.binary(), len(counts), buffers),
    }
    keys = segment["key"]
    documents = {
        "segment": np.full(len(segment), segment_id),
        "count": tokens.counts.astype(np.int64) - 1,
        "document": np.arange(len(segment)),
        "key": pa.StructArray.from_arrays(keys.flatten(), keys.type.names),
    }
    return pa.concat_tables(
        [pa.table(postings), pa.table(documents)], promote_options="default"
    )


class _Postings:
    """A subset of a segment's posting lists, as one sorted array of packed (term id, position)."""

    def __init__(self, rows: pa.Table) -> None:
        self.terms = rows["term"].combine_chunks()
        self.counts = pc.binary_length(rows["gaps"]).to_numpy() // 4
        self.firsts = np.cumsum(self.counts) - self.counts
        prefix_sums = np.cumsum(
            np.frombuffer(b"".join(as_bytes(rows["gaps"])), "<u4"), dtype=np.int64
        )
        bases = (np.arange(len(rows)) << POSITION_BITS) - np.append(0, prefix_sums)[
            self.firsts
        ]
        self.entries = np.append(
            prefix_sums + np.repeat(bases, self.counts), len(rows) << POSITION_BITS
        )

    def positions(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all positions of the given terms, each with its term's index in ``term_ids``."""
        counts = self.counts[term_ids]
        term_indices = np.repeat(np.arange(len(term_ids)), counts)
        offsets = self.firsts[term_ids] - (np.cumsum(counts) - counts)
        return (
            self.entries[np.arange(len(term_indices)) + offsets[term_indices]]
            % 2**POSITION_BITS,
            term_indices,
        )

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position >= ``min_positions``, or an out-of-range value if none."""
        bases = term_ids << POSITION_BITS
        return (
            self.entries[np.searchsorted(self.entries[:-1], bases + min_positions)]
            - bases
        )


def _search_segment(
    queries: pa.Table, postings: _Postings, slop: int
) -> Iterator[pa.RecordBatch]:
    phrases = queries["phrase"].combine_chunks().cast(pa.string())
    words = pc.split_pattern(phrases, " ")
    flat_term_ids = (
        pc.index_in(words.flatten(), postings.terms)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    offsets = words.offsets.to_numpy()[:-1]
    lengths = words.value_lengths().to_numpy()
    has_all_terms = np.minimum.reduceat(flat_term_ids, offsets) >= 0
    doc_starts, _ = postings.positions(
        np.array([postings.terms.index(START_TOKEN).as_py()])
    )

    for length in np.unique(lengths[has_all_terms]):
        rows = np.flatnonzero(has_all_terms & (lengths == length))
        term_ids = flat_term_ids[offsets[rows, None] + np.arange(length)]
        for batch_slice in slice_by_size(
            postings.counts[term_ids].min(axis=1) * (slop + 1), CANDIDATE_BATCH_SIZE
        ):
            phrase_indices, first_pos, last_pos = _intersect_postings(
                postings, term_ids[batch_slice], slop
            )
            doc_indices = np.searchsorted(doc_starts, first_pos) - 1
            doc_offsets = doc_starts[doc_indices] + 1
            segment_ids = np.full(len(phrase_indices), queries["segment"][0].as_py())
            matched_phrases = phrases.take(rows[batch_slice][phrase_indices])
            matches = [
                segment_ids,
                doc_indices,
                matched_phrases,
                first_pos - doc_offsets,
                last_pos + 1 - doc_offsets,
            ]
            is_same_doc = np.searchsorted(doc_starts, last_pos) - 1 == doc_indices
            yield pa.record_batch(matches, schema=_MATCHES_SCHEMA).filter(is_same_doc)


def _intersect_postings(
    postings: _Postings, term_ids: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Match a batch of equal-length phrases, given as rows of term ids.

    Returns each match's row index, first position and last position.
    """
    by_rarity = np.argsort(postings.counts[term_ids], axis=1)
    anchors, phrase_indices = postings.positions(
        term_ids[np.arange(len(term_ids)), by_rarity[:, 0]]
    )
    first_pos = (
        ((anchors - by_rarity[phrase_indices, 0])[:, None] - np.arange(slop + 1))
        .ravel()
        .clip(0)
    )
    phrase_indices = np.repeat(phrase_indices, slop + 1)
    for offsets in by_rarity.T[1:]:
        expected_pos = first_pos + offsets[phrase_indices]
        within_slop = (
            postings.next_position(
                term_ids[phrase_indices, offsets[phrase_indices]], expected_pos
            )
            <= expected_pos + slop
        )
        phrase_indices = phrase_indices[within_slop]
        first_pos = first_pos[within_slop]

    # All terms are near their expected positions. Verify their order and find where each match ends.
    phrase_indices, first_pos = np.divmod(
        np.unique(phrase_indices << POSITION_BITS | first_pos), 2**POSITION_BITS
    )
    last_pos = first_pos - 1
    for offset, terms_at_offset in enumerate(term_ids.T):
        last_pos = postings.next_position(terms_at_offset[phrase_indices], last_pos + 1)
        within_slop = last_pos <= first_pos + (offset + slop if offset else 0)
        phrase_indices = phrase_indices[within_slop]
        first_pos = first_pos[within_slop]
        last_pos = last_pos[within_slop]
    return phrase_indices, first_pos, last_pos
