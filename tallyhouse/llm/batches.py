"""Process Arrow batches of texts on executors, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.columns import coalesce_empty

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
SLICE_BYTES = 2**20

# A word is a sequence of a-z, 0-9 and non-ASCII characters, after lowercasing A-Z.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
START_TOKEN = "^"


class Tokens(NamedTuple):
    """Flattened, dictionary-encoded tokens of a batch. Each text begins with ``START_TOKEN``."""

    terms: pa.Array  # the distinct tokens
    codes: np.ndarray  # each token's index in ``terms``
    counts: np.ndarray  # token count per text, including the start token


def tokenize(texts: pa.Array) -> Tokens:
    prefix = START_TOKEN.encode() + b" "
    normalized = [
        (prefix + text.translate(_WORD_TRANSLATION_TABLE)).rstrip()
        for text in as_bytes(texts)
    ]
    token_lists = pc.ascii_split_whitespace(
        pa.array(normalized, pa.binary()).view(pa.string())
    )
    encoded = token_lists.flatten().dictionary_encode()
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        token_lists.value_lengths().to_numpy(),
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose size may exceed ``limit`` by less than one item."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to size-bounded slices of whole texts, treating null as empty."""

    @arrow_udf(from_arrow_type(return_type))
    def process_texts(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice]) for row_slice in _slice_texts(texts, SLICE_BYTES)
        ]
        return pa.chunked_array(results, return_type).combine_chunks()

    _limit_arrow_batch_size(SparkSession.active())
    return process_texts(coalesce_empty(text))


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` with about ``slice_bytes`` of text per batch. ``text`` can't be null."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[row_slice]
            for batch in batches
            for row_slice in _slice_texts(batch["text"], slice_bytes)
        )
        # Python workers are reused across tasks and would hold unused Arrow memory while idle.
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def _slice_texts(texts: pa.Array, limit: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size on the session, unless one is already configured.

    Both the JVM and the Python worker hold several copies of each batch, all off-heap.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
