"""Exact token counts, updated incrementally after edits without re-encoding the whole document.

A byte-pair tokenizer first splits a text into pre-tokens, and never merges across them. Each
document therefore has a segment tree whose leaves are short runs of pre-tokens, and whose nodes
sum their character and token counts. The root holds the total. An edit locates the affected
leaves by character offset, re-encodes them, and updates their ancestors.

The tree is an ordinary column, so it can be stored with the text and updated by any later job.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, transform
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import map_slices
from tallyhouse.llm.columns import coalesce_empty

# Pre-tokenization for byte-level BPE: contractions, letters, numbers, symbols and whitespace.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRE_TOKENS_PER_LEAF = 32
PRE_TOKEN_CACHE_SIZE = 2**17

EDITS_TYPE = "array<struct<start:long,end:long,replacement:string>>"
_TREE_TYPE = pa.struct({"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())})
_TOKEN_COUNTS_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "tree": _TREE_TYPE,
        "n_tokens": pa.int64(),
        "encoded_chars": pa.int64(),
    }
)

Leaf = tuple[int, int]  # (character count, token count)


@dataclass(frozen=True)
class Tokenizer:
    """BPE ranks and a pre-token ``pattern``, which must cover any text and use no lookbehind.

    ``context`` is the number of lookahead characters that can affect where a pre-token ends.
    """

    ranks: Broadcast
    pattern: str = PRE_TOKEN_PATTERN
    context: int = 2


def load_tokenizer(
    spark: SparkSession, rank_file: str, directory: str | None = None
) -> Tokenizer:
    """Load a ``.tiktoken`` file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The vocabulary doesn't grow with the corpus and is broadcast, so executors don't need the file.
    """
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], rank_file)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return Tokenizer(spark.sparkContext.broadcast(ranks))


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode each ``text`` in full, and add ``tree``, ``n_tokens`` and ``encoded_chars``.

    Existing columns with those names are overwritten, and all others are preserved. Null text
    becomes an empty string with 0 tokens. Special tokens are encoded as ordinary text. Rows,
    including duplicates, are processed independently, so no shuffle is required and empty input
    gives an empty result.
    """

    def count_document(encoder: _Encoder, text: str) -> tuple[str, _SumTree, int]:
        return text, _SumTree.over(list(encoder.leaves(text))), len(text)

    return _map_documents(docs, tokenizer, count_document)


def apply_edits(
    token_counts_df: DataFrame, edits: Column | str, tokenizer: Tokenizer
) -> DataFrame:
    """Apply text edits to the output of ``count_tokens``, and update its trees and counts.

    ``edits`` is an array of ``(start, end, replacement)``, applied in order, each to the result
    of the previous edit. Offsets are in code points, ``end`` exclusive, and are clamped to the
    text. A null ``end``, or one before ``start``, inserts; a null ``replacement`` deletes. A
    null array, edit or ``start`` is a no-op. A null tree is rebuilt from the text.
    ``encoded_chars`` reports how many characters had to be encoded.
    """

    def edit_document(
        encoder: _Encoder, text: str, stored_tree: dict | None, doc_edits: list[dict]
    ) -> tuple[str, _SumTree, int]:
        tree = (
            _SumTree(**stored_tree)
            if stored_tree
            else _SumTree.over(list(encoder.leaves(text)))
        )
        if tree.chars[1] != len(text):
            raise ValueError(
                "a text was changed without its tree; count its tokens again"
            )
        encoded_chars = 0 if stored_tree else len(text)
        for edit in doc_edits or ():
            start = min(max(edit["start"], 0), len(text))
            end = min(max(edit["end"] or 0, start), len(text))
            text = text[:start] + (edit["replacement"] or "") + text[end:]
            encoded_chars += encoder.mend(tree, text, start, end)
        return text, tree, encoded_chars

    normalised_edits = transform(
        edits, lambda e: struct(e["start"], e["end"], e["replacement"])
    )
    valid_edits = F.filter(
        normalised_edits.cast(EDITS_TYPE), lambda edit: edit["start"].isNotNull()
    )
    return _map_documents(
        token_counts_df,
        tokenizer,
        edit_document,
        col("tree"),
        valid_edits.alias("edits"),
    )


def _map_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    row_fn: Callable[..., tuple],
    *arg_cols: Column,
) -> DataFrame:
    """Apply ``row_fn`` to each text and its ``arg_cols``, replacing the text, tree and counts."""
    # The placeholder literal keeps the struct non-empty when there are no passthrough columns.
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in docs.drop(*_TOKEN_COUNTS_SCHEMA.names).columns
    ]
    passthrough_struct = struct(lit(0).alias("tree"), *passthrough_cols).alias(
        "carried"
    )
    input_df = docs.select(
        passthrough_struct, coalesce_empty("text").alias("text"), *arg_cols
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer)
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns[1:]))
            results = [
                (text, (tree.chars, tree.tokens), tree.tokens[1], encoded_chars)
                for text, tree, encoded_chars in (row_fn(encoder, *row) for row in rows)
            ]
            output_batch = pa.RecordBatch.from_struct_array(
                pa.array(results, pa.struct(_TOKEN_COUNTS_SCHEMA))
            )
            yield output_batch.add_column(0, "carried", batch["carried"])

    schema = StructType(
        [input_df.schema["carried"], *from_arrow_schema(_TOKEN_COUNTS_SCHEMA)]
    )
    passthrough_fields = [f"carried.{name}" for name in passthrough_cols]
    return map_slices(input_df, process_batches, schema).select(
        *passthrough_fields, *_TOKEN_COUNTS_SCHEMA.names
    )


@dataclass
class _SumTree:
    """A segment tree stored in two lists. Node 1 is the root; node n sums nodes 2n and 2n + 1."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[Leaf]) -> _SumTree:
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [(0, 0)] * capacity + leaves + [(0, 0)] * (capacity - len(leaves))
        tree = cls(*map(list, zip(*nodes)))
        for node in range(capacity - 1, 0, -1):
            tree._sum_up(node)
        return tree

    def locate(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing character ``position``."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, first: int, last: int, leaves: list[Leaf]) -> None:
        """Replace leaf nodes ``first`` through ``last``, inclusive, with ``leaves``.

        If they don't fit, the tree is rebuilt from the stored counts without re-encoding.
        """
        if (free_slots := last + 1 - first - len(leaves)) < 0:
            nodes = list(zip(self.chars, self.tokens))
            spliced_leaves = nodes[len(nodes) // 2 : first] + leaves + nodes[last + 1 :]
            rebuilt_tree = self.over([leaf for leaf in spliced_leaves if leaf[0]])
            self.chars, self.tokens = rebuilt_tree.chars, rebuilt_tree.tokens
            return
        for node, leaf in enumerate(leaves + [(0, 0)] * free_slots, first):
            self.chars[node], self.tokens[node] = leaf
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self._sum_up(node)

    def _sum_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


class _Encoder:
    """A per-task tokenizer with an LRU cache of token counts by pre-token."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        ranks = tokenizer.ranks.value
        encoding = tiktoken.Encoding(
            "", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._count = lru_cache(PRE_TOKEN_CACHE_SIZE)(
            lambda text: len(encoding.encode_ordinary(text))
        )
        self._pattern = regex.compile(tokenizer.pattern)
        self._context = tokenizer.context

    def leaves(self, text: str) -> Iterator[Leaf]:
        return self._pack(
            map(regex.Match.group, self._pattern.finditer(text)), PRE_TOKENS_PER_LEAF
        )

    def mend(self, tree: _SumTree, text: str, start: int, end: int) -> int:
        """Update ``tree`` to match ``text`` after the old range ``start:end`` was replaced.

        Pre-tokenization resumes at a leaf whose start is unaffected by the edit. It stops at the
        first pre-token boundary past the edit that aligns with an old leaf boundary, because
        everything after that is unchanged. Returns the number of characters encoded.
        """
        length_delta = len(text) - tree.chars[1]
        first_leaf, resume_offset = tree.locate(max(start - self._context, 0))
        last_leaf = first_leaf
        old_end = resume_offset + tree.chars[first_leaf]
        pre_tokens = []
        for match in self._pattern.finditer(text, resume_offset):
            pre_tokens.append(match.group())
            while old_end < max(end, match.end() - length_delta):
                last_leaf += 1
                old_end += tree.chars[last_leaf]
            if match.end() == old_end + length_delta:
                break
        else:
            last_leaf = len(tree.chars) - 1
        # Leaves can hold up to twice their default size before the tree has to be rebuilt.
        balanced_size = max(-(-len(pre_tokens) // (last_leaf + 1 - first_leaf)), 1)
        leaf_size = (
            balanced_size
            if balanced_size <= 2 * PRE_TOKENS_PER_LEAF
            else PRE_TOKENS_PER_LEAF
        )
        tree.replace(
            first_leaf, last_leaf, list(self._pack(iter(pre_tokens), leaf_size))
        )
        return sum(map(len, pre_tokens))

    def _pack(self, pre_tokens: Iterator[str], leaf_size: int) -> Iterator[Leaf]:
        while chunk := list(islice(pre_tokens, leaf_size)):
            yield sum(map(len, chunk)), sum(map(self._count, chunk))
