"""Near-duplicate detection with SimHash, using exact comparison of fingerprint tiles.

The difference between two fingerprints' population counts (popcounts) is a lower bound on their
Hamming distance. Distinct fingerprints are therefore grouped into tiles of equal popcount, and
tile pairs whose popcounts differ by more than the maximum distance are pruned. Executors compare
the remaining pairs with XOR and popcount in numpy. Pruning causes no false negatives.

The bound holds for each lane of adjacent bits and is additive across lanes. Larger corpora use
more lanes, which prunes a larger fraction of the tile pairs. Results are the same for any number
of lanes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    min_by,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import as_bytes, map_texts
from tallyhouse.llm.identity import join_document_rows, document_key
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_dimension
from tallyhouse.storage.scratch import materialize

FINGERPRINT_BITS = 64
SEED = 42
TILE_SIZE = 2048
MAX_LANES = 12
SHINGLE_BATCH_SIZE = 2**15
ROW_BATCH_SIZE = 32


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a long.

    Words are split on ASCII whitespace after lower-casing A-Z. A bit is 1 if it is set in the
    XXH64 of more than half the shingles, including duplicates, so a tie gives 0. Text shorter
    than a shingle is treated as one shingle. Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(t, shingle_words) for t in as_bytes(texts)],
            pa.int64(),
        )

    return map_texts(text, compute_fingerprints, pa.int64())


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    Fingerprints within Hamming distance ``max_distance`` share an edge. Each connected component
    is identified by its smallest non-null id. Null and blank texts fall in the same component.
    Duplicate rows are preserved, other columns are ignored, and empty input gives an empty
    result.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to exactly one row per component, preserving all columns.

    Keeps the row with the smallest ``doc_id``, nulls last. A hash of the text breaks ties.
    """
    canonical_df = _assign_components(docs, shingle_words, max_distance).filter(
        "key = first"
    )
    canonical_keys_df = canonical_df.groupBy("key").agg(count("*").alias("deliveries"))
    return join_document_rows(docs, canonical_keys_df).select("row.*")


def link_similar_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    lanes: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (``one``, ``other``) between distinct ``fingerprint`` values that give the same
    connected components as the set of all pairs within ``max_distance``.

    Each tile pair emits a spanning forest, so a dense near-duplicate cluster yields few edges.
    """
    # With this base, a lane's popcount can't carry into the next lane's when a delta is added.
    base = math.ceil(FINGERPRINT_BITS / lanes) + max_distance + 1
    popcounts_df = fingerprints_df.select(
        "fingerprint", _lane_popcounts(lanes, base).alias("counts")
    )
    tile_counts_df = popcounts_df.groupBy("counts").agg(
        ceil(count("*") / tile_size).alias("parts")
    )
    tile_key = struct("counts", pmod(xxhash64("fingerprint"), "parts").alias("part"))
    tiles_df = materialize(
        join_dimension(popcounts_df, tile_counts_df, "counts")
        .groupBy(tile_key.alias("tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )

    deltas = lit(
        [
            delta
            for delta in _enumerate_popcount_deltas(lanes, max_distance, base)
            if delta >= 0
        ]
    )
    tile_deltas_df = tiles_df.select("tile", explode(deltas).alias("step"))
    right_tiles_df = tiles_df.toDF("partner", "others")
    candidate_pairs_df = tile_deltas_df.join(
        right_tiles_df.select("partner"),
        col("tile.counts") + col("step") == col("partner.counts"),
    ).filter("tile <= partner")

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_tile, right_tile in zip(batch["members"], batch["others"]):
                edges = _find_close_pairs(
                    left_tile.values.to_numpy(),
                    right_tile.values.to_numpy(),
                    max_distance,
                )
                if edges.size:
                    yield pa.record_batch(
                        _reduce_to_star_edges(edges), names=["one", "other"]
                    )

    pair_members_df = candidate_pairs_df.join(tiles_df, "tile").join(
        right_tiles_df, "partner"
    )
    return pair_members_df.select("members", "others").mapInArrow(
        compare_tiles, "one long, other long"
    )


def choose_lane_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the lane count with the lowest estimated cost.

    More lanes mean fewer comparisons, but each tile is shuffled to more candidate tiles.
    Shuffling a fingerprint costs about as much as comparing it with a tile.
    """

    def estimate_cost(lanes: int) -> float:
        num_deltas = sum(
            2**k * math.comb(lanes, k) * math.comb(max_distance, k)
            for k in range(lanes + 1)
        )
        collision_probability = (math.pi * FINGERPRINT_BITS / lanes) ** (-lanes / 2)
        return num_deltas * (num_fingerprints * collision_probability + TILE_SIZE)

    return min(range(1, MAX_LANES + 1), key=estimate_cost)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint`` with its component's ``first`` key and size."""
    if not 0 <= max_distance <= FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS}")
    fingerprints_df = materialize(
        docs.select(document_key(), simhash("text", shingle_words).alias("fingerprint"))
    )
    lanes = choose_lane_count(fingerprints_df.count(), max_distance)
    edges_df = link_similar_fingerprints(
        fingerprints_df.select("fingerprint").distinct(), max_distance, lanes
    )
    roots_df = connected_components(edges_df, "one", "other").toDF(
        "fingerprint", "root"
    )
    membership_df = join_dimension(fingerprints_df, roots_df, "fingerprint").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components_df = membership_df.groupBy("root").agg(
        min_by("key", struct(isnull("key.doc_id"), "key")).alias("first"),
        count("*").alias("component_size"),
    )
    return join_dimension(membership_df, components_df, "root")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    set_bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(chunk.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
        set_bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(chunk)
    return int(np.packbits(2 * set_bit_counts > num_shingles).view("<i8")[0])


def _lane_popcounts(lanes: int, base: int) -> Column:
    """Encode a fingerprint's per-lane popcounts as the digits of one integer in ``base``."""
    digits = []
    for lane in range(lanes):
        low = lane * FINGERPRINT_BITS // lanes
        high = (lane + 1) * FINGERPRINT_BITS // lanes
        bits = shiftrightunsigned(
            shiftleft("fingerprint", FINGERPRINT_BITS - high),
            FINGERPRINT_BITS - high + low,
        )
        digits.append(bit_count(bits).cast("long") * base**lane)
    return sum(digits)


def _enumerate_popcount_deltas(lanes: int, distance: int, base: int) -> list[int]:
    """List every possible delta in the encoded popcounts from flipping up to ``distance`` bits."""
    if lanes == 0:
        return [0]
    return [
        lane_delta + base * remaining_delta
        for lane_delta in range(-distance, distance + 1)
        for remaining_delta in _enumerate_popcount_deltas(
            lanes - 1, distance - abs(lane_delta), base
        )
    ]


def _find_close_pairs(
    left_tile: np.ndarray, right_tile: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the pairs within ``max_distance`` between two tiles, as a 2 x N array.

    Rows are compared in batches to keep the working set in the CPU cache.
    """
    pairs = [np.empty((2, 0), np.int64)]
    for start in range(0, len(left_tile), ROW_BATCH_SIZE):
        batch = left_tile[start : start + ROW_BATCH_SIZE]
        distances = np.bitwise_count((batch[:, None] ^ right_tile).view(np.uint64))
        if distances.min() <= max_distance:
            rows, columns = np.nonzero(distances <= max_distance)
            pairs.append(np.stack([batch[rows], right_tile[columns]]))
    return np.hstack(pairs)


def _reduce_to_star_edges(edges: np.ndarray) -> list[np.ndarray]:
    """Reduce the graph to one edge from each non-root node to its component's smallest node."""
    nodes, endpoint_indices = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while np.ptp(roots := parent[endpoint_indices.reshape(2, -1)], axis=0).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    non_root_mask = parent != np.arange(len(nodes))
    return [nodes[non_root_mask], nodes[parent[non_root_mask]]]
