import itertools
import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.simhash import (
    choose_lane_count,
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.brute_force import find_connected_components
from tests.compare import create_df, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    random_text,
    add_conflicting_columns,
)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_counts = Counter(xxh64_intdigest(shingle.encode(), 42) for shingle in shingles)
    bit_counts = [
        sum(n for value, n in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_and_groups_match_brute_force(spark):
    near_duplicates = [
        random_text(n % 3, 400) + f" tail {n}" * (n // 3) for n in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a tie of two",
        random_text(9, 70_000),
        *near_duplicates,
        near_duplicates[0].upper(),
    ]

    groups = collect_by_id(
        find_near_duplicate_groups(
            add_conflicting_columns(create_documents_df(spark, texts))
        )
    )

    fingerprints = [reference_simhash(text) for text in texts]
    pairs = itertools.product(range(len(texts)), repeat=2)
    components = find_connected_components(
        [
            (a, b)
            for a, b in pairs
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
        ]
    )
    assert [groups[n].fingerprint % 2**64 for n in range(len(texts))] == fingerprints
    assert {n: row.component_id for n, row in groups.items()} == components
    assert len(set(components.values())) < len(set(fingerprints))


@pytest.mark.parametrize(
    ("lanes", "radius", "tile_size"), [(1, 3, 16), (3, 5, 4), (12, 2, 2)]
)
def test_tiling_preserves_connected_components(spark, lanes, radius, tile_size):
    rng = random.Random(lanes)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(6):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            fingerprints.add(value - 2**63)
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )

    edges = link_similar_fingerprints(
        fingerprints_df, radius, lanes, tile_size
    ).collect()

    similar_pairs = [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert find_connected_components(edges) == find_connected_components(similar_pairs)


def test_dense_cluster_produces_minimal_edge_count(spark):
    cluster = [(1 << a | 1 << b,) for a, b in itertools.combinations(range(50), 2)]

    edges = link_similar_fingerprints(
        create_df(spark, "fingerprint long", cluster), 4, lanes=1
    ).collect()

    assert len(edges) == len(cluster) - 1


def test_lane_count_grows_with_corpus_size():
    lane_counts = [choose_lane_count(10**exponent, 3) for exponent in range(12)]

    assert (
        lane_counts == sorted(lane_counts)
        and lane_counts[0] == 1
        and lane_counts[-1] > 8
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (None, random_text(1)),
        (5, random_text(1)),
        (4, random_text(1)),
        (4, random_text(1)),
        (4, random_text(2)),
    ]
    rows += [(None, random_text(3)), (8, None), (9, "")]
    docs_df = add_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "text") == Counter(rows[3:7])


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
