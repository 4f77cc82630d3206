"""Compare each operator with a brute-force implementation on random data with a hot key."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import asc, col, desc, lit

from tallyhouse.operators import co_occurrence
from tallyhouse.operators.as_of import as_of_join
from tallyhouse.operators.co_occurrence import find_frequent_pairs
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.merge import delete_insert, upsert_columns
from tallyhouse.operators.neighbours import with_next, with_previous
from tallyhouse.operators.running import RunningTotal, with_running_totals
from tests.brute_force import find_connected_components
from tests.compare import assert_rows, create_df

# Shortly before daylight saving time starts in the test session's time zone.
START = datetime(2025, 3, 8, 22)
ORDER_SCHEMA = "id bigint, status string, note string"


@pytest.fixture
def draw():
    return random.Random(0)


def minutes_after_start(minutes):
    return START + timedelta(minutes=minutes)


def test_null_join_keys_do_not_match(spark):
    df = create_df(spark, "key int", [(1,), (2,), (None,)])
    dimension = create_df(spark, "key int, label string", [(1, "one"), (None, "none")])

    assert_rows(
        join_dimension(df, dimension, "key"), [(1, "one"), (2, None), (None, None)]
    )
    assert_rows(join_dimension(df, dimension, "key", how="left_anti"), [(2,), (None,)])


@pytest.mark.parametrize("versions_per_slice", [1, 7, 1000])
def test_as_of_join_matches_version_valid_at_event_time(
    spark, draw, versions_per_slice
):
    version_starts = {
        "hot": [*draw.sample(range(500), 80), 100_000],
        "single": [250],
        "few": [10, 20, 400],
    }
    keys = ["hot", *version_starts, "unknown", None]
    times = [None, 100_000, 200_000, *range(-20, 520)]
    events = [
        (event_id, draw.choice(keys), draw.choice(times)) for event_id in range(2000)
    ]

    def get_version_as_of(key, at):
        prior_starts = [
            start
            for start in version_starts.get(key, [])
            if at is not None and start <= at
        ]
        return max(prior_starts, default=None)

    joined = as_of_join(
        create_df(
            spark,
            "number int, key string, at timestamp_ntz",
            [
                (event_id, key, None if at is None else minutes_after_start(at))
                for event_id, key, at in events
            ],
        ),
        create_df(
            spark,
            "key string, valid_from timestamp_ntz, version int",
            [
                (key, minutes_after_start(start), start)
                for key in version_starts
                for start in version_starts[key]
            ],
        ),
        "key",
        "at",
        versions_per_slice,
    )

    expected = [(event_id, get_version_as_of(key, at)) for event_id, key, at in events]
    assert_rows(joined.select("number", "version"), expected)


def test_outlier_date_does_not_make_as_of_join_quadratic(spark):
    events = spark.range(300_000).selectExpr(
        "'hot' AS key",
        "id",
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, 0, id) AS at",
    )
    outlier = create_df(
        spark, events.schema.toDDL(), [("hot", -1, datetime(9999, 12, 31))]
    )
    versions = events.union(outlier).toDF("key", "version", "valid_from")

    joined = as_of_join(events, versions, "key", "at")

    assert_rows(joined.groupBy(col("id") == col("version")).count(), [(True, 300_000)])


def test_finds_previous_and_next_rows_within_and_across_hours(spark, draw):
    keys = ["hot", "hot", "hot", "hot", "rare", None]
    rows = [
        (draw.choice(keys), minutes_after_start(draw.randrange(0, 900, 10)), n)
        for n in range(120)
    ]
    expected = []
    for key in set(keys):
        padded_ids = [
            None,
            *(n for _, n in sorted(row[1:] for row in rows if row[0] == key)),
            None,
        ]
        expected += zip(padded_ids, padded_ids[1:], padded_ids[2:])

    df = create_df(spark, "key string, at timestamp_ntz, n int", rows)
    for add_neighbour in (with_previous, with_next):
        df = add_neighbour(df, ["key"], ["at", "n"], "n")

    assert_rows(df.selectExpr("previous.n AS before", "n", "next.n AS after"), expected)


def test_running_totals_accumulate_across_range_partitions(spark, configure, draw):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [
        (n, draw.choice(["hot", "hot", "rare", None]), draw.randint(-5, 9))
        for n in range(300)
    ]
    expected = []
    running_sum = 0
    group_counts = Counter()
    for n, group, value in sorted(rows, key=lambda row: (-row[2], row[0])):
        running_sum += value
        group_counts[group] += 1
        expected.append(
            (n, running_sum, sum(row[2] for row in rows), group_counts[group])
        )

    totals = with_running_totals(
        create_df(spark, "n int, group string, value int", rows),
        [desc("value"), asc("n")],
        RunningTotal("so_far", col("value")),
        RunningTotal("place", lit(1), within=("group",)),
    )

    assert_rows(totals.select("n", "so_far", "so_far_overall", "place"), expected)


@pytest.mark.parametrize(("min_baskets", "block_size"), [(3, 256), (3, 4), (1, 4)])
def test_frequent_pairs_are_exact_for_mixed_basket_sizes(
    spark, draw, min_baskets, block_size
):
    sizes = [60, 45, 45, 30, 12, *(draw.randint(1, 6) for _ in range(80))]
    baskets = [sorted(draw.sample(range(60), size)) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    pairs = find_frequent_pairs(
        create_df(spark, "basket int, item int", basket_items), min_baskets, block_size
    )

    assert_rows(
        pairs,
        [(*pair, count) for pair, count in pair_counts.items() if count >= min_baskets],
    )


def test_frequent_pairs_avoid_exploding_two_large_baskets(spark):
    large_baskets = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    single_item_baskets = spark.range(100_000).selectExpr(
        "id + 10 AS basket", "id AS item"
    )
    small_basket = create_df(
        spark, "basket bigint, item bigint", [(2, 5), (2, 70_000), (2, -1)]
    )

    pairs = find_frequent_pairs(
        large_baskets.union(single_item_baskets).union(small_basket), min_baskets=3
    )

    assert_rows(pairs, [(5, 70_000, 3)])


def test_connected_components_handle_long_chains_stars_and_cycles(spark, draw):
    chain_edges = list(pairwise(draw.sample(range(300), 300)))
    star_edges = [(1500, leaf) for leaf in range(1000, 1200)]
    random_edges = [
        (draw.randrange(2000, 2200), draw.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *random_edges[:10], (3000, 3000)]

    roots = connected_components(create_df(spark, "a int, b int", edges), "a", "b")

    expected = find_connected_components(edges)
    assert_rows(
        roots, [(node, root) for node, root in expected.items() if node != root]
    )


def test_delete_insert_replaces_whole_rows_and_keeps_duplicate_batch_keys(spark):
    target = create_df(
        spark, ORDER_SCHEMA, [(1, "open", "kept"), (2, "open", "replaced")]
    )
    batch = [(2, "closed", None), (3, "open", "a"), (3, "open", "b")]

    combined = delete_insert(target, create_df(spark, ORDER_SCHEMA, batch), "id")

    assert_rows(combined, [(1, "open", "kept"), *batch])


def test_upsert_updates_only_listed_columns_even_to_null(spark):
    target = create_df(spark, ORDER_SCHEMA, [(1, "open", "kept"), (2, "open", None)])
    batch = create_df(spark, ORDER_SCHEMA, [(2, None, "ignored"), (3, "open", "new")])

    merged = upsert_columns(target, batch, "id", update=["status"])

    assert_rows(merged, [(1, "open", "kept"), (2, None, None), (3, "open", "new")])


def test_upsert_rejects_duplicate_batch_keys(spark):
    batch = create_df(spark, ORDER_SCHEMA, [(2, "open", None), (2, "closed", None)])

    with pytest.raises(SparkRuntimeException, match="id 2 occurs more than once"):
        upsert_columns(batch.limit(0), batch, "id", update=["status"]).collect()


def test_items_in_three_large_baskets_yield_few_candidate_pairs(spark, monkeypatch):
    # Baskets are the rows, columns and diagonals of a grid, so any two items share at most one
    # basket. The exception is item -1, which occupies the same cell as item 0.
    cells = {n: divmod(n, 101) for n in range(101**2)} | {-1: (0, 0)}
    basket_items = [
        (b, n) for n, (x, y) in cells.items() for b in (x, 200 + y, 400 + (x + y) % 101)
    ]
    original_fn = co_occurrence._sharing_large
    candidates = []

    def capture_candidates(*args):
        candidates.append(original_fn(*args))
        return candidates[0]

    monkeypatch.setattr(co_occurrence, "_sharing_large", capture_candidates)

    pairs = find_frequent_pairs(
        create_df(spark, "basket int, item int", basket_items), 3, block_size=50
    )

    assert_rows(pairs, [(-1, 0, 3)])
    assert candidates[0].count() < len(basket_items) / 100


def test_frequent_pairs_are_exact_for_high_frequency_items(spark, draw):
    baskets = [[0, 1, *sorted(draw.sample(range(2, 40), 6))] for _ in range(50)]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]

    pairs = find_frequent_pairs(
        create_df(spark, "basket int, item int", basket_items), 3, block_size=4
    )

    assert_rows(
        pairs, [(*pair, count) for pair, count in pair_counts.items() if count >= 3]
    )
