"""Exact co-occurrence counts for item pairs that appear together in multiple baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import join_dimension
from tallyhouse.storage.scratch import materialize

PAIR_COLUMNS = ["item_a", "item_b"]
# An item in more large baskets than this would generate too many two-basket signatures.
MAX_SIGNATURE_BASKETS = 32


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = 512
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_baskets`` baskets.

    ``basket_items`` must hold distinct, non-null ``basket`` and ``item`` rows and is read twice.
    The output column ``baskets`` is the number of baskets containing the pair.

    Infrequent items are pruned first. A basket of up to ``block_size`` items then generates
    fewer than ``block_size`` candidates per row, so the cost is linear in the input size. Larger
    baskets are also counted exactly; see ``_count_pairs_with_large_baskets``.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_baskets)
    )
    basket_items = materialize(
        join_dimension(basket_items, frequent_items, "item", how="left_semi")
    )
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(col("size") > block_size))
    if large_baskets.isEmpty():
        pairs = _count_pairs(basket_items)
    else:
        pairs = _count_pairs_with_large_baskets(
            basket_items, large_baskets, min_baskets, block_size
        )
    return pairs.filter(col("baskets") >= min_baskets)


def _count_pairs_with_large_baskets(
    basket_items: DataFrame, large_baskets: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Count pairs by self-joining small baskets and probing large baskets for candidates only.

    A frequent pair either shares a small basket or is returned by ``_sharing_large``. Each
    candidate is probed using whichever of its items appears in fewer large baskets.
    """
    in_large = materialize(
        join_dimension(basket_items, large_baskets, "basket", how="inner")
    )
    in_small = join_dimension(basket_items, large_baskets, "basket", how="left_anti")
    small_basket_counts = materialize(_count_pairs(in_small))
    spread = materialize(in_large.groupBy("item").agg(count("*").alias("spread")))

    candidates = _sharing_large(in_large, spread, min_baskets, block_size)
    candidates = candidates.union(small_basket_counts.select(*PAIR_COLUMNS))
    for item_col in PAIR_COLUMNS:
        candidates = join_dimension(
            candidates,
            spread.toDF(item_col, f"{item_col}_spread"),
            item_col,
            how="inner",
        )
    a, b, a_is_rarer = *map(col, PAIR_COLUMNS), col("item_a_spread") <= col(
        "item_b_spread"
    )
    rarer = when(a_is_rarer, a).otherwise(b)
    other = when(a_is_rarer, b).otherwise(a)
    probe_pairs = candidates.select(
        *PAIR_COLUMNS, rarer.alias("item"), other.alias("other")
    ).distinct()
    probes = join_dimension(
        probe_pairs, in_large.select("item", "basket"), "item", how="inner"
    )
    matches = join_dimension(
        probes,
        _rename_item_column(in_large, "other"),
        "basket",
        "other",
        how="left_semi",
    )
    counts = small_basket_counts.union(matches.select(*PAIR_COLUMNS, lit(1)))
    return counts.groupBy(*PAIR_COLUMNS).agg(F.sum("baskets").alias("baskets"))


def _sharing_large(
    in_large: DataFrame, spread: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Return a superset, with duplicates, of the pairs that share ``min_baskets`` large baskets.

    Items are joined on a two-basket signature, so each candidate already shares two baskets. A
    frequent pair shares at least ``min_baskets - 2`` baskets larger than its two smallest, so each
    item can skip that many of its largest baskets (prefix filtering). High-frequency items are
    joined to the others on single baskets instead.
    """
    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    uses_pair_signature = (col("spread") <= MAX_SIGNATURE_BASKETS) & lit(
        min_baskets > 1
    )
    ranked = materialize(
        join_dimension(
            in_large, spread.filter(col("spread") >= min_baskets), "item", how="inner"
        ).select(
            "item",
            "basket",
            row_number().over(size_window).alias("place"),
            uses_pair_signature.alias("signed"),
        )
    )
    prefix_rows = ranked.filter(col("signed") & (col("place") >= min_baskets - 1))
    pair_signatures = (
        prefix_rows.join(
            prefix_rows.select("item", col("basket").alias("second")), "item"
        )
        .filter("basket < second")
        .select("item", xxhash64("basket", "second").alias("signature"))
    )
    single_signatures = ranked.filter(col("place") >= min_baskets).withColumnRenamed(
        "basket", "signature"
    )
    high_frequency = single_signatures.filter("NOT signed")
    return _join_on_signature(pair_signatures, pair_signatures, block_size).union(
        _join_on_signature(high_frequency, single_signatures, block_size)
    )


def _join_on_signature(left: DataFrame, right: DataFrame, block_size: int) -> DataFrame:
    """Pair items with the same signature, salting ``right`` into blocks to handle skew."""
    block_counts = right.groupBy("signature").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    salted_right = join_dimension(right, block_counts, "signature").select(
        "signature", "item", pmod(xxhash64("item"), "blocks").alias("block")
    )
    replicated_left = join_dimension(
        _rename_item_column(left, "guest"), block_counts, "signature"
    ).select(
        "signature",
        "guest",
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
    )
    joined = replicated_left.join(salted_right, ["signature", "block"]).filter(
        "guest != item"
    )
    return joined.select(least("guest", "item"), greatest("guest", "item")).toDF(
        *PAIR_COLUMNS
    )


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    pairs = _rename_item_column(basket_items, "item_a").join(
        _rename_item_column(basket_items, "item_b"), "basket"
    )
    return (
        pairs.filter("item_a < item_b")
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("baskets"))
    )


def _rename_item_column(df: DataFrame, new_name: str) -> DataFrame:
    return df.withColumnRenamed("item", new_name)
