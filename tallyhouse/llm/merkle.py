"""Merkle trees over document paragraphs and sections, using only Spark SQL functions.

Each line is a paragraph. A section ends at a blank line, before a Markdown heading, or after a
paragraph selected by its hash (one in eight by default). Because boundaries are content-defined,
an edit leaves the other sections unchanged, even if it adds or removes paragraphs.

A tree is the struct ``(root, sections)``. A section is ``(hash, first, paragraphs)``, where
``first`` is the zero-based index of its first paragraph, and a paragraph is ``(hash, n_chars)``.
Hashes are hex-encoded SHA-256. Roots are equal if and only if the texts are. Null text is treated
as empty, and has a single empty paragraph. Runtime is linear in the text length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    get,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.columns import array_sum, bind_once, coalesce_empty
from tallyhouse.operators.latest import earliest_per_key
from tallyhouse.storage.scratch import materialize

SECTION_PARAGRAPHS = 8
HEADING_PATTERN = r"^#{1,6}\x20"


def merkle_tree(
    text: Column | str, section_paragraphs: int = SECTION_PARAGRAPHS
) -> Column:
    """Build a text's Merkle tree. Continuous prose averages ``section_paragraphs`` per section."""

    def build_leaf(line: Column) -> Column:
        return struct(
            _hash_node("paragraph", line).alias("hash"), length(line).alias("n_chars")
        )

    def build_sections(lines: Column) -> Column:
        ends = _section_ends(lines, section_paragraphs)
        return bind_once(
            transform(lines, build_leaf),
            lambda paragraphs: _split_into_sections(paragraphs, ends),
        )

    return bind_once(
        bind_once(split(coalesce_empty(text), "\n"), build_sections),
        lambda sections: struct(
            _hash_node("root", sections["hash"]).alias("root"),
            sections.alias("sections"),
        ),
    )


def paragraph_similarity(left: Column, right: Column) -> Column:
    """Return the length-weighted Dice similarity of two trees' paragraphs, from 0 to 1.

    Duplicate paragraphs count once and order is ignored, so compare roots to test for equality.
    """

    def get_distinct_leaves(tree: Column) -> Column:
        # Encode as strings: Spark intersects string arrays by hashing, but struct arrays pairwise.
        paragraphs = flatten(tree["sections"]["paragraphs"])
        return array_distinct(
            transform(
                paragraphs, lambda leaf: concat_ws(":", leaf["hash"], leaf["n_chars"])
            )
        )

    def sum_lengths(leaves: Column) -> Column:
        lengths = transform(
            leaves, lambda leaf: substring_index(leaf, ":", -1).cast("long") + 1
        )
        return array_sum(lengths)

    similarity = bind_once(
        array(get_distinct_leaves(left), get_distinct_leaves(right)),
        lambda pair: 2
        * sum_lengths(array_intersect(pair[0], pair[1]))
        / sum_lengths(flatten(pair)),
    )
    return when(left["root"] == right["root"], 1.0).otherwise(similarity)


def first_difference(left: Column, right: Column) -> Column:
    """Return the zero-based index of the first differing paragraph, or null if the trees are equal.

    Only descends into the first section whose hashes differ.
    """

    def find_first_mismatch(left_nodes: Column, right_nodes: Column) -> Column:
        is_equal = zip_with(
            left_nodes["hash"], right_nodes["hash"], lambda a, b: a.eqNullSafe(b)
        )
        return (array_position(is_equal, False) - 1).cast("int")

    def search_section(index: Column) -> Column:
        left_section = get(left["sections"], index)
        right_section = get(right["sections"], index)
        offset = find_first_mismatch(
            left_section["paragraphs"], right_section["paragraphs"]
        )
        return coalesce(left_section["first"], right_section["first"]) + coalesce(
            offset, lit(0)
        )

    section_index = find_first_mismatch(left["sections"], right["sections"])
    return when(left["root"] != right["root"], bind_once(section_index, search_section))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``tree`` for every row, including duplicates and rows with null ids."""
    return docs.select("doc_id", merkle_tree("text").alias("tree"))


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two tables of ``doc_id`` and ``tree`` at paragraph level, without needing the text.

    Returns ``doc_id``, ``change`` ('removed' or 'added'), ``section`` and ``paragraph`` (zero-based
    in the version that contains it) and ``n_chars``. Matching roots, then matching sections, are
    pruned before exploding. A modified paragraph is reported as both removed and added, and a moved
    one is not reported. Among duplicate paragraphs, the later occurrences count as unmatched.

    A document present on only one side is removed or added in full. Null is a valid id. If an id
    has multiple trees, the one with the minimum root hash is used. Other columns are ignored.
    """

    def select_roots(trees: DataFrame, change: str) -> DataFrame:
        unpacked = trees.select("doc_id", lit(change).alias("change"), "tree.*")
        deduplicated = earliest_per_key(
            unpacked.dropna(subset="root"), ["doc_id"], "root"
        )
        return deduplicated.withColumnRenamed("root", "hash")

    roots = select_roots(before, "removed").union(select_roots(after, "added"))
    changed_roots = materialize(_find_unmatched_nodes(roots, "hash"))
    sections = changed_roots.select(
        "doc_id", "change", posexplode("sections").alias("section", "node")
    ).select("doc_id", "change", "section", "node.*")
    paragraphs = (
        _find_unmatched_nodes(sections, "section")
        .select("*", posexplode("paragraphs").alias("within", "node"))
        .withColumn("paragraph", col("first") + col("within"))
        .select("doc_id", "change", "section", "paragraph", "node.*")
    )
    return _find_unmatched_nodes(paragraphs, "paragraph").drop("hash")


def _find_unmatched_nodes(nodes: DataFrame, order_by: str) -> DataFrame:
    """Return the nodes that remain after matching the two versions one-to-one by hash."""
    by_hash = Window.partitionBy("doc_id", "hash")
    by_hash_and_side = Window.partitionBy("doc_id", "hash", "change")
    other_side_count = count("*").over(by_hash) - count("*").over(by_hash_and_side)
    is_unmatched = (
        row_number().over(by_hash_and_side.orderBy(order_by)) > other_side_count
    )
    return nodes.withColumn("surplus", is_unmatched).filter("surplus").drop("surplus")


def _hash_node(level: str, content: Column) -> Column:
    """Hash content with a level prefix, so text made of hashes can't collide with an inner node."""
    return sha2(concat_ws(":", lit(level), content), 256)


def _section_ends(lines: Column, section_paragraphs: int) -> Column:
    """Return section boundaries as paragraph offsets: 0, then each section's exclusive end."""

    def is_boundary(offset: Column) -> Column:
        line = get(lines, offset - 1)
        next_line = get(lines, offset)
        return (
            line.isNull()
            | next_line.isNull()
            | ~line.rlike(r"\S")
            | next_line.rlike(HEADING_PATTERN)
            | (pmod(xxhash64(line), lit(section_paragraphs)) == 0)
        )

    return F.filter(sequence(lit(0), size(lines)), is_boundary)


def _split_into_sections(paragraphs: Column, section_ends: Column) -> Column:
    def build_section(start: Column, end: Column) -> Column:
        # Inside a lambda, ``slice`` would copy the entire paragraph array for each section.
        section_leaves = transform(
            sequence(start, end - 1), lambda index: paragraphs[index]
        )
        return bind_once(
            section_leaves,
            lambda leaves: struct(
                _hash_node("section", leaves["hash"]).alias("hash"),
                start.alias("first"),
                leaves.alias("paragraphs"),
            ),
        )

    return bind_once(
        section_ends,
        lambda ends: transform(
            sequence(lit(1), size(ends) - 1),
            lambda n: build_section(ends[n - 1], ends[n]),
        ),
    )
