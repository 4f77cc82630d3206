import hashlib
import re

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tallyhouse.llm.merkle import (
    fingerprint_documents,
    first_difference,
    paragraph_similarity,
    locate_edits,
    merkle_tree,
)
from tests.compare import assert_rows, create_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_by_id,
    create_documents_df,
    random_text,
    add_conflicting_columns,
)

LINES = [random_text(n, 8) for n in range(100)]


def reference_merkle_root(text):
    def digest(*parts):
        return hashlib.sha256(":".join(parts).encode()).hexdigest()

    lines = (text or "").split("\n")
    sections = []
    leaves = []
    for line, next_line in zip(lines, [*lines[1:], "# the end"]):
        leaves.append(digest("paragraph", line))
        is_hash_boundary = xxh64_intdigest(line.encode(), 42) % 8 == 0
        if (
            is_hash_boundary
            or not line.encode().strip()
            or re.match("#{1,6} ", next_line)
        ):
            sections.append(digest("section", *leaves))
            leaves = []
    return digest("root", *sections)


def test_root_hashes_match_reference_and_differ_for_distinct_texts(spark):
    long_text = "\n".join(f"line {n}" for n in range(100_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "a\n## b\nc",
        "\n".join(LINES),
        long_text,
    ]
    trees_df = fingerprint_documents(
        add_conflicting_columns(create_documents_df(spark, texts))
    )

    roots = collect_by_id(trees_df.select("doc_id", "tree.root"))

    assert [roots[n].root for n in range(len(texts))] == [
        reference_merkle_root(text) for text in texts
    ]
    assert len({row.root for row in roots.values()}) == len(
        {text or "" for text in texts}
    )
    assert_no_python_udfs(trees_df)


def test_paragraph_similarity_and_first_difference(spark):
    cases = [
        (None, "", 1.0, None),
        ("abc", "xyz", 0.0, 0),
        ("abc\ndef", "abc\nxyz", 0.5, 1),
        ("abc\ndef", "def\nabc", 1.0, 0),
        ("abc\n", "abc\n\nxyz", 10 / 14, 2),
        ("abc\nabc\nd", "abc", 0.8, 1),
    ]
    pairs_df = create_df(spark, "a string, b string, alike double, first int", cases)
    trees_df = pairs_df.select(
        merkle_tree("a").alias("a"), merkle_tree("b").alias("b"), "alike", "first"
    )
    a, b = col("a"), col("b")

    for row in trees_df.select(
        paragraph_similarity(a, b), first_difference(a, b), "alike", "first"
    ).collect():
        assert row[:2] == (pytest.approx(row.alike), row.first)


def test_inserted_paragraph_changes_at_most_two_sections(spark):
    texts = ["\n".join(LINES), "\n".join([*LINES[:3], "new", *LINES[3:]])]

    trees = collect_by_id(fingerprint_documents(create_documents_df(spark, texts)))

    before, after = (
        {section.hash for section in trees[n].tree.sections} for n in (0, 1)
    )
    assert (
        len(before) > 6 and len(before - after) <= 1 and 1 <= len(after - before) <= 2
    )


def test_locates_added_and_removed_paragraphs(spark):
    edited_lines = [
        *LINES[:3],
        "new",
        *LINES[3:50],
        "other",
        *LINES[51:90],
        *LINES[91:],
    ]
    before = [
        (1, "\n".join(LINES)),
        (2, "same"),
        (2, "same"),
        (3, "gone"),
        (None, "x\nx"),
        (5, ""),
    ]
    after = [
        (1, "\n".join(edited_lines)),
        (2, "same"),
        (4, "fresh"),
        (None, "x\nx\nx"),
        (5, None),
    ]
    versions = [create_df(spark, DOCUMENT_SCHEMA, rows) for rows in (before, after)]

    edits_df = locate_edits(*map(fingerprint_documents, versions))

    assert_rows(
        edits_df.drop("section"),
        [
            (1, "added", 3, 3),
            (1, "removed", 50, len(LINES[50])),
            (1, "added", 51, 5),
            (1, "removed", 90, len(LINES[90])),
            (3, "removed", 0, 4),
            (4, "added", 0, 5),
            (None, "added", 2, 1),
        ],
    )


def test_empty_input_returns_no_edits(spark):
    trees_df = fingerprint_documents(create_documents_df(spark, []))

    assert trees_df.collect() == locate_edits(trees_df, trees_df).collect() == []
