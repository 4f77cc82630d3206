import random

import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql.functions import expr, lit

from tallyhouse.llm.token_counts import (
    EDITS_TYPE,
    PRE_TOKEN_PATTERN,
    apply_edits,
    count_tokens,
    load_tokenizer,
)
from tests.compare import assert_rows, create_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    random_text,
    add_conflicting_columns,
)

EDITED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, edits {EDITS_TYPE}"
# Fragments whose pre-tokenization is most sensitive to the surrounding text.
EDGE_CASE_FRAGMENTS = [
    "'",
    "r",
    "e",
    "l",
    "ll",
    "s",
    " ",
    "  ",
    "\n",
    "\t",
    "7",
    "!",
    "é",
    "😀",
    "支",
    "the",
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(spark, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def whole_count(tokenizer):
    ranks = tokenizer.ranks.value
    encoding = tiktoken.Encoding(
        "", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def test_token_counts_match_full_text_encoding(spark, tokenizer, whole_count):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        random_text(1, 50_000),
        "ab" * 20_000,
        "twice",
        "twice",
    ]
    docs_df = create_df(
        spark, DOCUMENT_SCHEMA, [(None, text) for text in texts]
    ).withColumn("tree", lit(1))

    counts_df = count_tokens(add_conflicting_columns(docs_df), tokenizer)

    assert counts_df.columns.count("tree") == 1
    assert_rows(
        counts_df.select("doc_id", "`a.b`.name", "n_tokens"),
        [(None, "a.b", whole_count(text)) for text in texts],
    )


def test_random_edits_keep_token_counts_and_tree_sums_exact(
    spark, tokenizer, whole_count
):
    rng = random.Random(4)
    rows, expected_texts = [], []
    for doc_id in range(1500):
        text = edited_text = "".join(
            rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 3, 80, 400]))
        )
        edits = []
        for _ in range(rng.randint(0, 12)):
            start = rng.randint(0, len(edited_text))
            end = min(start + rng.choice([0, 0, 1, 2, 150]), len(edited_text))
            replacement = "".join(
                rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 160]))
            )
            edited_text = edited_text[:start] + replacement + edited_text[end:]
            edits.append((start, end, replacement))
        rows.append((doc_id, text, edits))
        expected_texts.append(edited_text)

    result_df = apply_edits(
        count_tokens(create_df(spark, EDITED_DOCUMENT_SCHEMA, rows), tokenizer),
        "edits",
        tokenizer,
    )

    for doc_id, row in collect_by_id(result_df).items():
        assert (row.text, row.n_tokens) == (
            expected_texts[doc_id],
            whole_count(expected_texts[doc_id]),
        )
        for sums in row.tree:
            assert all(
                sums[n] == sums[2 * n] + sums[2 * n + 1]
                for n in range(1, len(sums) // 2)
            )


def test_persisted_tree_avoids_reencoding_full_text(
    spark, tokenizer, whole_count, tmp_path
):
    docs_df = create_df(
        spark,
        EDITED_DOCUMENT_SCHEMA,
        [(1, random_text(2, 100_000), [(300_000, 300_004, " they'll 12")])],
    )
    count_tokens(docs_df, tokenizer).write.parquet(str(tmp_path / "counted"))

    row = apply_edits(
        spark.read.parquet(str(tmp_path / "counted")), "edits", tokenizer
    ).first()

    assert row.n_tokens == whole_count(row.text)
    assert 0 < row.encoded_chars < 500


def test_apply_edits_handles_nulls_and_out_of_range_offsets(
    spark, tokenizer, whole_count
):
    cases = [
        (None, "one two"),
        ([None, (None, 2, "x")], "one two"),
        ([(-5, 3, None)], " two"),
        ([(3, None, ","), (99, 1, "!")], "one, two!"),
        ([(0, 99, ""), (0, 0, "new")], "new"),
    ]
    docs_df = create_df(
        spark,
        EDITED_DOCUMENT_SCHEMA,
        [(n, "one two", edits) for n, (edits, _) in enumerate(cases)],
    )
    counts_df = count_tokens(docs_df, tokenizer).withColumn(
        "tree", expr("if(doc_id = 2, null, tree)")
    )

    assert_rows(
        apply_edits(counts_df, "edits", tokenizer).select("doc_id", "text", "n_tokens"),
        [(n, text, whole_count(text)) for n, (_, text) in enumerate(cases)],
    )


def test_apply_edits_rejects_stale_tree(spark, tokenizer):
    counts_df = count_tokens(
        create_df(spark, EDITED_DOCUMENT_SCHEMA, [(1, "old", [])]), tokenizer
    )

    with pytest.raises(PythonException, match="changed without its tree"):
        apply_edits(
            counts_df.withColumn("text", lit("longer")), "edits", tokenizer
        ).collect()


def test_empty_input_returns_no_counts(spark, tokenizer):
    assert (
        count_tokens(create_documents_df(spark, []).select("text"), tokenizer).collect()
        == []
    )
