"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

from tests.compare import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = ["ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vé", "zü"]
WORDS = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ("", "n", "s")]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "İ ß K ſ 😀 支付\u00a0x\u2028y\x00z",
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "others",
    "score",
    "label",
    "fingerprint",
    "size",
    "term",
    "spans",
]
CONFLICTING_COLUMNS += [
    "_position",
    "_range",
    "part",
    "place",
    "chat",
    "carried",
    "judged",
    "a.b",
]
CONFLICTING_COLUMNS += ["digest", "sums", "words", "bigram", "toxic"]


def random_text(seed, num_words=60):
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def create_documents_df(spark, texts):
    return create_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))


def add_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"map('name', '{name}') AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
