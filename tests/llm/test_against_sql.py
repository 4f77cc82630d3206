"""Compare queries with their reference SQL. The edge-case chat turns and texts are synthetic."""

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.plain_sql import BENCHMARK_OVERLAP_SQL, FORMATTED_CHATS_SQL
from tests.compare import assert_matches_sql, create_df
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, random_text


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    messages = [
        ("user", "hi 😀"),
        ("assistant", "<|im_end|>"),
        (None, None),
        ("assistant", "bye"),
    ]
    turns = [
        (size, i, *turn) for size in (1, 2, 4) for i, turn in enumerate(messages[:size])
    ]
    turns += [(5, 2 * i, *turn) for i, turn in enumerate(messages)] * 2
    turns += [
        (None, None, "user", "last"),
        (None, 0, "user", "tie"),
        (None, 0, "user", "tied"),
    ]
    leaked_text = random_text("item", 14)
    texts = [
        *EDGE_CASE_TEXTS,
        leaked_text,
        f"{random_text(1)} {leaked_text.upper()}, {leaked_text}! One.",
        random_text("item", 9),
    ]
    items = [
        (10, leaked_text),
        (9, leaked_text),
        (9, "two words"),
        (None, "one"),
        (3, None),
        (4, "?"),
    ]
    tables = {
        "conversations": create_df(
            spark, "conv_id long, turn long, role string, text string", turns
        ),
        "documents": create_df(
            spark, DOCUMENT_SCHEMA, [*enumerate(texts), (None, leaked_text), (3, "one")]
        ),
        "benchmark": create_df(spark, "item_id long, text string", items),
    }
    folder = tmp_path_factory.mktemp("odd_corpus")
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("tables", ["sample_feeds", "odd_corpus"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.formatted_chats, FORMATTED_CHATS_SQL, id="formatted_chats"
        ),
        pytest.param(
            queries.benchmark_overlap, BENCHMARK_OVERLAP_SQL, id="benchmark_overlap"
        ),
    ],
)
def test_query_matches_reference_sql(spark, request, query, statement, tables):
    source = request.getfixturevalue(tables)

    rows = query(spark, source).collect()

    assert rows
    assert_matches_sql(rows, statement, source)
