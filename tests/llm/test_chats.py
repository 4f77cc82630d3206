"""Tests for conversation deduplication and chat formatting. All chat turns are synthetic."""

import random
from collections import Counter

import pytest

from tallyhouse.llm.chats import ChatTemplate, format_chats, find_maximal_conversations
from tests.compare import assert_rows, create_df
from tests.llm.corpus import collect_by_id, add_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("", ":", ";")


@pytest.mark.parametrize("part_turns", [1000, 3], ids=["all short", "some long"])
def test_maximal_conversations_match_brute_force(spark, part_turns):
    rng = random.Random(1)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [tuple(rng.choices(messages, k=rng.randint(1, 5))) for _ in range(300)]
    rows = [
        (n, n + 3 * i, *turn)
        for n, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]

    result_df = find_maximal_conversations(
        create_df(spark, TURN_SCHEMA, rng.sample(rows, len(rows))), part_turns
    )

    prefixes = {chat[:length] for chat in chats for length in range(len(chat))}
    maximal_counts = Counter(chat for chat in chats if chat not in prefixes)
    assert_rows(
        result_df,
        [(chats.index(chat), len(chat), n) for chat, n in maximal_counts.items()],
    )


def test_edge_case_turns_render_in_deterministic_order(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, 0, "user", "hi 😀"),
        (2, 0, "user", "hi 😀"),
        (2, 1, "assistant", "<|im_end|>"),
    ]
    rows += [
        (3, None, "user", "last"),
        (3, 7, "user", None),
        (3, 7, "assistant", "tie"),
    ]
    rows += [
        (3, 7, "assistant", "tie"),
        (3, -1, None, "first"),
        (None, 0, "assistant", long_text),
    ]

    chats = collect_by_id(
        format_chats(add_conflicting_columns(create_df(spark, TURN_SCHEMA, rows))),
        "conv_id",
    )

    def render_chatml(*turns):
        return "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )

    assert {conv_id: row.text for conv_id, row in chats.items()} == {
        2: render_chatml(("user", "hi 😀"), ("assistant", "< |im_end|>")),
        3: render_chatml(
            ("unknown", "first"), ("assistant", "tie"), ("user", ""), ("user", "last")
        ),
        None: render_chatml(("assistant", long_text)),
    }
    span_texts = {
        n: [row.text[start:end] for start, end in row.trained_spans]
        for n, row in chats.items()
    }
    assert span_texts == {2: ["< |im_end|><|im_end|>\n"], 3: ["tie<|im_end|>\n"]} | {
        None: [f"{long_text}<|im_end|>\n"]
    }


def test_long_conversation_supersedes_its_prefix_and_is_split_into_parts(spark):
    rows = [
        (n, turn, "u", str(turn))
        for n, size in ((1, 2400), (2, 2500))
        for turn in range(size)
    ]

    parts = collect_by_id(
        format_chats(create_df(spark, TURN_SCHEMA, rows), PLAIN_TEMPLATE), "part"
    )

    assert [(parts[n].conv_id, parts[n].n_turns) for n in sorted(parts)] == [
        (2, 2500)
    ] * 3
    assert "".join(parts[n].text for n in range(3)) == "".join(
        f"u:{n};" for n in range(2500)
    )


def test_duplicate_turns_do_not_split_conversation(spark):
    rows = [
        (1, 0, "u", "a"),
        *[(1, 1, "u", "b")] * 50,
        (2, 5, "u", "a"),
        (2, None, "u", "b"),
    ]

    chats_df = format_chats(
        create_df(spark, TURN_SCHEMA, [*rows, (0, 0, "u", "a")]),
        PLAIN_TEMPLATE,
        part_turns=2,
    )

    assert_rows(chats_df.drop("trained_spans"), [(1, 2, 2, 0, "u:a;u:b;")])


def test_empty_input_returns_no_chats(spark):
    assert format_chats(create_df(spark, TURN_SCHEMA, [])).collect() == []
