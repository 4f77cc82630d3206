import random
import re
from collections import Counter

import pytest

from tallyhouse.llm.decontamination import (
    find_benchmark_matches,
    measure_contamination,
    drop_contaminated,
)
from tallyhouse.llm.positional_index import (
    build_index,
    find_phrases,
    get_indexed_documents,
)
from tests.compare import assert_rows, create_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    add_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match.group().lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_contamination(rows, items):
    items_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            items_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)
    lengths = set(map(len, items_by_ngram))
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_items = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_items |= item_ids
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_items - {None})
        )


def test_contamination_matches_brute_force(spark):
    passage = random_text("passage", 25).split()
    other_text = random_text("other", 12)
    items = [
        (1, " ".join(passage)),
        (10, " ".join(passage[5:17])),
        (2, other_text),
        (2, other_text),
    ]
    items += [
        (3, "two, words"),
        (None, "one"),
        (4, None),
        (5, "?!"),
        (6, "la " * 30),
        (7, "K ſ"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(passage[:9]),
        " ".join(passage[9:]),
        "_^_".join(passage[3:16]),
    ]
    texts += [
        f"{random_text(1, 100_000)} {other_text} {other_text}",
        "La " * 5000,
        "two",
        "words",
    ]
    rows = [*enumerate(texts), (None, other_text), (7, texts[7]), (7, "clean")]
    docs = add_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))

    result_df = measure_contamination(
        build_index(docs), add_conflicting_columns(create_df(spark, ITEM_SCHEMA, items))
    )

    actual = Counter((*row[:3], tuple(row.item_ids)) for row in result_df.collect())
    assert actual == Counter(reference_contamination(rows, items))


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 100), (2, 10_000)])
def test_phrase_and_proximity_search_match_brute_force(
    spark, tmp_path, slop, block_bytes
):
    rng = random.Random(slop)
    texts = [rng.choices("aaabbcd", k=rng.randint(0, 30)) for _ in range(80)]
    phrases = {" ".join(rng.choices("abcde", k=rng.randint(1, 5))) for _ in range(80)}
    docs = create_documents_df(spark, map(" ".join, texts))
    index = build_index(docs, str(tmp_path / "index"), segment_bytes=200)

    phrases_df = create_df(
        spark, "phrase string", [(phrase,) for phrase in [*phrases, None, ""]]
    )
    matches_df = find_phrases(index, phrases_df, slop, block_bytes)

    expected = []
    for phrase in phrases:
        for doc_id, text in enumerate(texts):
            for match in re.finditer(
                f"(?=({phrase.replace(' ', '.*?')}))", "".join(text)
            ):
                if len(match[1]) <= len(phrase.split()) + slop:
                    expected.append((doc_id, phrase, *match.span(1)))
    joined_df = matches_df.join(get_indexed_documents(index), ["segment", "document"])
    assert_rows(joined_df.select("key.doc_id", "phrase", "start", "end"), expected)


def test_inserted_word_turns_exact_match_into_near_match(spark):
    index = build_index(
        create_documents_df(spark, ["x a b c", "a b um c", "a um b um c"])
    )

    matches_df = find_benchmark_matches(
        index, create_df(spark, ITEM_SCHEMA, [(9, "A b c")]), slop=1
    )

    assert_rows(matches_df, [(0, 9, "a b c", 1, 4, True), (1, 9, "a b c", 0, 4, False)])


def test_drops_only_contaminated_rows(spark):
    clean_rows = [(1, "clean"), (1, "clean"), (None, "also clean"), (2, None)]
    docs = add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [*clean_rows, (1, "a leak"), (None, "LEAK!")])
    )

    filtered_df = drop_contaminated(docs, create_df(spark, ITEM_SCHEMA, [(1, "leak")]))

    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    items_df = create_df(spark, ITEM_SCHEMA, [(1, "a")])
    empty_items_df = create_df(spark, ITEM_SCHEMA, [])

    assert (
        measure_contamination(
            build_index(create_documents_df(spark, [])), items_df
        ).collect()
        == []
    )
    assert measure_contamination(
        build_index(create_documents_df(spark, ["a"])), empty_items_df
    ).first() == (0, 1, 0, [])
