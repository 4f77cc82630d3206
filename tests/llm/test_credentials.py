"""Tests for secret detection. All credentials are fake, built from seeded random characters."""

import itertools
import math
import random
from string import ascii_letters, ascii_uppercase, digits

import pytest

from tallyhouse.llm.automata import infer_automaton, log_likelihood
from tallyhouse.llm.credentials import fit_secret_model, redact_secrets, scan_secrets
from tests.compare import assert_rows, create_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    create_documents_df,
    random_text,
    add_conflicting_columns,
)


def made_up(seed, prefix="demo_", alphabet=ascii_letters + digits, length=24):
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


FAKE_HEX_SECRET = made_up(1, "", "0123456789abcdef")
FAKE_ACCESS_KEY = made_up(2, "AKIA", ascii_uppercase, 16)


@pytest.fixture(scope="module")
def no_formats(spark):
    return fit_secret_model(create_documents_df(spark, []))


def test_state_merging_recovers_generating_grammar():
    rng = random.Random(0)
    examples = ["-" + "+/" * int(rng.expovariate(0.7)) + "=" for _ in range(2000)]

    automaton = infer_automaton(examples)

    strings = (
        "".join(s) for n in range(7) for s in itertools.product("-+/=", repeat=n)
    )
    probabilities = {s: math.exp(log_likelihood(automaton, s)) for s in strings}
    assert len(automaton) == 4
    assert {s: p for s, p in probabilities.items() if p} == pytest.approx(
        {"-=": 0.5, "-+/=": 0.25, "-+/+/=": 0.125}, abs=0.02
    )
    assert log_likelihood(automaton, "-" + "+/" * 500 + "=") > -math.inf


def test_patterns_return_ordered_code_point_spans(spark, no_formats):
    cases = {
        None: [],
        "": [],
        f'😀 ToKeN\' : "{FAKE_HEX_SECRET}"': [("assign", 12, 36), ("hex", 12, 36)],
        f"{FAKE_HEX_SECRET[:23]} {FAKE_ACCESS_KEY[:19]} passwd=short": [],
        f"x{FAKE_ACCESS_KEY}9y apikey={FAKE_ACCESS_KEY}": [
            ("access", 1, 22),
            ("assign", 31, 51),
            ("access", 31, 51),
        ],
        "token=token: abcdefg": [],
        "to\u212aen=abcdefg \u017fecret=abcdefg secret\t=abcdefg": [],
        "é " * 500_000 + "password=abcdef": [("assign", 1_000_009, 1_000_015)],
    }

    results = collect_by_id(
        scan_secrets(
            add_conflicting_columns(create_documents_df(spark, cases)), no_formats
        )
    )

    assert [[span[:3] for span in results[n].spans] for n in range(len(cases))] == [
        *cases.values()
    ]


def test_learned_formats_detect_unseen_standalone_secrets(spark):
    def make_numeric_secret(seed):
        return made_up(seed, "N-", digits, 18)

    def make_long_word(seed):
        return random_text(seed, 9).replace(" ", "").encode("ascii", "ignore").decode()

    assignments = [f"api_key = '{made_up(n)}'" for n in range(100)]
    weak_passwords = [f"password={make_long_word(n)}" for n in range(9)]
    standalone = [
        f"see {make(n)}."
        for n in range(1000, 1100)
        for make in (made_up, make_numeric_secret)
    ]
    negatives = [
        f"{random_text(n, 200).title()} {make_long_word(n)}" for n in range(9, 400)
    ]
    negatives += [made_up(n, "misc-") for n in range(20)] + [
        "demo_" + "x" * 99,
        "N-123456789012345",
    ]
    docs = create_documents_df(
        spark, [*standalone, *negatives, *assignments, *weak_passwords]
    )
    examples = [("numbered", make_numeric_secret(n)) for n in range(50)] + [
        (None, FAKE_HEX_SECRET),
        ("a", None),
        ("b", "é"),
    ]

    model = fit_secret_model(
        docs, create_df(spark, "kind string, value string", examples)
    )

    spans_by_id = {
        n: [s[:3] for s in row.spans]
        for n, row in collect_by_id(scan_secrets(docs, model)).items()
    }
    assert set(model.formats) == {"assign", "numbered"}
    assert (
        sum(
            spans_by_id[n] == [("learned", 4, len(standalone[n]) - 1)]
            for n in range(200)
        )
        >= 195
    )
    assert not any(spans_by_id[200 + n] for n in range(len(negatives)))


def test_redaction_preserves_all_rows_and_columns(spark, no_formats):
    text = f"é token={FAKE_HEX_SECRET}xyz and {FAKE_ACCESS_KEY}."
    rows = [(1, text), (1, text), (None, None), (2, "")]
    docs = add_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))

    redacted_df = redact_secrets(docs, no_formats)

    assert redacted_df.columns == docs.columns
    assert_rows(
        redacted_df.select("doc_id", "text"),
        [(1, "é token=<SECRET> and <SECRET>.")] * 2 + [(None, None), (2, "")],
    )


def test_empty_input_returns_no_secrets(spark, no_formats):
    assert scan_secrets(create_documents_df(spark, []), no_formats).collect() == []
