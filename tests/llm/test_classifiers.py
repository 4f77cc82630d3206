"""Tests for the toxicity and quality classifiers. All texts and insults are synthetic."""

import math
import random

import numpy as np
import pytest

from tallyhouse.llm.quality import FourierFeatures, fit_quality, score_quality
from tallyhouse.llm.toxicity import (
    WORD_SLOTS,
    BigramModels,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tallyhouse.llm.training import Calibration, fit_isotonic, sample_labelled_texts
from tests.compare import assert_rows, create_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    random_text,
    add_conflicting_columns,
)

CLASSIFIERS = [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]


def labels(spark, values):
    return create_df(
        spark, "doc_id long, toxic int, quality int", [(n, v, v) for n, v in values]
    )


def make_text_with_phrases(seed, *phrases):
    words = random_text(seed).split()
    rng = random.Random(seed)
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def insults(spark):
    """Return a corpus and a toxicity model trained on its first 800 documents.

    In every five documents, one has a toxic word and one has a toxic bigram whose words are
    harmless on their own.
    """
    phrase_groups = [
        ("grrblat", "GRRBLATS"),
        ("fnord you",) * 2,
        ("fnord it", "thank you"),
        (),
        (),
    ]
    docs = create_documents_df(
        spark, [make_text_with_phrases(n, *phrase_groups[n % 5]) for n in range(1000)]
    )
    return docs, fit_toxicity(
        docs, labels(spark, [(n, int(n % 5 < 2)) for n in range(800)])
    )


def test_detects_toxic_words_and_bigrams_in_held_out_texts(insults):
    docs, model = insults

    filtered_df = drop_toxic(
        add_conflicting_columns(docs).filter("doc_id >= 800"), model
    )

    assert set(collect_by_id(filtered_df)) == {
        n for n in range(800, 1000) if n % 5 >= 2
    }
    assert filtered_df.columns == add_conflicting_columns(docs).columns


def test_both_language_models_sum_to_one_in_any_context(insults):
    models = BigramModels(*insults[1].tables.value)

    for context in [*models.bigrams[:-1:500] // WORD_SLOTS, 12345]:
        bigram_ids = context * WORD_SLOTS + np.arange(WORD_SLOTS)
        assert models.probabilities(bigram_ids).sum(axis=0) == pytest.approx(
            [1, 1], abs=1e-5
        )


def test_clean_duplicates_do_not_mask_toxic_variant(spark):
    texts = [
        make_text_with_phrases(n, *["grrblat"] * 2 * (n % 5 == 0)) for n in range(300)
    ]
    texts += [random_text("copied")] * 300 + [
        make_text_with_phrases("copied", "grrblat", "grrblat")
    ]
    docs = create_documents_df(spark, texts)
    model = fit_toxicity(
        docs, labels(spark, [(n, int("grr" in texts[n])) for n in range(600)])
    )

    scores = collect_by_id(score_toxicity(docs, model))

    assert (scores[599].predicted, scores[600].predicted) == (0, 1)


@pytest.mark.parametrize("share", [0, 0.5])
def test_joining_bigrams_over_broadcast_limit_gives_same_scores(spark, insults, share):
    docs, broadcast_model = insults
    num_bigrams = len(BigramModels(*broadcast_model.tables.value).bigrams) - 1
    limit = int(share * num_bigrams)
    labels_df = labels(spark, [(n, int(n % 5 < 2)) for n in range(800)])
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *[make_text_with_phrases(1, "grrblat", "grrblat")] * 3,
        random_text(2, 50_000),
    ]
    input_df = docs.union(
        create_df(spark, DOCUMENT_SCHEMA, list(enumerate(edge_cases, 1000)))
    )

    split_model = fit_toxicity(docs, labels_df, max_broadcast=limit)

    num_broadcast = len(BigramModels(*split_model.tables.value).bigrams) - 1
    assert (
        bool(limit) <= num_broadcast <= limit
        and num_broadcast + split_model.other_lifts.count() == num_bigrams
    )
    scores, expected = (
        collect_by_id(score_toxicity(input_df, model))
        for model in (split_model, broadcast_model)
    )
    assert np.array([scores[n] for n in expected]) == pytest.approx(
        np.array([*expected.values()])
    )
    filtered_df = drop_toxic(add_conflicting_columns(input_df), split_model)
    assert set(collect_by_id(filtered_df)) == {
        n for n, row in expected.items() if not row.predicted
    }


def test_more_training_data_never_drops_bigrams(spark, insults):
    docs, large_model = insults

    small_model = fit_toxicity(
        docs, labels(spark, [(n, int(n % 5 < 2)) for n in range(300)])
    )

    small_vocab, large_vocab = (
        set(BigramModels(*model.tables.value).bigrams)
        for model in (small_model, large_model)
    )
    assert small_vocab < large_vocab


def test_quality_model_learns_nonlinear_decision_boundary(spark):
    generators = [
        lambda n: random_text(n, 100 + n % 90) + ".",
        lambda n: random_text(n, 3 + n % 5) + ".",
        lambda n: random_text(n, 2000 + n) + ".",
        lambda n: random_text(n, 100 + n % 90).replace(" ", " $$$ "),
    ]
    docs = create_documents_df(spark, [generators[n % 4](n) for n in range(400)])
    model = fit_quality(docs, labels(spark, [(n, int(n % 4 == 0)) for n in range(300)]))

    scores_df = score_quality(docs.filter("doc_id >= 300"), model)

    assert_rows(
        scores_df.drop("score"), [(n, int(n % 4 == 0)) for n in range(300, 400)]
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 5))

    features = FourierFeatures(
        np.zeros(5), np.ones(5), rng.normal(size=(5, 20_000)) / 2
    )(points)

    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_fit_and_score_handle_edge_case_rows(spark, fit, score):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 200_000), "x" * 1_000_000]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "another text")]
    docs = add_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))

    scores = score(
        docs, fit(docs, labels(spark, [(n, n % 2) for n in range(8)]))
    ).collect()

    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in rows]
    assert all(
        0 <= row.score <= 1 and all(map(math.isfinite, row[1:])) for row in scores
    )
    assert scores[0].score == scores[1].score and scores[3] == scores[-2]


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_single_class_or_empty_training_set_gives_constant_score(spark, fit, score):
    docs = create_documents_df(spark, [random_text(1), random_text(2), random_text(3)])
    empty_df = create_documents_df(spark, [])
    positive_labels = labels(spark, [(0, 1), (1, 1)])
    untrained_model = fit(empty_df, positive_labels)

    assert_rows(
        score(docs, fit(docs, positive_labels)).select("score", "predicted"),
        [(1.0, 1)] * 3,
    )
    assert_rows(
        score(docs, untrained_model).select("score", "predicted"), [(0.0, 0)] * 3
    )
    assert score(empty_df, untrained_model).collect() == []


def test_sampling_cleans_labels_and_caps_sample_size(spark):
    docs = create_documents_df(spark, map(str, range(500)))
    dirty_labels = labels(
        spark, [(0, 0), (0, 1), (1, None), (None, 1), (2, 7), (3, 0), (3, 0), (999, 1)]
    )
    all_labels = labels(spark, [(n, 1) for n in range(500)])

    assert_rows(
        sample_labelled_texts(docs, dirty_labels, "toxic", 100), [("0", 1), ("3", 0)]
    )
    assert 70 <= sample_labelled_texts(docs, all_labels, "toxic", 100).count() <= 100


def test_isotonic_regression_pools_adjacent_violators(spark):
    rows = [(0.0, 0), (1.0, 1), (2.0, 0), (3.0, 0), (4.0, 1), (4.0, 0), (6.0, 1)]

    calibration = fit_isotonic(create_df(spark, "score double, label int", rows))

    assert calibration.scores == (0, 2, 4, 6)
    assert calibration(np.array([-1, 2, 4, 5, 9])) == pytest.approx(
        [0, 1 / 3, 0.5, 0.75, 1]
    )


@pytest.mark.parametrize(
    "calibration", [Calibration(), Calibration((0.0, 2.0, 3.0), (0.1, 0.5, 1.0))]
)
def test_spark_calibration_matches_numpy(spark, calibration):
    raw_scores = [-1.0, 0.0, 0.5, 2.0, 2.9, 3.0, 7.0]
    scores_df = create_df(spark, "raw double", [(value,) for value in raw_scores])

    calibrated = scores_df.select(calibration.of(scores_df["raw"])).collect()

    assert [row[0] for row in calibrated] == pytest.approx(
        calibration(np.array(raw_scores))
    )
