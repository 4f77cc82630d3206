"""A quality classifier: kernel ridge regression on document-level statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel over the
standardised statistics. Each partition computes partial sums of the normal equations, Spark
aggregates them, and the driver solves one small linear system. Isotonic regression then
calibrates ridge scores into probabilities. It is fitted on out-of-fold scores, which need no
extra training pass: the held-out fold's equations are subtracted from the total.

The statistics are vocabulary-independent, so they transfer across whitespace-delimited languages.
"""

from __future__ import annotations

import math
import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from tallyhouse.llm.batches import as_bytes, map_texts
from tallyhouse.llm.training import (
    MAX_LABELLED,
    Calibration,
    fit_isotonic,
    sample_labelled_texts,
)
from tallyhouse.storage.scratch import scratch_copy

THRESHOLD = 0.5
NUM_FOLDS = 3
# Statistics are clipped to this many standard deviations from their mean.
MAX_Z_SCORE = 4.0

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_line_share",
    "finished_line_share",
    "capital_share",
    "digit_share",
    "stop_share",
    "symbol_share",
)
_PUNCTUATION = ".,;:"
_CHAR_CLASS_MASKS = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in (
            ascii_uppercase,
            digits,
            _PUNCTUATION,
            set(punctuation) - set(_PUNCTUATION),
        )
    ],
    float,
)


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map that approximates a Gaussian kernel on standardised statistics."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = ((statistics - self.mean) / self.deviation).clip(
            -MAX_Z_SCORE, MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration


def document_statistics(text: Column | str) -> Column:
    """Compute ``STATISTICS`` over the full text, as an array. Null or blank text gives zeros."""
    return_type = pa.list_(pa.float64())
    return map_texts(
        text,
        lambda texts: pa.array(list(_compute_batch_statistics(texts)), return_type),
        return_type,
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_labelled: int = MAX_LABELLED,
    frequencies: int = 128,
    bandwidth: float = 4.0,
    ridge: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on up to ``max_labelled`` documents labelled 0 or 1 in ``labels``.

    ``bandwidth`` is the kernel's width in standard deviations, and each of the ``frequencies``
    produces two features. If the training data has only one class, the model always predicts it.
    With no labelled documents, every score is 0.
    """
    # Assign folds by text hash so that duplicate documents can't leak across folds.
    statistics_df = sample_labelled_texts(docs, labels, label, max_labelled).select(
        document_statistics("text").alias("statistics"),
        pmod(xxhash64("text"), lit(NUM_FOLDS)).alias("fold"),
        "label",
    )
    with scratch_copy(docs.sparkSession, statistics_df) as train_df:
        stat_cols = [col("statistics")[index] for index in range(len(STATISTICS))]
        base_rate, mean, stddev = train_df.agg(
            coalesce(avg("label"), lit(0.0)),
            array(*(coalesce(avg(column), lit(0.0)) for column in stat_cols)),
            array(*(greatest(stddev_pop(column), lit(0.01)) for column in stat_cols)),
        ).first()
        random_frequencies = np.random.default_rng(seed).normal(
            size=(len(STATISTICS), frequencies)
        )
        feature_map = FourierFeatures(
            np.array(mean), np.array(stddev), random_frequencies / bandwidth
        )

        fold_equations = _build_normal_equations(train_df, feature_map, base_rate)
        total_equations = fold_equations.sum(axis=0)
        out_of_fold_weights = np.stack(
            [
                _solve_ridge(total_equations - equations, ridge)
                for equations in fold_equations
            ]
        )

        @arrow_udf("double")
        def score_out_of_fold(statistics: pa.Array, fold: pa.Array) -> pa.Array:
            weighted_features = (
                feature_map(_to_matrix(statistics))
                * out_of_fold_weights[fold.to_numpy()]
            )
            return pa.array(weighted_features.sum(axis=1))

        scored_df = train_df.select(
            score_out_of_fold("statistics", "fold").alias("score"), "label"
        )
        return QualityModel(
            feature_map, _solve_ridge(total_equations, ridge), fit_isotonic(scored_df)
        )


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return the probability of label 1 for the full text. Null text is treated as empty."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.calibration(
                model.features(_compute_batch_statistics(texts)) @ model.weights
            )
        )

    return map_texts(text, score_batch, pa.float64())


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row.

    Scores depend only on the text. Duplicate rows and null ids are scored normally, other columns
    are ignored, and empty input gives an empty result. No shuffle is required.
    """
    scored_df = docs.select("doc_id", quality_score("text", model).alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    return np.array([_compute_text_statistics(text) for text in as_bytes(texts)])


def _compute_text_statistics(text: bytes) -> list[float]:
    if not (words := text.lower().split()):
        return [0.0] * len(STATISTICS)
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    word_counts = Counter(words)
    char_class_counts = _CHAR_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        math.log(len(words)),
        math.log(len(text) / len(words)),
        math.log(len(words) / len(lines)),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / len(lines),
        *(char_class_counts / len(text)),
    ]


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _build_normal_equations(
    train_df: DataFrame, feature_map: FourierFeatures, base_rate: float
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y] per fold. Size depends only on the feature count."""
    num_features = 2 * feature_map.frequencies.shape[1]
    shape = (NUM_FOLDS, num_features, num_features + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = feature_map(_to_matrix(batch["statistics"]))
            augmented = np.column_stack(
                [features, batch["label"].to_numpy() - base_rate]
            )
            for fold in range(NUM_FOLDS):
                fold_rows = augmented[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        if sums.any():
            terms = list(sums.reshape(-1, num_features + 1))
            yield pa.record_batch({"equation": np.arange(len(terms)), "terms": terms})

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        total = _to_matrix(partial_sums["terms"].combine_chunks()).sum(axis=0)
        return pa.table({"equation": partial_sums["equation"][:1], "terms": [total]})

    schema = "equation long, terms array<double>"
    partial_sums_df = train_df.mapInArrow(sum_partition, schema)
    equations = np.zeros((NUM_FOLDS * num_features, num_features + 1))
    for index, terms in (
        partial_sums_df.groupBy("equation")
        .applyInArrow(merge_partial_sums, schema)
        .collect()
    ):
        equations[index] = terms
    return equations.reshape(shape)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )
