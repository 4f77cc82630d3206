"""Shared classifier utilities: sampling labelled examples and calibrating raw scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan,
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    size,
    try_divide,
    xxhash64,
)

from tallyhouse.llm.columns import bind_once, coalesce_empty

MAX_LABELLED = 1_000_000
# Scores are binned by their arctangent, so there are at most pi times this many bins.
BINS_PER_RADIAN = 10_000


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str, max_labelled: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of the documents for up to ``max_labelled`` labelled ids.

    Above that limit, ids are sampled by hash. The limit allows the labels to be broadcast, so no
    text is shuffled. Labels other than 0 and 1 are ignored, as are labels with a null id. An id
    with conflicting labels is treated as 1.
    """
    valid_labels = labels.select(
        "doc_id", col(label_column).try_cast("double").alias("label")
    ).filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    if (num_labels := valid_labels.count()) > max_labelled:
        bucket = pmod(xxhash64("doc_id"), lit(num_labels))
        doc_labels = (
            doc_labels.filter(bucket < max_labelled)
            .orderBy(bucket, "doc_id")
            .limit(max_labelled)
        )
    texts = docs.select("doc_id", coalesce_empty("text").alias("text"))
    return texts.join(broadcast(doc_labels), "doc_id").select("text", "label")


@dataclass(frozen=True)
class Calibration:
    """An increasing, piecewise linear map from raw scores to probabilities, clamped at both ends."""

    scores: tuple[float, ...] = (0.0,)
    probabilities: tuple[float, ...] = (0.0,)

    def __call__(self, raw_scores: np.ndarray) -> np.ndarray:
        return np.interp(raw_scores, self.scores, self.probabilities)

    def of(self, raw_score: Column) -> Column:
        """Apply the calibration as a Spark expression."""
        scores = lit(list(self.scores))
        probabilities = lit(list(self.probabilities))

        def interpolate(value: Column) -> Column:
            def interpolate_segment(knot_index: Column) -> Column:
                low = greatest(knot_index - 1, lit(0))
                high = least(knot_index, size(scores) - 1)
                delta = probabilities[high] - probabilities[low]
                fraction = try_divide(value - scores[low], scores[high] - scores[low])
                return probabilities[low] + coalesce(fraction * delta, lit(0.0))

            return bind_once(
                size(F.filter(scores, lambda score: score <= value)),
                interpolate_segment,
            )

        return bind_once(raw_score, interpolate)


def fit_isotonic(scored: DataFrame) -> Calibration:
    """Fit an isotonic regression of ``label`` on ``score``. With empty input, all scores map to 0.

    Rows are aggregated into narrow bins in Spark, then merged by the pool adjacent violators
    algorithm. Each pool becomes one knot at its mean score (Oron and Flournoy, "Centered Isotonic
    Regression", 2017), so distinct scores keep their order instead of tying on a flat step.
    """
    bins = (
        scored.groupBy(F.round(atan("score") * BINS_PER_RADIAN).alias("bin"))
        .agg(F.count("*"), F.sum("label"), F.sum("score"))
        .collect()
    )
    pools: list[tuple[int, int, float]] = []
    for _, count, positives, score_sum in sorted(bins):
        while pools and pools[-1][1] * count >= positives * pools[-1][0]:
            count, positives, score_sum = map(
                sum, zip(pools.pop(), (count, positives, score_sum))
            )
        pools.append((count, positives, score_sum))
    return Calibration(
        *zip(
            *(
                (score_sum / count, positives / count)
                for count, positives, score_sum in pools
            )
        )
    )
