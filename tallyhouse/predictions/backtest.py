"""Backtesting helpers: train on earlier cutoffs and predict at the latest one.

Each example holds an entity's features as of ``periods_back`` periods before the cutoff, along
with its subsequent outcome. Examples with ``periods_back = 0`` form the holdout set. Their
outcomes are kept for evaluation and never used in training.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, datediff, explode, lit, percentile, to_date

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HistorySpan:
    """Days of history before the cutoff, overall and for the median entity.

    Training cutoffs are placed within the median span, so a short history still yields examples.
    """

    days: int
    median_days: int

    @classmethod
    def of(
        cls, df: DataFrame, entity_column: str, days_before_column: str
    ) -> HistorySpan:
        """Compute the span, using the 99th percentile of entity age to ignore outlier dates."""
        ages = (
            df.groupBy(entity_column)
            .agg(F.max(days_before_column).alias("age"))
            .filter("age > 0")
        )
        quantiles = ages.agg(percentile("age", [0.99, 0.5])).first()[0]
        return cls(*map(int, quantiles or (1, 1)))


def period_index(cutoff: date, timestamp_column: str, period_days: int) -> Column:
    """Return the period index relative to the cutoff: 1 ends at it, 0 starts at it, -1 is next."""
    return ceil(datediff(lit(cutoff), to_date(timestamp_column)) / period_days)


def expand_by_cutoff(history: DataFrame, periods_back: Sequence[int]) -> DataFrame:
    """Explode each ``period`` row into one row per cutoff, with its ``age`` in periods at that cutoff."""
    cutoffs = explode(lit(list(periods_back))).alias("periods_back")
    return history.select("*", cutoffs).withColumn(
        "age", col("period") - col("periods_back")
    )


def predict_latest(
    examples: DataFrame,
    estimator: GeneralizedLinearRegression,
    features: Sequence[Column],
    label: Column,
    prior: Column,
) -> DataFrame:
    """Train on all earlier examples and return the latest ones with a ``prediction`` column.

    Falls back to ``prior`` only if there are no training examples before the cutoff.
    """
    feature_columns = {f"_feature_{i}": feature for i, feature in enumerate(features)}
    assembler = VectorAssembler(inputCols=list(feature_columns), outputCol="features")
    assembled_df = assembler.transform(examples.withColumns(feature_columns))
    holdout_df = assembled_df.filter("periods_back = 0")
    train_df = assembled_df.filter("periods_back > 0").withColumn(
        "label", label.cast("double")
    )
    train_df.persist()
    try:
        if train_df.count() == 0:
            log.warning("no outcome has been observed yet; predicting the prior")
            return holdout_df.withColumn("prediction", prior.cast("double"))
        return estimator.fit(train_df).transform(holdout_df)
    finally:
        train_df.unpersist()
