"""K-means customer segmentation, as an alternative to the fixed tiers."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    to_date,
)

from tallyhouse.functions.money import total
from tallyhouse.functions.rules import is_dated_sale, order_spend
from tallyhouse.reports.customers import filter_known_customers
from tallyhouse.session import JobPool
from tallyhouse.storage.scratch import materialize

RFM_METRICS = ("recency_days", "frequency", "spend")
SCALED_FEATURE_COLUMNS = [f"_{name}_axis" for name in RFM_METRICS]
# A fit has converged once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01
# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 4


def cluster_customers(
    orders: DataFrame, customers: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Assign each customer with a purchase to a ``segment`` by recency, frequency and spend.

    Metrics are log-transformed and standardized so that neither their scale nor a few very
    large accounts dominate the clustering. K-means is fitted on the distinct points, weighted
    by customer count.
    """
    recency_days = datediff(lit(as_of), F.max(to_date("created_at")))
    customer_metrics = (
        orders.filter(is_dated_sale())
        .groupBy("customer_id")
        .agg(
            greatest(recency_days, lit(0)).alias("recency_days"),
            count("*").alias("frequency"),
            total(order_spend()).alias("spend"),
        )
    )
    rfm_df = materialize(filter_known_customers(customer_metrics, customers))
    scaled_df = _add_scaled_features(rfm_df)
    distinct_df = materialize(
        scaled_df.groupBy(*SCALED_FEATURE_COLUMNS).agg(count("*").alias("customers"))
    )
    # Identical points share a cluster, so cap k at the number of distinct points.
    num_segments = min(num_segments, distinct_df.count())
    if num_segments < 2:
        return rfm_df.withColumn("segment", lit(0))

    assemble_features = VectorAssembler(
        inputCols=SCALED_FEATURE_COLUMNS, outputCol="features"
    ).transform
    model = _fit_best_kmeans(assemble_features(distinct_df), num_segments)
    return model.transform(assemble_features(scaled_df)).select(
        *rfm_df.columns, "segment"
    )


def _add_scaled_features(rfm_df: DataFrame) -> DataFrame:
    log_cols = [log1p(name) for name in RFM_METRICS]
    stats = rfm_df.agg(*(struct(avg(col), stddev_pop(col)) for col in log_cols)).first()
    return rfm_df.withColumns(
        {
            name: (col - mean) / stddev if stddev else lit(0.0)
            for name, col, (mean, stddev) in zip(
                SCALED_FEATURE_COLUMNS, log_cols, stats, strict=True
            )
        }
    )


def _fit_best_kmeans(features_df: DataFrame, num_segments: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(k=num_segments, seed=seed, tol=TOLERANCE, weightCol="customers")
        return kmeans.setPredictionCol("segment").fit(features_df)

    with JobPool(features_df.sparkSession) as pool:
        return min(
            pool.map(fit, range(NUM_INITIALIZATIONS)),
            key=lambda model: model.summary.trainingCost,
        )
