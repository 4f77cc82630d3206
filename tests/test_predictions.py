"""Evaluate the ML models against held-out outcomes and simple baselines."""

import shutil
from datetime import datetime

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyhouse.queries.plain_sql import load_sql
from tallyhouse.queries.predictions import (
    churn_prediction,
    customer_clusters,
    customer_value_prediction,
    product_demand_forecast,
)
from tests.compare import assert_matches_sql
from tests.feeds import write_feed_file

# Maps each query to its prediction column and the reference SQL for all its other columns.
PREDICTION_OUTCOMES = {
    churn_prediction: ("churn_probability", "churn_outcomes"),
    customer_value_prediction: ("predicted_spend", "spend_outcomes"),
    customer_clusters: ("segment", "buyer_measures"),
    product_demand_forecast: ("forecast_units", "demand_outcomes"),
}


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_churn_model_beats_recency_baseline_and_is_calibrated(
    spark, large_sample_feeds
):
    result = churn_prediction(spark, large_sample_feeds).toPandas()

    model_auc = compute_roc_auc(result.churn_probability, result.churned)
    assert model_auc > compute_roc_auc(result.recency_days, result.churned)
    assert result.churn_probability.between(0, 1).all()
    assert result.churn_probability.mean() == pytest.approx(
        result.churned.mean(), abs=0.03
    )


def test_spend_model_beats_recent_spend_baseline_and_approximates_total(
    spark, large_sample_feeds
):
    result = (
        customer_value_prediction(spark, large_sample_feeds).toPandas().astype(float)
    )

    rank_correlations = result.rank().corr().actual_spend
    assert rank_correlations.predicted_spend > rank_correlations.recent_spend
    assert result.predicted_spend.sum() == pytest.approx(
        result.actual_spend.sum(), rel=0.15
    )


def test_demand_forecast_beats_last_week_baseline_and_approximates_total(
    spark, large_sample_feeds
):
    result = product_demand_forecast(spark, large_sample_feeds).toPandas()

    errors = (
        result[["forecast_units", "last_week_units"]]
        .sub(result.actual_units, axis=0)
        .abs()
    )
    assert errors.forecast_units.sum() < 0.85 * errors.last_week_units.sum()
    assert result.forecast_units.sum() == pytest.approx(
        result.actual_units.sum(), rel=0.15
    )


def test_clusters_are_compact_and_customers_match_nearest_centroid(spark, sample_feeds):
    result = customer_clusters(spark, sample_feeds).toPandas()

    log_features = np.log1p(
        result[["recency_days", "frequency", "spend"]].astype(float)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(result.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[result.index, result.segment].sum()
        < 0.3 * scaled_features.size
    )
    assert (squared_distances.argmin(axis=1) == result.segment).mean() > 0.98


@pytest.mark.parametrize("query", PREDICTION_OUTCOMES)
@pytest.mark.parametrize("feeds", ["hostile_feeds", "clean_source", "empty_feeds"])
def test_edge_case_inputs_match_reference_sql_and_yield_valid_predictions(
    spark, request, feeds, query
):
    source, (prediction_col, sql_name) = (
        request.getfixturevalue(feeds),
        PREDICTION_OUTCOMES[query],
    )

    result = query(spark, source)

    assert_matches_sql(
        result.drop(prediction_col).collect(), load_sql(sql_name), source
    )
    assert all(
        0 <= row[0] < float("inf") for row in result.select(prediction_col).collect()
    )


@pytest.mark.parametrize(
    ("query", "cutoff"),
    [
        (churn_prediction, datetime(2025, 4, 2)),
        (customer_value_prediction, datetime(2025, 4, 2)),
        (product_demand_forecast, datetime(2025, 6, 3)),
    ],
)
def test_no_leakage_from_orders_on_or_after_cutoff(
    spark, sample_feeds, tmp_path, query, cutoff
):
    for name in ("shop_customers", "shop_order_line", "erp_products"):
        shutil.copy(f"{sample_feeds}/{name}.parquet", tmp_path)
    orders = pq.read_table(f"{sample_feeds}/shop_orders.parquet")
    holdout_ids = orders.filter(pc.field("created_at") >= cutoff)["id"]
    pq.write_table(
        orders.filter(~pc.field("id").isin(holdout_ids)),
        tmp_path / "shop_orders.parquet",
    )

    def collect_predictions(source):
        result = query(spark, source)
        return [
            row[PREDICTION_OUTCOMES[query][0]]
            for row in result.orderBy(result.columns[0]).collect()
        ]

    assert collect_predictions(str(tmp_path)) == pytest.approx(
        collect_predictions(sample_feeds)
    )


def test_models_train_on_ninety_days_of_orders(
    spark, large_sample_feeds, tmp_path, caplog
):
    shutil.copy(f"{large_sample_feeds}/shop_customers.parquet", tmp_path)
    orders = pq.read_table(f"{large_sample_feeds}/shop_orders.parquet")
    recent_orders = orders.filter(pc.field("created_at") >= datetime(2025, 1, 2))
    pq.write_table(recent_orders, tmp_path / "shop_orders.parquet")

    churn = churn_prediction(spark, str(tmp_path)).toPandas()
    customer_value = (
        customer_value_prediction(spark, str(tmp_path)).toPandas().astype(float)
    )

    assert "predicting the prior" not in caplog.text
    assert churn.churn_probability.mean() == pytest.approx(
        churn.churned.mean(), abs=0.1
    )
    assert (
        0.5
        < customer_value.predicted_spend.sum() / customer_value.actual_spend.sum()
        < 2
    )


def test_tightly_clustered_customers_still_yield_five_segments(spark, source):
    sale = {"status": "open", "created_at": "2025-06-01"}
    prices = [f"{10 ** (1 + n % 3)}.{n % 60:02}" for n in range(600)]
    orders = [
        {"id": n, "customer_id": n, "total_price": p, **sale}
        for n, p in enumerate(prices)
    ]
    write_feed_file(source, "shop_customers", [{"id": n} for n in range(600)])
    write_feed_file(source, "shop_orders", orders)

    assert {row.segment for row in customer_clusters(spark, source).collect()} == set(
        range(5)
    )
