"""Evaluate the models on holdout data and check for target leakage."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from paystrata.models.anomalies import AnomalyModel
from paystrata.models.declines import DeclineModel
from paystrata.models.segments import segment_customers
from paystrata.plans import models
from paystrata.plans.inputs import read_input
from paystrata.records import PAYMENT_CATEGORIES
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import (
    assert_same_rows,
    data_dir,
    payment,
    read_rows,
    collect_sorted_rows,
    create_silver_df,
)


def run_plan_to_pandas(plan, spark, scale="sf0.1"):
    return plan(spark, data_dir(scale)).toArrow().to_pandas()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_decline_scores_meet_auc_and_calibration_thresholds(spark, scale):
    scores = run_plan_to_pandas(models.decline_model, spark, scale)
    assert (
        scores.decline_probability.between(0, 1).all()
        and scores.transaction_id.is_unique
    )
    labeled = scores.dropna()
    declined = labeled.is_declined.astype(bool)
    ranks = labeled.decline_probability.rank()
    roc_auc = (ranks[declined].mean() - (declined.sum() + 1) / 2) / (~declined).sum()
    assert roc_auc >= 0.67
    assert abs(labeled.decline_probability.mean() - declined.mean()) <= 0.05


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_category_imputation_meets_accuracy_threshold(spark, scale):
    predictions = run_plan_to_pandas(models.category_imputation, spark, scale)
    assert predictions.predicted_category.isin(PAYMENT_CATEGORIES).all()
    labeled = predictions.dropna()
    assert (labeled.known_category == labeled.predicted_category).mean() >= 0.75


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_converge_with_low_inertia(spark, scale):
    customers = run_plan_to_pandas(models.customer_segments, spark, scale)
    log_features = np.log1p(
        customers[["recency_days", "frequency", "avg_amount"]].to_numpy(float)
    )
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    segments = customers.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert distances[np.arange(len(points)), segments].sum() <= 0.45 * (points**2).sum()
    assert (distances.argmin(1) == segments).mean() >= 0.9


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_spend_forecast_meets_rank_correlation_threshold(spark, scale):
    customers = run_plan_to_pandas(models.customer_value_forecast, spark, scale)
    assert (
        np.isfinite(customers.predicted_spend).all()
        and (customers.predicted_spend >= 0).all()
    )
    assert customers.predicted_spend.rank().corr(customers.actual_spend.rank()) >= 0.4


def test_revenue_forecast_beats_the_flat_baseline(spark):
    forecasts = run_plan_to_pandas(models.daily_revenue_forecast, spark)
    assert (forecasts.groupby("region").size() == 30).all()
    error = (forecasts.forecast_revenue - forecasts.actual_revenue).abs().sum()
    baseline_error = (forecasts.baseline_revenue - forecasts.actual_revenue).abs().sum()
    assert error <= 0.9 * baseline_error


@pytest.mark.parametrize(
    ("plan", "columns", "change"),
    [
        (
            models.decline_model,
            ["transaction_id", "decline_probability"],
            {"status": "declined"},
        ),
        (
            models.category_imputation,
            ["transaction_id", "predicted_category"],
            {"category": "utilities"},
        ),
        (
            models.customer_value_forecast,
            ["user_id", "past_spend", "predicted_spend"],
            {"amount": 777.0},
        ),
        (
            models.daily_revenue_forecast,
            ["region", "order_date", "forecast_revenue"],
            {},
        ),
    ],
)
def test_held_out_rows_do_not_influence_predictions(
    spark, awkward_dir, tmp_path, plan, columns, change
):
    modified_tables = generate_edge_case_tables()
    for row in modified_tables["silver_orders"]:
        row.update(change if (row["timestamp"] or "") >= "2025-06" else {})
    for row in modified_tables["silver_order_lines"]:
        row.update(
            {"total_amount": 777.0}
            if (row["order_date"] or date.min) >= models.HOLDOUT_MONTH
            else {}
        )
    predictions = collect_sorted_rows(plan(spark, awkward_dir), *columns)
    assert predictions and all(row[-1] is not None for row in predictions)
    assert_same_rows(
        collect_sorted_rows(
            plan(spark, write_tables(tmp_path, modified_tables)), *columns
        ),
        predictions,
    )


def test_decline_model_loads_latest_saved_version(spark, tmp_path):
    with pytest.raises(LookupError):
        DeclineModel.load(spark, str(tmp_path))
    latest_model = DeclineModel(-1.5, 0.25, {"device=3": 0.5}, 8)
    for model in (DeclineModel(0.0, 0.0, {}, 8), latest_model):
        model.save(spark, str(tmp_path))
    assert DeclineModel.load(spark, str(tmp_path)) == latest_model


def test_identical_customers_share_a_segment(spark):
    payments = create_silver_df(
        spark, [payment(str(user_id), user_id=user_id) for user_id in range(3)]
    )
    assert (
        collect_sorted_rows(segment_customers(payments, date(2025, 7, 1)), "segment")
        == [(0,)] * 3
    )


def test_injected_anomalies_score_higher_and_report_main_reason(spark):
    folder = data_dir("sf0.01")
    training_df = read_input(spark, folder, "silver_orders")
    model = AnomalyModel.learn(training_df)
    baseline = model.score(training_df).orderBy("anomaly_score").first().asDict()
    # These synthetic anomalies all pass the static payment validation rules.
    overrides = {
        "amount": {"amount": 95_000.0},
        "currency": {"currency": "???"},
        "card_shape": {"card_last4": "12"},
    }
    anomalies = [
        baseline | override | {"transaction_id": reason}
        for reason, override in overrides.items()
    ]
    combined_anomaly = baseline | {
        "transaction_id": "all",
        "amount": 95_000.0,
        "currency": "???",
        "device": "?",
        "category": "?",
    }
    scored = {
        row.transaction_id: row
        for row in model.score(
            create_silver_df(spark, [*anomalies, combined_anomaly])
        ).collect()
    }
    assert all(scored[reason].main_reason == reason for reason in overrides)
    assert all(row.anomaly_score > baseline["anomaly_score"] for row in scored.values())
    assert scored["all"].is_anomaly and not baseline["is_anomaly"]


def test_every_new_bronze_row_gets_an_anomaly_score(plans):
    watermark = max(
        row["_bronze_ingested_at"] for row in read_rows(plans.folder, "silver_orders")
    )
    bronze_rows = read_rows(plans.folder, "bronze_orders")
    scores = collect_sorted_rows(
        plans["transaction_anomaly_scores"], "anomaly_score", "is_anomaly"
    )
    assert len(scores) == sum(
        row["_bronze_ingested_at"] > watermark and row["_rescued_data"] is None
        for row in bronze_rows
    )
    assert all(score >= 0 for score, _ in scores)
    assert sum(is_anomaly for _, is_anomaly in scores) < 0.05 * len(scores)


def test_decline_model_learns_rare_values_of_high_cardinality_features(spark):
    device_payments = [payment("a", device=f"till {i}") for i in range(300)] * 3
    payments = create_silver_df(
        spark,
        [*device_payments, *[payment("b", device="rarest", status="declined")] * 2],
    )
    model = DeclineModel.train(payments)
    scores = dict(
        collect_sorted_rows(model.score(payments), "device", "decline_probability")
    )
    assert len(model.trait_weights) > 290 and scores.pop("rarest") > 0.5 > max(
        scores.values()
    )


def test_rare_values_get_lower_anomaly_scores_than_unseen_values(spark):
    def create_payments_df(*devices):
        return create_silver_df(
            spark, [payment("a", device=device) for device in devices]
        )

    model = AnomalyModel.learn(
        create_payments_df(*["mobile"] * 30_000, "twice", "twice", "once")
    )
    scores = collect_sorted_rows(
        model.score(create_payments_df("mobile", "twice", "once", "never")),
        "anomaly_score",
        "device",
    )
    assert [device for _, device in scores] == ["mobile", "twice", "once", "never"]
