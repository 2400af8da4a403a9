"""Plans that train models on data from before June 2025 and score the remaining data."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from paystrata.functions.times import event_time
from paystrata.models.anomalies import AnomalyModel
from paystrata.models.categories import CategoryModel
from paystrata.models.declines import DeclineModel, is_declined
from paystrata.models.revenue import forecast_daily_revenue
from paystrata.models.segments import segment_customers
from paystrata.models.spend import forecast_spend
from paystrata.plans.inputs import REPORTING_DATE, read_input
from paystrata.plans.silver import get_new_bronze_rows
from paystrata.records import ARRIVAL_ORDER, PAYMENT_CATEGORIES
from paystrata.storage.lakehouse import Lakehouse

FIRST_TRAINING_DAY = date(2025, 1, 1)
HOLDOUT_MONTH = date(2025, 6, 1)


def _split_train_holdout(
    payments_df: DataFrame, has_label: Column
) -> tuple[DataFrame, DataFrame]:
    """Split payments into a training set (labelled rows before the holdout month) and a holdout set (the rest)."""
    is_training = (has_label & (event_time().cast("date") < HOLDOUT_MONTH)).eqNullSafe(
        True
    )
    return payments_df.filter(is_training), payments_df.filter(~is_training)


def decline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decline probability model on settled payments, save it, and score later and pending payments."""
    train_df, holdout_df = _split_train_holdout(
        read_input(spark, data_dir, "silver_orders"), is_declined().isNotNull()
    )
    model = DeclineModel.train(train_df)
    model.save(spark, Lakehouse.scratch(spark).control_path("models", "declines"))
    return model.score(holdout_df).select(
        "transaction_id", is_declined().alias("is_declined"), "decline_probability"
    )


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and known categories for holdout payments, including those without a valid category."""
    has_valid_category = col("category").isin(*PAYMENT_CATEGORIES)
    train_df, holdout_df = _split_train_holdout(
        read_input(spark, data_dir, "silver_orders"), has_valid_category
    )
    known_category = when(has_valid_category, col("category")).alias("known_category")
    return (
        CategoryModel.train(train_df)
        .predict(holdout_df)
        .select("transaction_id", known_category, "predicted_category")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customers into five segments by recency, frequency and typical spend."""
    return segment_customers(
        read_input(spark, data_dir, "silver_orders"), REPORTING_DATE
    )


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend for the holdout month."""
    return forecast_spend(read_input(spark, data_dir, "silver_orders"), HOLDOUT_MONTH)


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue per region for the holdout month, with actuals and a constant baseline for comparison."""
    lines_df = read_input(spark, data_dir, "silver_order_lines")
    last_training_day = HOLDOUT_MONTH - timedelta(days=1)
    return forecast_daily_revenue(
        lines_df,
        FIRST_TRAINING_DAY,
        last_training_day,
        (REPORTING_DATE - HOLDOUT_MONTH).days,
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an anomaly model on silver and score newer bronze rows, reporting the main reason for each score."""
    silver_df = read_input(spark, data_dir, "silver_orders")
    scored_df = AnomalyModel.learn(silver_df).score(
        get_new_bronze_rows(read_input(spark, data_dir, "bronze_orders"), silver_df)
    )
    anomaly_columns = ("anomaly_score", "main_reason", "is_anomaly")
    return scored_df.select(
        "transaction_id", "user_id", "amount", *ARRIVAL_ORDER, *anomaly_columns
    )
