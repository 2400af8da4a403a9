"""Forecast each customer's spend for an upcoming month."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    try_divide,
    when,
)

from paystrata.functions.numbers import sum_or_zero
from paystrata.functions.times import truncate_to_month
from paystrata.gold.customers import get_dated_payments
from paystrata.gold.payments import PLAUSIBLE_AMOUNT
from paystrata.storage.scratch import materialize

_LOOKBACK_DAYS = (30, 120)


def _lookback_features(cutoff: date) -> Column:
    """Return log spend and log payment count per lookback window, plus log tenure; null if no prior purchases."""
    age_days = datediff(lit(cutoff), "order_date")
    features = []
    for days in _LOOKBACK_DAYS:
        amount_in_window = when(age_days.between(1, days), col("amount"))
        features += [
            log1p(sum_or_zero(amount_in_window)),
            log1p(count(amount_in_window)),
        ]
    log_tenure = log1p(least(F.max(age_days), lit(max(_LOOKBACK_DAYS))))
    return when(F.max(age_days) >= 1, array(*features, log_tenure))


def forecast_spend(payments: DataFrame, month_start: date) -> DataFrame:
    """Return past, actual and predicted spend for each customer with a purchase before ``month_start``.

    A regression of the previous month's spend on the features as of that month's start is applied to
    the features as of ``month_start``. It is fitted in log space, so one huge account cannot dominate, and
    scaled to match the previous month's total. Predictions use no data from ``month_start`` onward.
    """
    previous_month = (month_start - timedelta(days=1)).replace(day=1)

    def sum_spend(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("amount")))

    customers = materialize(
        get_dated_payments(payments.filter(PLAUSIBLE_AMOUNT))
        .groupBy("user_id")
        .agg(
            sum_spend(col("order_date") < month_start).alias("past_spend"),
            sum_spend(truncate_to_month("order_date") == month_start).alias(
                "actual_spend"
            ),
            sum_spend(truncate_to_month("order_date") == previous_month).alias(
                "previous_spend"
            ),
            _lookback_features(previous_month).alias("earlier_habits"),
            _lookback_features(month_start).alias("habits"),
        )
        .filter("habits IS NOT NULL")
    )
    training = customers.filter("earlier_habits IS NOT NULL")
    predicted = col("previous_spend")
    if not training.isEmpty():
        features = array_to_vector("earlier_habits")
        label = log1p("previous_spend")
        examples = training.select(features.alias("features"), label.alias("label"))
        model = LinearRegression(solver="normal", regParam=0.01).fit(examples)

        def predict_unscaled(features_col: str) -> Column:
            terms = (
                col(features_col)[i] * float(weight)
                for i, weight in enumerate(model.coefficients)
            )
            return greatest(expm1(sum(terms, lit(model.intercept))), lit(0.0))

        scale = training.agg(
            try_divide(
                F.sum("previous_spend"), F.sum(predict_unscaled("earlier_habits"))
            )
        ).first()[0]
        predicted = predict_unscaled("habits") * (scale or 1.0)
    return customers.select(
        "user_id", "past_spend", "actual_spend", predicted.alias("predicted_spend")
    )
