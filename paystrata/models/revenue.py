"""Forecast daily revenue per region from a linear trend and weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    datediff,
    expr,
    isnotnull,
    lit,
    try_divide,
    weekday,
)

from paystrata.functions.numbers import sum_or_zero


def forecast_daily_revenue(
    order_lines: DataFrame, train_from: date, train_to: date, days_ahead: int
) -> DataFrame:
    """Return actual, baseline and forecast revenue per day after ``train_to``, for each region with training data.

    The model is ``seasonality(weekday) * (level + slope * day)``. Seasonality (the ``rhythm`` column) is pooled
    across regions, as small ones are too noisy to fit alone; level and slope are fitted per region by weighted
    least squares. Days without order lines count as 0. The baseline is the region's training mean.
    """
    first_day = (train_from - train_to).days
    day_range = f"sequence({first_day}, {days_ahead})"
    daily_revenue = (
        order_lines.withColumn("day", datediff("order_date", lit(train_to)))
        .filter(isnotnull("region") & col("day").between(first_day, days_ahead))
        .groupBy("region", "day")
        .agg(sum_or_zero("total_amount").alias("revenue"))
        .groupBy("region")
        .agg(
            expr("map_from_entries(collect_list((day, revenue))) AS by_day"),
            F.min("day").alias("since"),
        )
        .filter("since <= 0")
        .selectExpr(
            "region",
            f"inline(transform({day_range}, day -> (day, coalesce(by_day[day], 0D) AS revenue)))",
        )
        .withColumn("order_date", date_add(lit(train_to), col("day")))
        .withColumn("weekday", weekday("order_date"))
    )
    seasonality = (
        daily_revenue.filter("day <= 0")
        .groupBy("weekday")
        .agg(expr("greatest(avg(revenue), 0D) AS rhythm"))
    )

    def training_sum(expression: str):
        return F.sum(expr(f"IF(day <= 0, {expression}, 0D)")).over(
            Window.partitionBy("region")
        )

    fitted = (
        daily_revenue.join(broadcast(seasonality), "weekday", "left")
        .withColumns(
            {
                "baseline_revenue": training_sum("revenue") / (1 - first_day),
                "level": try_divide(training_sum("revenue"), training_sum("rhythm")),
                "offset": col("day")
                - try_divide(training_sum("rhythm * day"), training_sum("rhythm")),
            }
        )
        .withColumn(
            "slope",
            try_divide(
                training_sum("revenue * offset"),
                training_sum("rhythm * offset * offset"),
            ),
        )
    )
    return fitted.filter("day > 0").selectExpr(
        "region",
        "order_date",
        "revenue AS actual_revenue",
        "baseline_revenue",
        "coalesce(rhythm * (level + coalesce(slope, 0D) * offset), baseline_revenue) AS forecast_revenue",
    )
