"""Revenue in a single currency, with each payment converted at the exchange rate for its event date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, last, struct, trim

from paystrata.functions.text import ascii_lower
from paystrata.functions.times import event_time
from paystrata.operators.joins import lookup_join
from paystrata.operators.sizes import materialize_for_stats
from paystrata.records import INGESTED_AT
from paystrata.storage.scratch import materialize


def _normalized_currency() -> Column:
    return ascii_lower(trim("currency")).alias("currency")


def get_rates_as_of(currency_days: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the latest ``usd_rate`` as of each distinct ``currency`` (trimmed, lowercase) and ``day``.

    Positive rates in the raw feed are deduplicated per currency and day by latest ingestion time, then highest rate.
    Rates are forward-filled over weekends and gaps. Window size is bounded by the number of calendar days.
    """
    daily_rates = (
        rates.filter("rate_date IS NOT NULL AND usd_rate > 0")
        .groupBy(_normalized_currency(), col("rate_date").alias("day"))
        .agg(F.max(struct(INGESTED_AT, "usd_rate"))["usd_rate"].alias("published"))
    )
    lookup_keys = currency_days.select("currency", "day").dropna().distinct()
    fill_window = Window.partitionBy("currency").orderBy(
        "day", asc_nulls_last("published")
    )
    timeline = daily_rates.unionByName(lookup_keys, allowMissingColumns=True)
    timeline = timeline.withColumn(
        "usd_rate", last("published", ignorenulls=True).over(fill_window)
    )
    return timeline.filter("published IS NULL").drop("published")


def compute_revenue_usd(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute USD revenue, average USD value, and total and unconverted payment counts per category.

    Payments are pre-aggregated by currency and day to avoid joining every payment to the rates.
    """
    daily_totals = materialize(
        payments.groupBy("category", "currency", event_time().cast("date").alias("day"))
        .agg(
            F.sum("amount").alias("amount"),
            count("amount").alias("amounts"),
            count("*").alias("payments"),
        )
        .withColumn("currency", _normalized_currency())
    )
    with_rates = lookup_join(
        daily_totals,
        materialize_for_stats(get_rates_as_of(daily_totals, rates)),
        ["currency", "day"],
    )
    return (
        with_rates.withColumn("usd_rate", expr("IF(currency = 'usd', 1, usd_rate)"))
        .groupBy("category")
        .agg(
            expr("sum(amount * usd_rate) AS total_revenue_usd"),
            expr("sum(payments) AS total_transactions"),
            expr(
                "try_divide(sum(amount * usd_rate), sum(IF(usd_rate IS NULL, 0, amounts))) AS avg_value_usd"
            ),
            expr("sum(IF(usd_rate IS NULL, payments, 0)) AS unconverted_transactions"),
        )
    )
