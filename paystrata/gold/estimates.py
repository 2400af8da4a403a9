"""Approximate metrics from mergeable sketches, for tables where exact distinct counts and ranks are too expensive.

Each task shuffles one bounded-size sketch per group, regardless of the group's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from paystrata.gold.customers import get_dated_payments

# 2**14 registers give a standard error of 0.8% in at most 16 KB. Counts are nearly exact at low cardinality.
_HLL_LG_CONFIG_K = 14

# A quantile's rank error is at most 1/10,000 of the group's row count.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def compute_approx_metrics(
    payments: DataFrame, by: Sequence[str] = ("category", "merchant_country")
) -> DataFrame:
    """Compute exact transaction counts and revenue, and approximate distinct customers, per group."""
    return payments.groupBy(*by).agg(
        count("*").alias("total_transactions"),
        F.sum("amount").alias("total_revenue"),
        hll_sketch_estimate(hll_sketch_agg("user_id", _HLL_LG_CONFIG_K)).alias(
            "approx_customers"
        ),
    )


def build_daily_customer_sketches(payments: DataFrame) -> DataFrame:
    """Count payments and build a HyperLogLog sketch of customers per order date and category."""
    return (
        get_dated_payments(payments)
        .groupBy("order_date", "category")
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("customers"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches per category into monthly (``period`` yyyy-MM) and all-time (``all``) totals."""
    period = explode(array(date_format("order_date", "yyyy-MM"), lit("all")))
    return (
        sketches.withColumn("period", period)
        .groupBy("category", "period")
        .agg(
            F.sum("transactions").alias("transactions"),
            count("*").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def estimate_amount_quantiles(
    payments: DataFrame, by: Sequence[str] = ("category", "currency")
) -> DataFrame:
    """Count non-null amounts and estimate their 1st, 50th, 95th and 99th percentiles per group."""
    quantiles = percentile_approx(
        "amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        payments.filter("amount IS NOT NULL")
        .groupBy(*by)
        .agg(
            count("*").alias("amount_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )
