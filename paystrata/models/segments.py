"""Cluster customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from paystrata.gold.customers import get_dated_payments
from paystrata.storage.scratch import materialize

_FEATURES = ("recency_days", "frequency", "avg_amount")
_CONSTANT_FEATURE_THRESHOLD = 1e-12


def segment_customers(
    payments: DataFrame, as_of_date: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's recency, frequency, mean amount and k-means ``segment``.

    The three features are heavily skewed, so they are log-transformed and standardized before clustering.
    Segments are numbered by centroid frequency, which keeps the labels stable across runs.
    """
    customers = materialize(
        get_dated_payments(payments.filter("amount > 0"))
        .groupBy("user_id")
        .agg(
            greatest(datediff(lit(as_of_date), F.max("order_date")), lit(0)).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
            avg("amount").alias("avg_amount"),
        )
    )
    log_features = [log1p(name) for name in _FEATURES]
    count, *moments = customers.agg(
        F.count("*"), *[struct(avg(col), stddev_pop(col)) for col in log_features]
    ).first()
    if not count:
        return customers.withColumn("segment", lit(0))
    standardized = [
        (col - mean) / stddev if stddev > _CONSTANT_FEATURE_THRESHOLD else lit(0.0)
        for col, (mean, stddev) in zip(log_features, moments)
    ]
    vectorized = customers.withColumn("features", array_to_vector(array(*standardized)))
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.02).fit(vectorized)
    frequencies = [
        center[_FEATURES.index("frequency")] for center in model.clusterCenters()
    ]
    sorted_cluster_ids = sorted(range(len(frequencies)), key=frequencies.__getitem__)
    segment = (
        array_position(lit(sorted_cluster_ids), F.col("prediction")).cast("int") - 1
    )
    return model.transform(vectorized).select(
        *customers.columns, segment.alias("segment")
    )
