"""Iterative outlier removal per group (sigma clipping)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, sqrt
from pyspark.sql.types import StructType

from paystrata.operators.joins import lookup_join
from paystrata.storage.scratch import materialize

# Maximum distinct values of one group to hold in a task: 32 MB of values and counts.
MAX_VALUES_IN_TASK = 2_000_000

_RESULT_SCHEMA = "rounds int, kept_rows bigint, mean double, low double, high double"


def trim_outliers(
    df: DataFrame,
    key: str,
    value_column: str,
    deviations: float,
    slack: float = 0.0,
    max_values_in_task: int = MAX_VALUES_IN_TASK,
) -> DataFrame:
    """Iteratively drop values more than ``deviations`` standard deviations plus ``slack`` from their group's mean.

    Returns one row per group with non-null values: ``rounds`` (iterations that removed values), ``kept_rows``,
    ``removed_rows``, and the ``mean``, ``low`` and ``high`` of the remaining values.

    Operates on counts of distinct values. A group with at most ``max_values_in_task`` distinct values
    runs to convergence in one task. Larger groups are trimmed with distributed aggregations, one
    iteration at a time, until they converge or fit in a task.
    """
    counts = materialize(
        df.filter(isnotnull(value_column))
        .groupBy(key, col(value_column).cast("double").alias("value"))
        .count()
    )
    totals = counts.groupBy(key).agg(F.sum("count").alias("all_rows"))
    results, completed_rounds = [], 0
    while True:
        group_sizes = counts.groupBy(key).agg(
            count("*").alias("values"),
            F.sum("count").alias("kept_rows"),
            expr("sum(value * count) / sum(count) AS mean"),
        )
        large_groups = group_sizes.filter(col("values") > max_values_in_task).drop(
            "values"
        )
        if large_groups.isEmpty():
            results.append(
                _trim_in_tasks(counts, key, deviations, slack, completed_rounds)
            )
            break
        large_groups = materialize(large_groups)
        small_group_counts = lookup_join(
            counts, large_groups, [key], "left_anti", null_safe=True
        )
        results.append(
            _trim_in_tasks(small_group_counts, key, deviations, slack, completed_rounds)
        )

        threshold = (
            sqrt(expr("sum(count * pow(value - mean, 2)) / kept_rows")) * deviations
            + slack
        )
        group_stats = materialize(
            lookup_join(counts, large_groups, [key], "inner", null_safe=True)
            .groupBy(*large_groups.columns)
            .agg(
                F.min("value").alias("low"),
                F.max("value").alias("high"),
                threshold.alias("reach"),
            )
        )
        has_converged = expr("greatest(abs(low - mean), abs(high - mean)) <= reach")
        results.append(
            group_stats.filter(has_converged)
            .withColumn("rounds", lit(completed_rounds))
            .drop("reach")
        )
        unconverged = group_stats.filter(~has_converged).select(key, "mean", "reach")
        inliers = lookup_join(
            counts, unconverged, [key], "inner", null_safe=True
        ).filter("abs(value - mean) <= reach")
        counts = materialize(inliers.select(*counts.columns))
        completed_rounds += 1

    summary = lookup_join(
        reduce(DataFrame.unionByName, results), totals, [key], null_safe=True
    )
    return summary.selectExpr(
        key,
        "rounds",
        "kept_rows",
        "all_rows - kept_rows AS removed_rows",
        "mean",
        "low",
        "high",
    )


def _trim_in_tasks(
    counts: DataFrame, key: str, deviations: float, slack: float, completed_rounds: int
) -> DataFrame:
    def trim_group(group):
        import numpy as np
        import pyarrow as pa

        values = group["value"].to_numpy()
        weights = group["count"].to_numpy()
        rounds = completed_rounds
        while True:
            mean = np.average(values, weights=weights)
            distances = np.abs(values - mean)
            is_outlier = (
                distances
                > np.sqrt(np.average(distances**2, weights=weights)) * deviations
                + slack
            )
            if not is_outlier.any():
                break
            values = values[~is_outlier]
            weights = weights[~is_outlier]
            rounds = rounds + 1
        stats = {
            "kept_rows": [weights.sum()],
            "mean": [mean],
            "low": [values.min()],
            "high": [values.max()],
        }
        return pa.table(
            {key: group[key][:1], "rounds": pa.array([rounds], pa.int32()), **stats}
        )

    return counts.groupBy(key).applyInArrow(
        trim_group,
        StructType([counts.schema[key], *StructType.fromDDL(_RESULT_SCHEMA)]),
    )
