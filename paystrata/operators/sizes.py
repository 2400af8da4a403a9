"""DataFrame size estimates for choosing between broadcast and shuffle joins and for sizing tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystrata.session import parallelism
from paystrata.storage.scratch import materialize

_ROW_GROUP_BYTES = 128 * 2**20
_TASK_BYTES = 16 * 2**20
_MIN_TASK_BYTES = 128 * 2**10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; 0 if broadcasts are switched off."""
    return max(
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold(), 0
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within :func:`get_broadcast_threshold`."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def materialize_for_stats(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get accurate size statistics, unless it is already broadcastable.

    An aggregate or a filter of a large table is estimated to be large too. Materializing it shows
    whether it can actually be broadcast, which avoids shuffling the other side of a join.
    """
    return df if is_broadcastable(df) else materialize(df)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a task count from the size of ``df``, at least one per core, for use where AQE does not apply."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        min(parallelism(spark), estimate_size_bytes(df) // _TASK_BYTES),
    )


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores before work that costs far more per row than a shuffle, such as parsing.

    A Parquet row group cannot be split across tasks. Input large enough for one row group per core is returned as is.
    """
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_cores * _ROW_GROUP_BYTES
        else df
    )
