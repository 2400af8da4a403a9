"""Replay a stored table as a stream, to backfill a streaming job or test it on historical data."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from paystrata.operators.layout import cluster_by_range, estimate_file_count
from paystrata.operators.sizes import estimate_task_count
from paystrata.session import session_settings
from paystrata.storage.scratch import new_folder

MAX_BATCH_BYTES = 2**40


def replay(
    spark: SparkSession,
    path: str,
    arrival_time_col: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = 3,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet table at ``path`` in about ``num_batches`` batches, or more if they would be too large.

    Batches consist of whole files, so a table with too few is first range-partitioned by ``arrival_time_col``.
    """
    df = spark.read.parquet(path).select(*columns)
    num_files, total_bytes = _files_and_bytes(spark, path)
    if num_files < num_batches:
        path = new_folder(spark, "replay")
        cluster_by_range(
            df, [arrival_time_col], estimate_file_count(df, num_batches)
        ).write.parquet(path)
        num_files, total_bytes = _files_and_bytes(spark, path)
    # Add half the average file size as a margin, since file sizes vary.
    batch_bytes = min(
        max_batch_bytes, total_bytes // num_batches + total_bytes // num_files // 2
    )
    return (
        spark.readStream.schema(df.schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def _files_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    return (
        spark.read.format("binaryFile")
        .load(path)
        .agg(count("*"), F.sum("length"))
        .first()
    )


def sized_state_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Set the state partition count from the size of ``df`` for streams first started in this context.

    Adaptive query execution cannot coalesce state partitions, and each is checkpointed after every batch.
    """
    return session_settings(
        df.sparkSession, {"spark.sql.shuffle.partitions": str(estimate_task_count(df))}
    )
