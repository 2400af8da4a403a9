"""Record history with validity periods (slowly changing dimension, SCD type 2)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lag,
    lead,
    row_number,
    struct,
)

from paystrata.functions.text import build_struct
from paystrata.functions.times import timestamp_literal, whole_seconds_between
from paystrata.operators.dedup import keep_latest
from paystrata.records import INGESTED_AT, SOURCE_FILE, business_columns


def version_history(
    df: DataFrame, keys: Sequence[str], tie_breakers: Sequence[str] = (SOURCE_FILE,)
) -> DataFrame:
    """Return one row per version of each key, with ``version_no``, ``valid_from``, ``valid_to`` and ``is_current``.

    A row starts a new version if it differs from the key's previous row, so a reverted edit results in
    three versions and a resend adds none. Rows are first deduplicated per key and load, which bounds
    each window partition by the number of loads regardless of retries.
    """
    columns = business_columns(df)
    deduped_df = keep_latest(
        df, [*keys, INGESTED_AT], tie_breakers, columns=[*columns, INGESTED_AT]
    )
    window = Window.partitionBy(*keys).orderBy(INGESTED_AT)
    record = build_struct(columns)
    versions_df = deduped_df.withColumn(
        "_opens", ~record.eqNullSafe(lag(record).over(window))
    ).filter("_opens")
    return versions_df.select(
        *columns,
        row_number().over(window).alias("version_no"),
        col(INGESTED_AT).alias("valid_from"),
        lead(INGESTED_AT).over(window).alias("valid_to"),
    ).withColumn("is_current", isnull("valid_to"))


def as_of(history_df: DataFrame, timestamp: datetime | str) -> DataFrame:
    """Return the version of each key that was valid at ``timestamp``, based on ingest time."""
    as_of_time = timestamp_literal(timestamp)
    return history_df.filter(
        (col("valid_from") <= as_of_time)
        & (col("is_current") | (col("valid_to") > as_of_time))
    )


def status_transitions(history_df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Return the count and average wait in seconds for each payment status transition.

    ``reopens`` flags transitions from approved or declined back to pending. Real payments never do this,
    so these are stale resends that an unconditional upsert would treat as updates.
    """
    window = Window.partitionBy(key).orderBy("version_no")
    lagged_df = history_df.withColumn(
        "was", lag(struct("status", "valid_from")).over(window)
    )
    return (
        lagged_df.filter("was IS NOT NULL AND NOT was.status <=> status")
        .groupBy(
            col("was.status").alias("from_status"), col("status").alias("to_status")
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct(key).alias("transactions"),
            avg(whole_seconds_between(col("was.valid_from"), "valid_from")).alias(
                "avg_wait_seconds"
            ),
        )
        .withColumn(
            "reopens",
            expr(
                "(from_status IN ('approved', 'declined') AND to_status = 'pending') <=> true"
            ),
        )
    )
