"""Streaming aggregations that incrementally update a table.

Spark keeps the running totals in its state store, and each micro-batch upserts only the groups that
changed. There is no watermark, because late data must always be counted. State grows with the
number of groups (windows times a few low-cardinality keys), not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from paystrata.functions.times import event_time
from paystrata.operators.merge import MergeCondition, merge_into
from paystrata.quality.gate import flag_rows, build_rule_report
from paystrata.quality.rules import Rule
from paystrata.records import INGESTED_AT, PERIOD
from paystrata.storage.scratch import cached
from paystrata.storage.table import ProgressMarker, Table
from paystrata.streaming.runner import run_stream

HOURLY_KEY = ("hour_start", "category", "currency")
MONITOR_KEY = ("window_start", "rule")


def hourly_revenue(payments_df: DataFrame) -> DataFrame:
    """Aggregate payment and decline counts, revenue and maximum amount by event-time hour, category and currency."""
    events_df = payments_df.withColumn("event_time", event_time())
    return events_df.groupBy(
        window("event_time", "1 hour")["start"].alias("hour_start"),
        "category",
        "currency",
    ).agg(
        count("*").alias("transactions"),
        count_if(col("status") == "declined").alias("declined"),
        F.sum("amount").alias("revenue"),
        F.max("amount").alias("max_amount"),
    )


def quality_windows(
    bronze_df: DataFrame,
    rules: Sequence[Rule],
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Compute each rule's pass rate and ``alert`` (none, warning or critical) over sliding ingestion-time windows."""
    report_df = build_rule_report(
        flag_rows(bronze_df, rules),
        rules,
        [window(INGESTED_AT, window_duration, slide_duration)],
    )
    return report_df.selectExpr(
        "window.start AS window_start",
        "rule",
        "row_count",
        "failed_rows",
        "(row_count - failed_rows) / row_count AS pass_rate",
        "CASE WHEN passed THEN 'none' WHEN critical THEN 'critical' ELSE 'warning' END AS alert",
    )


def maintain_aggregate(
    aggregate_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    every: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Upsert the streaming aggregation ``aggregate_df`` into ``table``, matching on ``keys``.

    Each batch contains full totals rather than deltas, so retries are idempotent. If the
    aggregation has a ``_period`` column, the table is partitioned by it.
    """
    table.create(
        aggregate_df.schema, [PERIOD] if PERIOD in aggregate_df.columns else []
    )

    def write_batch(updates_df: DataFrame, _: ProgressMarker) -> None:
        # Cache the batch; otherwise each evaluation would reload and save the streaming state.
        with cached(updates_df):
            merge_into(
                table,
                updates_df,
                MergeCondition(keys, null_safe=True, unique=True),
                unique_source=True,
            )

    run_stream(
        aggregate_df,
        table.checkpoint_path,
        write_batch,
        output_mode="update",
        every=every,
        settings=settings,
    )
