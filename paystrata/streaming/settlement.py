"""Match pending payments with their later approval or decline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from paystrata.functions.times import whole_seconds_between
from paystrata.records import INGESTED_AT, PAYMENT_KEY, PERIOD
from paystrata.silver.refine import filter_keyed_payments
from paystrata.storage.table import Table
from paystrata.streaming.aggregates import maintain_aggregate
from paystrata.streaming.runner import ROCKSDB_STATE_SETTINGS


def status_events(bronze_df: DataFrame) -> DataFrame:
    """Return each payment's pending, approved and declined events with their ingestion times."""
    payments_df = filter_keyed_payments(bronze_df).filter(
        "status IN ('pending', 'approved', 'declined')"
    )
    return payments_df.select(
        "transaction_id", "status", col(INGESTED_AT).alias("seen_at")
    )


def settlements(events_df: DataFrame) -> DataFrame:
    """Match each payment's earliest pending event with the first settlement at or after it, if any.

    ``outcome`` is approved, declined (which wins ties) or open. A late-arriving pending event can change
    which settlement matches, so all of a payment's settlements are kept in state. They are stored as a
    set, so even a heavily retried ID has at most two entries per load.
    """
    settled_expr = "IF(status = 'pending', NULL, struct(seen_at, status = 'approved' AS loses_a_tie, status))"
    history_df = events_df.groupBy(*PAYMENT_KEY).agg(
        expr("min(IF(status = 'pending', seen_at, NULL)) AS pending_at"),
        expr(f"collect_set({settled_expr}) AS settled"),
    )
    return (
        history_df.filter("pending_at IS NOT NULL")
        .withColumn(
            "first", expr("array_min(filter(settled, it -> it.seen_at >= pending_at))")
        )
        .selectExpr(
            *PAYMENT_KEY,
            "pending_at",
            "first.seen_at AS settled_at",
            "nvl(first.status, 'open') AS outcome",
        )
        .withColumn("wait_seconds", whole_seconds_between("pending_at", "settled_at"))
    )


def track_settlements(
    bronze_df: DataFrame, table: Table, every: str | None = None
) -> None:
    """Keep ``table`` up to date with the :func:`settlements` of all events received so far.

    Each payment's history is kept in Spark's state store, so a batch recomputes only the IDs it contains.
    The table is partitioned by the week in which payments became pending.
    """
    settlements_df = settlements(status_events(bronze_df)).withColumn(
        PERIOD, expr("trunc(DATE(pending_at), 'week')")
    )
    maintain_aggregate(
        settlements_df, table, PAYMENT_KEY, every, ROCKSDB_STATE_SETTINGS
    )
