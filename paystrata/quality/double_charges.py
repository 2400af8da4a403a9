"""Detect payments repeated under a new transaction ID, which key-based deduplication misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from paystrata.functions.times import MICROS_PER_SECOND, event_time, micros_between
from paystrata.operators.ordered import with_previous

_PURCHASE_KEY = ["user_id", "merchant", "currency", "amount"]
_SORT_COLUMNS = ["event_time", "transaction_id"]


def find_double_charges(payments_df: DataFrame, within_seconds: int = 120) -> DataFrame:
    """Return payments made at most ``within_seconds`` after one with the same customer, merchant, currency and amount.

    Each payment is compared only with its predecessor, so a burst of n attempts yields n - 1 rows, not all pairs.
    """
    charges_df = payments_df.filter("amount > 0").withColumn("event_time", event_time())
    return (
        with_previous(
            charges_df.select(*_PURCHASE_KEY, *_SORT_COLUMNS).dropna(),
            _PURCHASE_KEY,
            _SORT_COLUMNS,
            _SORT_COLUMNS,
        )
        .select(
            "transaction_id",
            col("previous.transaction_id").alias("previous_id"),
            "user_id",
            "amount",
            "event_time",
            micros_between(col("previous.event_time"), "event_time").alias(
                "gap_micros"
            ),
        )
        .filter(col("gap_micros") <= within_seconds * MICROS_PER_SECOND)
    )
