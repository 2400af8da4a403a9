"""Bronze-to-silver transformations."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, lower, upper

from paystrata.functions.text import trim_to_null
from paystrata.functions.times import event_time, timestamp_literal, utc_now
from paystrata.operators.dedup import keep_latest
from paystrata.records import (
    ARRIVAL_ORDER,
    CORRUPT_RECORD,
    INGEST_DAY,
    INGESTED_AT,
    PAYMENT_KEY,
    PROCESSED_AT,
    RESCUED_DATA,
    ROUTE,
)

_LOWER_CASE_FIELDS = ("email", "category", "payment_method", "status", "device")
_UPPER_CASE_FIELDS = ("currency", "merchant_country")
_FREE_TEXT_FIELDS = ("user_name", "merchant")
STANDARDIZED_FIELDS = (*_LOWER_CASE_FIELDS, *_UPPER_CASE_FIELDS, *_FREE_TEXT_FIELDS)


def get_high_water_mark(df: DataFrame) -> datetime | None:
    """Return the latest ingest time, or None if ``df`` is empty."""
    return df.agg(F.max(INGESTED_AT)).first()[0]


def is_ingested_between(
    after: datetime | str | None, before: datetime | str | None = None
) -> Column:
    """Return a predicate for rows ingested strictly between two times. Either may be None for no bound."""
    is_after_start = col(INGESTED_AT) > timestamp_literal(after) if after else lit(True)
    return (
        is_after_start & (col(INGESTED_AT) < timestamp_literal(before))
        if before
        else is_after_start
    )


def is_ingested_in(time_ranges: Iterable[tuple[datetime, datetime]]) -> Column:
    """Return a predicate for rows ingested in any of the half-open ``[start, end)`` time ranges."""
    ingested_at = col(INGESTED_AT)
    return reduce(
        or_,
        (
            (ingested_at >= timestamp_literal(start))
            & (ingested_at < timestamp_literal(end))
            for start, end in time_ranges
        ),
        lit(False),
    )


def filter_by_ingest_time(
    bronze_df: DataFrame,
    after: datetime | str | None,
    before: datetime | str | None = None,
) -> DataFrame:
    """Return rows ingested between two times, pruning partitions if bronze is partitioned by ingest day."""
    if INGEST_DAY in bronze_df.columns and after:
        bronze_df = bronze_df.filter(
            col(INGEST_DAY) >= timestamp_literal(after).cast("date")
        )
    if INGEST_DAY in bronze_df.columns and before:
        bronze_df = bronze_df.filter(
            col(INGEST_DAY) <= timestamp_literal(before).cast("date")
        )
    return bronze_df.filter(is_ingested_between(after, before))


def filter_schema_valid_rows(bronze_df: DataFrame) -> DataFrame:
    """Return rows that conform to the schema, dropping bronze-only columns."""
    if RESCUED_DATA in bronze_df.columns:
        bronze_df = bronze_df.filter(isnull(RESCUED_DATA))
    return bronze_df.drop(RESCUED_DATA, CORRUPT_RECORD, ROUTE, INGEST_DAY)


def filter_keyed_payments(bronze_df: DataFrame) -> DataFrame:
    """Return schema-valid payments with a non-null transaction ID."""
    return filter_schema_valid_rows(bronze_df).dropna(subset=PAYMENT_KEY)


def get_latest_payments(bronze_df: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`filter_keyed_payments`, keeping the latest version by arrival order."""
    return keep_latest(filter_keyed_payments(bronze_df), PAYMENT_KEY, ARRIVAL_ORDER)


def with_processed_at(df: DataFrame) -> DataFrame:
    """Add a processing timestamp that is the same for all rows."""
    return df.withColumn(PROCESSED_AT, utc_now())


def standardize(payments_df: DataFrame) -> DataFrame:
    """Trim strings, normalize the case of codes, convert empty strings to null, and add ``event_time`` and ``order_date``."""
    standardized_columns = {
        **{name: trim_to_null(name) for name in _FREE_TEXT_FIELDS},
        **{name: lower(trim_to_null(name)) for name in _LOWER_CASE_FIELDS},
        **{name: upper(trim_to_null(name)) for name in _UPPER_CASE_FIELDS},
        "event_time": event_time(),
    }
    return payments_df.withColumns(standardized_columns).withColumn(
        "order_date", col("event_time").cast("date")
    )
