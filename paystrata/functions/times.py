"""Date and time expressions. All timestamps are ``timestamp_ntz`` in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    substring,
    translate,
    trunc,
    when,
)

from paystrata.functions.text import to_column
from paystrata.records import INGESTED_AT

MICROS_PER_SECOND = 1_000_000

# yyyy-MM-ddTHH:mm:ss with up to six fractional digits. Year 0000 is not a valid calendar year.
_EVENT_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def event_time(text: Column | str = "timestamp") -> Column:
    """Parse a payment's event time, returning null for unsupported formats and invalid timestamps."""
    text = to_column(text)
    return when(text.rlike(_EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def ingest_day() -> Column:
    """Return the date a row was ingested into bronze, aliased as ``ingest_day``."""
    return col(INGESTED_AT).cast("date").alias("ingest_day")


def truncate_to_month(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_column(column).cast("date"), "month")


def utc_now() -> Column:
    """Return the UTC start time of the query or micro-batch, which is constant across its rows."""
    epoch_interval = (
        "make_dt_interval(0, 0, 0, unix_micros(current_timestamp()) * 0.000001)"
    )
    return expr(f"TIMESTAMP_NTZ '1970-01-01' + {epoch_interval}")


def format_compact_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyyMMdd_HHmmss. Avoids ``date_format``, which depends on the session time zone."""
    return translate(substring(to_column(timestamp).cast("string"), 1, 19), " -:", "_")


def timestamp_literal(timestamp: datetime | str) -> Column:
    """Build a timestamp literal from a datetime or ISO string. Naive values are treated as UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def _seconds_between(start: Column | str, end: Column | str) -> Column:
    # Use an interval because timestampdiff depends on the session time zone.
    return (to_column(end) - to_column(start)).cast("decimal(18,6)")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return (_seconds_between(start, end) * MICROS_PER_SECOND).cast("bigint")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return (to_column(timestamp) - timestamp_literal("1970-01-01")).cast("bigint")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down (so -0.5 becomes -1)."""
    return floor(_seconds_between(start, end)).cast("bigint")
