"""Row hashes for change detection. Persisted hashes cover the business columns and exclude metadata."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

from paystrata.functions.text import quoted, sql_text
from paystrata.records import business_columns

# Without these options to_json would truncate nested timestamps to milliseconds.
_CANONICAL_JSON_OPTIONS = (
    "map('timeZone', 'UTC', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS',"
    " 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
)


def joined_hash(rows: DataFrame) -> Column:
    """Return the SHA-256 of the non-null business values in column order, joined with ``||``.

    Silver tables written by legacy tooling use this hash. It collides when a value moves to an
    adjacent null column or a ``||`` moves between columns, so new tables use
    :func:`fingerprint`.
    """
    values = ", ".join(
        f"CAST({quoted(name)} AS STRING)" for name in business_columns(rows)
    )
    return expr(f"sha2(concat_ws('||', {values}), 256)")


def fingerprint(rows: DataFrame) -> Column:
    """Return a SHA-256 that is equal for two rows if and only if all their business columns are equal.

    Each non-null value is prefixed with its column name and the separator is escaped, so the encoding
    is unambiguous. Columns are sorted by name and nulls are skipped, so reordering or adding columns
    does not change the fingerprints of existing rows.
    """
    parts = []
    for name in sorted(business_columns(rows)):
        parts.append(
            f"IF({quoted(name)} IS NULL, NULL, {sql_text(name.replace('|', '|!'))})"
        )
        parts.append(f"replace({_canonical_string_sql(rows.schema[name])}, '|', '|!')")
    return expr(f"sha2(concat_ws('||', {', '.join(parts)}), 256)")


def record_digest(columns: Iterable[str]) -> Column:
    """Return a 128-bit hash of ``columns`` for comparing rows across a shuffle.

    It is much cheaper than :func:`fingerprint`, but depends on column order and types, so it is never persisted.
    """
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    values = ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, columns))
    return expr(f"struct(xxhash64(1, {values}), xxhash64(2, {values}))")


def _canonical_string_sql(field: StructField) -> str:
    """Build SQL for a canonical string that is identical for equal values and independent of session settings."""
    column = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        # Adding zero normalizes -0.0 to 0.0, since the two compare equal.
        return f"CAST({column} + 0.0D AS STRING)"
    if isinstance(field.dataType, TimestampType):
        return f"CAST(unix_micros({column}) AS STRING)"
    if isinstance(field.dataType, BinaryType):
        return f"hex({column})"
    if isinstance(field.dataType, (StructType, ArrayType, MapType)):
        return f"to_json({column}, {_CANONICAL_JSON_OPTIONS})"
    return f"CAST({column} AS STRING)"
