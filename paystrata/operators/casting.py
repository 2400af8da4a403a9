"""Enforce column types without failing the job on invalid values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import trim
from pyspark.sql.types import DataType, StringType

from paystrata.functions.casts import parse_text
from paystrata.functions.text import to_column, concat_matching_names


def get_required_casts(
    df: DataFrame, column_types: Mapping[str, str]
) -> dict[str, Column]:
    """Return a cast expression for each column whose type differs from ``column_types``, in schema order."""
    casts = {}
    for field in df.schema:
        target_type = (
            DataType.fromDDL(column_types[field.name])
            if field.name in column_types
            else field.dataType
        )
        if target_type == field.dataType:
            continue
        value = to_column(field.name)
        is_string = isinstance(field.dataType, StringType)
        casts[field.name] = (
            parse_text(trim(value), target_type)
            if is_string
            else value.try_cast(target_type)
        )
    return casts


def _failed_columns(casts: Mapping[str, Column]) -> Column:
    return concat_matching_names(
        {
            name: to_column(name).isNotNull() & cast.isNull()
            for name, cast in casts.items()
        }
    )


def cast_columns(
    df: DataFrame, column_types: Mapping[str, str], failures_as: str | None = None
) -> DataFrame:
    """Cast columns to the SQL types in ``column_types``, ignoring entries for missing columns.

    Strings are trimmed of spaces first. Values that cannot be cast become null. ``failures_as`` adds a
    column with the comma-separated names of the columns that failed to cast, or null if none did.
    """
    casts = get_required_casts(df, column_types)
    return df.withColumns(
        {**casts, failures_as: _failed_columns(casts)} if failures_as else casts
    )


def failed_casts(
    df: DataFrame, column_types: Mapping[str, str], failures_as: str
) -> DataFrame:
    """Return the rows that fail a cast, with their original values and the names of the failed columns."""
    failures = _failed_columns(get_required_casts(df, column_types))
    return df.withColumn(failures_as, failures).filter(
        to_column(failures_as).isNotNull()
    )
