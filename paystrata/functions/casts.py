"""Strict string casts that accept only a type's standard format and never raise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_parse_json, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def cast_if_matches(text: Column, pattern: str, target_type: DataType | str) -> Column:
    """Cast text that matches ``pattern``. Return null for non-matching text and out-of-range values."""
    return when(text.rlike(pattern), text.try_cast(target_type))


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(number) < float("inf"), number)


def parse_text(text: Column, target_type: DataType) -> Column:
    """Parse text as ``target_type``, returning null for invalid input.

    Spark's built-in cast is too lenient for money and dates: it accepts ``NaN``, ``1d`` and ``0x1p3``
    as doubles and ``2025`` or ``2025-1-1 junk`` as dates.
    """
    if isinstance(target_type, StringType):
        return text
    if isinstance(target_type, IntegralType):
        return cast_if_matches(text, INTEGER_PATTERN, target_type)
    if isinstance(target_type, FractionalType):
        return when(
            text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast(target_type))
        )
    if isinstance(target_type, DateType):
        return cast_if_matches(text, DATE_PATTERN, target_type)
    if isinstance(target_type, (StructType, ArrayType, MapType)):
        return try_parse_json(text).try_cast(target_type)
    return text.try_cast(target_type)
