"""Arithmetic expressions for monetary amounts and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

from paystrata.functions.text import to_column


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents using decimal half-up rounding, so 1.005 becomes 101."""
    return (to_column(amount).cast("decimal(16,2)") * 100).cast("bigint")


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(to_column(value)), lit(0))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, divisor)


def share(count: Column, total: Column) -> Column:
    """Return the ratio ``count / total``, or 1 if ``total`` is zero."""
    return when(total > 0, count / total).otherwise(1.0)


def rounded_share(count: Column, total: Column, decimals: int = 4) -> Column:
    """Return :func:`share` rounded half up, using integer arithmetic so that ties round correctly."""
    scale = 10**decimals
    return when(
        total > 0, integer_divide(count * (2 * scale) + total, total * 2) / scale
    ).otherwise(1.0)
