"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from paystrata.functions.text import comparable_columns, quoted, build_struct
from paystrata.records import INGESTED_AT, business_columns


def ranking_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    """Return the non-key columns used to rank duplicates: ``order_by``, the business columns, then the rest."""
    return [
        name
        for name in dict.fromkeys([*order_by, *business_columns(df), *df.columns])
        if name not in keys
    ]


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (INGESTED_AT,),
    *,
    columns: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Keep the latest row per key according to ``order_by``. Nulls sort lowest, and null keys compare equal.

    Ties are broken by the highest values in the remaining columns, so the result does not depend on
    input order. This uses an aggregate instead of a window: partial aggregation reduces each key to
    one row per task before the shuffle, regardless of the number of duplicates.

    ``columns`` selects the output columns; columns that cannot affect the result are pruned.
    ``count_as`` adds a column with the number of input rows per key.
    """
    output_columns = list(columns or df.columns)
    ranking = ranking_columns(df, keys, order_by)
    while ranking and ranking[-1] not in output_columns:
        ranking.pop()
    comparable = comparable_columns(df)
    sortable = [name for name in ranking if name in comparable]
    latest = (
        F.max(build_struct(ranking))
        if sortable == ranking
        else max_by(build_struct(ranking), build_struct(sortable))
    )
    deduplicated = df.groupBy(*map(quoted, keys)).agg(
        latest.alias("_latest"), count("*").alias("_copies")
    )
    select_exprs = [
        quoted(name) if name in keys else f"_latest.{quoted(name)}"
        for name in output_columns
    ]
    return deduplicated.selectExpr(
        *select_exprs, *([f"_copies AS {quoted(count_as)}"] if count_as else [])
    )
