"""Detect distribution drift in categorical columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    ln,
)

from paystrata.functions.text import quoted, sql_text
from paystrata.records import CODED_FIELDS


def distribution_drift(
    base_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str] = CODED_FIELDS,
    threshold: float = 0.1,
) -> DataFrame:
    """Compute the population stability index (PSI) of ``new_df`` against ``base_df`` for each column.

    A column is flagged as drifted if its PSI exceeds ``threshold``. Null is treated as its own category.
    Counts on both sides are smoothed by adding 0.5, so a category missing from one side contributes a
    large but finite term.
    """
    stack_args = ", ".join(
        f"{sql_text(name)}, STRING({quoted(name)})" for name in columns
    )
    unpivot_expr = f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    counts_df = (
        base_df.selectExpr(unpivot_expr, "false AS is_new")
        .union(new_df.selectExpr(unpivot_expr, "true AS is_new"))
        .groupBy("column_name", "value")
        .agg(
            count_if(~col("is_new")).alias("in_base"),
            count_if("is_new").alias("in_new"),
        )
    )
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("in_base").alias("base_rows"),
        F.sum("in_new").alias("new_rows"),
        count("*").alias("value_count"),
    )
    base_share = expr("(in_base + 0.5D) / (base_rows + 0.5D * value_count)")
    new_share = expr("(in_new + 0.5D) / (new_rows + 0.5D * value_count)")
    # totals_df has only one row per column, so it is safe to broadcast.
    psi_df = (
        counts_df.join(broadcast(totals_df), "column_name")
        .groupBy(*totals_df.columns)
        .agg(F.sum((new_share - base_share) * ln(new_share / base_share)).alias("psi"))
    )
    column_names_df = base_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    return (
        column_names_df.join(psi_df, "column_name", "left")
        .fillna(0)
        .withColumn("drifted", col("psi") > threshold)
    )
