"""Column profiling to inform quality rules, data types and skew handling."""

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
    get,
    isnull,
    length,
    lit,
    trim,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from paystrata.functions.numbers import sum_or_zero
from paystrata.functions.text import quoted, sql_text
from paystrata.records import business_columns


def _profile_value_sql(index: int, field: StructField) -> str:
    """Build SQL for a struct common to all column types: ``text`` for distinct counts, ``number`` for numeric stats."""
    value = quoted(field.name)
    text_sql = "NULL" if isinstance(field.dataType, (DoubleType, FloatType)) else value
    number_sql = value if isinstance(field.dataType, NumericType) else "NULL"
    return f"struct({index} AS column_no, CAST({text_sql} AS STRING) AS text, CAST({number_sql} AS DOUBLE) AS number)"


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each business column: null count, exact distinct count, top value frequency, and length or min/max.

    A single scan counts every (column, value) pair, and all statistics are derived from those counts.
    """
    fields = [df.schema[name] for name in business_columns(df)]
    unpivoted = df.selectExpr(
        f"inline(array({', '.join(_profile_value_sql(*entry) for entry in enumerate(fields))}))"
    )
    value_counts = unpivoted.groupBy("column_no", "text", "number").agg(
        count("*").alias("rows")
    )
    # Add a zero count per column so that every column appears even when the table is empty.
    zero_counts = df.sparkSession.range(0, len(fields), numPartitions=1).selectExpr(
        "INT(id) AS column_no", "0L AS rows"
    )

    is_null = isnull("text") & isnull("number")
    is_string = col("column_no").isin(
        [i for i, field in enumerate(fields) if field.dataType == StringType()]
    )
    names = expr(f"array({', '.join(sql_text(field.name) for field in fields)})")
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            get(names, "column_no").alias("column_name"),
            F.sum("rows").alias("row_count"),
            sum_or_zero(when(is_null, col("rows"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(when(is_null, 0).otherwise(col("rows"))).alias("top_count"),
            when(is_string, sum_or_zero(when(trim("text") == "", col("rows")))).alias(
                "blank_count"
            ),
            when(is_string, F.max(length("text"))).alias("max_length"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
        .drop("column_no")
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the non-null values of ``columns`` that account for at least ``min_share`` of the rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per column, with no false
    negatives. A second scan counts only those, so the long tail of rare values is never shuffled.
    """
    strings_df = df.select(
        *[
            col(quoted(name)).cast("string").alias(f"c{i}")
            for i, name in enumerate(columns)
        ]
    )

    def unpivot(wide_df: DataFrame) -> DataFrame:
        pairs = ", ".join(
            f"{sql_text(name)}, {value}"
            for name, value in zip(columns, wide_df.columns)
        )
        return wide_df.selectExpr(
            f"stack({len(columns)}, {pairs}) AS (column_name, key_value)"
        )

    sketches = unpivot(strings_df.freqItems(strings_df.columns, min_share / 2))
    candidates = sketches.withColumn("key_value", explode("key_value"))
    return (
        unpivot(strings_df)
        .join(broadcast(candidates), ["column_name", "key_value"], "left_semi")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("approx_rows"))
        .withColumn("total_rows", lit(df.count()).cast("bigint"))
        .filter(try_divide("approx_rows", "total_rows") >= min_share)
    )
