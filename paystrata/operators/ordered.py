"""Window computations for groups that are too large for one task.

A plain window sends a whole group to one task. These operators split each group into blocks, run the
window within each block, and carry over the small amount of state needed from preceding blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from paystrata.functions.text import build_struct
from paystrata.operators.sizes import estimate_size_bytes
from paystrata.session import parallelism

_VALUES_PER_BLOCK_BITS = 16

# Input bytes sampled per block boundary: enough to yield a boundary, but small enough to sort in one task.
_CANDIDATE_BYTES_PER_CUT = 4096


def _with_count_below(
    df: DataFrame, array_sql: str, value_sql: str, max_length: int, output_column: str
) -> DataFrame:
    """Add ``output_column``, the number of elements in the sorted array ``array_sql`` that are less than ``value_sql``.

    The binary search is unrolled so that Spark compiles it together with the scan.
    """
    df = df.withColumn(output_column, lit(0))
    for bit in reversed(range(max_length.bit_length())):
        step = 1 << bit
        df = df.withColumn(
            output_column,
            expr(
                f"{output_column} + IF(get({array_sql}, {output_column} + {step - 1}) < {value_sql}, {step}, 0)"
            ),
        )
    return df


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    num_blocks: int | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with the ``columns`` of the preceding row in the group, or null (a skew-safe lag).

    ``keys`` and ``order_by`` together must uniquely identify a row. The rows with the smallest hashes form
    a uniform sample of boundaries that split the data into ``num_blocks`` (by default 15 per task), so each
    group is split in proportion to its size. A boundary row ends its block and is copied to the start of
    the next one, where it supplies the lag value and is then dropped.
    """
    num_blocks = num_blocks or 15 * parallelism(df.sparkSession)
    keyed = df.withColumn(
        "_place",
        struct(xxhash64(*keys).alias("group"), build_struct(order_by).alias("order")),
    )
    normalized_hash = shiftrightunsigned(xxhash64("_place"), 1) / 2.0**63
    candidates = keyed.filter(
        normalized_hash
        <= num_blocks * _CANDIDATE_BYTES_PER_CUT / max(estimate_size_bytes(df), 1)
    )
    boundaries = (
        candidates.select("_place").orderBy(normalized_hash, "_place").limit(num_blocks)
    )
    keyed = keyed.withColumn(
        "_cuts", boundaries.agg(sort_array(collect_list("_place"))).scalar()
    )
    keyed = _with_count_below(keyed, "_cuts", "_place", num_blocks, "_home")
    block_ids_sql = (
        "IF(get(_cuts, _home) = _place, array(_home, _home + 1), array(_home))"
    )
    exploded = keyed.select(
        *df.columns, "_home", explode(expr(block_ids_sql)).alias("_block")
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    return (
        exploded.withColumn("previous", lag(build_struct(columns)).over(block_window))
        .filter("_block = _home")
        .drop("_block", "_home")
    )


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute exact ranks of the integers in ``value_column`` per group.

    Returns one row per group and distinct value, with the counts ``rows_at``, ``rows_below`` and
    ``rows_in_group``. Null gets a row too, but is excluded from the last two counts.

    Equal values are pre-aggregated before the shuffle, and each block of the running total spans
    65,536 consecutive values, which bounds how much of a group a task has to process.
    """
    counts = df.groupBy(*keys, value_column).agg(count("*").alias("rows_at"))
    counts = counts.withColumns(
        {
            "_block": struct(
                *keys, shiftright(value_column, _VALUES_PER_BLOCK_BITS).alias("_no")
            ),
            "_rows": when(col(value_column).isNull(), 0).otherwise(col("rows_at")),
        }
    )

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("_rows").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - col("_rows")

    group_window = Window.partitionBy(*keys)
    block_totals = (
        counts.groupBy("_block")
        .agg(F.sum("_rows").alias("_rows"))
        .select("*", "_block.*")
    )
    offsets = block_totals.select(
        "_block",
        count_preceding(group_window.orderBy("_no")).alias("_offset"),
        F.sum("_rows").over(group_window).alias("rows_in_group"),
    )
    rows_below = (
        col("_offset")
        + count_preceding(Window.partitionBy("_block").orderBy(value_column))
    ).alias("rows_below")
    return counts.join(offsets, "_block").select(
        *keys, value_column, "rows_at", rows_below, "rows_in_group"
    )
