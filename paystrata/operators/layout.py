"""Table file layout: range clustering, Z-ordering, compaction and selective overwrite."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from paystrata.functions.text import comparable_columns, quoted, build_struct
from paystrata.operators.sizes import estimate_size_bytes, is_broadcastable
from paystrata.session import session_settings
from paystrata.storage.table import DATA_FOLDER, ProgressMarker, Table, merge_schema

TARGET_FILE_BYTES = 128 * 2**20

# Operations that change the file layout but not the data.
REWRITE, COMPACTION = LAYOUT_ONLY = "rewrite", "compaction"

# Approximate ratio of shuffle size, which Spark uses to size tasks, to Parquet size.
_SHUFFLE_INFLATION = 4
_Z_ORDER_BITS = 10
_MIN_ROWS_PER_FILE = 10_000


def estimate_file_count(df: DataFrame, min_files: int = 1) -> int:
    """Estimate the number of target-size files needed for the stored data in ``df``."""
    return max(min_files, math.ceil(estimate_size_bytes(df) / TARGET_FILE_BYTES))


def needs_repartition(df: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether ``df`` should be shuffled before a partitioned write to avoid many small files.

    Each task writes one file per table partition it holds, so scanning the partition columns gives the
    file count. The scan is skipped for broadcastable input, which is cheap to shuffle.
    """
    if not partition_by or is_broadcastable(df):
        return bool(partition_by)
    return _get_coalesce_target(df, partition_by) is not None


def coalesce_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame | None:
    """Coalesce ``df`` as needed to limit small files in a partitioned write, or return None if it needs a shuffle.

    Coalescing avoids a shuffle, but is only used if it leaves at least one task per core.
    """
    if not partition_by or is_broadcastable(df):
        return None if partition_by else df
    num_tasks = _get_coalesce_target(df, partition_by)
    if num_tasks is None:
        return df
    return (
        df.coalesce(num_tasks)
        if num_tasks >= df.sparkSession.sparkContext.defaultParallelism
        else None
    )


def _get_coalesce_target(df: DataFrame, partition_by: Sequence[str]) -> int | None:
    """Return how many tasks can write to every partition within the file limit, or None if ``df`` is already within it."""
    task_partitions = df.select(
        spark_partition_id().alias("task"),
        build_struct(partition_by).alias("partition"),
    )
    task_partitions = task_partitions.groupBy("task", "partition").count()
    num_files, num_partitions, num_rows = task_partitions.agg(
        count("*"), count_distinct("partition"), F.sum("count")
    ).first()
    max_files = 2 * num_partitions + (num_rows or 0) // _MIN_ROWS_PER_FILE
    return max_files // num_partitions if num_files > max_files else None


def cluster_by_range(
    df: DataFrame, columns: Sequence[str | Column], num_files: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df`` by ``columns`` so that filters on them can skip files.

    A row hash breaks ties, so a skewed value is spread over several files instead of overloading
    one task. If ``num_files`` is omitted, adaptive query execution (AQE) sizes the ranges.
    """
    range_columns = [*columns, xxhash64(build_struct(comparable_columns(df)))]
    partitioned = (
        df.repartitionByRange(num_files, *range_columns)
        if num_files
        else df.repartitionByRange(*range_columns)
    )
    return partitioned.sortWithinPartitions(*columns)


def cluster_by_z_order(
    df: DataFrame, dimensions: Sequence[Column], num_files: int | None = None
) -> DataFrame:
    """Cluster rows along a Z-order curve, so that a filter on any one dimension skips most files.

    Dimensions must be finite numbers. Each is bucketed by quantile, which keeps outliers and skew from
    using up the curve's bits. Nulls sort first.
    """
    bits = min(_Z_ORDER_BITS, 63 // len(dimensions))
    num_buckets = 1 << bits
    names = [f"_z{i}" for i in range(len(dimensions))]
    ranked = df.withColumns(
        {name: dimension.cast("double") for name, dimension in zip(names, dimensions)}
    )
    probabilities = expr(
        f"array({', '.join(f'{i / num_buckets}D' for i in range(1, num_buckets))})"
    )
    for name, quantiles in zip(
        names,
        ranked.agg(*[percentile_approx(name, probabilities) for name in names]).first(),
    ):
        splits = [-math.inf, *sorted(set(quantiles or [0.0])), math.inf]
        ranked = Bucketizer(
            splits=splits, inputCol=name, outputCol=f"{name}_bucket"
        ).transform(ranked)
        ranked = ranked.selectExpr(
            "*",
            f"nvl(floor({name}_bucket * {num_buckets} / {len(splits) - 1}), 0) AS {name}_rank",
        )
    interleaved = " | ".join(
        f"shiftleft(shiftright({name}_rank, {bit}) & 1L, {bit * len(names) + i})"
        for bit in range(bits)
        for i, name in enumerate(names)
    )
    with_z_value = ranked.selectExpr(*map(quoted, df.columns), f"{interleaved} AS _z")
    return cluster_by_range(with_z_value, ["_z"], num_files).drop("_z")


def rewrite_table(table: Table, apply_layout: Callable[[DataFrame], DataFrame]) -> None:
    """Rewrite a table using ``apply_layout``, replacing the old files atomically."""
    current = table.version()
    table.draft(
        apply_layout(table.read(current)), current.followed_by(REWRITE, paths=())
    ).publish()


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact small files into files of about ``target_bytes`` and return the number of files replaced.

    Aggregates the file listing to find partitions with several small files, in folders whose average
    file size is under half the target. Only those folders are read, and AQE rebalances them. The output
    of an earlier compaction counts as one file, which makes compaction idempotent.
    """
    current = table.version()
    partition_by = current.partition_by
    effective_files = when(col(DATA_FOLDER).rlike(rf"=\d+-{COMPACTION}-"), 1).otherwise(
        col("files")
    )
    candidates = (
        table.files()
        .groupBy(*partition_by, DATA_FOLDER)
        .agg(count("*").alias("files"), avg("file_bytes").alias("file_bytes"))
        .filter(col("file_bytes") < target_bytes / 2)
        .groupBy(*partition_by)
        .agg(
            F.sum(effective_files).alias("pieces"),
            F.sum("files").alias("files"),
            collect_list(DATA_FOLDER).alias("folders"),
        )
        .filter("pieces > 1")
        .select("files", "folders")
        .collect()
    )
    if candidates:
        to_compact, unaffected = table.split(
            current, [folder for _, folders in candidates for folder in folders]
        )
        aqe_settings = {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
                _SHUFFLE_INFLATION * target_bytes
            ),
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": str(
                bool(partition_by)
            ).lower(),
        }
        with session_settings(table.spark, aqe_settings):
            table.draft(
                table.read(to_compact).hint("rebalance", *partition_by),
                unaffected.followed_by(COMPACTION),
            ).publish()
    return sum(num_files for num_files, _ in candidates)


def get_data_folders(df: DataFrame) -> list[str]:
    """Return the data folders of rows from ``Table.read(located=True)``, at most one per partition and write."""
    return [folder for (folder,) in df.select(DATA_FOLDER).distinct().collect()]


def replace_where(
    table: Table, condition: Column, df: DataFrame, mark: ProgressMarker | None = None
) -> None:
    """Atomically replace the table's rows that match ``condition`` with ``df``.

    Folders with no matching rows are not rewritten. The table is created if it does not exist.
    """
    if table.has_reached(mark):
        return
    if table.is_empty():
        table.append(df, mark=mark)
        return
    current = table.version()
    affected, unaffected = table.split(
        current, get_data_folders(table.read(current, located=True).filter(condition))
    )
    retained = table.read(affected).filter(~condition.eqNullSafe(True))
    version = unaffected.followed_by(
        "replace", schema=merge_schema(current.schema, df.schema)
    )
    table.draft(df.unionByName(retained, allowMissingColumns=True), version).publish(
        mark
    )
