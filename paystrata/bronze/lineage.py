"""Ingestion audits that rely only on the bronze lineage columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    lead,
    lit,
    regexp_extract,
    row_number,
    sequence,
    when,
)

from paystrata.functions.numbers import sum_or_zero
from paystrata.functions.times import event_time, ingest_day, whole_seconds_between
from paystrata.operators.ordered import compute_value_ranks, with_previous
from paystrata.records import (
    BATCH_ID,
    INGESTED_AT,
    RESCUED_DATA,
    ROUTE,
    SOURCE_FILE,
    SOURCE_SYSTEM,
)
from paystrata.storage.scratch import materialize

LATE_AFTER_SECONDS = 86_400
BASELINE_DAYS = 7

# Producers name their files batch_<epoch seconds>_<sequence number>.json.
_FILE_NUMBER = r"batch_\d+_(\d{1,18})\.json\z"


def get_ingest_route(bronze: DataFrame) -> Column:
    """Return ``batch`` or ``stream``. Legacy rows with no stored route have a batch ID only if batch-loaded."""
    inferred_route = when(col(BATCH_ID).isNull(), "stream").otherwise("batch")
    return (
        coalesce(ROUTE, inferred_route) if ROUTE in bronze.columns else inferred_route
    )


def build_load_log(bronze: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Return one row per load with counts of rows, files, rescued rows, distinct keys and first-seen keys."""
    load_cols = [SOURCE_SYSTEM, INGESTED_AT, BATCH_ID, "route"]
    df = bronze.withColumn("route", get_ingest_route(bronze))
    file_stats = df.groupBy(*load_cols, SOURCE_FILE).agg(
        count("*").alias("rows"), count(RESCUED_DATA).alias("rescued")
    )
    # Deduplicating to one row per key and load bounds the window partition, however often a key was retried.
    keys_per_load = df.filter(col(key).isNotNull()).select(*load_cols, key).distinct()
    is_new = col(INGESTED_AT) == F.min(INGESTED_AT).over(Window.partitionBy(key))
    return (
        file_stats.unionByName(
            keys_per_load.select(*load_cols, is_new.alias("is_new")),
            allowMissingColumns=True,
        )
        .groupBy(*load_cols)
        .agg(
            F.sum("rows").alias("row_count"),
            count(SOURCE_FILE).alias("file_count"),
            F.sum("rescued").alias("rescued_rows"),
            count("is_new").alias("transactions"),
            count_if("is_new").alias("new_transactions"),
        )
    )


def find_reloaded_files(bronze: DataFrame) -> DataFrame:
    """Find files ingested more than once, with the row count and amount added by the reloads."""
    loads = bronze.groupBy(SOURCE_FILE, INGESTED_AT).agg(
        count("*").alias("rows"),
        F.sum("amount").alias("amount"),
        bool_or(get_ingest_route(bronze) == "batch").alias("by_batch"),
        bool_or(get_ingest_route(bronze) == "stream").alias("by_stream"),
    )
    is_reload = col(INGESTED_AT) > F.min(INGESTED_AT).over(
        Window.partitionBy(SOURCE_FILE)
    )
    return (
        loads.withColumn("again", is_reload)
        .groupBy(SOURCE_FILE)
        .agg(
            count("*").alias("loads"),
            F.min(INGESTED_AT).alias("first_loaded_at"),
            F.max(INGESTED_AT).alias("last_loaded_at"),
            F.sum("rows").alias("row_count"),
            F.sum(when(col("again"), col("rows"))).alias("surplus_rows"),
            sum_or_zero(when(col("again"), col("amount"))).alias("surplus_amount"),
            (bool_or("by_batch") & bool_or("by_stream")).alias("both_routes"),
        )
        .filter("loads > 1")
    )


def find_missing_files(bronze: DataFrame) -> DataFrame:
    """Find gaps in each source's file sequence numbers, with the file preceding each gap."""
    seq_number = regexp_extract(SOURCE_FILE, _FILE_NUMBER, 1).try_cast("bigint")
    files = bronze.select(SOURCE_SYSTEM, SOURCE_FILE).distinct()
    numbered = materialize(
        files.select(
            SOURCE_SYSTEM, seq_number.alias("number"), col(SOURCE_FILE).alias("file")
        )
    ).dropna()
    return (
        with_previous(numbered, [SOURCE_SYSTEM], ["number", "file"], ["number", "file"])
        .filter("number > previous.number + 1")
        .selectExpr(
            SOURCE_SYSTEM,
            "previous.number + 1 AS first_missing",
            "number - 1 AS last_missing",
            "number - previous.number - 1 AS missing_files",
            "previous.file AS previous_file",
        )
    )


def compute_arrival_lag(bronze: DataFrame) -> DataFrame:
    """Compute the exact median, p95 and maximum event-to-ingest lag in seconds for each ingest day."""
    lags = bronze.select(
        ingest_day(), whole_seconds_between(event_time(), INGESTED_AT).alias("lag")
    )
    lag = col("lag")

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("rows_at")))

    def percentile(percent: int) -> Column:
        return F.min(
            when(
                expr(f"100 * (rows_below + rows_at) >= {percent} * rows_in_group"), lag
            )
        )

    return (
        compute_value_ranks(lags, ["ingest_day"], "lag")
        .groupBy("ingest_day")
        .agg(
            F.sum("rows_at").alias("row_count"),
            count_rows_where(lag.isNull()).alias("untimed_rows"),
            count_rows_where(lag < 0).alias("early_rows"),
            count_rows_where(lag > LATE_AFTER_SECONDS).alias("late_rows"),
            percentile(50).alias("median_lag"),
            percentile(95).alias("p95_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def compute_volume_alerts(bronze: DataFrame) -> DataFrame:
    """Count rows per source and calendar day, flagging days above twice or below half the prior week's average."""
    daily_counts = bronze.groupBy(SOURCE_SYSTEM, ingest_day()).agg(
        count("*").alias("rows")
    )
    source_window = Window.partitionBy(SOURCE_SYSTEM).orderBy("ingest_day")
    gap_end = coalesce(
        date_sub(lead("ingest_day").over(source_window), 1), "ingest_day"
    )
    gap_filled = (
        daily_counts.withColumn("quiet_days", datediff(gap_end, "ingest_day"))
        .withColumn("offset", explode(sequence(lit(0), "quiet_days")))
        .selectExpr(
            SOURCE_SYSTEM,
            "date_add(ingest_day, offset) AS ingest_day",
            "IF(offset = 0, rows, 0) AS row_count",
        )
    )
    trailing_sum = F.sum("row_count").over(
        source_window.rowsBetween(-BASELINE_DAYS, -1)
    )
    week_total = col("week")
    weekly_rate = col("row_count") * BASELINE_DAYS
    alert = (
        when(weekly_rate > 2 * week_total, "spike")
        .when(2 * weekly_rate < week_total, "drop")
        .otherwise("none")
    )
    return gap_filled.withColumn(
        "week", when(row_number().over(source_window) > BASELINE_DAYS, trailing_sum)
    ).select(
        SOURCE_SYSTEM,
        "ingest_day",
        "row_count",
        (week_total / BASELINE_DAYS).alias("baseline"),
        alert.alias("alert"),
    )
