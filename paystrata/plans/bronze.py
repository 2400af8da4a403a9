"""Plans for monitoring and maintaining the bronze payments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from paystrata.bronze import lineage, profile, rescued
from paystrata.functions.times import ingest_day
from paystrata.operators.layout import compact
from paystrata.operators.sizes import estimate_task_count
from paystrata.plans.inputs import read_input
from paystrata.records import INGESTED_AT, RESCUED_DATA, SOURCE_FILE
from paystrata.storage.lakehouse import Lakehouse
from paystrata.storage.scratch import materialize
from paystrata.storage.table import Table


def _read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bronze_orders")


def bronze_rescued_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rescued keys by ingest day and reason to detect schema drift and faulty producers."""
    return rescued.build_rescued_key_report(_read_bronze(spark, data_dir))


def bronze_rescued_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover values from rescued data and write the repaired payments to a replay table for silver."""
    repairs_df = materialize(rescued.repair_rescued(_read_bronze(spark, data_dir)))
    Lakehouse.scratch(spark).bronze("orders_replay").overwrite(
        rescued.prepare_replay_rows(repairs_df)
    )
    return repairs_df.select(
        *rescued.REPAIRED_FIELDS, "outcome", INGESTED_AT, SOURCE_FILE
    )


def bronze_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ingestion log from lineage: counts of rows, files, rescued rows and first-seen payments per load."""
    return lineage.build_load_log(_read_bronze(spark, data_dir))


def bronze_reloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source files ingested more than once and report what the later loads added."""
    return lineage.find_reloaded_files(_read_bronze(spark, data_dir))


def bronze_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files missing from bronze using gaps in the producer's file sequence numbers."""
    return lineage.find_missing_files(_read_bronze(spark, data_dir))


def bronze_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between event time and ingestion time for each day's payments."""
    return lineage.compute_arrival_lag(_read_bronze(spark, data_dir))


def bronze_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per source and day, flagging large deviations from the preceding week."""
    return lineage.compute_volume_alerts(_read_bronze(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each business column: nulls, distinct values, lengths and min/max values."""
    return profile.profile_columns(_read_bronze(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction IDs, customers and merchants with at least 1% of bronze rows to detect retry storms and skew."""
    return profile.find_hot_keys(
        _read_bronze(spark, data_dir), ["transaction_id", "user_id", "merchant"]
    )


def _count_files_per_day(table: Table, name: str) -> DataFrame:
    return table.files().groupBy("ingest_day").agg(count("*").alias(name))


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze with separate files per six-hour window, compact it, and return daily totals and file counts."""
    table = Lakehouse.scratch(spark).bronze("orders")
    bronze_df = _read_bronze(spark, data_dir).select("*", ingest_day())
    # Assign each six-hour window its own tasks so that it is written to separate files.
    num_tasks = estimate_task_count(bronze_df)
    partition_id = expr(
        f"INT(hour({INGESTED_AT}) div 6) * {num_tasks} + spark_partition_id() % {num_tasks}"
    )
    table.append(bronze_df.repartitionById(4 * num_tasks, partition_id), ["ingest_day"])
    files_before_df = _count_files_per_day(table, "files_before")
    compact(table)
    daily_df = (
        table.read()
        .groupBy("ingest_day")
        .agg(
            count("*").alias("row_count"),
            count(RESCUED_DATA).alias("rescued_rows"),
            count_distinct(SOURCE_FILE).alias("source_files"),
            F.sum("amount").alias("total_amount"),
        )
    )
    return daily_df.join(files_before_df, "ingest_day").join(
        _count_files_per_day(table, "files_after"), "ingest_day"
    )
