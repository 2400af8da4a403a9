"""Plans for individual silver steps: incremental reads, deduplication, casting, hashing and file layout."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paystrata.functions.hashing import fingerprint, joined_hash
from paystrata.functions.times import epoch_seconds, event_time
from paystrata.operators import layout
from paystrata.operators.casting import cast_columns
from paystrata.operators.dedup import keep_latest
from paystrata.plans.inputs import input_path, read_input
from paystrata.records import (
    ARRIVAL_ORDER,
    INGESTED_AT,
    PAYMENT_FIELDS,
    PAYMENT_KEY,
    ROW_HASH,
)
from paystrata.silver import audit, history, refine
from paystrata.silver.job import ORDER_LINES
from paystrata.storage.lakehouse import Lakehouse
from paystrata.storage.table import DATA_FILE, Table

# Split even small tables into at least this many files so that filters can benefit from data skipping.
MIN_CLUSTERED_FILES = 8
MIN_Z_ORDERED_FILES = 16

# Timestamp used for the point-in-time (as-of) read.
AUDIT_TIME = datetime(2025, 7, 15)


def _read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bronze_orders")


def init_silver_table(lake: Lakehouse, data_dir: str, entity: str = "orders") -> Table:
    """Initialize an entity's silver table from the ``silver_<entity>`` input table and return it."""
    table = lake.silver(entity)
    table.adopt(input_path(data_dir, f"silver_{entity}"))
    return table


def get_new_bronze_rows(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return schema-valid bronze rows ingested after silver's high-water mark."""
    return refine.filter_schema_valid_rows(
        refine.filter_by_ingest_time(bronze, refine.get_high_water_mark(silver))
    )


def silver_incremental_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the schema-valid bronze payments ingested after silver's high-water mark."""
    return get_new_bronze_rows(
        _read_bronze(spark, data_dir), read_input(spark, data_dir, "silver_orders")
    )


def silver_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's most recently ingested record, with its row count before deduplication as ``copies``."""
    valid_df = refine.filter_schema_valid_rows(_read_bronze(spark, data_dir))
    return keep_latest(
        valid_df,
        PAYMENT_KEY,
        ARRIVAL_ORDER,
        columns=[*PAYMENT_FIELDS, *ARRIVAL_ORDER],
        count_as="copies",
    )


def silver_latest_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest payment per customer and category, by event time."""
    payments_df = read_input(spark, data_dir, "silver_orders").withColumn(
        "event_time", event_time()
    )
    payments_df = payments_df.select(
        "user_id",
        "category",
        "transaction_id",
        "event_time",
        "amount",
        "currency",
        "status",
    )
    return keep_latest(
        payments_df, ["user_id", "category"], ["event_time", "transaction_id"]
    )


def silver_dedup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with conflicting versions in their latest load, along with the fields that differ."""
    return audit.find_dedup_conflicts(
        refine.filter_keyed_payments(_read_bronze(spark, data_dir)), PAYMENT_KEY
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze against silver, classifying every row as loaded, superseded, rejected or pending."""
    return audit.reconcile(
        _read_bronze(spark, data_dir), read_input(spark, data_dir, "silver_orders")
    )


def silver_cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw order lines using a type map and list the columns that failed to cast in each row."""
    column_types = {
        "order_id": "string",
        **ORDER_LINES.column_types,
        "discount": "double",
    }
    return cast_columns(
        read_input(spark, data_dir, "bronze_order_lines"),
        column_types,
        failures_as="failed_columns",
    )


def silver_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and case-normalize silver's text columns, and parse the event time into timestamp and date columns."""
    text_columns = [
        name for name in PAYMENT_FIELDS if name in refine.STANDARDIZED_FIELDS
    ]
    payments_df = refine.standardize(read_input(spark, data_dir, "silver_orders"))
    return payments_df.select(
        "transaction_id", *text_columns, "event_time", "order_date"
    )


def silver_row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bronze payment's row hash, compatible with silver tables written by legacy tooling."""
    valid_df = refine.filter_schema_valid_rows(_read_bronze(spark, data_dir))
    return valid_df.select(
        "transaction_id", INGESTED_AT, joined_hash(valid_df).alias(ROW_HASH)
    )


def silver_change_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze payment with a fingerprint that detects any change to its business data."""
    valid_df = refine.filter_schema_valid_rows(_read_bronze(spark, data_dir))
    return valid_df.select(
        *PAYMENT_FIELDS, INGESTED_AT, fingerprint(valid_df).alias("fingerprint")
    )


def silver_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two payments by ID and the total row count, reading the table by its catalog name."""
    lake = Lakehouse.scratch(spark, in_catalog=True)
    init_silver_table(lake, data_dir)
    return lake.preview("silver", "orders", order_by="transaction_id").select(
        *PAYMENT_FIELDS, "table_rows"
    )


def _build_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.version_history(
        refine.filter_keyed_payments(_read_bronze(spark, data_dir)), PAYMENT_KEY
    )


def silver_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every payment version with its validity interval (SCD Type 2) for audits and as-of reads."""
    table = Lakehouse.scratch(spark).silver("orders_history")
    table.overwrite(_build_payment_history(spark, data_dir))
    return table.read()


def silver_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment as of ``AUDIT_TIME``, flagging versions that have since been superseded."""
    snapshot_df = history.as_of(_build_payment_history(spark, data_dir), AUDIT_TIME)
    return snapshot_df.select(
        *PAYMENT_FIELDS,
        "version_no",
        "valid_from",
        (~col("is_current")).alias("changed_since"),
    )


def silver_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transitions between payment versions, flagging stale resends that reopen a payment."""
    statuses_df = refine.filter_keyed_payments(_read_bronze(spark, data_dir)).select(
        *PAYMENT_KEY, "status", *ARRIVAL_ORDER
    )
    return history.status_transitions(history.version_history(statuses_df, PAYMENT_KEY))


def silver_clustered_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite silver clustered by category, and return each payment with its data file."""
    table = init_silver_table(Lakehouse.scratch(spark), data_dir)
    num_files = layout.estimate_file_count(table.read(), MIN_CLUSTERED_FILES)
    layout.rewrite_table(
        table, lambda df: layout.cluster_by_range(df, ["category"], num_files)
    )
    clustered_df = table.read(located=True)
    return clustered_df.select(
        "transaction_id",
        "category",
        "user_id",
        "amount",
        col(DATA_FILE).alias("data_file"),
    )


def silver_zorder_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite silver Z-ordered by customer and event time, and return each payment with its data file."""
    table = init_silver_table(Lakehouse.scratch(spark), data_dir)
    num_files = layout.estimate_file_count(table.read(), MIN_Z_ORDERED_FILES)
    layout.rewrite_table(
        table,
        lambda df: layout.cluster_by_z_order(
            df, [col("user_id"), epoch_seconds(event_time())], num_files
        ),
    )
    return table.read(located=True).select(
        "transaction_id",
        "user_id",
        event_time().alias("event_time"),
        "amount",
        col(DATA_FILE).alias("data_file"),
    )
