"""Plans that merge bronze rows into a silver table, or delete and roll back silver rows."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit

from paystrata.bronze.rescued import (
    promote_rescued_key,
    repair_rescued,
    prepare_replay_rows,
)
from paystrata.functions.times import timestamp_literal
from paystrata.operators.joins import join_on
from paystrata.operators.merge import (
    DuplicateKeyError,
    MergeCondition,
    find_ambiguous_keys,
    merge_into,
    prepare_merge,
)
from paystrata.pipeline import build_category_table
from paystrata.plans.inputs import input_path, read_input
from paystrata.plans.silver import init_silver_table
from paystrata.quality.gate import logging_halts, run_gate
from paystrata.records import (
    ARRIVAL_ORDER,
    INGESTED_AT,
    PAYMENT_FIELDS,
    PAYMENT_KEY,
    PERIOD,
    PROCESSED_AT,
    ROW_HASH,
)
from paystrata.silver.changes import SILVER_VERSION, merge_forecast, publish_change_feed
from paystrata.silver.corrections import erase, roll_back_loads
from paystrata.silver.job import ORDER_LINES, PAYMENTS, PRODUCTS, SilverJob
from paystrata.silver.refine import (
    get_high_water_mark,
    get_latest_payments,
    with_processed_at,
)
from paystrata.storage.lakehouse import Lakehouse
from paystrata.storage.scratch import cached, materialize
from paystrata.storage.table import Table

log = logging.getLogger(__name__)

# Bronze cutoff time for each incremental run; the last run has no cutoff.
RUN_TIMES = (datetime(2025, 7, 11), datetime(2025, 7, 21), None)

# Load times to roll back, as half-open [start, end) intervals.
FAULTY_LOAD_INTERVALS = [(datetime(2025, 7, 10), datetime(2025, 7, 12))]

_PAYMENT_MATCH_CONFIG = MergeCondition(PAYMENT_KEY, unique=True)


def _create_payment_job(lake: Lakehouse, data_dir: str, **options) -> SilverJob:
    job = SilverJob(lake, PAYMENTS, **options)
    job.bronze.adopt(input_path(data_dir, "bronze_orders"))
    return job


def _read_latest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_processed_at(
        get_latest_payments(read_input(spark, data_dir, "bronze_orders"))
    )


def silver_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the silver table with an initial load. If a critical quality check fails, load and return no rows."""
    job = _create_payment_job(Lakehouse.scratch(spark), data_dir)
    with logging_halts():
        job.run()
    silver_df = (
        job.table.read()
        if job.table.exists()
        else with_processed_at(PAYMENTS.hashed(job.bronze.read())).limit(0)
    )
    return silver_df.select(*PAYMENT_FIELDS, *ARRIVAL_ORDER, PROCESSED_AT, ROW_HASH)


def silver_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full silver job against the existing table and return every row with its merge action."""
    lake = Lakehouse.scratch(spark)
    table = init_silver_table(lake, data_dir)
    job = _create_payment_job(lake, data_dir)
    with logging_halts():
        job.run(full=True)
    silver_df = (
        job.last_merge.rows()
        if job.last_merge
        else table.read().withColumn("action", lit("kept"))
    )
    return silver_df.select(*PAYMENT_FIELDS, *ARRIVAL_ORDER, "action")


def silver_incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job three times, each resuming from the previous watermark, and return the run log."""
    lake = Lakehouse.scratch(spark)
    high_water_mark = get_high_water_mark(init_silver_table(lake, data_dir).read())
    job = _create_payment_job(lake, data_dir, quarantine_on_halt=False)
    for cutoff in RUN_TIMES:
        with logging_halts():
            job.run(start_after=high_water_mark, before=cutoff)
    return job.run_log.read()


def silver_merge_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and report inserts, updates, unchanged rows and revenue impact per category."""
    return merge_forecast(
        read_input(spark, data_dir, "silver_orders"),
        _read_latest_payments(spark, data_dir),
        PAYMENT_KEY,
    )


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest payments and publish the row-level changes, with before and after images."""
    lake = Lakehouse.scratch(spark)
    table = init_silver_table(lake, data_dir)
    change_feed = lake.silver("orders_changes")
    merge_into(
        table,
        _read_latest_payments(spark, data_dir),
        _PAYMENT_MATCH_CONFIG,
        unique_source=True,
        track_changes=True,
    )
    publish_change_feed(table, change_feed)
    return change_feed.read().drop(SILVER_VERSION)


def silver_composite_key_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order lines by order and line number. Null keys never match; duplicate target rows are all updated."""
    table = init_silver_table(Lakehouse.scratch(spark), data_dir, ORDER_LINES.name)
    source_df = with_processed_at(
        ORDER_LINES.latest_rows(read_input(spark, data_dir, "bronze_order_lines")).drop(
            INGESTED_AT
        )
    )
    return (
        merge_into(
            table, source_df, MergeCondition(ORDER_LINES.keys), unique_source=True
        )
        .rows()
        .drop(PROCESSED_AT)
    )


def silver_merge_duplicate_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys that fail the merge for each batch of product changes, and log the first failure."""
    products_table = Lakehouse.scratch(spark).silver(PRODUCTS.name)
    changes_df = read_input(spark, data_dir, "bronze_products")
    products_table.adopt(input_path(data_dir, "products"))
    duplicate_keys_df = materialize(
        find_ambiguous_keys(
            products_table.read(),
            changes_df,
            MergeCondition(PRODUCTS.keys),
            per=[INGESTED_AT],
        )
    )
    first_duplicate = duplicate_keys_df.orderBy(INGESTED_AT).first()
    if first_duplicate:
        try:
            merge_into(
                products_table,
                changes_df.filter(
                    col(INGESTED_AT) == timestamp_literal(first_duplicate[0])
                ),
                MergeCondition(PRODUCTS.keys),
            )
        except DuplicateKeyError as exc:
            log.warning("catalog batch of %s refused: %s", first_duplicate[0], exc)
    return duplicate_keys_df


def silver_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay payments fully repaired from rescued data through the quality gate into silver.

    Newer versions in silver are preserved. Returns the replayed payments with an ``action`` of insert or update.
    """
    lake = Lakehouse.scratch(spark)
    repairs_df = materialize(
        repair_rescued(read_input(spark, data_dir, "bronze_orders"))
    )
    gate_result = run_gate(
        materialize(get_latest_payments(prepare_replay_rows(repairs_df))),
        PAYMENTS.rules,
    )
    lake.silver("orders_replay_quarantine").append(gate_result.quarantined)
    merge_condition = MergeCondition(
        PAYMENT_KEY, compare=ARRIVAL_ORDER, only_newer=True
    )
    merged_df = (
        PAYMENTS.prepare_merge(
            init_silver_table(lake, data_dir), gate_result.clean, merge_condition
        )
        .publish()
        .rows()
    )
    return merged_df.filter("action IN ('insert', 'update')").select(
        *PAYMENT_FIELDS, "action"
    )


def silver_merge_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the rescued key ``channel`` to a column and merge the payments into silver with schema evolution."""
    table = init_silver_table(Lakehouse.scratch(spark), data_dir)
    source_df = with_processed_at(
        get_latest_payments(
            promote_rescued_key(read_input(spark, data_dir, "bronze_orders"), "channel")
        )
    )
    merged_df = merge_into(
        table, source_df, _PAYMENT_MATCH_CONFIG, unique_source=True
    ).rows()
    return merged_df.select(
        "transaction_id", "user_id", "amount", "status", "channel", "action"
    )


def _summarize_snapshot(table: Table, stage: str) -> DataFrame:
    return table.read().agg(
        lit(stage).alias("stage"),
        count("*").alias("row_count"),
        count_distinct("transaction_id").alias("transactions"),
        count_if(col("status") == "pending").alias("pending_rows"),
        F.sum("amount").alias("total_amount"),
    )


def silver_merge_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a merge that fails before commit; summarize the table before it, after it, and after two retries."""
    table = init_silver_table(Lakehouse.scratch(spark), data_dir)
    summary_df = _summarize_snapshot(table, "before")
    with cached(_read_latest_payments(spark, data_dir)) as source_df:
        prepare_merge(table, source_df, _PAYMENT_MATCH_CONFIG, unique_source=True)
        summary_df = summary_df.union(_summarize_snapshot(table, "stopped"))
        for stage in ("retried", "repeated"):
            reopened_table = Table(spark, table.path)
            merge_into(
                reopened_table, source_df, _PAYMENT_MATCH_CONFIG, unique_source=True
            )
            summary_df = summary_df.union(_summarize_snapshot(table, stage))
    return summary_df


def silver_customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to a copy of silver; report erased transactions and updated gold metrics per category."""
    lake = Lakehouse.scratch(spark)
    silver_table = lake.silver(PAYMENTS.name)
    payments_df = PAYMENTS.completed(read_input(spark, data_dir, "silver_orders"))
    silver_table.overwrite(payments_df.hint("rebalance", PERIOD), [PERIOD])
    before_df = build_category_table(lake).selectExpr(
        "category", "total_transactions AS erased_transactions"
    )
    erase(silver_table, read_input(spark, data_dir, "erasure_requests"))
    after_df = join_on(
        before_df, build_category_table(lake), ["category"], "left", null_safe=True
    )
    after_df = after_df.fillna(0, ["total_transactions", "unique_customers"])
    return after_df.withColumn(
        "erased_transactions", expr("erased_transactions - total_transactions")
    )


def silver_load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver without a quality gate, roll back two days of loads, and return the restored or deleted payments."""
    job = SilverJob(Lakehouse.scratch(spark), replace(PAYMENTS, rules=()))
    job.bronze.adopt(input_path(data_dir, "bronze_orders"))
    job.entity.prepare_merge(
        job.table, get_latest_payments(job.bronze_rows()), _PAYMENT_MATCH_CONFIG
    ).publish()
    return roll_back_loads(job, FAULTY_LOAD_INTERVALS).select(
        *PAYMENT_FIELDS, *ARRIVAL_ORDER, "withdrawn_load", "action"
    )
