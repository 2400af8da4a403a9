"""Plans that replay a table as a stream of micro-batches and return the contents of the sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystrata.plans.inputs import input_path, read_input
from paystrata.plans.silver import init_silver_table
from paystrata.quality.rules import PAYMENT_RULES
from paystrata.records import (
    ARRIVAL_ORDER,
    INGESTED_AT,
    PAYMENT_FIELDS,
    PERIOD,
    PROCESSED_AT,
    RESCUED_DATA,
)
from paystrata.silver.job import PAYMENTS
from paystrata.silver.refine import filter_schema_valid_rows
from paystrata.storage.lakehouse import Lakehouse
from paystrata.streaming import aggregates
from paystrata.streaming.distinct import append_distinct_records
from paystrata.streaming.pipeline import StreamingPipeline
from paystrata.streaming.replay import replay, sized_state_partitions
from paystrata.streaming.revenue import RunningRevenue
from paystrata.streaming.settlement import track_settlements
from paystrata.streaming.upsert import StreamingUpsert


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze into silver per micro-batch. Late or replayed batches never overwrite newer data."""
    lake = Lakehouse.scratch(spark)
    silver_table = init_silver_table(lake, data_dir)
    StreamingUpsert(lake, PAYMENTS).run(
        replay(spark, input_path(data_dir, "bronze_orders"), INGESTED_AT)
    )
    return silver_table.read().select(*PAYMENT_FIELDS, *ARRIVAL_ORDER)


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the payment stream, dropping records repeated by resends or reloaded files."""
    table = Lakehouse.scratch(spark).silver("distinct_orders")
    stream = replay(spark, input_path(data_dir, "bronze_orders"), INGESTED_AT)
    with sized_state_partitions(read_input(spark, data_dir, "bronze_orders")):
        append_distinct_records(filter_schema_valid_rows(stream), table)
    return table.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the payment rules on the bronze stream over 24-hour windows that slide every 6 hours."""
    table = Lakehouse.scratch(spark).control("orders_quality_monitor")
    columns = ("transaction_id", "amount", INGESTED_AT)
    stream = replay(spark, input_path(data_dir, "bronze_orders"), INGESTED_AT, columns)
    with sized_state_partitions(read_input(spark, data_dir, "bronze_orders")):
        aggregates.maintain_aggregate(
            aggregates.quality_windows(stream, PAYMENT_RULES),
            table,
            aggregates.MONITOR_KEY,
        )
    return table.read()


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly revenue per category and currency by event time, accepting arbitrarily late payments."""
    table = Lakehouse.scratch(spark).gold("hourly_revenue")
    columns = ("timestamp", "category", "currency", "status", "amount", INGESTED_AT)
    stream = replay(spark, input_path(data_dir, "silver_orders"), INGESTED_AT, columns)
    with sized_state_partitions(read_input(spark, data_dir, "silver_orders")):
        aggregates.maintain_aggregate(
            aggregates.hourly_revenue(stream), table, aggregates.HOURLY_KEY
        )
    return table.read()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue from a stream of order lines joined to the product table."""
    table = Lakehouse.scratch(spark).gold("running_daily_revenue")
    revenue = RunningRevenue(table, read_input(spark, data_dir, "products"))
    revenue.run(replay(spark, input_path(data_dir, "silver_order_lines"), PROCESSED_AT))
    return revenue.read()


def stream_landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze, silver and gold as one stream, so that corrections move revenue between categories and statuses."""
    pipeline = StreamingPipeline(Lakehouse.scratch(spark))
    pipeline.run(replay(spark, input_path(data_dir, "landing_lines"), "landed_at"))
    return pipeline.revenue()


def stream_pending_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pending payments to their later approval or decline, and include those still unsettled."""
    table = Lakehouse.scratch(spark).gold("settlements")
    columns = ("transaction_id", "status", INGESTED_AT, RESCUED_DATA)
    with sized_state_partitions(read_input(spark, data_dir, "bronze_orders")):
        track_settlements(
            replay(spark, input_path(data_dir, "bronze_orders"), INGESTED_AT, columns),
            table,
        )
    return table.read().drop(PERIOD)
