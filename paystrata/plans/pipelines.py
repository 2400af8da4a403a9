"""End-to-end plans across the bronze, silver and gold layers."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paystrata.functions.times import ingest_day, timestamp_literal
from paystrata.operators.layout import needs_repartition
from paystrata.pipeline import (
    CATEGORY_METRICS,
    build_category_table,
    run_catalog_payments,
    run_order_lines,
    run_payments,
    run_sources,
)
from paystrata.plans.ingestion import create_payment_landing_zone, restore_landing_zone
from paystrata.plans.inputs import input_path, read_input
from paystrata.plans.silver import init_silver_table
from paystrata.quality.gate import logging_halts
from paystrata.records import (
    INGEST_DAY,
    INGESTED_AT,
    PAYMENT_SCHEMA,
    SOURCE_FILE,
    SOURCE_SYSTEM,
)
from paystrata.silver.job import PAYMENTS
from paystrata.sources.archive import restore_lines
from paystrata.storage.lakehouse import Lakehouse, LayerNotEmptyError, table_name_for
from paystrata.storage.scratch import create_empty_df, create_local_df, materialize

log = logging.getLogger(__name__)

# Bronze rows ingested at or after this time are appended to the catalog table only after the first run.
SECOND_APPEND = datetime(2025, 7, 16)


def landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed payments into bronze, run the quality gate, merge into the existing silver table, and build gold."""
    lake = Lakehouse.scratch(spark)
    zone = create_payment_landing_zone(spark)
    init_silver_table(lake, data_dir)
    restore_lines(read_input(spark, data_dir, "landing_lines"), zone.folder)
    with logging_halts():
        run_payments(lake, zone)
    return lake.gold(CATEGORY_METRICS).read()


def all_sources_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each archived source, in all its file formats, into silver through its own bronze table and quality gate."""
    lake = Lakehouse.scratch(spark)
    files_df = read_input(spark, data_dir, "landing_files")
    zones = []
    for source_system, file_format in sorted(
        files_df.select("source_system", "file_format").distinct().collect()
    ):
        zone = restore_landing_zone(
            files_df.filter(col("source_system") == source_system), file_format
        )
        zones.append(replace(zone, source=table_name_for(source_system)))
    # An archive is loaded in a single batch, so source file order determines the latest version of a payment.
    runs = run_sources(lake, zones, replace(PAYMENTS, order_by=(SOURCE_FILE,)))
    empty_df = create_empty_df(
        spark, f"{PAYMENT_SCHEMA.toDDL()}, {SOURCE_FILE} string, {SOURCE_SYSTEM} string"
    )
    silver_dfs = (
        lake.silver(source).read().select(empty_df.columns)
        for source, run in runs.items()
        if not run.halted
    )
    return reduce(DataFrame.union, silver_dfs, empty_df)


def catalog_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run silver and gold after each of two appends to a standard catalog table, and query the results with SQL."""
    lake = Lakehouse.scratch(spark, in_catalog=True)
    result_dfs = []
    lake.set_up()
    init_silver_table(lake, data_dir)
    source_name, silver_name, gold_name = map(
        lake.sql_name,
        ("bronze", "silver", "gold"),
        ("external", "orders", CATEGORY_METRICS),
    )
    bronze_df = read_input(spark, data_dir, "bronze_orders")
    is_first_batch = col(INGESTED_AT) < timestamp_literal(SECOND_APPEND)
    for run_no, batch_df in enumerate(
        (bronze_df.filter(is_first_batch), bronze_df.filter(~is_first_batch)), start=1
    ):
        append_df = batch_df.withColumn(INGEST_DAY, ingest_day())
        if needs_repartition(append_df, [INGEST_DAY]):
            append_df = append_df.hint("rebalance", INGEST_DAY)
        append_df.write.saveAsTable(
            source_name, format="parquet", mode="append", partitionBy=INGEST_DAY
        )
        with logging_halts():
            run_catalog_payments(lake, source_name, silver_name, gold_name, full=True)
        query = f"""
            SELECT {run_no} AS run_no, category, total_transactions, total_revenue, unique_customers, silver_rows
            FROM {gold_name} LEFT JOIN (SELECT category AS counted, count(*) AS silver_rows FROM {silver_name} GROUP BY category)
            ON category <=> counted
        """
        result_dfs.append(materialize(spark.sql(query)))
    return reduce(DataFrame.union, result_dfs)


def order_lines_to_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, deduplicate and upsert raw order lines, then build the daily revenue table."""
    lake = Lakehouse.scratch(spark)
    lake.bronze("order_lines").adopt(input_path(data_dir, "bronze_order_lines"))
    lake.silver("products").adopt(input_path(data_dir, "products"))
    init_silver_table(lake, data_dir, "order_lines")
    return run_order_lines(lake)


def layer_setup_and_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up and load the layers, truncate bronze and drop gold, then reload; report row counts per layer and stage."""
    lake = Lakehouse.scratch(spark, in_catalog=True)
    counts = []

    def record_row_counts(stage: str) -> None:
        for layer, entity in (
            ("bronze", "orders"),
            ("silver", "orders"),
            ("gold", CATEGORY_METRICS),
        ):
            row_count = lake.row_count(layer, entity)
            counts.append(
                {
                    "stage": stage,
                    "layer": layer,
                    "table_exists": row_count is not None,
                    "row_count": row_count,
                }
            )

    lake.set_up()
    lake.bronze("orders").adopt(input_path(data_dir, "bronze_orders"))
    init_silver_table(lake, data_dir)
    build_category_table(lake)
    record_row_counts("loaded")

    lake.bronze("orders").truncate()
    lake.gold(CATEGORY_METRICS).drop()
    record_row_counts("reset")

    lake.bronze("orders").append(read_input(spark, data_dir, "bronze_orders"))
    build_category_table(lake)
    record_row_counts("reloaded")
    return create_local_df(
        spark,
        counts,
        "stage string, layer string, table_exists boolean, row_count bigint",
    )


def layer_teardown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to drop the non-empty bronze namespace, then tear the layer down twice; report catalog state per stage."""
    lake = Lakehouse.scratch(spark, in_catalog=True)
    catalog_states = []
    tables = list(product(("bronze", "silver"), ("orders", "order_lines")))

    def record_catalog_state(stage: str) -> None:
        for layer, entity in tables:
            table_name = lake.sql_name(layer, entity)
            existence_flags = {
                "namespace_exists": spark.catalog.databaseExists(lake.namespace(layer))
            }
            existence_flags["table_exists"] = spark.catalog.tableExists(table_name)
            row_count = (
                spark.table(table_name).count()
                if existence_flags["table_exists"]
                else None
            )
            catalog_states.append(
                {
                    "stage": stage,
                    "layer": layer,
                    "entity": entity,
                    **existence_flags,
                    "row_count": row_count,
                }
            )

    for layer, entity in tables:
        lake.table(layer, entity).overwrite(
            read_input(spark, data_dir, f"{layer}_{entity}")
        )
    try:
        lake.drop_namespace("bronze")
    except LayerNotEmptyError as exc:
        log.info("refused: %s", exc)
    record_catalog_state("refused")
    for stage in ("dropped", "repeated"):
        lake.tear_down("bronze")
        record_catalog_state(stage)
    schema = "stage string, layer string, entity string, namespace_exists boolean, table_exists boolean, row_count bigint"
    return create_local_df(spark, catalog_states, schema)
