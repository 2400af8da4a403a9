"""Plans that load archived landing files into bronze."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
)
from pyspark.sql.types import StructType

from paystrata.bronze.ingest import BronzeLoader
from paystrata.functions.json import is_json_object
from paystrata.functions.nested import flatten_nested_scalars
from paystrata.functions.text import quoted, sql_text
from paystrata.functions.times import timestamp_literal
from paystrata.operators.joins import lookup_join
from paystrata.operators.sizes import materialize_for_stats, repartition_for_parallelism
from paystrata.plans.inputs import read_input
from paystrata.records import (
    BATCH_ID,
    CORRUPT_RECORD,
    INGESTED_AT,
    PAYMENT_FIELDS,
    PAYMENT_SCHEMA,
    RESCUED_DATA,
    ROUTE,
    SOURCE_FILE,
    SOURCE_SYSTEM,
    business_columns,
)
from paystrata.session import CASE_SENSITIVE_SETTINGS, session_settings
from paystrata.sources import schemas
from paystrata.sources.archive import restore_files, restore_lines
from paystrata.sources.json_files import RAW_TEXT, JsonTexts, json_line_values
from paystrata.sources.landing import LandingZone
from paystrata.storage.lakehouse import Lakehouse
from paystrata.storage.scratch import cached, create_empty_df, new_folder

# Start times of the second file delivery and of the second and third schema evolution loads.
SECOND_DELIVERY = datetime(2025, 8, 6)
LATER_LOADS = (datetime(2025, 8, 3), datetime(2025, 8, 7))


def create_payment_landing_zone(spark: SparkSession) -> LandingZone:
    """Create a landing zone for restoring archived JSON Lines payment files."""
    return LandingZone(
        "orders", new_folder(spark, "landing"), schema=PAYMENT_SCHEMA, restored=True
    )


def _split_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the archived lines into those from files that started landing before ``SECOND_DELIVERY`` and the rest."""
    lines_df = read_input(spark, data_dir, "landing_lines")
    early_files_df = materialize_for_stats(
        lines_df.filter(col("landed_at") < timestamp_literal(SECOND_DELIVERY))
        .select("file_path")
        .distinct()
    )
    return lookup_join(
        lines_df, early_files_df, ["file_path"], "left_semi"
    ), lookup_join(lines_df, early_files_df, ["file_path"], "left_anti")


def bronze_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed JSON lines in one batch. Corrupt lines are kept, with their text in ``_corrupt_record``."""
    loader = BronzeLoader(Lakehouse.scratch(spark), create_payment_landing_zone(spark))
    restore_lines(read_input(spark, data_dir, "landing_lines"), loader.zone.folder)
    loader.load_batch()
    return loader.table.read().select(
        *PAYMENT_FIELDS,
        CORRUPT_RECORD,
        INGESTED_AT,
        SOURCE_FILE,
        SOURCE_SYSTEM,
        BATCH_ID,
    )


def bronze_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream two file deliveries into bronze in separate runs, capturing schema mismatches as rescued data."""
    loader = BronzeLoader(Lakehouse.scratch(spark), create_payment_landing_zone(spark))
    for delivery_df in _split_deliveries(spark, data_dir):
        restore_lines(delivery_df, loader.zone.folder)
        loader.load_stream()
    is_rescued = isnotnull(RESCUED_DATA).alias("is_rescued")
    return loader.table.read().select(
        *PAYMENT_FIELDS,
        is_rescued,
        RESCUED_DATA,
        INGESTED_AT,
        SOURCE_FILE,
        SOURCE_SYSTEM,
    )


def bronze_backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill older files in batch, switch to streaming, and report each file's ingestion route and row counts."""
    loader = BronzeLoader(Lakehouse.scratch(spark), create_payment_landing_zone(spark))
    backfill_df, incremental_df = _split_deliveries(spark, data_dir)
    restore_lines(backfill_df, loader.zone.folder)
    loader.load_batch()
    restore_lines(incremental_df, loader.zone.folder)
    loader.load_stream()
    is_unreadable = isnotnull(CORRUPT_RECORD) & ~is_json_object(CORRUPT_RECORD)
    return (
        loader.table.read()
        .groupBy(col(SOURCE_FILE).alias("file_path"), col(ROUTE).alias("route"))
        .agg(
            count("*").alias("row_count"),
            count_if(is_unreadable).alias("unreadable_rows"),
        )
    )


def restore_landing_zone(files_df: DataFrame, file_format: str) -> LandingZone:
    """Restore the archived files of the given format into a new landing zone."""
    zone = create_payment_landing_zone(files_df.sparkSession)
    zone = replace(
        zone, file_format=file_format, multi_line=True, folder_per_system=True
    )
    restore_files(files_df.filter(col("file_format") == file_format), zone.folder)
    return zone


def _load_whole_files(
    spark: SparkSession, data_dir: str, file_format: str, damage: Column
) -> DataFrame:
    """Load archived files of one format and return their rows with lineage and the corrupt-record column ``damage``."""
    zone = restore_landing_zone(
        read_input(spark, data_dir, "landing_files"), file_format
    )
    loader = BronzeLoader(Lakehouse.scratch(spark), zone)
    loader.load_batch()
    return loader.table.read().select(
        *PAYMENT_FIELDS, damage, SOURCE_FILE, SOURCE_SYSTEM
    )


def bronze_multiline_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load multiline JSON documents. A malformed file is kept as a single corrupt record."""
    return _load_whole_files(spark, data_dir, "json", col(CORRUPT_RECORD))


def bronze_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files with differing headers, flagging records with missing fields, extra fields or type mismatches."""
    return _load_whole_files(
        spark, data_dir, "csv", isnotnull(CORRUPT_RECORD).alias("is_corrupt")
    )


def bronze_xml_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transaction elements from XML files, flagging records with type mismatches."""
    return _load_whole_files(
        spark, data_dir, "xml", isnotnull(CORRUPT_RECORD).alias("is_corrupt")
    )


def bronze_columnar_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Parquet and ORC files with differing schemas into one table. A corrupt file produces one flagged row."""
    lake = Lakehouse.scratch(spark)
    files_df = read_input(spark, data_dir, "landing_columnar_files")
    for file_format in ("parquet", "orc"):
        zone = replace(
            restore_landing_zone(files_df, file_format), schema=None, evolve=True
        )
        BronzeLoader(lake, zone).load_batch()
    output_schema_df = create_empty_df(
        spark,
        f"{PAYMENT_SCHEMA.toDDL()}, channel string, loyalty_points int, settled_on date",
    )
    bronze_df = (
        lake.bronze("orders")
        .read()
        .unionByName(output_schema_df, allowMissingColumns=True)
    )
    return bronze_df.select(
        *output_schema_df.columns,
        isnotnull(CORRUPT_RECORD).alias("is_corrupt"),
        SOURCE_FILE,
        SOURCE_SYSTEM,
    )


def bronze_nested_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load nested JSON as inferred struct and array columns, then flatten their scalar values into rows."""
    zone = replace(
        create_payment_landing_zone(spark),
        schema=None,
        nested=True,
        column_pattern=schemas.LOWER_CASE_NAME,
    )
    restore_lines(read_input(spark, data_dir, "landing_lines"), zone.folder)
    loader = BronzeLoader(Lakehouse.scratch(spark), zone)
    loader.load_batch()
    objects_df = loader.table.read().filter(
        isnull(CORRUPT_RECORD) | is_json_object(CORRUPT_RECORD)
    )
    transaction_id = (
        col("transaction_id") if "transaction_id" in objects_df.columns else lit(None)
    )
    scalars = inline_outer(flatten_nested_scalars(objects_df))
    return objects_df.select(
        SOURCE_FILE, transaction_id.cast("string").alias("transaction_id"), scalars
    )


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every field in the landed JSON and save the schema to the schema store for later loads."""
    lake = Lakehouse.scratch(spark)
    fields_table = lake.control("orders_fields")

    def infer_schema() -> StructType:
        json_values = json_line_values(
            repartition_for_parallelism(read_input(spark, data_dir, "landing_lines")),
            "raw_line",
        )
        with session_settings(spark, CASE_SENSITIVE_SETTINGS):
            fields_table.overwrite(
                schemas.infer_fields(
                    json_values, F.min("landed_at").alias("first_landed_at")
                )
            )
        return schemas.build_schema(fields_table.read())

    schemas.SchemaStore(lake, "orders").load_or_infer(infer_schema)
    return fields_table.read().drop("shape")


def _count_non_null_rows(
    rows: DataFrame, by: Sequence[str], column_notes: Mapping[str, object]
) -> DataFrame:
    """Count total and non-null rows per group for each column in ``column_notes``.

    Returns the grouping columns, ``column_name``, its ``note``, ``row_count`` and ``filled_rows``.
    """
    counts_sql = ", ".join(
        f"({sql_text(name)}, '{note}', count({quoted(name)}))"
        for name, note in column_notes.items()
    )
    column_stats = expr(f"array({counts_sql})").cast(
        "array<struct<column_name: string, note: string, filled_rows: bigint>>"
    )
    return rows.groupBy(*by).agg(count("*").alias("row_count"), inline(column_stats))


def bronze_inferred_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files into bronze with schema inference and report each column's type and non-null count."""
    loader = BronzeLoader(
        Lakehouse.scratch(spark),
        replace(create_payment_landing_zone(spark), schema=None),
    )
    restore_lines(read_input(spark, data_dir, "landing_lines"), loader.zone.folder)
    loader.load_stream()
    bronze_df = loader.table.read()
    stats_df = _count_non_null_rows(
        bronze_df, [], dict(bronze_df.select(*business_columns(bronze_df)).dtypes)
    )
    return stats_df.selectExpr(
        "column_name", "note AS data_type", "row_count", "filled_rows"
    )


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three loads with schema evolution; report which load added each column and its non-null count per load."""
    load_no_col = sum(
        (
            (col("landed_at") >= timestamp_literal(start)).cast("int")
            for start in LATER_LOADS
        ),
        lit(1),
    )
    raw_df = read_input(spark, data_dir, "landing_lines").select(
        col("raw_line").alias(RAW_TEXT),
        col("file_path").alias(SOURCE_FILE),
        lit("orders").alias(SOURCE_SYSTEM),
        load_no_col.alias("_load_no"),
    )
    evolution_options = {
        "schema": None,
        "evolve": True,
        "infer_types": False,
        "column_pattern": schemas.LOWER_CASE_NAME,
    }
    loader = BronzeLoader(
        Lakehouse.scratch(spark),
        replace(create_payment_landing_zone(spark), **evolution_options),
    )
    first_load_by_column: dict[str, int] = {}
    for load_number in range(1, len(LATER_LOADS) + 2):
        with cached(
            repartition_for_parallelism(raw_df.filter(col("_load_no") == load_number))
        ) as batch_df:
            loader.append(JsonTexts(batch_df.filter(is_json_object(RAW_TEXT))))
        first_load_by_column = {
            name: first_load_by_column.get(name, load_number)
            for name in business_columns(loader.table.read())
        }
    stats_df = _count_non_null_rows(
        loader.table.read(), ["_load_no"], first_load_by_column
    )
    return stats_df.selectExpr(
        "column_name",
        "_load_no AS load_no",
        "INT(note) AS added_in",
        "row_count",
        "filled_rows",
    )
