"""Input tables for plans, each stored as ``<data_dir>/<name>.parquet``.

======================  ==========================================================================
landing_lines           Archive of line-delimited JSON payments: one row per line of a landed file.
landing_files           Archive of JSON, CSV and XML payment files: one row per file.
landing_columnar_files  Archive of Parquet and ORC payment files: one row per file.
bronze_orders           Raw payments with lineage and rescued data.
silver_orders           Refined payments, one row per transaction ID.
bronze_order_lines      Raw order lines and corrections, before type casting.
silver_order_lines      Refined order lines.
products                The product dimension, one row per product ID.
bronze_products         Raw changes to the product catalog.
quality_rules           Configured data quality rules for payments.
exchange_rates          Raw daily exchange rates to USD.
erasure_requests        Customers whose payments are to be erased.
======================  ==========================================================================
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

# As-of date for recency metrics: the day after the last date covered by silver.
REPORTING_DATE = date(2025, 7, 1)


def input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))
