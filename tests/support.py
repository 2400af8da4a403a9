"""Helpers for building test tables and comparing results against SQL or Python reference implementations."""

from __future__ import annotations

import io
import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paystrata.records import PAYMENT_SCHEMA
from paystrata.storage.files import uri_to_path
from paystrata.storage.table import Table, Version

_PAYMENT_DDL = (
    ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in PAYMENT_SCHEMA
    )
    + ", _bronze_ingested_at timestamp_ntz, _bronze_source_file string, _bronze_source_system string"
    + ", _bronze_batch_id string"
)
_LANDED_FILE_DDL = "file_path string, source_system string, file_format string, landed_at timestamp_ntz"
_PRODUCT_DDL = (
    "product_id bigint, product_name string, product_category string, list_price double"
)

TABLE_SCHEMAS = {
    "landing_lines": "file_path string, line_no int, landed_at timestamp_ntz, raw_line string",
    "landing_files": f"{_LANDED_FILE_DDL}, body string",
    "landing_columnar_files": f"{_LANDED_FILE_DDL}, body binary",
    "bronze_orders": f"{_PAYMENT_DDL}, _rescued_data string",
    "silver_orders": f"{_PAYMENT_DDL}, _silver_processed_at timestamp_ntz",
    "bronze_order_lines": (
        "order_id bigint, line_no int, product_id bigint, order_date string, region string, quantity string,"
        " total_amount string, _bronze_ingested_at timestamp_ntz"
    ),
    "silver_order_lines": (
        "order_id bigint, line_no int, product_id bigint, order_date date, region string, quantity int,"
        " total_amount double, _silver_processed_at timestamp_ntz"
    ),
    "products": _PRODUCT_DDL,
    "bronze_products": f"{_PRODUCT_DDL}, _bronze_ingested_at timestamp_ntz",
    "quality_rules": (
        "rule_id bigint, rule_name string, column_name string, check_kind string, low_bound double, high_bound double,"
        " allowed_values array<string>, threshold double, is_critical boolean"
    ),
    "exchange_rates": "rate_date date, currency string, usd_rate double, _bronze_ingested_at timestamp_ntz",
    "erasure_requests": "user_id bigint, requested_at timestamp_ntz",
}


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def arrow_table(
    rows: Iterable[Sequence[Any] | Mapping[str, Any]], schema: str
) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(
    spark: SparkSession, rows: Iterable[Sequence[Any] | Mapping[str, Any]], schema: str
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), StructType.fromDDL(schema))


def read_rows(directory: str, table_name: str) -> list[dict[str, Any]]:
    """Read an input table's rows without Spark."""
    return pq.read_table(f"{directory}/{table_name}.parquet").to_pylist()


def payment(
    transaction_id: str | None, ingested: str = "2025-07-01", **fields: Any
) -> dict[str, Any]:
    """Build a valid bronze or silver payment record, with ``fields`` overriding the defaults."""
    return {
        "transaction_id": transaction_id,
        "user_id": 1,
        "amount": 10.0,
        "currency": "USD",
        "merchant": "Corner Shop",
        "category": "food",
        "status": "approved",
        "timestamp": "2025-06-01T12:00:00",
        "_bronze_ingested_at": parse_ts(ingested),
        "_bronze_source_file": "orders/batch_1_1.json",
        "_bronze_source_system": "orders",
        "_silver_processed_at": parse_ts(ingested),
        **fields,
    }


def create_bronze_df(
    spark: SparkSession, payments: Iterable[Mapping[str, Any]]
) -> DataFrame:
    return create_df(spark, payments, TABLE_SCHEMAS["bronze_orders"])


def create_silver_df(
    spark: SparkSession, payments: Iterable[Mapping[str, Any]]
) -> DataFrame:
    return create_df(spark, payments, TABLE_SCHEMAS["silver_orders"])


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    """Write text files keyed by relative path, preserving line endings, and return the directory path."""
    for relative_path, text in files.items():
        (directory / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (directory / relative_path).write_bytes(text.encode())
    return str(directory)


def data_files(table: Table) -> set[str]:
    return set(table.read().inputFiles())


def has_bloom_filters(table: Table, column: str) -> bool:
    """Return whether every row group in the current table version has a Bloom filter on ``column``."""
    files = [uri_to_path(file).removeprefix("file:") for file in data_files(table)]
    query = "SELECT bool_and(bloom_filter_offset IS NOT NULL) FROM parquet_metadata(?) WHERE path_in_schema = ?"
    return duckdb.execute(query, [files, column]).fetchall()[0][0]


def stored_files(table: Table) -> set[Path]:
    """Return all Parquet files under the table directory, including those no version references."""
    return set(Path(table.path.removeprefix("file:")).rglob("*.parquet"))


def task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict[str, Any]]:
    """Return metrics for each task that ends during ``action``, using an event log written to a new ``log_dir``."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def measure_rows_read(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Return the number of rows read from files during ``action``."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in task_metrics(spark, log_dir, action)
    )


def measure_shuffle_bytes(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Return the number of shuffle bytes written during ``action``."""
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for task in task_metrics(spark, log_dir, action)
    )


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at(table: Table, published: bool = False) -> Iterator[None]:
    """Raise :class:`SimulatedCrash` just before the next table version is published, or just after if ``published``."""
    original_publish = table.publish

    def crash_on_publish(version: Version) -> None:
        if published:
            original_publish(version)
        raise SimulatedCrash(table.path)

    with patch.object(table, "publish", crash_on_publish):
        yield


def nulls_first(value: Any) -> tuple:
    """Return a null-safe sort key for values of the same column, ordering nulls first."""
    if isinstance(value, (tuple, list)):
        return (1, tuple(map(nulls_first, value)))
    return (0, 0) if value is None else (1, value)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*(columns or ["*"])).collect()),
        key=nulls_first,
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets. Floats use a tolerance because summation order can vary."""

    def exact_values_first(row: tuple) -> tuple:
        exact_values = [0.0 if isinstance(value, float) else value for value in row]
        return nulls_first(
            [
                *exact_values,
                *(round(value, 4) for value in row if isinstance(value, float)),
            ]
        )

    def values_match(left: Any, right: Any) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
        return left == right

    actual = sorted(actual, key=exact_values_first)
    expected = sorted(expected, key=exact_values_first)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(directory: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``directory``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{directory}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(df: DataFrame, directory: str, query: str) -> None:
    """Assert that ``df`` has the same columns and rows as the result of the DuckDB query."""
    expected = run_sql(directory, query)
    assert (
        df.columns == expected.column_names
    ), f"got {df.columns}, expected {expected.column_names}"
    assert_same_rows(to_tuples(df.toArrow()), to_tuples(expected))
