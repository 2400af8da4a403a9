"""Test that streaming jobs match batch results regardless of arrival order or failure point."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from paystrata.bronze.ingest import BronzeLoader
from paystrata.records import PAYMENT_SCHEMA
from paystrata.silver.job import PAYMENTS
from paystrata.sources.landing import LandingZone
from paystrata.storage.lakehouse import Lakehouse
from paystrata.storage.table import ProgressMarker
from paystrata.streaming.aggregates import (
    HOURLY_KEY,
    hourly_revenue,
    maintain_aggregate,
)
from paystrata.streaming.distinct import append_distinct_records
from paystrata.streaming.pipeline import StreamingPipeline
from paystrata.streaming.replay import replay
from paystrata.streaming.revenue import RunningRevenue
from paystrata.streaming.runner import run_stream
from paystrata.streaming.settlement import track_settlements
from paystrata.streaming.upsert import StreamingUpsert
from tests.support import (
    TABLE_SCHEMAS,
    parse_ts,
    create_bronze_df,
    create_df,
    payment,
    collect_sorted_rows,
    measure_rows_read,
    stopping_at,
    stored_files,
    write_files,
)


@pytest.fixture(params=[False, True], ids=["before publishing", "after publishing"])
def deliver(request, spark, tmp_path):
    """Run a job after each of two input batches, failing the second run at a table write and restarting it."""

    def run(schema_name, first_batch, second_batch, job, failing_table):
        source_dir = str(tmp_path / "arrived")
        create_df(spark, first_batch, TABLE_SCHEMAS[schema_name]).write.parquet(
            source_dir
        )
        stream_df = spark.readStream.schema(TABLE_SCHEMAS[schema_name]).parquet(
            source_dir
        )
        job(stream_df)
        create_df(spark, second_batch, TABLE_SCHEMAS[schema_name]).write.mode(
            "append"
        ).parquet(source_dir)
        with stopping_at(failing_table, published=request.param), pytest.raises(
            StreamingQueryException
        ):
            job(stream_df)
        job(stream_df)

    return run


def test_late_batch_does_not_overwrite_newer_payments(lake, deliver):
    upsert = StreamingUpsert(lake, PAYMENTS)
    first_batch = [payment("a", "2025-07-09", amount=2.0), payment("b", amount=1.0)]
    late_batch = [
        payment("a", amount=3.0),
        payment("b", amount=4.0),
        payment(None),
        payment("c", _rescued_data="{}"),
    ]
    deliver("bronze_orders", first_batch, late_batch, upsert.run, upsert.table)
    assert collect_sorted_rows(upsert.table.read(), "transaction_id", "amount") == [
        ("a", 2.0),
        ("b", 4.0),
    ]
    assert collect_sorted_rows(upsert.quarantine.read(), "transaction_id") == [
        (None,),
        ("c",),
    ]


def test_replayed_batch_writes_no_silver_files(spark, any_size, lake):
    upsert = StreamingUpsert(lake, PAYMENTS)
    batches = [
        [payment("a", amount=2.0), payment("b", "2025-06-01")],
        [payment("a", amount=1.0), payment("b")],
    ]
    for batch_id, batch in enumerate(batches):
        upsert.write_batch(
            create_bronze_df(spark, batch), ProgressMarker("stream", batch_id)
        )
    files_before_replay = stored_files(upsert.table)
    for batch_id, batch in enumerate(batches):
        upsert.write_batch(
            create_bronze_df(spark, batch), ProgressMarker("resent", batch_id)
        )
    assert stored_files(upsert.table) == files_before_replay


def _settlement_job(lake):
    select_exprs = (
        "sha2(STRING(id), 256) AS transaction_id",
        "'pending' AS status",
        "day AS _bronze_ingested_at",
    )
    return select_exprs, lambda stream_df: track_settlements(
        stream_df, lake.gold("settlements")
    )


def _medallion_job(lake):
    fields_sql = (
        "sha2(STRING(id), 256) AS transaction_id, xxhash64(id) AS user_id, 5 AS amount"
    )
    # The last batch retracts the minimum timestamp.
    json_expr = f"to_json(struct({fields_sql}, IF(id = 10 AND day(day) = 1, '1970', '2025') AS timestamp))"
    select_exprs = (
        "'file' AS file_path",
        "INT(id) AS line_no",
        "day AS landed_at",
        f"{json_expr} AS raw_line",
    )
    return select_exprs, StreamingPipeline(lake).run


@pytest.mark.parametrize("make_job", [_settlement_job, _medallion_job])
def test_rows_read_by_small_batch_do_not_grow_with_history(spark, tmp_path, make_job):
    def rows_read_with_history(history_size):
        def ingest_batch(start_id, end_id, day):
            df = (
                spark.range(start_id, end_id)
                .selectExpr("id", f"TIMESTAMP_NTZ '{day}' AS day")
                .selectExpr(*select_exprs)
            )
            df.write.mode("append").parquet(f"{base_dir}/arrived")
            job(spark.readStream.schema(df.schema).parquet(f"{base_dir}/arrived"))

        base_dir = tmp_path / str(history_size)
        select_exprs, job = make_job(Lakehouse(spark, f"{base_dir}/lake"))
        ingest_batch(100, 100 + history_size, "2025-01-01")
        ingest_batch(0, 20, "2025-08-01")
        return measure_rows_read(
            spark, base_dir / "log", lambda: ingest_batch(10, 30, "2025-08-02")
        )

    assert rows_read_with_history(20_000) < min(
        1.5 * rows_read_with_history(2000), 2000
    )


def test_deduplicates_records_across_restarts(lake, deliver):
    table = lake.silver("distinct")
    first_batch = [payment("a"), payment(None)] * 2
    second_batch = [payment("a", "2026-01-01"), payment(None), payment("a", email="")]
    deliver(
        "bronze_orders",
        first_batch,
        second_batch,
        lambda stream_df: append_distinct_records(stream_df, table),
        table,
    )
    assert collect_sorted_rows(table.read(), "transaction_id", "email") == [
        (None, None),
        ("a", None),
        ("a", ""),
    ]


def test_late_payments_are_aggregated_by_event_hour(lake, deliver):
    def job(stream_df):
        maintain_aggregate(hourly_revenue(stream_df), table, HOURLY_KEY)

    table = lake.gold("hourly")
    old_payment = payment("a", timestamp="2020-01-01T10:59:59", currency=None)
    recent_payment = payment("a", timestamp="2025-01-01T10:00:00", currency=None)
    deliver(
        "silver_orders",
        [old_payment, recent_payment],
        [old_payment, payment("b", timestamp="soon")],
        job,
        table,
    )
    assert collect_sorted_rows(table.read(), "hour_start", "revenue") == [
        (parse_ts("2020-01-01T10"), 20.0),
        (parse_ts("2025-01-01T10"), 10.0),
    ]


def test_order_lines_are_aggregated_exactly_once(spark, lake, deliver):
    products_df = create_df(
        spark, [(1, "toys")], "product_id bigint, product_category string"
    )
    revenue = RunningRevenue(lake.gold("daily"), products_df)
    order_date = date(2025, 6, 1)
    order_line = {
        "order_id": 1,
        "product_id": 1,
        "order_date": order_date,
        "total_amount": 3.0,
    }
    order_line["_silver_processed_at"] = parse_ts("2025-06-02")
    second_batch = [
        order_line | {"total_amount": 5.0},
        order_line | {"total_amount": None, "order_id": None},
    ]
    deliver(
        "silver_order_lines", [order_line], second_batch, revenue.run, revenue.table
    )
    assert collect_sorted_rows(revenue.read()) == [
        (order_date, "toys", None, 8.0, 2, 4.0, None, parse_ts("2025-06-02"))
    ]


def test_late_pending_row_matches_earlier_settlement(lake, deliver):
    def make_status_event(transaction_id, day, status):
        return payment(transaction_id, f"2025-07-0{day}", status=status)

    table = lake.gold("settlements")
    first_batch = [
        make_status_event("a", 2, "declined"),
        make_status_event("a", 3, "pending"),
        make_status_event("a", 4, "approved"),
        make_status_event("b", 1, "pending"),
    ]
    second_batch = [
        make_status_event("a", 1, "pending"),
        make_status_event("b", 1, "approved"),
        make_status_event("c", 5, "pending"),
        make_status_event("d", 5, "approved"),
    ]
    deliver(
        "bronze_orders",
        first_batch,
        second_batch,
        lambda stream_df: track_settlements(stream_df, table),
        table,
    )
    outcomes = collect_sorted_rows(
        table.read(), "transaction_id", "outcome", "wait_seconds"
    )
    assert outcomes == [
        ("a", "declined", 86_400),
        ("b", "approved", 0),
        ("c", "open", None),
    ]


@pytest.mark.parametrize("layer", ["bronze", "silver", "gold"])
def test_pipeline_recovers_from_failure_in_any_layer(lake, deliver, layer):
    def make_landing_rows(day, *records):
        file_metadata = {
            "file_path": f"orders/{day}.json",
            "landed_at": parse_ts(f"2025-08-0{day}"),
        }
        return [
            {**file_metadata, "line_no": line_no, "raw_line": json.dumps(record)}
            for line_no, record in enumerate(records)
        ]

    pipeline = StreamingPipeline(lake)
    failing_table = {
        "bronze": pipeline.bronze,
        "silver": pipeline.silver.table,
        "gold": pipeline.gold.table,
    }[layer]
    pending = {
        "transaction_id": "a",
        "user_id": 1,
        "amount": 5,
        "category": "food",
        "status": "pending",
    }
    corrected = pending | {"category": "travel", "status": "approved"}
    deliver(
        "landing_lines",
        make_landing_rows(1, pending),
        make_landing_rows(2, pending, corrected, []),
        pipeline.run,
        failing_table,
    )
    assert collect_sorted_rows(pipeline.revenue()) == [
        ("travel", "approved", 1, 5.0, 1)
    ]
    assert [
        table.read().count() for table in (pipeline.bronze, pipeline.silver.quarantine)
    ] == [4, 1]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_once_across_three_batches(spark, tmp_path, files):
    source_df = create_df(
        spark,
        [(day, parse_ts(f"2025-07-0{day}")) for day in range(1, 10)],
        "day int, seen timestamp_ntz",
    )
    source_df.repartitionByRange(files, "day").write.parquet(str(tmp_path / "table"))
    stream_df = replay(spark, str(tmp_path / "table"), "seen")
    batches = []
    run_stream(
        stream_df,
        str(tmp_path / "progress"),
        lambda batch_df, _: batches.append(collect_sorted_rows(batch_df)),
    )
    assert len(batches) == 3 and sorted(
        row for batch in batches for row in batch
    ) == collect_sorted_rows(source_df)


def test_streaming_upsert_ingests_landing_zone_files(lake, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing",
        {"a.json": '{"transaction_id": "a", "amount": 5}\n{"amount": 1}'},
    )
    loader = BronzeLoader(
        lake, LandingZone("orders", landing_dir, schema=PAYMENT_SCHEMA)
    )
    upsert = StreamingUpsert(lake, PAYMENTS)
    upsert.run(loader.arriving_rows())
    assert collect_sorted_rows(
        upsert.table.read(), "transaction_id", "amount", "_bronze_source_file"
    ) == [("a", 5.0, "a.json")]
    assert upsert.quarantine.read().count() == 1
