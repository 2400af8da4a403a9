from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, to_date

from paystrata.functions.hashing import joined_hash
from paystrata.quality.gate import CriticalRuleMissed
from paystrata.session import session_settings
from paystrata.silver.job import ORDER_LINES, PAYMENTS, RunRecord, SilverJob
from paystrata.silver.refine import filter_by_ingest_time, standardize
from paystrata.storage.table import Table
from tests.support import (
    TABLE_SCHEMAS,
    SimulatedCrash,
    parse_ts,
    create_bronze_df,
    measure_shuffle_bytes,
    data_files,
    create_df,
    payment,
    physical_plan,
    collect_sorted_rows,
    create_silver_df,
    stopping_at,
)


@pytest.fixture
def job(spark, lake):
    job = SilverJob(lake, PAYMENTS)
    rows = [
        payment("a"),
        payment("a"),
        payment("b"),
        payment("bad", amount=-1.0),
        payment("x", _rescued_data=""),
    ]
    job.bronze.append(create_bronze_df(spark, rows))
    return job


def test_runs_are_incremental_and_update_processed_at_only_for_changed_rows(
    spark, any_size, job
):
    assert job.run() == RunRecord(
        1, rows_read=5, quarantined=1, inserted=2, watermark=parse_ts("2025-07-01")
    )
    timestamps_before = dict(
        collect_sorted_rows(job.table.read(), "transaction_id", "_silver_processed_at")
    )
    assert job.run() == RunRecord(2, watermark=parse_ts("2025-07-01"))

    later_ts = "2025-07-01T00:00:00.000001"
    job.bronze.append(
        create_bronze_df(
            spark,
            [
                payment("a", later_ts),
                payment("b", later_ts, status=None),
                payment("c", later_ts),
            ],
        )
    )
    assert job.run() == RunRecord(
        3, rows_read=3, inserted=1, updated=1, unchanged=1, watermark=parse_ts(later_ts)
    )
    timestamps_after = dict(
        collect_sorted_rows(job.table.read(), "transaction_id", "_silver_processed_at")
    )
    assert (
        timestamps_before["a"]
        == timestamps_after["a"]
        < timestamps_after["b"]
        == timestamps_after["c"]
    )


def test_full_run_is_idempotent(any_size, job):
    job.run(full=True)
    version = job.table.version()
    quarantined_rows = collect_sorted_rows(job.quarantine.read())
    assert job.run(full=True).unchanged == 2
    assert (
        job.table.version() == version
        and collect_sorted_rows(job.quarantine.read()) == quarantined_rows
    )


@pytest.mark.parametrize("empty", [Table.truncate, Table.drop])
def test_truncated_or_dropped_table_is_fully_reloaded_from_bronze(job, empty):
    job.run()
    empty(job.table)
    assert job.run().inserted == 2 and job.quarantine.read().count() == 1


@pytest.mark.parametrize("stops_at", ["quarantine", "table", "run_log"])
def test_job_recovers_after_crash(lake, job, stops_at):
    with stopping_at(getattr(job, stops_at)), pytest.raises(SimulatedCrash):
        job.run()
    assert job.last_run() is None
    assert SilverJob(lake, PAYMENTS).run().watermark == parse_ts("2025-07-01")
    assert collect_sorted_rows(job.table.read(), "transaction_id") == [("a",), ("b",)]
    assert collect_sorted_rows(job.quarantine.read(), "transaction_id") == [("bad",)]
    assert job.reports.read().count() == len(PAYMENTS.rules)


def test_critical_rule_failure_is_reported_and_skips_merge(spark, job):
    job.run()
    version = job.table.version()
    job.bronze.append(
        create_bronze_df(
            spark, [payment(None, "2025-07-02"), payment("c", "2025-07-02")]
        )
    )
    for _ in range(2):
        with pytest.raises(CriticalRuleMissed, match="order_id_not_null"):
            job.run()
    assert job.table.version() == version
    assert job.last_run() == RunRecord(
        3, rows_read=2, halted=True, watermark=parse_ts("2025-07-01")
    )
    assert collect_sorted_rows(
        job.reports.read().filter("critical"), "_run_no", "passed"
    ) == [(1, True), (2, False), (3, False)]
    assert collect_sorted_rows(job.quarantine.read(), "transaction_id") == [
        (None,),
        ("bad",),
    ]

    assert job.run(halt=False) == RunRecord(
        4, rows_read=2, quarantined=1, inserted=1, watermark=parse_ts("2025-07-02")
    )
    assert collect_sorted_rows(job.quarantine.read(), "transaction_id") == [
        (None,),
        ("bad",),
    ]


@pytest.mark.parametrize("entity", [PAYMENTS, replace(PAYMENTS, row_hash=joined_hash)])
def test_full_run_backfills_row_hashes(spark, any_size, lake, job, entity):
    job.table.overwrite(
        create_silver_df(
            spark, [payment("a", "2025-06-01"), payment("old", "2025-06-01")]
        )
    )
    run = SilverJob(lake, entity).run(full=True)
    assert (run.inserted, run.updated, run.unchanged) == (1, 0, 1)
    silver_df = job.table.read()
    assert (
        silver_df.filter(col("_silver_hash") == entity.row_hash(silver_df)).count() == 3
    )


def test_incremental_and_full_runs_store_same_rows_and_hashes_regardless_of_size(
    spark, any_size, job
):
    def get_ids_with_invalid_hash():
        silver_df = job.table.read()
        return collect_sorted_rows(
            silver_df.filter(
                ~col("_silver_hash").eqNullSafe(PAYMENTS.row_hash(silver_df))
            ),
            "transaction_id",
        )

    for key in ("a", "later", "never"):
        job.table.append(create_silver_df(spark, [payment(key, "2025-06-01")]))
    assert job.run().unchanged == 1 and get_ids_with_invalid_hash() == []
    files_before = data_files(job.table)
    job.bronze.append(
        create_bronze_df(
            spark, [payment("later", "2025-07-02"), payment("c", "2025-07-02")]
        )
    )
    assert job.run() == RunRecord(
        2, rows_read=2, inserted=1, unchanged=1, watermark=parse_ts("2025-07-02")
    )
    assert files_before < data_files(job.table) and job.table.read().count() == 5

    external_df = (
        job.table.read().filter("transaction_id = 'never'").replace("never", "foreign")
    )
    job.table.append(external_df.drop("_silver_hash"))
    assert get_ids_with_invalid_hash() == [("foreign",)]
    job.run(full=True)
    assert get_ids_with_invalid_hash() == []


def test_updating_recent_payments_does_not_rewrite_old_partitions(spark, any_size, job):
    job.table.append(create_silver_df(spark, [payment("old", "2025-01-01")]))
    job.run()
    [old_file] = [file for file in data_files(job.table) if "2024-12-30" in file]
    redelivered_rows = [
        payment("a", "2025-07-09", status="declined"),
        payment("old", "2025-07-09"),
    ]
    job.bronze.append(create_bronze_df(spark, redelivered_rows))
    assert job.run().updated == 1 and old_file in data_files(job.table)
    assert collect_sorted_rows(job.last_merge.draft.rows(), "transaction_id") == [
        ("a",),
        ("b",),
    ]


def test_run_does_not_shuffle_preexisting_silver_rows(spark, tmp_path, job):
    history_df = create_silver_df(
        spark, [payment("a", "2025-06-01", status=None)]
    ).crossJoin(spark.range(20_000))
    history_df = history_df.withColumn(
        "transaction_id", expr("IF(id = 0, 'a', md5(STRING(id)))")
    ).drop("id")
    job.table.overwrite(history_df.coalesce(1))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert measure_shuffle_bytes(spark, tmp_path / "log", job.run) < 20_000 * 8
    assert job.last_run() == RunRecord(
        1,
        rows_read=5,
        quarantined=1,
        inserted=1,
        updated=1,
        watermark=parse_ts("2025-07-01"),
    )
    assert job.table.read().filter("_silver_hash IS NOT NULL").count() == 20_001


def test_halted_run_writes_only_report_when_quarantine_on_halt_is_disabled(
    spark, lake, job
):
    job.bronze.append(create_bronze_df(spark, [payment(None)]))
    with pytest.raises(CriticalRuleMissed):
        SilverJob(lake, PAYMENTS, quarantine_on_halt=False).run()
    assert lake.entities("silver") == [] and job.reports.exists()


def test_failed_casts_preserve_raw_values(spark, lake):
    job = SilverJob(lake, ORDER_LINES)
    order_line = {
        "order_id": 1,
        "quantity": " 2",
        "total_amount": "12,50",
        "_bronze_ingested_at": parse_ts("2025-07-01"),
    }
    job.bronze.append(
        create_df(spark, [order_line], TABLE_SCHEMAS["bronze_order_lines"])
    )
    job.run()
    assert collect_sorted_rows(job.table.read(), "quantity", "total_amount") == [
        (2, None)
    ]
    assert collect_sorted_rows(
        job.failed_casts.read(), "total_amount", "_failed_columns"
    ) == [("12,50", "total_amount")]


def test_reprocessing_does_not_duplicate_rows_with_null_keys(spark, lake):
    def append_null_key_row(ingested_at):
        order_line = {
            "order_id": None,
            "line_no": 1,
            "_bronze_ingested_at": parse_ts(ingested_at),
        }
        job.bronze.append(
            create_df(spark, [order_line], TABLE_SCHEMAS["bronze_order_lines"])
        )

    job = SilverJob(lake, ORDER_LINES)
    append_null_key_row("2025-07-01")
    with stopping_at(job.run_log), pytest.raises(SimulatedCrash):
        job.run()
    assert [job.run().inserted, job.run(full=True).inserted] == [0, 0]
    append_null_key_row("2025-07-01T00:00:00.000001")
    assert job.run().inserted == 1 and job.table.read().count() == 2


def test_watermark_filter_is_pushed_down_to_scan(spark, lake):
    bronze_df = create_bronze_df(
        spark, [payment("a"), payment("b", "2025-07-03T10:00:00")]
    )
    table = lake.bronze("orders")
    table.append(
        bronze_df.withColumn("_bronze_ingest_day", to_date("_bronze_ingested_at")),
        ["_bronze_ingest_day"],
    )
    incremental_df = filter_by_ingest_time(table.read(), "2025-07-03T09:00:00")
    assert collect_sorted_rows(incremental_df, "transaction_id") == [("b",)]
    partition_filters, pushed_filters = (
        physical_plan(incremental_df)
        .split("PartitionFilters:")[1]
        .split("PushedFilters:")
    )
    assert (
        ">= 2025-07-03" in partition_filters
        and "GreaterThan(_bronze_ingested_at" in pushed_filters
    )


def test_standardize_is_idempotent(spark):
    raw_payment = payment(
        "a", email=" İ@X.test ", currency="ß", merchant="\tA  b ", device="  "
    )
    standardized_df = standardize(create_silver_df(spark, [raw_payment]))
    assert collect_sorted_rows(
        standardized_df, "email", "currency", "merchant", "device"
    ) == [("İ@X.test".lower(), "SS", "\tA  b", None)]
    assert collect_sorted_rows(standardize(standardized_df)) == collect_sorted_rows(
        standardized_df
    )
