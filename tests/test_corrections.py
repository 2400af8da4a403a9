from __future__ import annotations

from dataclasses import replace

import pytest

from paystrata.silver.corrections import erase, roll_back_loads
from paystrata.silver.job import PAYMENTS, SilverJob
from paystrata.storage.table import Table
from tests.support import (
    parse_ts,
    create_bronze_df,
    data_files,
    create_df,
    has_bloom_filters,
    payment,
    collect_sorted_rows,
    stored_files,
)

FAULTY_LOAD_INTERVALS = [(parse_ts("2025-07-10"), parse_ts("2025-07-11"))]


@pytest.fixture
def job(spark, lake):
    job = SilverJob(lake, replace(PAYMENTS, track_changes=True))
    batches = [
        [
            payment("old", "2025-01-01"),
            payment("a", user_id=7, email="gone@x.test"),
            payment("b", user_id=None),
        ],
        [payment(key, "2025-07-10", amount=99.0) for key in "abc"],
        [
            payment("b", "2025-07-11", amount=3.0),
            payment("d", "2025-07-11", user_id=7, email="gone@x.test"),
        ],
    ]
    for batch in batches:
        job.bronze.append(create_bronze_df(spark, batch))
        job.run()
    return job


def find_files_containing(spark, table, text):
    return [
        file
        for file in stored_files(table)
        if text in str(spark.read.parquet(str(file)).collect())
    ]


def test_erase_purges_payments_from_all_table_versions(spark, any_size, job):
    requests_df = create_df(spark, [(7,), (7,), (None,), (404,)], "user_id bigint")
    files_before = data_files(job.table)
    assert (
        erase(job.table, requests_df) == []
        and find_files_containing(spark, job.table, "gone@") == []
    )
    assert collect_sorted_rows(job.table.read(), "transaction_id") == [
        ("a",),
        ("b",),
        ("c",),
        ("old",),
    ]
    [unchanged_file] = files_before & data_files(job.table)
    version = job.table.version()
    files = stored_files(job.table)
    erase(job.table, requests_df)
    assert (
        "2024-12-30" in unchanged_file
        and job.table.version() == version
        and stored_files(job.table) == files
    )


def test_erase_reports_undeleted_directories_owned_by_other_runs(spark, job):
    remaining_dirs = erase(
        Table(spark, job.table.path), create_df(spark, [(7,)], "user_id bigint")
    )
    pii_files = find_files_containing(spark, job.table, "gone@")
    assert pii_files and all(
        f"file:{file}".startswith(tuple(remaining_dirs)) for file in pii_files
    )


def test_rollback_persists_across_full_refresh_and_preserves_later_loads(spark, job):
    job.bronze.append(
        create_bronze_df(spark, [payment("a", "2025-07-20", amount=-1.0)])
    )
    assert collect_sorted_rows(
        roll_back_loads(job, FAULTY_LOAD_INTERVALS),
        "transaction_id",
        "amount",
        "action",
    ) == [
        ("a", 10.0, "restored"),
        ("c", None, "deleted"),
    ]
    version = job.table.version()
    assert (
        roll_back_loads(job, FAULTY_LOAD_INTERVALS).isEmpty()
        and job.run(full=True).inserted == 0
    )
    assert job.table.version() == version and job.withdrawn.read().count() == 1
    assert dict(collect_sorted_rows(job.table.read(), "transaction_id", "amount")) == {
        "a": 10.0,
        "b": 3.0,
        "d": 10.0,
        "old": 10.0,
    }


def test_corrections_preserve_bloom_filters_in_rewritten_files(spark, job):
    roll_back_loads(job, FAULTY_LOAD_INTERVALS)
    assert job.table.version().operation == "replace" and has_bloom_filters(
        job.table, "transaction_id"
    )
    erase(job.table, create_df(spark, [(7,)], "user_id bigint"))
    assert job.table.version().operation == "erase" and has_bloom_filters(
        job.table, "transaction_id"
    )
    assert not has_bloom_filters(job.table, "user_id")
