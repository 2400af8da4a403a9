"""Test plans with no exact SQL equivalent using brute-force references, error bounds and file layout checks."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise

from paystrata.plans import merges, silver
from paystrata.plans.expected import load_sql_fragment
from paystrata.records import ARRIVAL_ORDER, INGESTED_AT, PAYMENT_FIELDS, RESCUED_DATA
from tests.awkward import write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    nulls_first,
    payment,
    read_rows,
    collect_sorted_rows,
    run_sql,
    to_tuples,
)


def test_initial_load_is_empty_after_critical_check_failure(spark, tmp_path):
    folder = write_tables(tmp_path, {"bronze_orders": [payment("a"), payment(None)]})
    assert merges.silver_initial_load(spark, folder).isEmpty()


def compute_expected_runs(folder):
    def get_payment_fields(row):
        return [row[name] for name in PAYMENT_FIELDS]

    def arrival_sort_key(row):
        return nulls_first([row[name] for name in (*ARRIVAL_ORDER, *PAYMENT_FIELDS)])

    rules = [
        (lambda amount: amount > 0, 0.99),
        (lambda amount: 0 <= amount <= 99999, 0.995),
    ]
    bronze_rows = read_rows(folder, "bronze_orders")
    silver_rows = read_rows(folder, "silver_orders")
    table, watermark = {
        row["transaction_id"]: get_payment_fields(row) for row in silver_rows
    }, max(row[INGESTED_AT] for row in silver_rows)
    for run_number, cutoff in enumerate(merges.RUN_TIMES, 1):
        batch = [
            row
            for row in bronze_rows
            if watermark < row[INGESTED_AT] < (cutoff or datetime.max)
        ]
        latest = {
            row["transaction_id"]: row
            for row in sorted(batch, key=arrival_sort_key)
            if row[RESCUED_DATA] is None
        }
        if None in latest:
            yield run_number, len(batch), True, 0, 0, 0, 0, watermark
            continue
        quarantined, actions = set(), Counter()
        for check, threshold in rules:
            failing = {
                key
                for key, row in latest.items()
                if row["amount"] is None or not check(row["amount"])
            }
            if failing and (len(latest) - len(failing)) / len(latest) < threshold:
                quarantined |= failing
        for key in latest.keys() - quarantined:
            actions[
                (
                    "new"
                    if key not in table
                    else table[key] == get_payment_fields(latest[key])
                )
            ] += 1
            table[key] = get_payment_fields(latest[key])
        watermark = max([watermark, *(row[INGESTED_AT] for row in batch)])
        yield run_number, len(batch), False, len(quarantined), actions["new"], actions[
            False
        ], actions[True], watermark


def test_incremental_runs(plans):
    assert collect_sorted_rows(plans["silver_incremental_runs"]) == list(
        compute_expected_runs(plans.folder)
    )


def test_incremental_runs_stay_halted_after_null_id(spark, tmp_path):
    bronze_rows = [
        payment("a", "2025-07-05"),
        payment(None, "2025-07-15"),
        payment("b", "2025-07-25"),
    ]
    folder = write_tables(
        tmp_path, {"bronze_orders": bronze_rows, "silver_orders": [payment("old")]}
    )
    runs = collect_sorted_rows(merges.silver_incremental_runs(spark, folder))
    assert runs == list(compute_expected_runs(folder))
    assert [run[2] for run in runs] == [False, True, True]


def test_fingerprints_match_if_and_only_if_records_match(plans):
    rows = collect_sorted_rows(
        plans["silver_change_fingerprint"], "fingerprint", *PAYMENT_FIELDS
    )
    assert len(rows) == sum(
        row[RESCUED_DATA] is None for row in read_rows(plans.folder, "bronze_orders")
    )
    assert (
        len({row[0] for row in rows})
        == len({row[1:] for row in rows})
        == len(set(rows))
    )


def test_compaction_preserves_rows_and_writes_one_file_per_day(plans):
    result = plans["bronze_compaction"]
    expected = run_sql(
        plans.folder,
        """
        SELECT _bronze_ingested_at::DATE, count(*), count(_rescued_data), count(DISTINCT _bronze_source_file),
               sum(amount), count(DISTINCT hour(_bronze_ingested_at) // 6), 1
        FROM bronze_orders GROUP BY 1
        """,
    )
    assert_same_rows(collect_sorted_rows(result), to_tuples(expected))


def values_by_file(result, column):
    files = defaultdict(list)
    for file, value in collect_sorted_rows(result, "data_file", column):
        files[file].append(nulls_first(value))
    return list(files.values())


def test_clustered_files_do_not_overlap(plans):
    result = plans["silver_clustered_layout"]
    expected_sql = "SELECT transaction_id, category, user_id, amount FROM silver_orders"
    assert_matches_sql(result.drop("data_file"), plans.folder, expected_sql)
    files = values_by_file(result, "category")
    ranges = sorted((min(values), max(values)) for values in files)
    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))
    assert max(map(len, files)) <= sum(map(len, files)) / 4


def test_z_order_enables_data_skipping_on_either_column(spark):
    folder = data_dir("sf0.01")
    result = silver.silver_zorder_layout(spark, folder)
    expected_sql = f"SELECT transaction_id, user_id, event_time, amount FROM ({load_sql_fragment('timed_silver')})"
    assert_matches_sql(result.drop("data_file"), folder, expected_sql)
    for column in ("user_id", "event_time"):
        files = values_by_file(result.dropna(subset=column), column)
        ranges = [(min(values), max(values)) for values in files]
        files_scanned = [
            sum(low <= value <= high for low, high in ranges)
            for values in files
            for value in values
        ]
        assert sum(files_scanned) / len(files_scanned) < len(files) / 2


def assert_estimates_within_tolerance(result, exact):
    """Assert that the last column is within max(2, 5%) of the true count and all other columns match."""
    estimated, exact = collect_sorted_rows(result), sorted(
        to_tuples(exact), key=nulls_first
    )
    assert_same_rows([row[:-1] for row in estimated], [row[:-1] for row in exact])
    assert all(
        abs(actual[-1] - expected[-1]) <= max(2, 0.05 * expected[-1])
        for actual, expected in zip(estimated, exact)
    )


def test_estimated_category_metrics(plans):
    exact_sql = "SELECT category, merchant_country, count(*), sum(amount), count(DISTINCT user_id) FROM silver_orders"
    assert_estimates_within_tolerance(
        plans["approx_category_metrics"],
        run_sql(plans.folder, f"{exact_sql} GROUP BY ALL"),
    )


def test_customer_rollup(plans):
    exact_sql = f"""
        SELECT category, period, count(*), count(DISTINCT order_date), count(DISTINCT user_id)
        FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), 'all']) AS period FROM ({load_sql_fragment("timed_silver")}))
        WHERE user_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY ALL
    """
    assert_estimates_within_tolerance(
        plans["approx_customer_rollup"], run_sql(plans.folder, exact_sql)
    )


def test_amount_quantiles_are_within_rank_error_bound(plans):
    groups = defaultdict(list)
    for row in read_rows(plans.folder, "silver_orders"):
        if row["amount"] is not None:
            groups[row["category"], row["currency"]].append(row["amount"])
    rows = collect_sorted_rows(plans["approx_amount_quantiles"])
    assert len(rows) == len(groups)
    for category, currency, count, *estimates in rows:
        amounts = sorted(groups[category, currency])
        tolerance = 0.002 * count + 1
        assert count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.01, 0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
