"""Small test cases with hand-calculated expected results. Customers and malformed records are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from paystrata.bronze import lineage
from paystrata.gold import customers
from paystrata.gold.currency import compute_revenue_usd
from paystrata.plans import gold, ingestion, merges, silver
from tests.awkward import write_tables
from tests.support import (
    TABLE_SCHEMAS,
    parse_ts,
    create_bronze_df,
    create_df,
    payment,
    collect_sorted_rows,
    create_silver_df,
)


def make_purchase(user_id, day, amount=10.0, **fields):
    return payment(
        "any",
        user_id=user_id,
        timestamp=f"2025-{day}T12:00:00",
        amount=amount,
        **fields,
    )


def make_landing_rows(*days_and_lines):
    return [
        {
            "file_path": f"orders/{day}.json",
            "line_no": line_no,
            "landed_at": parse_ts(f"2025-08-0{day}"),
            "raw_line": line,
        }
        for line_no, (day, line) in enumerate(days_and_lines)
    ]


def test_replays_only_fully_repaired_rows_that_pass_validation(spark, tmp_path):
    def make_rescued_row(transaction_id, rescued_json, *null_columns, **fields):
        return payment(
            transaction_id,
            "2025-07-05",
            _rescued_data=rescued_json,
            **dict.fromkeys(null_columns),
            **fields,
        )

    bronze_rows = [
        make_rescued_row(
            "half", '{"user_id":"7","amount":"12,50"}', "user_id", "amount"
        ),
        make_rescued_row(
            "other field", '{"user_id":"7","Merchant":"Shop"}', "user_id", "merchant"
        ),
        make_rescued_row("whole", '{"amount":"12.75","channel":"web"}', "amount"),
        make_rescued_row("new", '{"user_id":"7"}', "user_id"),
        make_rescued_row("negative", '{"amount":"-3"}', "amount"),
        make_rescued_row("overtaken", '{"amount":"1"}', "amount"),
    ]
    silver_rows = [
        *map(payment, ("half", "other field", "whole", "negative")),
        payment("overtaken", "2025-07-06"),
    ]
    data_dir = write_tables(
        tmp_path, {"bronze_orders": bronze_rows, "silver_orders": silver_rows}
    )
    replayed_df = merges.silver_repair_replay(spark, data_dir)
    assert collect_sorted_rows(
        replayed_df, "transaction_id", "user_id", "amount", "action"
    ) == [
        ("new", 7, 10.0, "insert"),
        ("whole", 1, 12.75, "update"),
    ]


def test_revenue_as_sold_uses_catalog_as_of_order_date_and_keeps_null_dates(
    spark, tmp_path
):
    order_dates = [date(2025, 7, 4), date(2025, 7, 5), None]
    order_lines = [
        {"product_id": 1, "order_date": day, "quantity": 2, "total_amount": 9.0}
        for day in order_dates
    ]
    product = {"product_id": 1, "product_category": "toys", "list_price": 5.0}
    product_update = product | {
        "product_category": "home",
        "list_price": 6.0,
        "_bronze_ingested_at": parse_ts("2025-07-05T23:00"),
    }
    data_dir = write_tables(
        tmp_path,
        {
            "silver_order_lines": order_lines,
            "products": [product],
            "bronze_products": [product_update],
        },
    )
    assert collect_sorted_rows(gold.gold_revenue_as_sold(spark, data_dir)) == [
        (None, "toys", 1, 9.0, 10.0),
        (order_dates[0], "toys", 1, 9.0, 10.0),
        (order_dates[1], "home", 1, 9.0, 12.0),
    ]


def test_point_in_time_snapshot_and_status_transitions(spark, tmp_path):
    status_events = [
        ("a", 14, "pending"),
        ("a", 15, "approved"),
        ("a", 16, "approved"),
        ("a", 17, "pending"),
    ]
    status_events += [("b", 16, "pending"), ("b", 19, "approved")]
    bronze_rows = [
        payment(transaction_id, f"2025-07-{day}", status=status)
        for transaction_id, day, status in status_events
    ]
    data_dir = write_tables(tmp_path, {"bronze_orders": bronze_rows})
    snapshot = collect_sorted_rows(
        silver.silver_as_of(spark, data_dir),
        "transaction_id",
        "status",
        "version_no",
        "changed_since",
    )
    assert snapshot == [("a", "approved", 2, True)]
    assert collect_sorted_rows(silver.silver_status_transitions(spark, data_dir)) == [
        ("approved", "pending", 1, 1, 2 * 86_400, True),
        ("pending", "approved", 2, 2, 2 * 86_400, False),
    ]


def test_schema_inference_reports_column_types_and_non_null_counts(spark, tmp_path):
    landing_rows = make_landing_rows(
        (1, '{"n": 1, "write": "yes"}'),
        (1, '{"n": 2.5, "N": 0, "ok": null}'),
        (2, "cut off {"),
    )
    column_stats_df = ingestion.bronze_inferred_ingest(
        spark, write_tables(tmp_path, {"landing_lines": landing_rows})
    )
    assert collect_sorted_rows(column_stats_df) == [
        ("n", "double", 3, 2),
        ("ok", "string", 3, 0),
        ("write", "string", 3, 1),
    ]


def test_schema_evolution_adds_column_when_key_first_appears(spark, tmp_path):
    wide_json = "{" + ", ".join(f'"key_{i}": 1' for i in range(1005)) + "}"
    data_dir = write_tables(
        tmp_path,
        {"landing_lines": make_landing_rows((1, wide_json), (4, '{"write": "yes"}'))},
    )
    *initial_column_stats, before_evolution, after_evolution = collect_sorted_rows(
        ingestion.bronze_schema_evolution(spark, data_dir)
    )
    assert len(initial_column_stats) == 2 * 1005 and {
        row[1:] for row in initial_column_stats
    } == {(1, 1, 1, 1), (2, 1, 1, 0)}
    assert [before_evolution, after_evolution] == [
        ("write", 1, 2, 1, 0),
        ("write", 2, 2, 1, 1),
    ]


def test_usd_revenue_uses_latest_rate_as_of_payment_date(spark):
    raw_rates = [
        (3, "EUR", 2, "01-04"),
        (3, " eur", 1.5, "01-05"),
        (6, "EUR", -1, "01-07"),
        (7, "EUR", 3, "01-08"),
    ]
    rates = [
        (date(2025, 1, day), currency, rate, parse_ts(f"2025-{ingested_on}"))
        for day, currency, rate, ingested_on in raw_rates
    ]
    payments = [
        *(make_purchase(1, day, currency="Eur") for day in ("01-02", "01-06", "01-07")),
        make_purchase(1, "02-30"),
    ]
    revenue_df = compute_revenue_usd(
        create_silver_df(spark, payments),
        create_df(spark, rates, TABLE_SCHEMAS["exchange_rates"]),
    )
    assert collect_sorted_rows(revenue_df) == [
        ("food", 15 + 30 + 10, 4, pytest.approx(55 / 3), 1)
    ]


def test_lifetime_value(spark):
    payments = [
        make_purchase(1, "06-01"),
        make_purchase(1, "06-11", 20.0, category="travel"),
    ]
    payments += [make_purchase(1, "02-30", None), make_purchase(None, "06-01")]
    lifetime_value_df = customers.compute_lifetime_value(
        create_silver_df(spark, payments), date(2025, 7, 1)
    )
    assert collect_sorted_rows(lifetime_value_df) == [
        (
            1,
            30.0,
            3,
            15.0,
            2,
            parse_ts("2025-06-01T12"),
            parse_ts("2025-06-11T12"),
            10,
            20,
        )
    ]


def test_tied_customers_get_equal_rfm_scores(spark):
    payments = [make_purchase(1, "06-30", 1.0), make_purchase(1, "06-01", 1.0)]
    payments += [
        make_purchase(2, "06-20"),
        make_purchase(3, "06-20"),
        make_purchase(4, "06-10", 50.0),
    ]
    assert collect_sorted_rows(
        customers.compute_rfm_scores(
            create_silver_df(spark, payments), date(2025, 7, 1), grades=4
        )
    ) == [
        (1, 1, 2, 200, 4, 4, 1),
        (2, 11, 1, 1000, 2, 1, 2),
        (3, 11, 1, 1000, 2, 1, 2),
        (4, 21, 1, 5000, 1, 1, 4),
    ]


def test_cohort_metrics(spark):
    payments = [
        make_purchase(1, "01-31"),
        make_purchase(2, "01-01", 30.0),
        make_purchase(1, "03-01", 6.0),
        make_purchase(3, "03-15"),
    ]
    assert collect_sorted_rows(
        customers.compute_cohort_metrics(create_silver_df(spark, payments))
    ) == [
        (date(2025, 1, 1), 0, 2, 2, 1.0, 40.0, 20.0),
        (date(2025, 1, 1), 2, 2, 1, 0.5, 6.0, 23.0),
        (date(2025, 3, 1), 0, 1, 1, 1.0, 10.0, 10.0),
    ]


def test_active_customers_use_rolling_7_and_30_day_windows(spark):
    payments = [
        make_purchase(1, "06-01"),
        make_purchase(1, "06-01"),
        make_purchase(2, "06-07"),
        make_purchase(2, "06-08"),
        make_purchase(3, "07-01"),
    ]
    active_counts = [
        row[2:]
        for row in collect_sorted_rows(
            customers.count_active_customers(create_silver_df(spark, payments))
        )
    ]
    assert active_counts == [(1, 1, 1, 1), (1, 2, 2, 1), (1, 1, 2, 0), (1, 1, 2, 1)]


def test_accounts_are_linked_transitively_by_email_and_card(spark):
    card = {"card_last4": "0042", "ip_address": "10.0.0.1"}
    account_identifiers = [
        {"email": "a@x.test"},
        {"email": " A@x.test", **card},
        card,
        card | {"ip_address": "10.0.0.2"},
    ]
    payments = [
        make_purchase(user_id, "06-01", **fields)
        for user_id, fields in enumerate(account_identifiers, start=1)
    ]
    person_totals = collect_sorted_rows(
        customers.compute_person_totals(create_silver_df(spark, payments))
    )
    assert person_totals == [
        (1, 1, 3, 3, 30.0),
        (2, 1, 3, 3, 30.0),
        (3, 1, 3, 3, 30.0),
        (4, 4, 1, 1, 10.0),
    ]


@pytest.fixture
def two_loads(spark):
    def make_row(transaction_id, day, file_no, **fields):
        return payment(
            transaction_id,
            f"2025-07-0{day}",
            _bronze_source_file=f"batch_0_{file_no}.json",
            **fields,
        )

    batch_rows = [
        make_row("a", 2, 1, _bronze_batch_id="b"),
        make_row("c", 2, 5, _bronze_batch_id="b"),
    ]
    return create_bronze_df(
        spark,
        [
            make_row("a", 1, 1),
            make_row("a", 1, 1),
            make_row(None, 1, 2, _rescued_data="{"),
            *batch_rows,
        ],
    )


def test_load_log(two_loads):
    loads = [row[3:] for row in collect_sorted_rows(lineage.build_load_log(two_loads))]
    assert loads == [("stream", 3, 2, 1, 1, 1), ("batch", 2, 2, 0, 2, 1)]


def test_reloaded_and_missing_files(two_loads):
    reloaded = collect_sorted_rows(lineage.find_reloaded_files(two_loads))
    assert reloaded == [
        (
            "batch_0_1.json",
            2,
            parse_ts("2025-07-01"),
            parse_ts("2025-07-02"),
            3,
            1,
            10.0,
            True,
        )
    ]
    assert collect_sorted_rows(lineage.find_missing_files(two_loads)) == [
        ("orders", 3, 4, 2, "batch_0_2.json")
    ]


def test_arrival_lag(spark):
    event_times = [
        "2025-07-01T00:00:00.5",
        "2025-06-30T23:59:00",
        "2025-06-30T00:00:00",
        "2025-06-29T23:59:59",
        "soon",
    ]
    lag_df = lineage.compute_arrival_lag(
        create_bronze_df(spark, [payment("a", timestamp=ts) for ts in event_times])
    )
    assert collect_sorted_rows(lag_df) == [
        (date(2025, 7, 1), 5, 1, 1, 1, 60, 86_401, 86_401)
    ]


def test_volume_alerts(spark):
    rows = [payment("a", f"2025-07-0{day}") for day in [*range(1, 8), 9, 9]]
    alerts = [
        row[2:]
        for row in collect_sorted_rows(
            lineage.compute_volume_alerts(create_bronze_df(spark, rows))
        )
    ]
    assert alerts == [
        *[(1, None, "none")] * 7,
        (0, 1.0, "drop"),
        (2, pytest.approx(6 / 7), "spike"),
    ]
