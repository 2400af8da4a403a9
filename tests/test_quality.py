from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col

from paystrata.plans.inputs import read_input
from paystrata.quality import daily
from paystrata.quality.configured import evaluate_rule_table, build_gate_rules
from paystrata.quality.gate import CriticalRuleMissed, flag_rows, run_gate
from paystrata.quality.rules import PAYMENT_RULES, LookupCheck, Lookup, Rule, unique_key
from tests.support import (
    create_bronze_df,
    data_dir,
    create_df,
    payment,
    physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def amounts(spark):
    return create_df(
        spark, [(1, 5.0), (2, -1.0), (3, None), (4, 200.0)], "id int, amount double"
    )


def test_only_failed_rules_quarantine_rows_and_null_counts_as_failure(amounts):
    rules = [
        Rule("positive", "amount > 0", 0.9),
        Rule("small", col("amount") < 100, 0.5),
        Rule("even", "id % 2 = 0", 0.6),
    ]
    gate_result = run_gate(amounts, rules)
    assert [
        (result.rule, result.failed_rows, result.passed)
        for result in gate_result.results
    ] == [
        ("positive", 2, False),
        ("small", 2, True),
        ("even", 2, False),
    ]
    assert collect_sorted_rows(gate_result.clean) == [(4, 200.0)]
    assert collect_sorted_rows(gate_result.quarantined, "id", "_failed_rules") == [
        (1, "even"),
        (2, "positive"),
        (3, "positive,even"),
    ]
    assert not gate_result.passed and gate_result.critical_miss is None


def test_threshold_is_compared_with_unrounded_pass_rate(spark):
    [result] = run_gate(spark.range(100_000), [Rule("nonzero", "id > 0", 1.0)]).results
    assert (result.pass_rate, result.passed) == (1.0, False)


def test_empty_input_passes_all_rules(amounts):
    gate_result = run_gate(
        amounts.limit(0), [Rule("never", "false", 1.0, critical=True)]
    )
    assert gate_result.passed and gate_result.results[0].pass_rate == 1.0
    assert gate_result.quarantined.columns == ["id", "amount", "_failed_rules"]


def test_error_reports_first_failed_critical_rule(amounts):
    rules = [
        Rule("soft", "false", 1.0),
        Rule("present", "amount IS NOT NULL", 0.8, critical=True),
        Rule("last", "false", 1.0, critical=True),
    ]
    with pytest.raises(
        CriticalRuleMissed,
        match=r"present has pass rate 75.00%, below its threshold of 80.00%",
    ):
        run_gate(amounts, rules).raise_if_critical()


def test_gate_combines_custom_lookup_and_uniqueness_checks(spark, any_size, amounts):
    limits = Lookup.of(
        create_df(spark, [(1, 1.0), (4, 500.0)], "id int, most double"), "id"
    )
    rules = [
        Rule(
            "custom",
            lambda df: df.withColumn("_quality_passed", col("amount") != -1),
            1.0,
        ),
        Rule("known", LookupCheck(limits), 1.0),
        Rule("within", LookupCheck(limits, "amount <= _listed.most"), 1.0),
        Rule("unique", unique_key("amount"), 1.0),
    ]
    assert physical_plan(flag_rows(amounts, rules)).count("Join ") == 2
    assert collect_sorted_rows(run_gate(amounts, rules).quarantined) == [
        (1, 5.0, "within"),
        (2, -1.0, "custom,known,within"),
        (3, None, "custom,known,within,unique"),
    ]


def test_rejects_invalid_thresholds_and_duplicate_rule_names(amounts):
    with pytest.raises(ValueError, match="from 0 to 1"):
        Rule("percent", "true", 99)
    with pytest.raises(ValueError, match="different names"):
        run_gate(amounts, [Rule("twice", "true", 1.0)] * 2)


def test_rule_table_results_are_independent_of_scan_count_and_match_gate(spark):
    orders_df, rules_df = (
        read_input(spark, data_dir("sf0.001"), name)
        for name in ("bronze_orders", "quality_rules")
    )
    report_df = evaluate_rule_table(orders_df, rules_df)
    assert collect_sorted_rows(
        evaluate_rule_table(orders_df, rules_df, rules_per_scan=5)
    ) == collect_sorted_rows(report_df)
    gate_report_df = run_gate(
        orders_df, build_gate_rules(rules_df, orders_df.schema)
    ).report
    assert collect_sorted_rows(
        gate_report_df, "rule", "passed", "failed_rows"
    ) == collect_sorted_rows(report_df, "rule_name", "passed", "failed_rows")


def test_halted_day_is_recorded_without_blocking_other_days_and_can_be_rerun(
    spark, lake
):
    promotion = daily.DailyPromotion(lake, "orders", PAYMENT_RULES)
    second_day_rows = [
        payment("b", "2025-07-02"),
        payment("c", "2025-07-02", amount=0.0),
    ]
    with pytest.raises(CriticalRuleMissed, match="order_id_not_null"):
        promotion.run(
            create_bronze_df(
                spark, [payment("a"), payment(None, "2025-07-02"), *second_day_rows]
            )
        )
    first_day_summary = (date(2025, 7, 1), 1, "passed", None, 0, 1)
    assert collect_sorted_rows(promotion.summary()) == [
        first_day_summary,
        (date(2025, 7, 2), 3, "halted", "order_id_not_null", 0, 0),
    ]
    for _ in range(2):
        promotion.run(create_bronze_df(spark, second_day_rows))
    assert collect_sorted_rows(promotion.summary()) == [
        first_day_summary,
        (date(2025, 7, 2), 2, "quarantined", "order_amount_positive", 1, 1),
    ]


def test_history_overwrites_results_for_reevaluated_day(spark, lake):
    history = lake.control("history")
    rules = PAYMENT_RULES[1:2]
    for amounts_by_day in ({1: 0.0, 2: 5.0, 4: 0.0}, {2: 0.0, 5: 5.0}):
        rows = [
            payment("a", f"2025-07-0{day}", amount=amount)
            for day, amount in amounts_by_day.items()
        ]
        daily_df = daily.latest_per_day(
            create_bronze_df(spark, rows), ["transaction_id"], ["amount"]
        )
        daily.record_daily_results(history, daily_df, rules)
    streaks = collect_sorted_rows(
        daily.with_miss_streak(history.read()), "ingest_day", "miss_streak"
    )
    assert [(day.day, streak) for day, streak in streaks] == [
        (1, 1),
        (2, 2),
        (4, 3),
        (5, 0),
    ]
