"""Data quality plans for payments and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystrata.operators.dedup import keep_latest
from paystrata.operators.trimming import trim_outliers
from paystrata.plans.inputs import read_input
from paystrata.plans.silver import get_new_bronze_rows
from paystrata.quality import daily
from paystrata.quality.configured import evaluate_rule_table
from paystrata.quality.double_charges import find_double_charges
from paystrata.quality.drift import distribution_drift
from paystrata.quality.gate import (
    FAILED_RULES,
    REPORT_COLUMNS,
    flag_rows,
    logging_halts,
    build_rule_report,
    run_gate,
)
from paystrata.quality.rules import AMOUNT_RULES, PAYMENT_RULES, order_line_rules
from paystrata.records import ARRIVAL_ORDER, PAYMENT_FIELDS, PAYMENT_KEY, SOURCE_FILE
from paystrata.silver.refine import filter_schema_valid_rows
from paystrata.storage.lakehouse import Lakehouse
from paystrata.storage.scratch import cached


def _read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bronze_orders")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the payment rules on deduplicated bronze and append the results to a report table."""
    valid_df = filter_schema_valid_rows(_read_bronze(spark, data_dir))
    deduped_df = keep_latest(
        valid_df, PAYMENT_KEY, ARRIVAL_ORDER, columns=[*PAYMENT_KEY, "amount"]
    )
    report_table = Lakehouse.scratch(spark).control("orders_quality")
    report_table.append(
        build_rule_report(flag_rows(deduped_df, PAYMENT_RULES), PAYMENT_RULES)
    )
    return report_table.read().select(*REPORT_COLUMNS)


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split deduplicated bronze into clean and quarantine tables; return quarantined rows with their failed rules."""
    lake = Lakehouse.scratch(spark)
    with cached(
        keep_latest(
            filter_schema_valid_rows(_read_bronze(spark, data_dir)),
            PAYMENT_KEY,
            ARRIVAL_ORDER,
        )
    ) as deduped_df:
        gate_result = run_gate(deduped_df, PAYMENT_RULES)
        lake.silver("orders_clean").overwrite(gate_result.clean)
        lake.silver("orders_quarantine").overwrite(gate_result.quarantined)
    return (
        lake.silver("orders_quarantine")
        .read()
        .select(*PAYMENT_FIELDS, SOURCE_FILE, FAILED_RULES)
    )


def quality_critical_halt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each day's raw load. A critical rule failure halts that day; other rule failures quarantine rows."""
    promotion = daily.DailyPromotion(Lakehouse.scratch(spark), "orders", PAYMENT_RULES)
    with logging_halts():
        promotion.run(_read_bronze(spark, data_dir))
    return promotion.summary()


def quality_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily rule results to a history table and return them with each rule's consecutive failure count."""
    history_table = Lakehouse.scratch(spark).control("orders_quality_history")
    daily_df = daily.latest_per_day(
        _read_bronze(spark, data_dir), PAYMENT_KEY, ["amount"]
    )
    daily.record_daily_results(history_table, daily_df, PAYMENT_RULES)
    streaks_df = daily.with_miss_streak(history_table.read())
    return streaks_df.select(
        "ingest_day",
        "rule",
        "row_count",
        "failed_rows",
        "pass_rate",
        "passed",
        "miss_streak",
    )


def quality_quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each quarantined payment until a valid version arrives. Unreleased payments have a null release day."""
    keyed_df = _read_bronze(spark, data_dir).dropna(subset=PAYMENT_KEY)
    return daily.quarantine_releases(
        daily.latest_per_day(keyed_df, PAYMENT_KEY, ["amount"]), AMOUNT_RULES
    )


def quality_configured_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules in the ``quality_rules`` table on schema-valid bronze payments."""
    return evaluate_rule_table(
        filter_schema_valid_rows(_read_bronze(spark, data_dir)),
        read_input(spark, data_dir, "quality_rules"),
    )


def quality_cross_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check order lines for unique keys, known products, consistent orders and amounts within list price."""
    rules = order_line_rules(read_input(spark, data_dir, "products"))
    return run_gate(
        read_input(spark, data_dir, "silver_order_lines"), rules
    ).report.select(*REPORT_COLUMNS)


def quality_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each categorical column's distribution drift between silver and the new bronze rows."""
    silver = read_input(spark, data_dir, "silver_orders")
    return distribution_drift(
        silver, get_new_bronze_rows(_read_bronze(spark, data_dir), silver)
    )


def quality_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that duplicate the previous payment under a new transaction ID within two minutes."""
    return find_double_charges(read_input(spark, data_dir, "silver_orders"))


def quality_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive range rule bounds per category by iteratively trimming amounts beyond four standard deviations."""
    payments_df = read_input(spark, data_dir, "silver_orders")
    # A half-cent tolerance prevents rounding errors from trimming a group of identical amounts.
    limits_df = trim_outliers(
        payments_df, "category", "amount", deviations=4, slack=0.005
    )
    return limits_df.withColumnsRenamed(
        {"mean": "mean_amount", "low": "low_limit", "high": "high_limit"}
    )
