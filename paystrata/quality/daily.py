"""The gate applied to each ingest day on its own. All days are handled together, not one job per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    last,
    lit,
    nullif,
    row_number,
    sort_array,
    when,
)

from paystrata.functions.text import is_one_of, build_struct
from paystrata.functions.times import ingest_day
from paystrata.operators.dedup import keep_latest
from paystrata.operators.layout import replace_where
from paystrata.quality.gate import (
    FAILED_RULES,
    CriticalRuleMissed,
    flag_rows,
    gate_groups,
    passes_all,
    build_rule_report,
)
from paystrata.quality.rules import Rule
from paystrata.records import ARRIVAL_ORDER, RESCUED_DATA
from paystrata.storage.lakehouse import Lakehouse
from paystrata.storage.scratch import create_local_df, materialize
from paystrata.storage.table import Table

DAY = "ingest_day"


def latest_per_day(
    bronze: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """``columns`` of each key's last unrescued row of each ingest day."""
    rows = bronze.filter(isnull(RESCUED_DATA)).select("*", ingest_day())
    return keep_latest(
        rows, [DAY, *keys], ARRIVAL_ORDER, columns=[DAY, *keys, *columns]
    )


def _collect_report(report: DataFrame) -> tuple[list[Row], DataFrame]:
    """A report's one row per day and rule, and the same rows as a DataFrame that costs nothing to read again."""
    results = report.collect()
    return results, create_local_df(
        report.sparkSession, [result.asDict() for result in results], report.schema
    )


class DailyPromotion:
    """Promotes the days of a raw table that pass the gate. A halted day does not hold back the others.

    A day that is gated again replaces its earlier results and rows.
    """

    def __init__(self, lake: Lakehouse, entity: str, rules: Sequence[Rule]):
        self.rules = rules
        self.results = lake.control(f"{entity}_daily_gate")
        self.promoted = lake.silver(f"{entity}_promoted")
        self.quarantine = lake.silver(f"{entity}_daily_quarantine")

    def run(self, bronze: DataFrame) -> None:
        """Record each day's results, write the days that may pass, then raise for the first that may not.

        Raises:
            CriticalRuleMissed: After everything else has been written.
        """
        flagged = flag_rows(bronze.select("*", ingest_day()), self.rules)
        day = Window.partitionBy(DAY)
        halted_at = F.min(expr("IF(critical AND NOT passed, rule_no, NULL)")).over(day)
        # A critical miss ends a day's evaluation, so the rules after it have no result.
        report = build_rule_report(flagged, self.rules, [DAY]).withColumn(
            "halted_at", halted_at
        )
        results, report = _collect_report(
            report.filter("halted_at IS NULL OR rule_no <= halted_at")
        )
        halts = {
            result[DAY]: result
            for result in results
            if result.rule_no == result.halted_at
        }
        on_these_days = is_one_of(DAY, {result[DAY] for result in results})
        replace_where(self.results, on_these_days, report)

        passing = gate_groups(
            flagged.filter(~is_one_of(DAY, halts)), self.rules, report, [DAY]
        )
        replace_where(
            self.quarantine, on_these_days, passing.filter(isnotnull(FAILED_RULES))
        )
        replace_where(
            self.promoted,
            on_these_days,
            passing.filter(isnull(FAILED_RULES)).drop(FAILED_RULES),
        )

        if halts:
            error = CriticalRuleMissed(halts[min(halts)])
            error.add_note(f"on ingest day {min(halts)}")
            raise error

    def summary(self) -> DataFrame:
        """Per gated day, from the stored tables: its outcome, missed rules, and where its rows went."""
        missed = sort_array(
            collect_list(when(~col("passed"), build_struct(["rule_no", "rule"])))
        )["rule"]
        outcome = "IF(count(halted_at) > 0, 'halted', IF(every(passed), 'passed', 'quarantined'))"
        days = (
            self.results.read()
            .groupBy(DAY)
            .agg(
                F.max("row_count").alias("row_count"),
                expr(outcome).alias("outcome"),
                nullif(array_join(missed, ","), lit("")).alias("missed_rules"),
            )
        )
        for name, table in (
            ("quarantined_rows", self.quarantine),
            ("promoted_rows", self.promoted),
        ):
            days = days.join(
                table.read().groupBy(DAY).agg(count("*").alias(name)), DAY, "left"
            ).fillna(0, name)
        return days


def record_daily_results(
    history: Table, daily_rows: DataFrame, rules: Sequence[Rule]
) -> None:
    """Add each ``ingest_day``'s rule results to the history, replacing any earlier results of that day."""
    results, report = _collect_report(
        build_rule_report(flag_rows(daily_rows, rules), rules, [DAY])
    )
    replace_where(history, is_one_of(DAY, {result[DAY] for result in results}), report)


def with_miss_streak(history: DataFrame) -> DataFrame:
    """Add ``miss_streak``: for how many reported days in a row, up to this one, the rule has been missed."""
    days = Window.partitionBy("rule").orderBy(DAY)
    last_pass = F.max(when(col("passed"), col("_day_no")).otherwise(0)).over(days)
    numbered = history.withColumn("_day_no", row_number().over(days))
    return numbered.withColumn("miss_streak", col("_day_no") - last_pass).drop(
        "_day_no"
    )


def quarantine_releases(
    daily_rows: DataFrame, rules: Sequence[Rule], key: str = "transaction_id"
) -> DataFrame:
    """Each payment that its day's gate quarantined, and the first later day on which it passes every rule.

    ``daily_rows`` has one row per key and day, so a key's window is no longer than the calendar.
    """
    flagged = materialize(flag_rows(daily_rows, rules))
    _, report = _collect_report(build_rule_report(flagged, rules, [DAY]))
    gated = gate_groups(
        flagged.withColumn("_sound", passes_all(rules)), rules, report, [DAY]
    )
    # Going backwards in time, the last sound row seen is the next one to come.
    later_days = (
        Window.partitionBy(key)
        .orderBy(desc(DAY))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    release = last(
        when(col("_sound"), build_struct([DAY, "amount"])), ignorenulls=True
    ).over(later_days)
    return (
        gated.withColumn("release", release)
        .filter(isnotnull(FAILED_RULES))
        .selectExpr(
            key,
            f"{DAY} AS quarantined_day",
            "amount",
            f"release.{DAY} AS released_day",
            "release.amount AS released_amount",
            f"datediff(release.{DAY}, {DAY}) AS days_held",
        )
    )
