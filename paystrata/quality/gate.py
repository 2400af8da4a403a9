"""The quality gate: evaluate all rules in one pass, then split the rows into clean and quarantined.

A row is quarantined if it fails a rule whose *pass rate is below its threshold*. If a rule meets its
threshold, the rows that fail it are tolerated and stay in the clean output.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
)

from paystrata.functions.numbers import rounded_share, share
from paystrata.functions.text import (
    concat_matching_names,
    quoted,
    sql_text,
    build_struct,
)
from paystrata.operators.joins import lookup_join
from paystrata.quality.rules import LOOKUP_ROW, PASSED, LookupCheck, Lookup, Rule
from paystrata.storage.scratch import create_local_df

log = logging.getLogger(__name__)

FAILED_RULES = "_failed_rules"
REPORT_COLUMNS = ("rule", "pass_rate", "threshold", "passed", "critical", "failed_rows")
_REPORT_SCHEMA = (
    "rule_no int, rule string, pass_rate double, threshold double, passed boolean, critical boolean,"
    " failed_rows bigint, row_count bigint"
)


class CriticalRuleMissed(Exception):
    """Raised when a critical rule's pass rate is below its threshold. ``result`` is the rule's report row."""

    def __init__(self, result: Row):
        super().__init__(result)
        self.result = result

    def __str__(self) -> str:
        result = self.result
        return (
            f"critical rule {result.rule} has pass rate {result.pass_rate:.2%}, below its threshold of "
            f"{result.threshold:.2%} ({result.failed_rows} of {result.row_count} rows fail)"
        )


@contextmanager
def logging_halts() -> Iterator[None]:
    """Log and suppress :class:`CriticalRuleMissed` so that the caller can still report on the halted load."""
    try:
        yield
    except CriticalRuleMissed as error:
        log.error("load halted: %s", error)


def _flag_column_names(rules: Sequence[Rule]) -> list[str]:
    return [f"_passes_{rule_no}" for rule_no in range(len(rules))]


def flag_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add one boolean column per rule indicating whether the row passes it."""
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("the rules of a gate must have different names")
    flagged_df = df
    conditions_by_lookup: dict[Lookup | None, dict[str, Column]] = defaultdict(dict)
    for rule, flag in zip(rules, _flag_column_names(rules)):
        match rule.check:
            case LookupCheck(lookup, condition):
                conditions_by_lookup[lookup][flag] = expr(condition).eqNullSafe(True)
            case str(condition):
                conditions_by_lookup[None][flag] = expr(condition).eqNullSafe(True)
            case Column() as condition:
                conditions_by_lookup[None][flag] = condition.eqNullSafe(True)
            case check_fn:
                flagged_df = (
                    check_fn(flagged_df)
                    .withColumn(flag, col(PASSED).eqNullSafe(True))
                    .drop(PASSED)
                )
    for lookup, flag_exprs in conditions_by_lookup.items():
        if lookup:
            derived_df = lookup.derive(df)
            lookup_df = derived_df.select(
                *map(quoted, lookup.keys),
                build_struct(derived_df.columns).alias(LOOKUP_ROW),
            )
            flagged_df = lookup_join(flagged_df, lookup_df, lookup.keys, sample_from=df)
        flagged_df = flagged_df.withColumns(flag_exprs).drop(LOOKUP_ROW)
    return flagged_df


def passes_all(rules: Sequence[Rule]) -> Column:
    """Return a boolean column that is true when a flagged row passes every rule."""
    return expr(" AND ".join(["true", *_flag_column_names(rules)]))


def build_rule_report(
    flagged_df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Build a report with one row per rule and group, in a single aggregation of batch or streaming flagged rows.

    ``pass_rate`` is rounded to four decimal places, but ``passed`` uses the unrounded rate.
    """
    failure_counts = [
        count_if(~col(flag)).alias(flag) for flag in _flag_column_names(rules)
    ]
    counts_df = flagged_df.groupBy(*group_by).agg(
        count("*").alias("row_count"), *failure_counts
    )
    group_columns = counts_df.columns[: len(group_by)]
    stack_args = ", ".join(
        f"{rule_no}, {sql_text(rule.name)}, {float(rule.threshold)}D, {rule.critical}, {flag}"
        for rule_no, (rule, flag) in enumerate(zip(rules, _flag_column_names(rules)))
    )
    unpivot_expr = f"stack({len(rules)}, {stack_args}) AS (rule_no, rule, threshold, critical, failed_rows)"
    row_count = col("row_count")
    pass_count = row_count - col("failed_rows")
    result_exprs = {
        "pass_rate": rounded_share(pass_count, row_count),
        "passed": share(pass_count, row_count) >= col("threshold"),
    }
    report_df = counts_df.selectExpr(
        *group_columns, "row_count", unpivot_expr
    ).withColumns(result_exprs)
    return report_df.select(*group_columns, "rule_no", *REPORT_COLUMNS, "row_count")


def _with_failed_rules(
    flagged_df: DataFrame, rules: Sequence[Rule], failed_rule_numbers: Column
) -> DataFrame:
    """Replace the flag columns with the names of the rules in the ``failed_rule_numbers`` array that the row fails."""
    flags = _flag_column_names(rules)
    failure_conditions = {
        rule.name: array_contains(failed_rule_numbers, i) & ~col(flags[i])
        for i, rule in enumerate(rules)
    }
    return flagged_df.withColumn(
        FAILED_RULES, concat_matching_names(failure_conditions)
    ).drop(*flags)


def gate_groups(
    flagged_df: DataFrame,
    rules: Sequence[Rule],
    report_df: DataFrame,
    group_by: Sequence[str],
) -> DataFrame:
    """Apply the gate to each group using its results in ``report_df``. ``_failed_rules`` is null for clean rows."""
    failed_rules_df = (
        report_df.filter("NOT passed")
        .groupBy(*group_by)
        .agg(collect_set("rule_no").alias("_missed"))
    )
    return _with_failed_rules(
        lookup_join(flagged_df, failed_rules_df, group_by, null_safe=True),
        rules,
        col("_missed"),
    ).drop("_missed")


@dataclass(frozen=True)
class GateResult:
    """The result of a quality gate run. Every input row is in exactly one of ``clean`` and ``quarantined``.

    Attributes:
        results: The collected report rows, in rule order.
        quarantined: The quarantined rows, with an additional ``_failed_rules`` column.
    """

    results: Sequence[Row]
    report: DataFrame
    clean: DataFrame
    quarantined: DataFrame

    @property
    def passed(self) -> bool:
        return all(result.passed for result in self.results)

    @property
    def critical_miss(self) -> Row | None:
        """The result of the first critical rule that failed, or None."""
        return next(
            (
                result
                for result in self.results
                if result.critical and not result.passed
            ),
            None,
        )

    def raise_if_critical(self) -> None:
        if self.critical_miss:
            raise CriticalRuleMissed(self.critical_miss)

    def describe(self) -> str:
        """Format the report for logging, with one line per rule."""
        return "\n".join(
            f"{'ok' if result.passed else 'MISSED':<6} {result.rule}: {result.failed_rows} of {result.row_count} rows"
            f" fail, {result.pass_rate:.2%} pass, {result.threshold:.2%} needed"
            for result in self.results
        )


def run_gate(df: DataFrame, rules: Sequence[Rule]) -> GateResult:
    """Evaluate all rules in a single Spark job and split the rows into clean and quarantined.

    A critical rule failure does not raise here, so that the caller can record the report first.
    """
    flagged_df = flag_rows(df, rules)
    results = sorted(build_rule_report(flagged_df, rules).collect()) if rules else []
    failed_rule_numbers = lit(
        [result.rule_no for result in results if not result.passed]
    ).cast("array<int>")
    gated_df = _with_failed_rules(flagged_df, rules, failed_rule_numbers)
    return GateResult(
        results,
        report=create_local_df(
            df.sparkSession, [result.asDict() for result in results], _REPORT_SCHEMA
        ),
        clean=gated_df.filter(isnull(FAILED_RULES)).drop(FAILED_RULES),
        quarantined=gated_df.filter(isnotnull(FAILED_RULES)),
    )
