"""Data quality rules configured in a table rather than in code.

A rule table has the columns ``rule_id``, ``rule_name``, ``column_name``, ``check_kind``,
``low_bound``, ``high_bound``, ``allowed_values``, ``threshold`` and ``is_critical``. Each rule compiles
to a SQL condition, so evaluation is a scan that does not shuffle the input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from paystrata.functions.numbers import rounded_share, share
from paystrata.functions.text import quoted, sql_text
from paystrata.quality.rules import Rule
from paystrata.storage.scratch import create_local_df

RULES_PER_SCAN = 250

# Maps each check kind to its supported column type and SQL condition template.
_RULE_TEMPLATES = {
    "not_null": (DataType, "{value} IS NOT NULL"),
    "greater_than": (NumericType, "{value} > {low_bound}"),
    "between": (NumericType, "{value} BETWEEN {low_bound} AND {high_bound}"),
    "one_of": (StringType, "{value} IN ({allowed_values})"),
    "length_between": (
        StringType,
        "length({value}) BETWEEN {low_bound} AND {high_bound}",
    ),
}

_COUNTS_SCHEMA = (
    "rule_id bigint, rule_name string, threshold double, is_critical boolean, is_valid boolean,"
    " passing bigint, total bigint"
)


def _build_rule_condition(rule: Row, schema: StructType) -> str | None:
    """Return the rule's SQL condition, or None if the rule is invalid.

    A rule is invalid if its check kind is unknown, a required parameter is missing, or its column is
    not a business column of a supported type.
    """
    if (
        rule.check_kind not in _RULE_TEMPLATES
        or rule.column_name not in schema.names
        or rule.column_name.startswith("_")
    ):
        return None
    expected_type, template = _RULE_TEMPLATES[rule.check_kind]
    if not isinstance(schema[rule.column_name].dataType, expected_type):
        return None
    if any(
        rule[name] is None and name in template
        for name in ("low_bound", "high_bound", "allowed_values")
    ):
        return None
    allowed_literals = [
        sql_text(value) for value in rule.allowed_values or () if value is not None
    ]
    return template.format(
        value=quoted(rule.column_name),
        low_bound=f"DOUBLE('{rule.low_bound}')",
        high_bound=f"DOUBLE('{rule.high_bound}')",
        allowed_values=", ".join(allowed_literals) or "NULL",
    )


def build_gate_rules(rules_df: DataFrame, schema: StructType) -> list[Rule]:
    """Convert a rule table into quality gate rules for the given schema, ordered by ``rule_id``."""
    return [
        Rule(
            rule.rule_name,
            _build_rule_condition(rule, schema) or "false",
            rule.threshold,
            rule.is_critical,
        )
        for rule in rules_df.orderBy("rule_id").collect()
    ]


def _count_passing(df: DataFrame, rules: list[Row]) -> list[dict]:
    conditions = [_build_rule_condition(rule, df.schema) for rule in rules]
    row_count, *pass_counts = df.selectExpr(
        "count(*)", *[f"count_if({condition or 'false'})" for condition in conditions]
    ).first()
    return [
        {
            **rule.asDict(),
            "is_valid": condition is not None,
            "passing": pass_count,
            "total": row_count,
        }
        for rule, condition, pass_count in zip(rules, conditions, pass_counts)
    ]


def evaluate_rule_table(
    df: DataFrame, rules_df: DataFrame, rules_per_scan: int = RULES_PER_SCAN
) -> DataFrame:
    """Return one result row per configured rule. Null values fail, and an invalid rule fails every row.

    Any number of rules is supported: they are evaluated in batches of ``rules_per_scan``, with one scan per batch.
    """
    rules, counts = rules_df.collect(), []
    for start in range(0, len(rules), rules_per_scan):
        counts += _count_passing(df, rules[start : start + rules_per_scan])
    pass_count = col("passing")
    row_count = col("total")
    return create_local_df(df.sparkSession, counts, _COUNTS_SCHEMA).select(
        "rule_id",
        "rule_name",
        "is_valid",
        rounded_share(pass_count, row_count).alias("pass_rate"),
        "threshold",
        (share(pass_count, row_count) >= col("threshold")).alias("passed"),
        "is_critical",
        (row_count - pass_count).alias("failed_rows"),
    )
