"""Data quality rule types and the built-in rules for payments and order lines."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct

from paystrata.functions.text import quoted, build_struct
from paystrata.operators.sizes import materialize_for_stats
from paystrata.records import MAX_AMOUNT, ORDER_LINE_KEY

PASSED = "_quality_passed"
LOOKUP_ROW = "_listed"


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table for a check. ``derive`` builds it from the gate's input, with one row per join key (``keys``)."""

    keys: Sequence[str]
    derive: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(cls, lookup_df: DataFrame, *keys: str) -> Lookup:
        """Create a lookup from an existing DataFrame, such as a dimension table."""
        return cls(keys, lambda _: lookup_df)


class LookupCheck(NamedTuple):
    """A SQL condition on a row and its matching lookup row, exposed as the ``_listed`` struct (null if unmatched).

    The gate joins each lookup once, regardless of how many checks use it.
    """

    listing: Lookup
    condition: str = f"{LOOKUP_ROW} IS NOT NULL"


@dataclass(frozen=True, eq=False)
class Rule:
    """A named data quality check with a minimum pass rate.

    Attributes:
        check: A row-level condition, as SQL or a Column; a :class:`LookupCheck`; or any function that
            returns its input with the boolean column ``_quality_passed`` added. Null counts as a failure.
        threshold: The minimum pass rate, from 0 to 1. Below it the rule fails (reported as *missed*).
        critical: Whether a rule failure halts the load. Non-critical failures only quarantine the failing rows.
    """

    name: str
    check: str | Column | LookupCheck | Callable[[DataFrame], DataFrame]
    threshold: float
    critical: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.threshold <= 1:
            raise ValueError(
                f"the threshold of {self.name} must lie from 0 to 1, not at {self.threshold}"
            )


# Payment rule names are kept for compatibility with existing reports. Despite their names, the first
# rule checks the transaction ID and the third checks the amount range.
PAYMENT_RULES = (
    Rule("order_id_not_null", "transaction_id IS NOT NULL", 1.0, critical=True),
    Rule("order_amount_positive", "amount > 0", 0.99),
    Rule("valid_order_date", f"amount BETWEEN 0 AND {MAX_AMOUNT}", 0.995),
)
AMOUNT_RULES = PAYMENT_RULES[1:]


def _group_check(keys: Sequence[str], is_violation: Column) -> LookupCheck:
    """Build a check that a row's keys are non-null and the ``is_violation`` aggregate is false for its group.

    Only the violating groups are joined back. There are usually few enough to broadcast.
    """
    keys_not_null = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)

    def find_violating_groups(df: DataFrame) -> DataFrame:
        return materialize_for_stats(
            df.filter(keys_not_null)
            .groupBy(*map(quoted, keys))
            .agg(is_violation.alias("_offends"))
            .filter("_offends")
        )

    return LookupCheck(
        Lookup(keys, find_violating_groups), f"{keys_not_null} AND {LOOKUP_ROW} IS NULL"
    )


def unique_key(*keys: str) -> LookupCheck:
    """Build a check that a row's key is non-null and unique. All rows that share a key fail."""
    return _group_check(keys, count("*") > 1)


def consistent_within(key: str, *columns: str) -> LookupCheck:
    """Build a check that ``key`` is non-null and all rows with that key have the same values in ``columns``."""
    return _group_check([key], count_distinct(build_struct(columns)) > 1)


def order_line_rules(products_df: DataFrame) -> tuple[Rule, ...]:
    """Return the order line rules, all of which are cross-row checks or product table lookups."""
    price_lookup = Lookup.of(
        products_df.select("product_id", "list_price"), "product_id"
    )
    within_list_price = (
        f"abs(total_amount) <= abs(DOUBLE(quantity)) * {LOOKUP_ROW}.list_price + 0.005D"
    )
    return (
        Rule("key_unique", unique_key(*ORDER_LINE_KEY), 1.0),
        Rule("product_known", LookupCheck(price_lookup), 0.99),
        Rule(
            "order_consistent",
            consistent_within("order_id", "order_date", "region"),
            0.99,
        ),
        Rule("amount_within_list", LookupCheck(price_lookup, within_list_price), 0.95),
    )
