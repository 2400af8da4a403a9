"""Report on bronze's ``_rescued_data``, repair rows from it, or promote its keys to columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    get,
    isnull,
    lit,
    schema_of_variant,
    size,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType

from paystrata.functions.casts import cast_if_matches, finite_or_null, parse_text
from paystrata.functions.json import (
    json_keys,
    json_type,
    json_members,
    deduplicate_json_members,
)
from paystrata.functions.text import ascii_lower
from paystrata.functions.times import ingest_day
from paystrata.operators.joins import lookup_join
from paystrata.operators.sizes import materialize_for_stats
from paystrata.records import RESCUED_DATA, business_columns

REPAIRED_FIELDS = ("transaction_id", "user_id", "amount", "category", "status")

# Repairs accept only plain numeric formats: parsing "44,53" or "$26.00" would require guessing.
_PLAIN_INTEGER = r"\A-?\d+\z"
_PLAIN_DECIMAL = r"\A-?\d+(?:\.\d+)?\z"


def build_rescued_key_report(bronze: DataFrame) -> DataFrame:
    """Report the rescue reason, row count and share of daily rows for each ingest day and rescued key.

    The reason is ``mistyped`` for an exact field name match, ``wrong_case`` for a case-insensitive match,
    ``unknown`` for other keys, and ``unreadable`` (with a null key) for text that is not a JSON object.
    """
    fields = business_columns(bronze)
    keys = coalesce(json_keys(RESCUED_DATA), array(lit(None)))
    key_counts = (
        bronze.filter(col(RESCUED_DATA).isNotNull())
        .select(ingest_day(), explode(keys).alias("rescued_key"))
        .groupBy("ingest_day", "rescued_key")
        .agg(count("*").alias("row_count"))
    )
    daily_counts = bronze.groupBy(ingest_day()).agg(count("*").alias("day_rows"))
    key = col("rescued_key")
    reason = (
        when(key.isNull(), "unreadable")
        .when(key.isin(fields), "mistyped")
        .when(ascii_lower(key).isin([name.lower() for name in fields]), "wrong_case")
        .otherwise("unknown")
    )
    return lookup_join(
        key_counts, materialize_for_stats(daily_counts), ["ingest_day"]
    ).select(
        "ingest_day",
        key,
        reason.alias("reason"),
        "row_count",
        expr("row_count / day_rows AS share_of_day"),
    )


def repair_rescued(
    bronze: DataFrame, fields: Sequence[str] = REPAIRED_FIELDS
) -> DataFrame:
    """Return the rescued rows with nulls in ``fields`` filled from the first matching rescued key.

    Key matching ignores ASCII case, and numbers may be quoted and padded. ``outcome`` is ``repaired``,
    ``unchanged``, or ``unreadable`` if the rescued data is not a JSON object.
    """
    rescued_df = (
        bronze.filter(col(RESCUED_DATA).isNotNull())
        .withColumn("_members", json_members(bronze, RESCUED_DATA))
        .withColumn(
            "_names", transform(col("_members")["key"], lambda key: ascii_lower(key))
        )
    )
    matches = {
        name: get("_members", (array_position("_names", name.lower()) - 1).cast("int"))
        for name in fields
    }
    raw_df = rescued_df.withColumn(
        "_sent",
        struct(*[member["value"].alias(name) for name, member in matches.items()]),
    )
    values = [
        _parse_rescued_value(col("_sent")[name], bronze.schema[name].dataType).alias(
            name
        )
        for name in fields
    ]
    parsed = col("_found")
    is_repaired = reduce(
        or_, [col(name).isNull() & parsed[name].isNotNull() for name in fields]
    )
    outcome = (
        when(isnull("_members"), "unreadable")
        .when(is_repaired, "repaired")
        .otherwise("unchanged")
    )
    return (
        raw_df.withColumn("_found", struct(*values))
        .withColumns(
            {
                "outcome": outcome,
                **{name: coalesce(name, parsed[name]) for name in fields},
            }
        )
        .select(*bronze.columns, "outcome")
    )


def _parse_rescued_value(value: Column, target_type: DataType) -> Column:
    value_type = json_type(value)
    text = value.try_cast("string")
    if isinstance(target_type, IntegralType):
        return when(
            value_type.isin("bigint", "string"),
            cast_if_matches(trim(text), _PLAIN_INTEGER, target_type),
        )
    if isinstance(target_type, FractionalType):
        # A variant stores a number as a double only if it was written in scientific notation.
        is_plain = schema_of_variant(value) != "DOUBLE"
        return when(
            is_plain,
            finite_or_null(cast_if_matches(trim(text), _PLAIN_DECIMAL, target_type)),
        )
    return when(value_type == "string", parse_text(text, target_type))


def prepare_replay_rows(repairs: DataFrame) -> DataFrame:
    """Prepare repaired rows for replay into silver, keeping the original rescued data in ``_repaired_from``.

    A row stays rescued, and is excluded from silver, if a field is still null although the source supplied
    a value. Merging it would overwrite that field with null. Unknown keys do not block replay.
    """
    repaired = repairs.filter(col("outcome") == "repaired").drop("outcome")
    null_fields = array_compact(
        array(
            *(when(isnull(name), name.lower()) for name in business_columns(repaired))
        )
    )
    still_missing = exists(
        json_members(repaired, RESCUED_DATA),
        lambda member: array_contains(null_fields, ascii_lower(member["key"]))
        & json_type(member["value"]).isNotNull(),
    )
    return repaired.withColumns(
        {
            "_repaired_from": col(RESCUED_DATA),
            RESCUED_DATA: when(still_missing, col(RESCUED_DATA)),
        }
    )


def promote_rescued_key(bronze: DataFrame, key: str) -> DataFrame:
    """Promote a rescued key to a string column and clear the rescued data, in rows with no other rescued keys."""
    members_df = bronze.withColumn("_members", json_members(bronze, RESCUED_DATA))
    members_df = members_df.withColumn("_members", deduplicate_json_members("_members"))
    sole_member = when(size("_members") == 1, get("_members", 0))
    can_promote = (sole_member["key"] == key) & (
        coalesce(json_type(sole_member["value"]), lit("string")) == "string"
    )
    return members_df.withColumns(
        {
            key: when(can_promote, sole_member["value"].try_cast("string")),
            RESCUED_DATA: when(can_promote, None).otherwise(col(RESCUED_DATA)),
        }
    ).drop("_members")
