"""Strict JSON parsing on top of ``from_json``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    map_values,
    octet_length,
    repeat,
    replace,
    schema_of_variant,
    substring,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from paystrata.functions.text import to_column
from paystrata.session import ALLOW_DUPLICATE_KEYS_SETTING

# Spark JSON parser options, such as ``allowComments``. By default, only standard JSON is accepted.
Dialect = Mapping[str, str] | None

_STRICT_JSON_OPTIONS = {"allowsinglequotes": "false", "allownonnumericnumbers": "false"}
_STRING_MAP_TYPE = MapType(StringType(), StringType())


def parse_json_value(
    text: Column | str, target_type: DataType, dialect: Dialect = None
) -> Column:
    """Parse text as exactly one standard JSON value of ``target_type``, returning null otherwise.

    ``from_json`` stops after the first value and ignores trailing content. To detect it, the text is parsed
    as the first element of a null-padded array, where trailing content causes a syntax error or changes
    the length. Text that could close the array itself is padded with more nulls than it has commas.
    """
    text = to_column(text)
    comma_count = octet_length(text) - octet_length(replace(text, lit(",")))
    null_count = when(text.contains("]"), comma_count + 1).otherwise(1)
    padded = concat(lit("["), text, repeat(lit(",null"), null_count), lit("]"))
    options = _STRICT_JSON_OPTIONS | {
        name.lower(): value for name, value in (dialect or {}).items()
    }
    elements = from_json(padded, ArrayType(target_type), options)
    return transform(
        array(elements),
        lambda parsed: when(F.size(parsed) == null_count + 1, get(parsed, 0)),
    )[0]


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one JSON object."""
    return parse_json_value(text, StructType()).isNotNull()


def json_keys(text: Column | str, dialect: Dialect = None) -> Column:
    """Return the distinct top-level keys, or null if the text is not exactly one JSON object."""
    return array_distinct(map_keys(parse_json_value(text, _STRING_MAP_TYPE, dialect)))


def json_members(df: DataFrame, column: str, dialect: Dialect = None) -> Column:
    """Return the members of the JSON object in ``column`` as (key, value) structs, or null if it is not an object.

    Member order and duplicate keys are preserved. Values are variants, which distinguish ``7`` from
    ``"7"``. Variants reject nested objects with duplicate keys unless a session setting allows them, and there
    is no per-call option. This function enables that setting, which must stay enabled while the result is used.
    """
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    return map_entries(
        parse_json_value(column, MapType(StringType(), VariantType()), dialect)
    )


def json_members_with_text(
    df: DataFrame, column: str, dialect: Dialect = None
) -> Column:
    """Like :func:`json_members`, but also include each value as ``text``, since a variant renders 7.0 as 7."""
    texts = map_values(parse_json_value(column, _STRING_MAP_TYPE, dialect))
    return zip_with(
        json_members(df, column, dialect),
        texts,
        lambda member, text: member.withField("text", text),
    )


def build_json_object(members: Column) -> Column:
    """Serialize members from :func:`json_members_with_text` as a JSON object."""

    def serialize_member(member: Column) -> Column:
        value = when(
            json_type(member["value"]) == "string", to_json(member["value"])
        ).otherwise(member["text"])
        return concat(
            to_json(member["key"].cast("variant")),
            lit(":"),
            coalesce(value, lit("null")),
        )

    return concat(
        lit("{"), array_join(transform(members, serialize_member), ","), lit("}")
    )


def deduplicate_json_members(members: Column | str) -> Column:
    """Deduplicate object members by key, keeping the last occurrence as is conventional for JSON."""
    members = to_column(members)
    keys = members["key"]
    size = F.size(members)
    deduplicated = F.filter(
        members,
        lambda member, i: ~array_contains(F.slice(keys, i + 2, size), member["key"]),
    )
    return when(F.size(array_distinct(keys)) == size, members).otherwise(deduplicated)


def json_type(value: Column) -> Column:
    """Return a variant's type name (bigint, double, boolean, struct, array or string), or null for a JSON null."""
    type_names = expr(
        "map('BIG', 'bigint', 'DEC', 'double', 'DOU', 'double', 'BOO', 'boolean',"
        " 'OBJ', 'struct', 'ARR', 'array', 'STR', 'string')"
    )
    return type_names[substring(schema_of_variant(value), 1, 3)]
