"""Parse line-delimited JSON against a schema, rescuing any data that does not match it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    exists,
    expr,
    from_json,
    is_variant_null,
    json_object_keys,
    lit,
    map_entries,
    size,
    struct,
    trim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from paystrata.functions.casts import finite_or_null
from paystrata.functions.json import (
    Dialect,
    json_keys,
    json_type,
    json_members_with_text,
    build_json_object,
    deduplicate_json_members,
    parse_json_value,
)
from paystrata.functions.text import quoted, sql_text
from paystrata.records import CORRUPT_RECORD, RESCUED_DATA
from paystrata.sources.reading import string_schema, has_time_format, parse_field


def parse_json_lines(
    lines: DataFrame, text: str, schema: StructType, dialect: Dialect = None
) -> DataFrame:
    """Parse each line in the column ``text`` into a row, skipping lines that are empty or only spaces.

    The result contains the fields of ``schema``, the two error columns below, and the other columns
    of ``lines``. Key matching is case-sensitive. String fields accept any value as text; other fields
    require the matching JSON type, so ``"7"`` is not coerced to a number. Structs and arrays keep the
    values that match, but any nested mismatch, including an unknown key, counts as a type mismatch.

    - ``_corrupt_record`` holds the raw line if it is not a JSON object or has a type mismatch.
    - ``_rescued_data`` holds the raw line if it is not a JSON object. Otherwise it holds a JSON
      object of the mismatched and unknown fields, if there are any.
    """
    passthrough_cols = [quoted(name) for name in lines.columns if name != text]
    cast_types = {
        field.name: field.dataType
        for field in schema
        if not isinstance(field.dataType, StringType)
    }
    raw_schema = StructType(
        [
            StructField(name, VariantType() if name in cast_types else StringType())
            for name in schema.names
        ]
    )
    known_keys = expr(f"array({', '.join(map(sql_text, schema.names))})")
    parsed_df = lines.filter(trim(text) != "").select(
        *passthrough_cols,
        text,
        parse_json_value(text, raw_schema, dialect).alias("_sent"),
        array_except(
            json_keys(text, dialect) if dialect else json_object_keys(text), known_keys
        ).alias("_unknown"),
    )

    raw_record = col("_sent")
    nested_fields = [
        name
        for name, dtype in cast_types.items()
        if isinstance(dtype, (StructType, ArrayType))
    ]
    # Parse nested values from their text, since a variant would serialize 7.0 as 7 and reorder keys.
    nested_json = parse_json_value(text, string_schema(nested_fields), dialect)
    values = {
        name: _cast_variant(raw_record[name], dtype)
        for name, dtype in cast_types.items()
    }
    values |= {
        name: from_json(nested_json[name], cast_types[name]) for name in nested_fields
    }
    formatted_types = {
        name: dtype
        for name, dtype in cast_types.items()
        if has_time_format(dtype, dialect)
    }
    values |= {
        name: parse_field(raw_record[name].try_cast("string"), dtype, dialect)
        for name, dtype in formatted_types.items()
    }
    parsed_df = parsed_df.withColumn(
        "_typed", struct(*[value.alias(name) for name, value in values.items()])
    )
    mismatched_keys = [
        when(_is_type_mismatch(raw_record[name], dtype, col("_typed")[name]), name)
        for name, dtype in cast_types.items()
    ]
    rescued_keys = concat("_unknown", array(*mismatched_keys))
    is_corrupt = raw_record.isNull() | coalesce(*mismatched_keys, lit(None)).isNotNull()
    # Reparse only the few lines with mismatched or unknown fields, to recover their original values.
    needs_rescue = raw_record.isNotNull() & (is_corrupt | (size("_unknown") > 0))
    parsed_df = parsed_df.withColumns(
        {
            "_misfits": rescued_keys,
            "_members": when(
                needs_rescue, json_members_with_text(lines, text, dialect)
            ),
            CORRUPT_RECORD: when(is_corrupt, col(text)),
        }
    )

    rescued_members = F.filter(
        deduplicate_json_members("_members"),
        lambda member: array_contains("_misfits", member["key"]),
    )
    rescued_data = when(raw_record.isNull(), col(text)).otherwise(
        build_json_object(rescued_members)
    )
    field_exprs = [
        f"{'_typed' if name in cast_types else '_sent'}.{quoted(name)}"
        for name in schema.names
    ]
    return parsed_df.withColumn(RESCUED_DATA, rescued_data).selectExpr(
        *field_exprs, CORRUPT_RECORD, RESCUED_DATA, *passthrough_cols
    )


def _is_type_mismatch(
    value: Column, target_type: DataType, cast_value: Column | None = None
) -> Column:
    """Check whether a variant is incompatible with ``target_type``. Pass ``cast_value`` to reuse an existing cast."""
    if isinstance(target_type, ArrayType):
        elements = value.try_cast("array<variant>")
        is_mismatch = elements.isNull() | exists(
            elements,
            lambda element: _is_type_mismatch(element, target_type.elementType),
        )
    elif isinstance(target_type, StructType):

        def is_member_mismatch(member: Column) -> Column:
            field_checks = (
                when(
                    member["key"] == field.name,
                    _is_type_mismatch(member["value"], field.dataType),
                )
                for field in target_type
            )
            return coalesce(*field_checks, lit(True))

        members = map_entries(value.try_cast("map<string, variant>"))
        is_mismatch = members.isNull() | exists(members, is_member_mismatch)
    elif isinstance(target_type, StringType):
        return lit(False)
    else:
        is_mismatch = (
            _cast_variant(value, target_type) if cast_value is None else cast_value
        ).isNull()
    return value.isNotNull() & is_mismatch & ~is_variant_null(value)


def _cast_variant(value: Column, target_type: DataType) -> Column:
    """Cast a variant to ``target_type``. Return null if it has the wrong JSON type or is out of range."""
    cast_value = value.try_cast(target_type)
    if isinstance(target_type, IntegralType):
        return when(json_type(value) == "bigint", cast_value)
    if isinstance(target_type, FractionalType):
        return when(
            json_type(value).isin("bigint", "double"), finite_or_null(cast_value)
        )
    if isinstance(target_type, BooleanType):
        return when(json_type(value) == "boolean", cast_value)
    return cast_value
