"""Infer source schemas, persist them between runs, and select which fields become table columns."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    schema_of_variant_agg,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from paystrata.functions.casts import DECIMAL_PATTERN, INTEGER_PATTERN, cast_if_matches
from paystrata.session import CASE_SENSITIVE_SETTINGS, session_settings
from paystrata.storage.files import Journal
from paystrata.storage.lakehouse import Lakehouse

# Patterns for keys that may become columns. A leading underscore is reserved for metadata.
PLAIN_NAME = r"[A-Za-z][A-Za-z0-9_]*"
LOWER_CASE_NAME = r"[a-z][a-z0-9_]*"

# For formats that cannot rescue a field: allow any name except the library's reserved column names.
ANY_NAME = r"(?is)(?!_(bronze_.*|silver_.*|corrupt_record|rescued_data|landed_file|metadata|period|write)\Z).+"

MAX_FIELDS = 100_000

_SCALAR_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}


def infer_text_type(text: Column) -> Column:
    """Infer the type name of a string value. Digits with a leading zero are treated as codes and stay strings."""
    return (
        when(text.rlike(r"\A[+-]?0\d"), "string")
        .when(cast_if_matches(text, INTEGER_PATTERN, "bigint").isNotNull(), "bigint")
        .when(text.rlike(DECIMAL_PATTERN), "double")
        .when(text.isin("true", "false"), "boolean")
        .when(text.isNotNull(), "string")
    )


def infer_fields(values_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Infer a common ``data_type`` per ``field_name``, and count its occurrences and non-null values.

    ``values_df`` must have ``field_name`` and ``kind`` columns. All values are scanned, without sampling.
    Integers mixed with other numbers widen to double; other mixed types and all-null fields fall back to
    string. If ``values_df`` has objects and arrays in the variant column ``_nested``, ``shape`` holds their
    merged schema. ``extra_aggs`` are additional aggregates to compute per field.
    """
    type_names = ("bigint", "double", "boolean", "struct", "array")
    non_null_count = count("kind")
    data_type = when(non_null_count == 0, "string")
    for type_name in type_names:
        is_compatible = (
            col("kind").isin("bigint", "double")
            if type_name == "double"
            else col("kind") == type_name
        )
        data_type = data_type.when(count_if(is_compatible) == non_null_count, type_name)
    return values_df.groupBy("field_name").agg(
        data_type.otherwise("string").alias("data_type"),
        count("*").alias("present_lines"),
        non_null_count.alias("filled_lines"),
        *extra_aggs,
        *(
            [schema_of_variant_agg("_nested").alias("shape")]
            if "_nested" in values_df.columns
            else []
        ),
    )


def build_schema(fields_df: DataFrame, infer_types: bool = True) -> StructType:
    """Build a schema from :func:`infer_fields` output, most frequent field first. All-null fields are inferred as void.

    Raises ``ValueError`` if :data:`MAX_FIELDS` is exceeded, which indicates that data values are being used as keys.
    """
    with session_settings(fields_df.sparkSession, CASE_SENSITIVE_SETTINGS):
        field_rows = fields_df.orderBy(desc("present_lines"), "field_name").take(
            MAX_FIELDS + 1
        )
    if len(field_rows) > MAX_FIELDS:
        raise ValueError(
            f"the records have more than {MAX_FIELDS} different keys; give the zone a schema"
        )

    def resolve_data_type(row) -> DataType:
        if not row.filled_lines:
            return NullType()
        if row.data_type in _SCALAR_TYPES:
            return _SCALAR_TYPES[row.data_type]
        return _json_type(
            DataType.fromDDL(
                re.sub(
                    r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", row.shape
                )
            )
        )

    return StructType(
        [
            StructField(
                row.field_name, resolve_data_type(row) if infer_types else StringType()
            )
            for row in field_rows
        ]
    )


def _json_type(data_type: DataType) -> DataType:
    """Normalize a variant schema to the types used by :func:`infer_fields`."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(field.name, _json_type(field.dataType)) for field in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_json_type(data_type.elementType))
    if isinstance(data_type, FractionalType):
        return DoubleType()
    return (
        data_type
        if isinstance(data_type, (IntegralType, BooleanType, NullType))
        else StringType()
    )


def common_type(one: DataType, other: DataType) -> DataType:
    """Merge two inferred types into the type that inference over their combined values would produce."""
    if one == other or NullType() in (one, other):
        return other if one == NullType() else one
    if isinstance(one, StructType) and isinstance(other, StructType):
        field_types = {}
        for field in (*one, *other):
            field_types[field.name] = common_type(
                field_types.get(field.name, NullType()), field.dataType
            )
        return StructType(
            [StructField(name, data_type) for name, data_type in field_types.items()]
        )
    if isinstance(one, ArrayType) and isinstance(other, ArrayType):
        return ArrayType(common_type(one.elementType, other.elementType))
    if isinstance(one, IntegralType) and isinstance(other, IntegralType):
        return LongType()
    return (
        DoubleType()
        if isinstance(one, NumericType) and isinstance(other, NumericType)
        else StringType()
    )


def select_schema_fields(
    inferred_schema: StructType,
    name_pattern: str,
    nested: bool,
    given: StructType | None = None,
) -> StructType:
    """Return the ``given`` fields, followed by the inferred fields that are valid as table columns.

    Names must match ``name_pattern`` at every nesting level. Column names are case-insensitive, so among
    names that differ only by case, the first is kept. Void becomes string, as do structs and arrays
    unless ``nested`` is set.
    """

    def to_storage_type(data_type: DataType) -> DataType | None:
        if (
            isinstance(data_type, NullType)
            or isinstance(data_type, (StructType, ArrayType))
            and not nested
        ):
            return StringType()
        if isinstance(data_type, ArrayType):
            return (
                element_type := to_storage_type(data_type.elementType)
            ) and ArrayType(element_type)
        if isinstance(data_type, StructType):
            return select_schema_fields(data_type, name_pattern, nested) or None
        return data_type

    columns = {column.name.lower(): column for column in given or ()}
    for field in inferred_schema:
        if re.fullmatch(name_pattern, field.name) and (
            data_type := to_storage_type(field.dataType)
        ):
            columns.setdefault(field.name.lower(), StructField(field.name, data_type))
    return StructType(list(columns.values()))


class SchemaStore:
    """The schema history of a source. The latest version is the current schema."""

    def __init__(self, lake: Lakehouse, source: str):
        self._journal = Journal(lake.spark, lake.control_path("schemas", source))

    def load(self) -> StructType | None:
        version = self._journal.last_number()
        return StructType.fromJson(self._journal.read(version)) if version else None

    def save(self, schema: StructType) -> StructType:
        """Save a changed schema as the current version. Empty schemas, such as those from empty input, are skipped."""
        if schema.fields and schema != self.load():
            self._journal.write(self._journal.last_number() + 1, schema.jsonValue())
        return schema

    def load_or_infer(self, infer_schema: Callable[[], StructType]) -> StructType:
        """Return the stored schema. If there is none, call ``infer_schema`` and save its result."""
        return self.load() or self.save(infer_schema())
