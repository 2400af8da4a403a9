"""Read JSON Lines files and multi-line JSON documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    forall,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from paystrata.functions.json import (
    Dialect,
    json_keys,
    json_type,
    json_members,
    deduplicate_json_members,
    parse_json_value,
)
from paystrata.functions.text import quoted
from paystrata.sources.json_lines import parse_json_lines
from paystrata.sources.reading import string_schema, cast_records
from paystrata.sources.schemas import infer_fields, build_schema

RAW_TEXT = "_raw_text"


@dataclass(frozen=True)
class JsonTexts:
    """A batch of JSON lines or whole ``documents``, held in the ``_raw_text`` column of ``texts``.

    Other columns are passed through. ``dialect`` holds Spark JSON parser options, such as ``allowSingleQuotes``.
    """

    texts: DataFrame
    documents: bool = False
    dialect: Dialect = None

    def infer_schema(self, infer_types: bool) -> StructType:
        objects_df = self.texts
        if self.documents:
            objects_df = objects_df.select(
                explode(
                    _parse_json_objects(RAW_TEXT, StringType(), self.dialect)
                ).alias(RAW_TEXT)
            )
        if infer_types:
            return build_schema(
                infer_fields(json_line_values(objects_df, RAW_TEXT, self.dialect))
            )
        keys = explode(json_keys(RAW_TEXT, self.dialect)).alias("field_name")
        return build_schema(
            infer_fields(objects_df.select(keys, lit("string").alias("kind")))
        )

    def records(self, schema: StructType) -> DataFrame:
        parse = parse_json_documents if self.documents else parse_json_lines
        return parse(self.texts, RAW_TEXT, schema, self.dialect)


def json_line_values(df: DataFrame, text: str, dialect: Dialect = None) -> DataFrame:
    """Explode each line that is a JSON object into one row per top-level key, as input for ``infer_fields``."""
    members_df = df.withColumn("_members", json_members(df, text, dialect)).drop(text)
    exploded_df = members_df.select(
        "*", inline(deduplicate_json_members("_members")).alias("field_name", "_value")
    )
    return (
        exploded_df.withColumn("kind", json_type(col("_value")))
        .withColumn("_nested", expr("IF(kind IN ('struct', 'array'), _value, NULL)"))
        .drop("_members", "_value")
    )


def parse_json_documents(
    files: DataFrame, text: str, schema: StructType, dialect: Dialect = None
) -> DataFrame:
    """Parse the JSON documents in the column ``text`` into one row per object.

    A malformed document yields a single corrupt record containing its text. A value with a type
    mismatch is rescued without marking the record as corrupt.
    """
    passthrough_cols = [quoted(name) for name in files.columns if name != text]
    parsed_df = files.select(
        *passthrough_cols,
        text,
        _parse_json_objects(text, string_schema(schema.names), dialect).alias(
            "_objects"
        ),
    )
    flagged_df = parsed_df.select(
        *passthrough_cols,
        "_objects",
        when(isnull("_objects"), col(text)).alias("_broken"),
    )
    records_df = flagged_df.selectExpr(
        *passthrough_cols,
        "_broken",
        "explode(coalesce(_objects, array(NULL))) AS _texts",
    )
    return cast_records(records_df, schema, passthrough_cols, col("_broken"), dialect)


def _parse_json_objects(
    text: str, record_type: StructType | StringType, dialect: Dialect
) -> Column:
    """Parse a JSON object or array of objects into an array of records. Return null for any other input."""
    document = col(text)
    is_array = document.rlike(r"\A\s*+\[")
    array_json = when(is_array, document).otherwise(
        concat(lit("["), document, lit("]"))
    )

    def validate_objects(objects: Column) -> Column:
        return when(
            forall(objects, isnotnull) & (is_array | (size(objects) <= 1)), objects
        )

    return transform(
        array(parse_json_value(array_json, ArrayType(record_type), dialect)),
        validate_objects,
    )[0]
