"""Shared reader utilities. Values are read as strings first, so an invalid value affects only its own field."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from paystrata.functions.casts import parse_text
from paystrata.functions.text import quoted
from paystrata.records import CORRUPT_RECORD, RESCUED_DATA
from paystrata.storage.files import uri_to_path

LANDED_FILE = "_landed_file"

Options = Mapping[str, str] | None


class SourceBatch(Protocol):
    """A batch of landed data in a single file format."""

    def infer_schema(self, infer_types: bool) -> StructType:
        """Infer all fields, regardless of name. Without ``infer_types``, text formats yield string fields."""

    def records(self, schema: StructType) -> DataFrame:
        """Return the ``schema`` fields plus ``_corrupt_record``, ``_rescued_data`` and the URI in ``_landed_file``."""


def load_files(reader: DataFrameReader, uris: Sequence[str]) -> DataFrame:
    """Load the given files or folders, escaping glob characters in their paths, and add ``_landed_file``."""
    paths = [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", uri_to_path(uri)) for uri in uris]
    return (
        reader.option("recursiveFileLookup", True)
        .load(paths)
        .withColumn(LANDED_FILE, col("_metadata.file_path"))
    )


def string_schema(field_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in field_names])


def has_time_format(target_type: DataType, options: Options) -> bool:
    """Check whether the options set a ``dateFormat``, ``timestampFormat`` or ``timestampNTZFormat`` for this type."""
    return f"{target_type.typeName().replace('_', '')}format" in map(
        str.lower, options or ()
    )


def parse_field(text: Column, target_type: DataType, options: Options) -> Column:
    """Parse a string as ``target_type``, returning null on failure. Custom datetime formats use Spark's parser."""
    if has_time_format(target_type, options):
        return get(
            from_json(
                to_json(array(text)), ArrayType(target_type), _time_options(options)
            ),
            0,
        )
    return parse_text(text, target_type)


def _time_options(options: Mapping[str, str]) -> dict[str, str]:
    return {
        name: value
        for name, value in options.items()
        if name.lower().endswith(("format", "timezone", "locale"))
    }


def cast_records(
    df: DataFrame,
    schema: StructType,
    passthrough_cols: Sequence[str],
    record_text: Column,
    options: Options,
) -> DataFrame:
    """Cast the fields of the ``_texts`` struct to their schema types, rescuing values that fail to cast.

    ``_broken`` holds the raw text of records already known to be malformed.
    """
    raw_record = col("_texts")
    cast_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    values = [
        parse_field(raw_record[field.name], field.dataType, options).alias(field.name)
        for field in cast_fields
    ]
    rescued_values = [
        when(col("_typed")[field.name].isNull(), raw_record[field.name]).alias(
            field.name
        )
        for field in cast_fields
    ]
    has_type_mismatch = coalesce(*rescued_values, lit(None)).isNotNull()
    flagged_df = df.withColumn("_typed", struct(*values)).withColumns(
        {
            CORRUPT_RECORD: coalesce("_broken", when(has_type_mismatch, record_text)),
            RESCUED_DATA: coalesce(
                "_broken", when(has_type_mismatch, to_json(struct(*rescued_values)))
            ),
        }
    )
    field_exprs = [
        f"{'_typed' if field in cast_fields else '_texts'}.{quoted(field.name)}"
        for field in schema
    ]
    return flagged_df.selectExpr(
        *field_exprs, CORRUPT_RECORD, RESCUED_DATA, *passthrough_cols
    )
