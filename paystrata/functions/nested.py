"""Flatten struct and array columns into scalar values, to inspect nested data without knowing its schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    flatten,
    format_string,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from paystrata.functions.text import quoted

_SCALARS_SCHEMA = "array<struct<path: string, data_type: string, number_value: double, text_value: string>>"


def flatten_nested_scalars(df: DataFrame) -> Column:
    """Return an array of all non-null scalars in the struct and array columns, at any depth.

    Each element has a ``path``, such as ``items[0].sku``, a ``data_type``, and a ``number_value`` or ``text_value``.
    """
    nested_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, (StructType, ArrayType))
    ]
    arrays = (
        _extract_scalars(col(quoted(field.name)), field.dataType, lit(field.name))
        for field in nested_fields
    )
    return concat(array().cast(_SCALARS_SCHEMA), *arrays)


def _extract_scalars(value: Column, data_type: DataType, path: Column) -> Column:
    if isinstance(data_type, StructType):
        paths = {name: concat(path, lit(f".{name}")) for name in data_type.names}
        scalars = concat(
            *(
                _extract_scalars(value[field.name], field.dataType, paths[field.name])
                for field in data_type
            )
        )
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        scalars = flatten(
            transform(
                value,
                lambda x, i: _extract_scalars(
                    x, element_type, format_string("%s[%d]", path, i)
                ),
            )
        )
    else:
        number, text = (
            (value, lit(None))
            if isinstance(data_type, NumericType)
            else (lit(None), value)
        )
        scalars = array(struct(path, lit(data_type.simpleString()), number, text)).cast(
            _SCALARS_SCHEMA
        )
    return when(value.isNotNull(), scalars).otherwise(array())
