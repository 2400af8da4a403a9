"""String expressions and helpers for referencing columns safely."""

from __future__ import annotations

import json
import re
import string
from collections.abc import Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    from_json,
    lit,
    nullif,
    replace,
    translate,
    trim,
    url_decode,
    when,
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Escape a Python string as a SQL string literal, preventing ``${name}`` variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def is_one_of(value: str, choices: Collection[str | int | date | None]) -> Column:
    """Check whether the SQL expression ``value`` is in ``choices``, where None matches null.

    Unlike ``isin``, this sends a long list to Spark in a single call. The predicate supports file skipping.
    """
    literals = [_literal(choice) for choice in choices if choice is not None]
    in_clause = f"{value} IN ({', '.join(literals)})" if literals else "false"
    return expr(f"{in_clause} OR {value} IS NULL" if None in choices else in_clause)


def _literal(value: str | int | date) -> str:
    if isinstance(value, date):
        return f"DATE '{value}'"
    return sql_text(value) if isinstance(value, str) else str(value)


def to_column(column: Column | str) -> Column:
    """Convert a column name to a Column. Column expressions are returned unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def build_struct(names: Iterable[str], parent: str | None = None) -> Column:
    """Build a struct from the named columns, or from the named fields of the ``parent`` struct.

    Structs compare field by field, with nulls equal to each other and sorted first. The library
    uses these semantics wherever it compares or ranks rows.
    """
    prefix = f"{quoted(parent)}." if parent else ""
    return expr(f"struct({', '.join(prefix + quoted(name) for name in names)})")


def comparable_columns(df: DataFrame) -> list[str]:
    """Return the columns that Spark can sort and hash, which excludes any containing maps or variants."""
    return [
        name
        for name, data_type in df.dtypes
        if not re.search(r"\bmap<|\bvariant\b(?!:)", data_type)
    ]


def literal_map(entries: Mapping[str, float]) -> Column:
    """Build a constant string-to-double map, sent to Spark as a single literal regardless of size."""
    return from_json(lit(json.dumps(dict(entries))), "map<string, double>")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only. ``lower`` would also map characters such as the Kelvin sign to ASCII."""
    return translate(to_column(text), string.ascii_uppercase, string.ascii_lowercase)


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(to_column(text)), lit(""))


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path, preserving plus signs."""
    return when(
        text.contains("%"), url_decode(replace(text, lit("+"), lit("%2B")))
    ).otherwise(text)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in input order, or null if none match."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return nullif(concat_ws(",", *names), lit(""))
