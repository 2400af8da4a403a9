"""Expected plan results, defined independently in DuckDB SQL over views named after the input tables.

``sql/<plan>.sql`` defines a plan's full result. ``sql/parts/`` contains shared SQL fragments,
included as ``{{name}}``, and queries for the deterministic part of results that also have
non-deterministic columns such as load timestamps.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def _expand_includes(sql: str) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: load_sql_fragment(match[1]), sql
    ).strip()


def load_sql_fragment(name: str) -> str:
    """Load a shared SQL fragment and recursively expand its includes."""
    return _expand_includes(
        (_SQL_DIR / "parts" / f"{name}.sql").read_text(encoding="utf-8")
    )


def expected_sql() -> dict[str, str]:
    """Return the expanded reference query for each plan that has one, keyed by plan name."""
    sql_files = sorted(
        (file for file in _SQL_DIR.iterdir() if file.name.endswith(".sql")),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): _expand_includes(
            file.read_text(encoding="utf-8")
        )
        for file in sql_files
    }
