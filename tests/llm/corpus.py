"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df, to_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "one",
    "ONE",
    "two words",
    "É é \u212a İ ß",
    "é é k i ß",
    "no\u00a0break\u2003here\x1cnor\x85here",
    "line\r\nline\r\nline",
    "\U0001f600 \x00 \U0010ffff",
    "a a a a a a a",
    "#*$%&|<> ... 123",
    "x" * 5000,
]


def create_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return create_df(spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA)


def generate_prose(seed: int, n_words: int = 80) -> str:
    """Generate sentences and lines of random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 7)))
        for _ in range(n_words)
    ]
    return (
        "".join(word + rng.choice([" "] * 18 + [". ", ".\n"]) for word in words).rstrip(
            ". \n"
        )
        + "."
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def sql_rows(corpus_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the documents in ``corpus_dir`` and return the rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{corpus_dir}/documents.parquet'"
        )
        return to_tuples(connection.sql(query).to_arrow_table())
