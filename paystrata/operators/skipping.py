"""Data skipping with Parquet Bloom filters, for looking up a few keys without a full table scan.

Min/max statistics cannot prune on random IDs, since every row group spans the whole range. A Bloom filter can,
once the keys are pushed down to the scan as a list. This only affects what is read, never the result of a join.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType

from paystrata.functions.text import is_one_of, quoted
from paystrata.session import session_settings

MAX_LISTED_KEYS = 1000


def enable_bloom_filter(spark: SparkSession, key: str) -> AbstractContextManager[None]:
    """Enable an adaptively sized Bloom filter on ``key`` for Parquet files written within the context."""
    settings = {
        f"parquet.bloom.filter.enabled#{key}": "true",
        f"parquet.bloom.filter.fpp#{key}": str(0.01 / MAX_LISTED_KEYS),
        f"parquet.bloom.filter.candidates.number#{key}": "10",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(8 * 2**20),
    }
    return session_settings(spark, settings)


def prune_by_keys(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the ``key`` values in ``lookup`` using predicate pushdown.

    Returns ``df`` unfiltered if ``lookup`` has too many rows or the key is not a string or integer.
    """
    if not isinstance(lookup.schema[key].dataType, (StringType, IntegralType)):
        return df
    key_values = [
        value for (value,) in lookup.select(quoted(key)).take(MAX_LISTED_KEYS + 1)
    ]
    return (
        df
        if len(key_values) > MAX_LISTED_KEYS
        else df.filter(is_one_of(quoted(key), set(key_values)))
    )
