"""Audit checks for the bronze-to-silver step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    max_by,
    when,
)

from paystrata.functions.hashing import record_digest
from paystrata.functions.text import quoted, sql_text
from paystrata.functions.times import ingest_day
from paystrata.operators.joins import lookup_join
from paystrata.operators.sizes import materialize_for_stats
from paystrata.records import INGESTED_AT, RESCUED_DATA, business_columns


def find_dedup_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with conflicting versions in their latest load, where ingest time cannot break the tie.

    Duplicates in the latest load are found using only the keys and ingest times, so only those few
    rows need to be compared on all columns.
    """
    load_keys = [*keys, INGESTED_AT]
    value_columns = [name for name in business_columns(df) if name not in keys]
    latest_load_df = (
        df.groupBy(*load_keys)
        .count()
        .groupBy(*keys)
        .agg(
            F.max(INGESTED_AT).alias(INGESTED_AT),
            max_by("count", INGESTED_AT).alias("count"),
        )
    )
    tied_df = lookup_join(
        df,
        materialize_for_stats(latest_load_df.filter("count > 1").select(*load_keys)),
        load_keys,
        "left_semi",
    )
    diff_sql = ", ".join(
        f"IF(min({column}) != max({column}) OR count({column}) NOT IN (0, count(*)), {sql_text(name)}, NULL)"
        for name, column in zip(value_columns, map(quoted, value_columns))
    )
    return (
        tied_df.groupBy(*load_keys, *value_columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*load_keys)
        .agg(
            F.sum("_copies").alias("tied_rows"),
            count("*").alias("versions"),
            expr(f"concat_ws(',', {diff_sql}) AS differing_fields"),
        )
        .filter("versions > 1")
    )


def reconcile(
    bronze_df: DataFrame, silver_df: DataFrame, key: str = "transaction_id"
) -> DataFrame:
    """Reconcile bronze against silver, returning row count, distinct keys and amount per ingest day and ``fate``.

    Each bronze row's ``fate`` is the first match of ``rescued``, ``no_key``, ``missing`` (key not in silver),
    ``current`` (silver has the same record), ``outdated`` (the silver row was ingested at the same time or
    later) and ``ahead`` (a newer version not yet merged). Column types must match on both sides.
    """
    record_hash = record_digest(
        name for name in business_columns(bronze_df) if name != key
    )
    source_df = bronze_df.select(
        key,
        "amount",
        INGESTED_AT,
        isnotnull(RESCUED_DATA).alias("_rescued"),
        record_hash.alias("_record"),
    )
    target_df = silver_df.select(
        key, record_hash.alias("_stored"), col(INGESTED_AT).alias("_stored_at")
    )
    reconciliation_status = (
        when(col("_rescued"), "rescued")
        .when(isnull(key), "no_key")
        .when(isnull("_stored"), "missing")
        .when(col("_record") == col("_stored"), "current")
        .when(col(INGESTED_AT) <= col("_stored_at"), "outdated")
        .otherwise("ahead")
    )
    return (
        lookup_join(source_df, target_df, [key])
        .groupBy(ingest_day(), reconciliation_status.alias("fate"))
        .agg(
            count("*").alias("row_count"),
            count_distinct(key).alias("transactions"),
            F.sum("amount").alias("total_amount"),
        )
    )
