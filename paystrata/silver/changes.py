"""Merge dry runs and a row-level change data feed for silver tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from paystrata.functions.hashing import record_digest
from paystrata.functions.numbers import sum_or_zero
from paystrata.functions.text import quoted, sql_text
from paystrata.operators.merge import (
    ACTION_COLUMN,
    BEFORE_COLUMN,
    MERGE,
    TRACKED_MERGE,
    MergeCondition,
    read_change_feed,
    preview_merge,
    get_tracked_merges_after,
)
from paystrata.records import business_columns
from paystrata.storage.table import ProgressMarker, Table, Version

SILVER_VERSION = "_silver_version"


class UntrackedChangeError(RuntimeError):
    """Raised when a table was modified without change tracking, which would leave a gap in its change feed."""


def merge_forecast(
    silver_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    group_column: str = "category",
) -> DataFrame:
    """Dry-run a merge, returning the payment count and before/after amounts per action and ``group_column``.

    ``source_df`` must have one row per key and the same business columns as ``silver_df``.
    """
    columns = [
        *keys,
        group_column,
        "amount",
        record_digest(business_columns(silver_df)).alias("_record"),
    ]
    preview_df = preview_merge(
        silver_df.select(columns),
        source_df.select(columns),
        MergeCondition(keys, compare=["_record"]),
    )
    amount_before = expr(
        f"CASE {ACTION_COLUMN} WHEN 'insert' THEN NULL WHEN 'update' THEN {BEFORE_COLUMN}.amount ELSE amount END"
    )
    return preview_df.groupBy(col(ACTION_COLUMN).alias("action"), group_column).agg(
        count("*").alias("transactions"),
        sum_or_zero(amount_before).alias("amount_before"),
        sum_or_zero("amount").alias("amount_after"),
    )


def change_images(changes_df: DataFrame) -> DataFrame:
    """Flatten the output of ``read_change_feed`` into rows of business columns with a ``change_type``.

    An insert produces one ``insert`` row. An update produces an ``update_before`` and an ``update_after``
    row, both listing the changed columns in ``changed_fields``.
    """
    columns = business_columns(changes_df.select("after.*"))
    diff_sql = ", ".join(
        f"IF(before.{quoted(name)} <=> after.{quoted(name)}, NULL, {sql_text(name)})"
        for name in columns
    )
    images_sql = "IF(is_update, map('update_before', before, 'update_after', after), map('insert', after))"
    return (
        changes_df.selectExpr(
            "*", f"IF(is_update, concat_ws(',', {diff_sql}), NULL) AS changed_fields"
        )
        .selectExpr(f"explode({images_sql}) AS (change_type, image)", "changed_fields")
        .selectExpr(
            "change_type",
            *[f"image.{quoted(name)}" for name in columns],
            "changed_fields",
        )
    )


def publish_change_feed(
    silver_table: Table, feed_table: Table, skip_through: int = 0
) -> int:
    """Append the changes from all unpublished merges to the feed and return the number of rows appended.

    A new feed starts at the table's first merge. The feed checkpoints the last published silver version,
    so it resumes after a failure without duplicating changes.

    Raises:
        UntrackedChangeError: Rows were modified after the checkpoint by something other than a merge with
            ``track_changes``. Once consumers have reloaded the table, set ``skip_through`` to the version
            to resume after.
    """

    def read_change_images(version: Version) -> DataFrame:
        return change_images(read_change_feed(silver_table, version)).withColumn(
            SILVER_VERSION, lit(version.number)
        )

    if not feed_table.exists():
        feed_table.create(
            read_change_images(silver_table.version().followed_by(TRACKED_MERGE)).schema
        )
    checkpoint_version = feed_table.version().marks.get(silver_table.path)
    if checkpoint_version is None:
        merge_versions = (
            version.number
            for version in silver_table.versions_after(0)
            if version.operation in (MERGE, TRACKED_MERGE)
        )
        checkpoint_version = (
            min(merge_versions, default=silver_table.version().number + 1) - 1
        )
    pending_merges = get_tracked_merges_after(
        silver_table, max(checkpoint_version, skip_through)
    )
    if pending_merges is None:
        raise UntrackedChangeError(
            f"{silver_table.path} has changes after version {checkpoint_version} that were not tracked"
        )
    return sum(
        feed_table.append(
            read_change_images(version),
            mark=ProgressMarker(silver_table.path, version.number),
        )
        for version in pending_merges
    )
