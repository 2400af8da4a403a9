"""Corrections to silver tables: customer data erasure and rollback of faulty loads."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from paystrata.functions.text import quoted
from paystrata.functions.times import timestamp_literal
from paystrata.operators.joins import join_on, lookup_join
from paystrata.operators.layout import get_data_folders, replace_where
from paystrata.operators.merge import BEFORE_COLUMN
from paystrata.operators.skipping import enable_bloom_filter
from paystrata.quality.gate import run_gate
from paystrata.records import INGESTED_AT, PAYMENT_KEY
from paystrata.silver.job import SilverJob
from paystrata.silver.refine import (
    get_high_water_mark,
    is_ingested_in,
    with_processed_at,
)
from paystrata.storage.scratch import create_local_df, materialize
from paystrata.storage.table import DATA_FOLDER, Table

log = logging.getLogger(__name__)


def erase(
    table: Table,
    requests_df: DataFrame,
    column: str = "user_id",
    merge_key: str = PAYMENT_KEY[0],
) -> list[str]:
    """Delete rows whose ``column`` value is in ``requests_df``. Nulls never match, and a rerun rewrites nothing.

    Only partitions containing a matching row, or its pre-image from a tracked merge, are rewritten.
    Folders of earlier versions are then purged if this run wrote them. The rest are logged and
    returned, and the erasure is complete only once the storage owner has deleted them too.

    New files get a Bloom filter on ``merge_key`` so that small merges can still skip them.
    """
    current_version = table.version()
    quoted_column = quoted(column)
    requested_ids_df = materialize(
        requests_df.select(quoted_column).dropna().distinct()
    )
    schema_with_preimage = StructType(
        [
            *current_version.schema,
            StructField(BEFORE_COLUMN, StructType([current_version.schema[column]])),
        ]
    )
    stored_ids_df = table.read(
        replace(current_version, schema=schema_with_preimage), located=True
    ).selectExpr(
        DATA_FOLDER,
        f"explode(array({quoted_column}, {BEFORE_COLUMN}.{quoted_column})) AS {quoted_column}",
    )
    affected, unaffected = table.split(
        current_version,
        get_data_folders(
            lookup_join(stored_ids_df.dropna(), requested_ids_df, [column], "left_semi")
        ),
    )
    if affected.paths:
        retained_df = lookup_join(
            table.read(affected), requested_ids_df, [column], "left_anti"
        )
        with enable_bloom_filter(table.spark, merge_key):
            table.draft(retained_df, unaffected.followed_by("erase")).publish()
    unpurged_paths = [
        *table.purge(),
        *(path for path in affected.paths if not path.startswith(table.data_path)),
    ]
    if unpurged_paths:
        log.warning(
            "erased rows may remain in %d folders of other runs, such as %s",
            len(unpurged_paths),
            unpurged_paths[0],
        )
    return unpurged_paths


def roll_back_loads(
    job: SilverJob, time_ranges: Sequence[tuple[datetime, datetime]]
) -> DataFrame:
    """Roll back silver as if no loads had been ingested during ``time_ranges`` (end-exclusive).

    Each affected row is replaced by its key's latest remaining bronze row up to silver's watermark, if that
    row passes the quality gate, and is deleted otherwise. The ranges are recorded first, so later runs do
    not reload the rows and the rollback is idempotent. Bronze is not modified.

    Returns:
        One row per rolled-back row, with its key, the columns of its replacement, ``withdrawn_load`` and
        an ``action`` of ``restored`` or ``deleted``.
    """
    entity = job.entity
    silver_df = job.table.read()
    is_withdrawn = is_ingested_in(time_ranges)
    recorded_ranges = (
        set()
        if job.withdrawn.is_empty()
        else set(map(tuple, job.withdrawn.read().collect()))
    )
    if new_ranges := [
        {"since": since, "until": until}
        for since, until in set(time_ranges) - recorded_ranges
    ]:
        job.withdrawn.append(
            create_local_df(
                job.table.spark, new_ranges, "since timestamp_ntz, until timestamp_ntz"
            )
        )

    withdrawn_df = materialize(
        silver_df.filter(is_withdrawn).select(
            *entity.keys, col(INGESTED_AT).alias("withdrawn_load")
        )
    )
    last_run = job.last_run()
    watermark = (
        last_run
        and last_run.watermark
        or get_high_water_mark(silver_df)
        or datetime.max
    )
    processed_df = job.bronze_rows().filter(
        col(INGESTED_AT) <= timestamp_literal(watermark)
    )
    candidates_df = lookup_join(processed_df, withdrawn_df, entity.keys, "left_semi")
    restored_df = run_gate(
        materialize(entity.latest_rows(candidates_df)), entity.rules
    ).clean
    if not withdrawn_df.isEmpty():
        with enable_bloom_filter(job.table.spark, entity.keys[0]):
            replace_where(
                job.table,
                is_withdrawn,
                with_processed_at(entity.completed(restored_df)),
            )
    replacements_df = restored_df.withColumn("action", lit("restored"))
    return join_on(withdrawn_df, replacements_df, entity.keys, "left").fillna(
        "deleted", "action"
    )
