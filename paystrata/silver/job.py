"""The silver job: read new bronze rows, cast, deduplicate and validate them, then upsert by key."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, isnull, lit

from paystrata.functions.hashing import fingerprint
from paystrata.functions.text import quoted
from paystrata.operators.casting import cast_columns, failed_casts, get_required_casts
from paystrata.operators.dedup import keep_latest
from paystrata.operators.layout import replace_where
from paystrata.operators.merge import MergeCondition, PreparedMerge, prepare_merge
from paystrata.quality.gate import GateResult, run_gate
from paystrata.quality.rules import PAYMENT_RULES, Rule
from paystrata.records import (
    ARRIVAL_ORDER,
    INGESTED_AT,
    ORDER_LINE_KEY,
    PAYMENT_KEY,
    PERIOD,
    ROW_HASH,
)
from paystrata.silver.refine import (
    filter_schema_valid_rows,
    filter_by_ingest_time,
    is_ingested_between,
    is_ingested_in,
    with_processed_at,
)
from paystrata.storage.lakehouse import Lakehouse
from paystrata.storage.scratch import cached, create_local_df
from paystrata.storage.table import ProgressMarker, Table

log = logging.getLogger(__name__)

RUN_NO = "_run_no"

# Progress marker key for the latest ingest time merged into a silver table, stored as microseconds since year 1.
_WATERMARK_KEY = "merged through"
_TICK = timedelta(microseconds=1)


@dataclass(frozen=True)
class Entity:
    """Configuration for building a silver table from the bronze table of the same name.

    Attributes:
        keys: The columns that identify a row.
        rules: Data quality rules applied by the quality gate.
        column_types: SQL types to enforce, by column. Values that fail the cast become null.
        order_by: Deduplication order. For each key, the row with the greatest values is kept.
        row_hash: Hash used for change detection. It must match the hash already stored in the table.
            None compares the columns directly, which suits rows no wider than a hash.
        track_changes: Keep each merge's pre-images so that gold can be updated incrementally.
        period: SQL partition expression, or None for a small table. A merge rewrites only the
            partitions with updated rows, so the expression should separate recent rows from old ones.
        repeats_keys: Whether the stored table was created externally and contains duplicate keys.
    """

    name: str
    keys: Sequence[str]
    rules: Sequence[Rule] = ()
    column_types: Mapping[str, str] = field(default_factory=dict)
    order_by: Sequence[str] = (INGESTED_AT,)
    row_hash: Callable[[DataFrame], Column] | None = fingerprint
    track_changes: bool = False
    period: str | None = f"trunc(DATE({INGESTED_AT}), 'week')"
    repeats_keys: bool = False

    def latest_rows(self, bronze_df: DataFrame) -> DataFrame:
        """Cast the schema-valid bronze rows and return the latest row per key."""
        return keep_latest(
            cast_columns(filter_schema_valid_rows(bronze_df), self.column_types),
            self.keys,
            self.order_by,
        )

    def hashed(self, df: DataFrame) -> DataFrame:
        """Add the row hash where it is missing, as in new rows and rows written by other tools."""
        if self.row_hash is None:
            return df
        row_hash = self.row_hash(df)
        return df.withColumn(
            ROW_HASH,
            coalesce(ROW_HASH, row_hash) if ROW_HASH in df.columns else row_hash,
        )

    def completed(self, df: DataFrame) -> DataFrame:
        """Add the row hash and partition column stored in silver."""
        return self.hashed(df).withColumns(
            {PERIOD: expr(self.period)} if self.period else {}
        )

    def prepare_merge(
        self,
        table: Table,
        latest_df: DataFrame,
        condition: MergeCondition,
        rehash: bool = False,
    ) -> PreparedMerge:
        """Prepare a merge of :meth:`latest_rows`, first backfilling hashes and partitions in an externally created table."""
        return prepare_merge(
            table,
            with_processed_at(self.completed(latest_df)),
            replace(condition, unique=not self.repeats_keys),
            unique_source=True,
            track_changes=self.track_changes,
            partition_by=[PERIOD] if self.period else None,
            backfill=self.completed,
            rewrite_all=rehash
            or self.row_hash is not None
            and not table.has_column(ROW_HASH),
        )

    def has_key(self) -> Column:
        """Return a predicate that is true when all key columns are non-null."""
        return expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in self.keys))


PAYMENTS = Entity(
    "orders",
    PAYMENT_KEY,
    PAYMENT_RULES,
    {"transaction_id": "string", "amount": "double", "user_id": "long"},
    order_by=ARRIVAL_ORDER,
)
ORDER_LINES = Entity(
    "order_lines",
    ORDER_LINE_KEY,
    column_types={"order_date": "date", "quantity": "int", "total_amount": "double"},
    row_hash=None,
    track_changes=True,
    period="trunc(order_date, 'week')",
    repeats_keys=True,
)
PRODUCTS = Entity(
    "products",
    ("product_id",),
    (Rule("product_id_not_null", "product_id IS NOT NULL", 1.0),),
    row_hash=None,
    period=None,
)


@dataclass(frozen=True)
class RunRecord:
    """One row of the run log. ``watermark`` is the ingest time up to which bronze has been merged."""

    run_no: int
    rows_read: int = 0
    halted: bool = False
    quarantined: int = 0
    inserted: int = 0
    updated: int = 0
    unchanged: int = 0
    watermark: datetime | None = None


_RUN_SCHEMA = (
    "run_no int, rows_read bigint, halted boolean, quarantined bigint,"
    " inserted bigint, updated bigint, unchanged bigint, watermark timestamp_ntz"
)


class SilverJob:
    """Incrementally loads an entity's silver table from its bronze table.

    The run log doubles as the watermark control table and is written last. A run that fails before
    then can be retried safely because the merge is idempotent. Quarantined rows and failed casts
    overwrite those from the same ingest time range, so retries do not duplicate them.

    ``source_table`` names a catalog table to read instead of the lakehouse's bronze table. It is neither
    copied nor modified. With ``quarantine_on_halt=False``, a halted run writes its quality report but
    does not quarantine rows.
    """

    def __init__(
        self,
        lake: Lakehouse,
        entity: Entity,
        source_table: str | None = None,
        *,
        quarantine_on_halt: bool = True,
    ):
        self.entity = entity
        self.source_table = source_table
        self.quarantine_on_halt = quarantine_on_halt
        self.bronze = lake.bronze(entity.name)
        self.table = lake.silver(entity.name)
        self.quarantine = lake.silver(f"{entity.name}_quarantine")
        self.failed_casts = lake.silver(f"{entity.name}_failed_casts")
        self.reports = lake.control(f"{entity.name}_quality")
        self.run_log = lake.control(f"{entity.name}_runs")
        self.withdrawn = lake.control(f"{entity.name}_withdrawn")
        self.last_merge: PreparedMerge | None = None

    def bronze_rows(self) -> DataFrame:
        """Read the current source data, excluding rolled-back loads."""
        if self.source_table:
            self.table.spark.catalog.refreshTable(self.source_table)
        df = (
            self.table.spark.table(self.source_table)
            if self.source_table
            else self.bronze.read()
        )
        return (
            df
            if self.withdrawn.is_empty()
            else df.filter(~is_ingested_in(self.withdrawn.read().collect()))
        )

    def last_run(self) -> RunRecord | None:
        if self.run_log.is_empty():
            return None
        return RunRecord(**self.run_log.read().orderBy(desc("run_no")).first().asDict())

    def run(
        self,
        *,
        start_after: datetime | None = None,
        before: datetime | str | None = None,
        full: bool = False,
        halt: bool = True,
    ) -> RunRecord:
        """Merge the bronze rows ingested after the stored watermark and log the run.

        Args:
            start_after: Initial watermark for a silver table that was populated externally.
            before: Defer rows ingested at or after this time to a later run.
            full: Read all of bronze regardless of the watermark, and backfill hashes for rows added to
                silver by other writers.
            halt: Set to False after investigating a critical rule failure to quarantine its rows and continue.

        Raises:
            CriticalRuleMissed: Nothing was merged and the watermark is unchanged. The report, the
                quarantined rows and the log entry have been written.
        """
        previous_run = self.last_run() or RunRecord(0)
        can_resume = self.run_log.has_reached(self._mark(previous_run))
        run = RunRecord(
            previous_run.run_no + 1,
            watermark=previous_run.watermark if can_resume else start_after,
        )
        after = None if full else run.watermark
        batch_df = filter_by_ingest_time(self.bronze_rows(), after, before)
        rows_read, max_ingested_at = batch_df.agg(
            count("*"), F.max(INGESTED_AT)
        ).first()
        if not rows_read and self.table.exists():
            return self._log(run)

        run = replace(run, rows_read=rows_read)
        entity = self.entity
        schema_valid_df = filter_schema_valid_rows(batch_df)
        is_in_batch = is_ingested_between(after, before)
        if get_required_casts(schema_valid_df, entity.column_types):
            replace_where(
                self.failed_casts,
                is_in_batch,
                failed_casts(schema_valid_df, entity.column_types, "_failed_columns"),
            )
        with cached(entity.hashed(entity.latest_rows(batch_df))) as deduped_df:
            gate_result = run_gate(deduped_df, entity.rules)
            should_halt = halt and gate_result.critical_miss
            if entity.rules:
                self._report(gate_result, run)
            if entity.rules and (self.quarantine_on_halt or not should_halt):
                replace_where(self.quarantine, is_in_batch, gate_result.quarantined)
            if should_halt:
                self._log(replace(run, halted=True))
                gate_result.raise_if_critical()
            quarantined_count = (
                0 if gate_result.passed else gate_result.quarantined.count()
            )
            merge = self.last_merge = self._merge(
                gate_result.clean, max_ingested_at, full
            )
        counts = {
            "inserted": merge.inserted,
            "updated": merge.updated,
            "unchanged": merge.unchanged,
        }
        return self._log(
            replace(
                run,
                quarantined=quarantined_count,
                watermark=max_ingested_at or run.watermark,
                **counts,
            )
        )

    def _merge(
        self, valid_df: DataFrame, max_ingested_at: datetime | None, full: bool
    ) -> PreparedMerge:
        entity = self.entity
        uses_row_hash = self.entity.row_hash is not None
        # Null keys never match, so use ingest time to skip null-key rows that were already merged.
        watermark_micros = self.table.version().marks.get(_WATERMARK_KEY, 0)
        if watermark_micros:
            valid_df = valid_df.filter(
                entity.has_key()
                | is_ingested_between(datetime.min + watermark_micros * _TICK)
            )
        is_hash_missing = isnull(ROW_HASH)
        rehash = (
            full
            and self.table.has_column(ROW_HASH)
            and not self.table.read().filter(is_hash_missing).isEmpty()
        )
        condition = MergeCondition(
            entity.keys, compare=[ROW_HASH] if uses_row_hash else None
        )
        merge = entity.prepare_merge(
            self.table, valid_df, condition, rehash and uses_row_hash
        )
        return merge.publish(
            max_ingested_at
            and ProgressMarker(
                _WATERMARK_KEY,
                max(watermark_micros, (max_ingested_at - datetime.min) // _TICK),
            )
        )

    def _report(self, gate_result: GateResult, run: RunRecord) -> None:
        """Write the run's quality report, replacing any report from an earlier attempt at the same run."""
        log.info(
            "quality of %s, run %d:\n%s",
            self.entity.name,
            run.run_no,
            gate_result.describe(),
        )
        report_df = gate_result.report.withColumn(RUN_NO, lit(run.run_no))
        marker = self._mark(run)
        if self.reports.has_reached(marker):
            replace_where(self.reports, col(RUN_NO) == run.run_no, report_df)
        else:
            self.reports.append(report_df, mark=marker)

    def _mark(self, run: RunRecord) -> ProgressMarker:
        """Return the run's progress marker. Truncating or dropping the table invalidates it and the watermark."""
        return ProgressMarker(
            f"runs since version {self.table.version().emptied_at}", run.run_no
        )

    def _log(self, run: RunRecord) -> RunRecord:
        self.run_log.append(
            create_local_df(self.run_log.spark, [asdict(run)], _RUN_SCHEMA),
            mark=self._mark(run),
        )
        log.info("silver %s: %s", self.entity.name, run)
        return run
