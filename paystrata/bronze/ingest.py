"""Batch and streaming ingestion from a landing zone into bronze. Ingested files are never reloaded or reopened."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from paystrata.functions.text import percent_decode
from paystrata.functions.times import (
    format_compact_timestamp,
    timestamp_literal,
    utc_now,
)
from paystrata.operators.layout import compact
from paystrata.records import BATCH_ID, INGEST_DAY, INGESTED_AT, ROUTE
from paystrata.session import listing_settings, session_settings
from paystrata.sources.landing import LandingZone
from paystrata.sources.reading import LANDED_FILE, SourceBatch
from paystrata.sources.schemas import SchemaStore, common_type
from paystrata.storage.lakehouse import Lakehouse
from paystrata.storage.table import PendingCommit, ProgressMarker, Version, merge_schema
from paystrata.streaming.runner import run_stream

log = logging.getLogger(__name__)

# Limits how many files one Spark job opens and how many paths the driver holds at a time.
MAX_FILES_PER_BATCH = 100_000

# How long a stream tracks a file, measured from its modification time.
MAX_FILE_AGE = "7d"

# Key in a bronze version's marks that holds the matching version of its file manifest.
_LOADED_FILES = "loaded files"
_MAX_LOADED_FILES_DIRS = 32


def with_lineage(
    df: DataFrame, source: str, route: str, ingested_at: Column | None = None
) -> DataFrame:
    """Add lineage columns for one load: ingest time, ingest day, batch ID and ``route`` (batch or stream)."""
    return df.withColumn(
        INGESTED_AT, utc_now() if ingested_at is None else ingested_at
    ).withColumns(
        {
            BATCH_ID: concat(lit(f"{source}_"), format_compact_timestamp(INGESTED_AT)),
            ROUTE: lit(route),
            INGEST_DAY: col(INGESTED_AT).cast("date"),
        }
    )


class BronzeLoader:
    """Loads one landing zone into the bronze table named after its source, partitioned by ingest day.

    Each load anti-joins the file listing with the ``loaded_files`` manifest and opens only new files. The
    manifest is updated first, but the update takes effect only when bronze commits the rows together with
    the manifest version. Batch and streaming loads can therefore alternate on a table, and both are idempotent.
    """

    def __init__(self, lake: Lakehouse, zone: LandingZone):
        self.zone = zone
        self.table = lake.bronze(zone.source)
        self.loaded_files = lake.control(f"{zone.source}_files")
        self.schemas = SchemaStore(lake, zone.source)
        self._spark = lake.spark
        # With the default 4 MB open cost, every few dozen one-line input files would produce a bronze file.
        self._settings = {
            **listing_settings(lake.spark),
            "spark.sql.files.openCostInBytes": "32k",
        }

    def landed_rows(self) -> DataFrame:
        """Read the entire landing zone as bronze rows without writing them."""
        with session_settings(self._spark, self._settings):
            batches = list(self._deliveries(self.zone.files(self._spark.read)))
            columns = self._columns(batches)
            return reduce(
                DataFrame.union,
                (self._rows(batch, columns, "batch") for batch in batches),
            )

    def load_batch(self, mode: str = "append") -> int:
        """Load the landing zone in one batch and return the number of rows written.

        ``append`` skips files that are already loaded, so retries are idempotent.
        ``overwrite`` replaces the table with the contents of all files.
        """
        if mode not in ("append", "overwrite"):
            raise ValueError(f"mode must be append or overwrite, not {mode!r}")
        with session_settings(self._spark, self._settings):
            return self._reported(
                self._load(self.zone.files(self._spark.read), "batch", mode)
            )

    def load_stream(
        self, max_files: int = MAX_FILES_PER_BATCH, every: str | None = None
    ) -> int:
        """Load files that landed since the last run and return the total row count across micro-batches.

        The stream carries only file paths and misses files that are already older than :data:`MAX_FILE_AGE`
        when they are moved in. Those files are backfilled each time a run has caught up.
        """
        row_counts = []

        def write_batch(files: DataFrame, _: ProgressMarker | None = None) -> None:
            row_counts.append(self._load(files, "stream"))

        with session_settings(self._spark, self._settings):
            stream = self.zone.files(self._stream_reader(max_files))
            run_stream(stream, self.table.checkpoint_path, write_batch)
            listing = self.zone.files(self._spark.read)
            if (
                not self.table.exists()
                or not self._without(
                    listing, self._list_of(self.table.version())
                ).isEmpty()
            ):
                write_batch(listing)
            if every:
                run_stream(stream, self.table.checkpoint_path, write_batch, every=every)
        return self._reported(sum(row_counts))

    def arriving_rows(self, max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
        """Read a JSON landing zone as a streaming DataFrame of bronze rows. Requires an explicit or stored schema."""
        columns = self._columns([])
        if not columns:
            raise ValueError(
                f"no schema is known for {self.zone.source}; give one or load the zone once"
            )
        return self._rows(
            self.zone.open_stream(self._stream_reader(max_files)), columns, "stream"
        )

    def append(self, batch: SourceBatch) -> int:
        """Append a batch from a non-file source as one load. It must supply its own source file and source system."""
        return self._write(lambda: [batch], self._successor("append"), "batch")

    def _stream_reader(self, max_files: int) -> DataStreamReader:
        return self._spark.readStream.options(
            maxFilesPerTrigger=max_files, maxFileAge=MAX_FILE_AGE
        )

    def _reported(self, rows: int) -> int:
        log.info("bronze %s: %d rows written", self.zone.source, rows)
        return rows

    def _successor(self, mode: str) -> Version:
        current = self.table.version()
        if mode == "append" and current.schema:
            return current.followed_by(mode)
        return current.followed_by(
            mode, schema=StructType(), partition_by=[INGEST_DAY], paths=(), marks={}
        )

    def _load(self, listing: DataFrame, route: str, mode: str = "append") -> int:
        version = self._successor(mode)
        manifest = self._list_of(version)
        manifest_commit = self._extended_list(
            manifest, self._without(listing, manifest)
        )
        if version.schema and not manifest_commit.counts["rows"]:
            return 0
        manifest_commit.publish()
        if len(manifest_commit.version.paths) > _MAX_LOADED_FILES_DIRS:
            compact(self.loaded_files)
        marks = {**version.marks, _LOADED_FILES: self.loaded_files.version().number}
        return self._write(
            lambda: self._deliveries(manifest_commit.rows()),
            replace(version, marks=marks),
            route,
        )

    def _list_of(self, version: Version) -> Version:
        """Return the manifest version for a bronze version, rebuilding it from lineage for externally written data."""
        if version.paths and _LOADED_FILES not in version.marks:
            paths = self.zone.paths_in_lineage(self.table.read(version))
            return self._extended_list(
                Version(), paths.withColumn(LANDED_FILE, col("path"))
            ).version
        return self.loaded_files.version(version.marks.get(_LOADED_FILES, 0))

    def _extended_list(self, manifest: Version, files: DataFrame) -> PendingCommit:
        next_version = self.loaded_files.version().followed_by(
            "append", schema=files.schema, paths=manifest.paths
        )
        return self.loaded_files.draft(files, next_version)

    def _without(self, listing: DataFrame, manifest: Version) -> DataFrame:
        listing = listing.select(
            percent_decode(col(LANDED_FILE)).alias("path"), LANDED_FILE
        )
        return (
            listing.join(self.loaded_files.read(manifest), "path", "left_anti")
            if manifest.paths
            else listing
        )

    def _deliveries(self, files: DataFrame) -> Iterator[SourceBatch]:
        """Yield the files in batches of bounded size. Always yields at least one batch, which may be empty."""
        uris = (
            uri
            for (uri,) in files.select(LANDED_FILE).toLocalIterator(
                prefetchPartitions=True
            )
        )
        yield self.zone.open(self._spark, list(islice(uris, MAX_FILES_PER_BATCH)))
        while batch_uris := list(islice(uris, MAX_FILES_PER_BATCH)):
            yield self.zone.open(self._spark, batch_uris)

    def _write(
        self,
        get_batches: Callable[[], Iterable[SourceBatch]],
        version: Version,
        route: str,
    ) -> int:
        """Write all batches with the same schema and ingest time, and commit them atomically."""
        columns = self._columns(get_batches())
        ingested_at = timestamp_literal(datetime.now(UTC))
        rows_written = 0
        for batch in get_batches():
            df = self._rows(batch, columns, route, ingested_at)
            pending = self.table.draft(
                df, replace(version, schema=merge_schema(version.schema, df.schema))
            )
            version = pending.version
            rows_written = rows_written + pending.counts["rows"]
        self.table.publish(version)
        return rows_written

    def _columns(self, batches: Iterable[SourceBatch]) -> StructType:
        """Resolve the schema: the explicit one, or the stored one, which is inferred if missing and may evolve."""
        zone = self.zone
        if zone.schema and not zone.evolve:
            return self.schemas.save(zone.schema)
        schema = self.schemas.load() or zone.schema or StructType()
        if zone.evolve or not schema:
            inferred = reduce(
                common_type,
                (batch.infer_schema(zone.infer_types) for batch in batches),
                StructType(),
            )
            existing = set(schema.names)
            schema = self.schemas.save(
                StructType(
                    [
                        *schema,
                        *(field for field in inferred if field.name not in existing),
                    ]
                )
            )
        return zone.columns_of(schema)

    def _rows(
        self,
        batch: SourceBatch,
        columns: StructType,
        route: str,
        ingested_at: Column | None = None,
    ) -> DataFrame:
        return with_lineage(
            self.zone.with_origin(batch.records(columns)),
            self.zone.source,
            route,
            ingested_at,
        )
