"""A versioned Parquet table with atomic commits.

Plain Parquet cannot be overwritten while it is being read, and a failed overwrite loses the data.
Each change is therefore written to a new folder and committed with a numbered JSON manifest listing
the table's folders. Readers see a consistent snapshot from before or after the commit, and no
version references the orphan files of a failed write.

Changes are tracked per partition folder of each write, never per file.
The table assumes a single writer; if two writers start from the same version, the later one fails with
``ConcurrentWriteError``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from paystrata.functions.text import quoted
from paystrata.session import (
    CONCURRENT_WRITER_SETTINGS,
    listing_settings,
    session_settings,
)
from paystrata.storage.files import Folder, Journal, uri_to_path
from paystrata.storage.scratch import create_empty_df

DATA_FILE = "_data_file"
DATA_FOLDER = "_data_folder"

# Spark discovers each write's folder as a partition column, so its name must not collide with a business column.
_WRITE = "_write"
_LOCATION = {
    DATA_FILE: "_metadata.file_path",
    DATA_FOLDER: "left(_metadata.file_path, length(_metadata.file_path) - length(_metadata.file_name) - 1)",
}


class MissingTableError(LookupError):
    """The table has never been written, or has been dropped."""


class ProgressMarker(NamedTuple):
    """A writer's position, such as a streaming batch ID.

    It is committed atomically with the data, which makes retried writes idempotent.
    """

    writer: str
    position: int


@dataclass(frozen=True)
class Version:
    """Metadata for one table snapshot.

    Attributes:
        paths: The snapshot's data folders, or external paths registered with ``adopt``.
        written: The folder that this version added, if any.
        emptied_at: The number of the version that last truncated or dropped the table.
    """

    number: int = 0
    operation: str = "none"
    schema: StructType | None = None
    partition_by: Sequence[str] = ()
    paths: Sequence[str] = ()
    written: str | None = None
    marks: Mapping[str, int] = field(default_factory=dict)
    emptied_at: int = 0

    def followed_by(self, operation: str, **changes) -> Version:
        return replace(
            self,
            **{
                "number": self.number + 1,
                "operation": operation,
                "written": None,
                **changes,
            },
        )


@dataclass(frozen=True)
class PendingCommit:
    """A staged write that is not visible to readers until it is committed."""

    table: Table
    version: Version
    written_schema: StructType
    counts: Mapping[str, int]

    def rows(self) -> DataFrame:
        """Read the staged rows."""
        return self.table.read_written(self.version, self.written_schema)

    def publish(self, mark: ProgressMarker | None = None) -> int:
        """Commit the staged write and return the number of rows written."""
        marks = {**self.version.marks, **({mark.writer: mark.position} if mark else {})}
        self.table.publish(replace(self.version, marks=marks))
        return self.counts["rows"]


def merge_schema(schema: StructType, other: StructType) -> StructType:
    """Extend ``schema`` with the new columns in ``other``. Shared columns must have the same type."""
    existing_types = {
        column.name.lower(): column.dataType.simpleString() for column in schema
    }
    for column in other:
        incoming_type = column.dataType.simpleString()
        existing_type = existing_types.get(column.name.lower(), incoming_type)
        if existing_type != incoming_type:
            raise TypeError(
                f"column {column.name} is stored as {existing_type} but given as {incoming_type}"
            )
    return StructType(
        [
            *schema,
            *(column for column in other if column.name.lower() not in existing_types),
        ]
    ).toNullable()


class Table:
    """A versioned table stored at ``path``. ``on_publish`` is called after each commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_publish: Callable[[Table], None] | None = None,
    ):
        self.spark = spark
        self.path = Folder(spark, path).path
        self.data_path = f"{self.path}/data"
        self._journal = Journal(spark, f"{self.path}/versions")
        self._on_publish = on_publish
        self._current = Version()
        self._own_writes: set[str] = set()

    @property
    def checkpoint_path(self) -> str:
        """The checkpoint location of the stream writing to this table. A truncate or drop starts a new checkpoint."""
        return f"{self.path}/checkpoints/{self.version().emptied_at}"

    def version(self, number: int | None = None) -> Version:
        """Return the current version, or an earlier one by number."""
        if number is None:
            self._current = self.version(self._journal.last_number())
        if number is None or number == self._current.number:
            return self._current
        if number == 0:
            return Version()
        manifest = self._journal.read(number)
        return Version(
            **{
                **manifest,
                "schema": manifest["schema"]
                and StructType.fromJson(manifest["schema"]),
            }
        )

    def versions_after(self, number: int) -> list[Version]:
        """Return the versions after ``number``, oldest first."""
        return [self.version(n) for n in range(number + 1, self.version().number + 1)]

    def exists(self) -> bool:
        return self.version().schema is not None

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no data files."""
        return not self.version().paths

    def has_column(self, name: str) -> bool:
        schema = self.version().schema
        return schema is not None and name in schema.names

    def has_reached(self, mark: ProgressMarker | None) -> bool:
        """Return whether this progress marker, or a later one from the same writer, has been committed."""
        return (
            mark is not None
            and self.version().marks.get(mark.writer, -1) >= mark.position
        )

    def read(
        self, version: Version | None = None, *, located: bool = False
    ) -> DataFrame:
        """Read a snapshot, defaulting to the current version. Later writes don't affect the result.

        ``located`` adds the URIs of each row's file and folder as ``_data_file`` and ``_data_folder``.
        """
        version = version or self.version()
        if version.schema is None:
            raise MissingTableError(f"there is no table at {self.path}")
        if version.paths:
            df = self._load(
                self.spark.read.format("parquet").schema(version.schema), version
            )
        else:
            df = create_empty_df(self.spark, version.schema)
        location_exprs = [
            f"{uri if version.paths else 'STRING(NULL)'} AS {name}"
            for name, uri in _LOCATION.items()
        ]
        return df.selectExpr(
            *map(quoted, version.schema.names), *(location_exprs if located else [])
        )

    def files(self) -> DataFrame:
        """List current data files with their partition columns, ``_data_file``, ``_data_folder`` and ``file_bytes``."""
        version = self.version()
        if not version.paths:
            return self.read(located=True).selectExpr(
                *version.partition_by, *_LOCATION, "0L AS file_bytes"
            )
        files_df = self._load(self.spark.read.format("binaryFile"), version)
        partition_cols = [
            col(name).cast(version.schema[name].dataType)
            for name in version.partition_by
        ]
        location_cols = [expr(uri).alias(name) for name, uri in _LOCATION.items()]
        return files_df.select(
            *partition_cols, *location_cols, col("length").alias("file_bytes")
        )

    def _load(self, reader: DataFrameReader, version: Version) -> DataFrame:
        if version.partition_by:
            reader = reader.option("basePath", self.data_path)
        with session_settings(self.spark, listing_settings(self.spark)):
            return reader.load(list(version.paths))

    def split(
        self, version: Version, folders: Collection[str]
    ) -> tuple[Version, Version]:
        """Split a version into the paths that match the given ``_data_folder`` values and those that don't."""
        target_paths = {uri_to_path(folder) for folder in folders}
        ancestor_paths = {
            folder[:i]
            for folder in target_paths
            for i, char in enumerate(folder)
            if char == "/"
        }
        partition_glob = "/".join("*=*" for _ in version.partition_by)
        matched, unmatched = [], []
        for path in version.paths:
            for subpath in (
                Folder(self.spark, path).paths(partition_glob)
                if path in ancestor_paths
                else [path]
            ):
                # A path registered with adopt() can be a single file.
                (
                    matched
                    if target_paths & {subpath, subpath.rpartition("/")[0]}
                    else unmatched
                ).append(subpath)
        return replace(version, paths=matched), replace(version, paths=unmatched)

    def read_written(
        self, version: Version, schema: StructType | None = None
    ) -> DataFrame:
        """Read only the folder that ``version`` added."""
        paths = [version.written] if version.written else []
        return self.read(replace(version, paths=paths, schema=schema or version.schema))

    def read_marked(self, mark: ProgressMarker) -> DataFrame:
        """Read the rows committed with this progress marker, regardless of later changes to the table."""
        version = self.version()
        while (previous := self.version(version.number - 1)).marks.get(
            mark.writer, -1
        ) >= mark.position:
            version = previous
        return self.read_written(version)

    def draft(
        self,
        df: DataFrame,
        version: Version,
        counts: Mapping[str, Column] | None = None,
    ) -> PendingCommit:
        """Stage ``df`` as an addition to the uncommitted ``version``.

        The row count and any additional ``counts`` are collected as observed metrics during the write.
        """
        folder = f"{self.data_path}/{_WRITE}={version.number}-{version.operation}-{uuid.uuid4().hex}"
        self._own_writes.add(folder)
        observation = Observation()
        metrics = [
            count.alias(name)
            for name, count in {"rows": F.count("*"), **(counts or {})}.items()
        ]
        with session_settings(df.sparkSession, CONCURRENT_WRITER_SETTINGS):
            df.observe(observation, *metrics).write.partitionBy(
                *version.partition_by
            ).parquet(folder)
        written_path = folder if observation.get["rows"] else None
        paths = [*version.paths, *([written_path] if written_path else [])]
        return PendingCommit(
            self,
            replace(version, paths=paths, written=written_path),
            df.schema,
            observation.get,
        )

    def publish(self, version: Version) -> None:
        """Commit ``version``, which must directly follow the current version."""
        self._journal.write(
            version.number,
            {**vars(version), "schema": version.schema and version.schema.jsonValue()},
        )
        self._current = version
        if self._on_publish:
            self._on_publish(self)

    def create(self, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish(
                self.version().followed_by(
                    "create", schema=schema.toNullable(), partition_by=partition_by
                )
            )

    def adopt(self, parquet_path: str) -> None:
        """Register immutable Parquet data as the table's content without copying it.

        Partitioned data is copied instead, because its partition values are stored in the folder names.
        """
        df = self.spark.read.parquet(parquet_path)
        folder = Folder(self.spark, parquet_path)
        if folder.names("*=*"):
            self.overwrite(df)
        else:
            self.publish(
                self.version().followed_by(
                    "adopt", schema=df.schema, partition_by=(), paths=[folder.path]
                )
            )

    def overwrite(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        mark: ProgressMarker | None = None,
    ) -> int:
        """Replace the data, schema, partitioning and progress markers. Return the number of rows written."""
        if self.has_reached(mark):
            return 0
        schema = df.schema.toNullable()
        version = self.version().followed_by(
            "overwrite", schema=schema, partition_by=partition_by, paths=(), marks={}
        )
        return self.draft(df, version).publish(mark)

    def append(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        mark: ProgressMarker | None = None,
    ) -> int:
        """Append rows and return the number written. New columns evolve the schema and are null in existing rows.

        ``partition_by`` applies only if this call creates the table.
        """
        current = self.version()
        if current.schema is None:
            return self.overwrite(df, partition_by, mark)
        if self.has_reached(mark):
            return 0
        version = current.followed_by(
            "append", schema=merge_schema(current.schema, df.schema)
        )
        return self.draft(df, version).publish(mark)

    def truncate(self) -> None:
        """Remove all rows and keep the schema."""
        if not self.exists():
            raise MissingTableError(f"there is no table at {self.path}")
        current = self.version()
        self.publish(
            current.followed_by(
                "truncate", paths=(), marks={}, emptied_at=current.number + 1
            )
        )

    def drop(self) -> None:
        """Drop the table if it exists. Earlier versions remain readable by number."""
        if self.exists():
            number = self.version().number + 1
            self.publish(Version(number, "drop", emptied_at=number))

    def unused_folders(self) -> list[str]:
        """List the folders that were replaced, or staged but never committed."""
        return [
            folder
            for path in Folder(self.spark, self.data_path).paths("*=*")
            for folder in self._unused(path)
        ]

    def purge(self) -> list[str]:
        """Delete the :meth:`unused_folders` written by this instance. Versions that reference them become unreadable.

        Unused folders from other runs are never deleted; they are returned for the storage owner to clean up.
        """
        for write_path in self._own_writes:
            for folder in self._unused(write_path):
                Folder(self.spark, folder).remove()
        return self.unused_folders()

    def _unused(self, folder: str) -> list[str]:
        active_paths = self.version().paths
        if any(path.startswith(f"{folder}/") for path in active_paths):
            return [
                unused
                for child in Folder(self.spark, folder).paths("*=*")
                for unused in self._unused(child)
            ]
        return [] if folder in active_paths else [folder]
