"""Manage lakehouse layers and the storage locations and catalog names of their tables."""

from __future__ import annotations

import logging
import os.path
import re
import zlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paystrata.functions.text import quoted, sql_text
from paystrata.storage.files import Folder
from paystrata.storage.scratch import create_local_df, new_folder
from paystrata.storage.table import Table

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
CONTROL = "control"

_PLAIN_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


class LayerNotEmptyError(RuntimeError):
    """Raised when a layer's namespace cannot be dropped because it still contains tables."""


def _validate_name(name: str) -> str:
    if not _PLAIN_NAME.fullmatch(name):
        raise ValueError(f"{name!r} is not a name of letters, digits and underscores")
    return name


def table_name_for(text: str) -> str:
    """Convert any string, such as a source name, to a valid table name.

    Lowercase alphanumeric names that start with a letter are returned unchanged.
    """
    if re.fullmatch(r"[a-z][a-z0-9]*", text):
        return text
    return f"x{re.sub(r'[^a-z0-9]', '', text.lower())[:40]}_{zlib.crc32(text.encode()):08x}"


class Lakehouse:
    """Tables stored at ``<root>/<layer>/<entity>``, with logs, schemas and models in ``<root>/control``.

    If ``name`` is set, the layers are also registered as the catalog namespaces ``<name>_bronze``,
    ``<name>_silver`` and ``<name>_gold``. Each table is exposed as a view of its current version,
    which is refreshed on every write.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root).path
        self.name = name and _validate_name(name)
        self._tables: dict[tuple[str, str], Table] = {}
        self._sql_names: dict[tuple[str, str], str] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, *, in_catalog: bool = False) -> Lakehouse:
        """Create an empty lakehouse under the session's shared folder."""
        root = new_folder(spark, "lake")
        return cls(
            spark,
            root,
            root.rpartition("/")[2].replace("-", "_") if in_catalog else None,
        )

    def table(self, layer: str, entity: str) -> Table:
        if layer not in (*LAYERS, CONTROL):
            raise ValueError(f"unknown layer {layer!r}")
        if (layer, entity) not in self._tables:
            refresh_view = partial(self._point_view, layer, entity)
            self._tables[layer, entity] = Table(
                self.spark,
                f"{self.root}/{layer}/{_validate_name(entity)}",
                refresh_view,
            )
        return self._tables[layer, entity]

    def bronze(self, entity: str) -> Table:
        return self.table("bronze", entity)

    def silver(self, entity: str) -> Table:
        return self.table("silver", entity)

    def gold(self, entity: str) -> Table:
        return self.table("gold", entity)

    def control(self, entity: str) -> Table:
        return self.table(CONTROL, entity)

    def control_path(self, artifact_type: str, name: str) -> str:
        """Return the folder for non-table state. ``artifact_type`` is ``schemas`` or ``models``."""
        return f"{self.root}/{CONTROL}/{artifact_type}/{_validate_name(name)}"

    def namespace(self, layer: str) -> str:
        if not self.name:
            raise ValueError("this lakehouse has no name, so it is not in the catalog")
        return f"{self.name}_{_validate_name(layer)}"

    def sql_name(self, layer: str, entity: str) -> str:
        """Return the table's catalog name for use in SQL."""
        return (
            self._sql_names.get((layer, entity))
            or f"{self.namespace(layer)}.{_validate_name(entity)}"
        )

    def name_table(self, layer: str, entity: str, sql_name: str) -> None:
        """Maintain the table's view under a custom name in any existing namespace, instead of its default name."""
        self._sql_names[layer, entity] = ".".join(
            map(_validate_name, sql_name.split("."))
        )
        if self.table(layer, entity).exists():
            self._point_view(layer, entity, self.table(layer, entity))

    def entities(self, layer: str) -> list[str]:
        """List the names of the tables in a layer."""
        folders = Folder(self.spark, f"{self.root}/{layer}").names()
        return [
            name
            for name in folders
            if _PLAIN_NAME.fullmatch(name) and self.table(layer, name).exists()
        ]

    def set_up(self) -> None:
        """Create any missing layers and register tables from earlier sessions in the catalog."""
        for layer in LAYERS:
            Folder(self.spark, self.root).make(layer)
            if self.name:
                self._create_namespace(layer)
                for entity in self.entities(layer):
                    self._point_view(layer, entity, self.table(layer, entity))

    def drop_namespace(self, layer: str) -> None:
        """Drop an empty layer's namespace from the catalog. This is a no-op if it does not exist."""
        if table_names := self._catalog_tables(layer):
            raise LayerNotEmptyError(
                f"{self.namespace(layer)} still holds the table {table_names[0]}"
            )
        self.spark.sql(f"DROP SCHEMA IF EXISTS {self.namespace(layer)} RESTRICT")

    def tear_down(self, layer: str) -> list[str]:
        """Drop a layer's catalog tables, then its namespace. This operation is idempotent.

        Each table is recorded with its row count in the ``dropped`` control table. Only data written by
        the current run is deleted; folders from other runs are returned for the storage owner to remove.

        Raises:
            LayerNotEmptyError: The namespace contains a table this lakehouse does not own. Nothing is dropped.
        """
        owned_tables = {entity.lower(): entity for entity in self.entities(layer)}
        catalog_tables = self._catalog_tables(layer)
        if unowned_tables := [
            name for name in catalog_tables if name not in owned_tables
        ]:
            raise LayerNotEmptyError(
                f"{self.namespace(layer)} holds {unowned_tables[0]}, which belongs to someone else"
            )
        remaining_paths = []
        for entity in map(owned_tables.get, catalog_tables):
            audit_entry = {
                "layer": layer,
                "entity": entity,
                "row_count": self.row_count(layer, entity),
            }
            log.info(
                "dropping %(layer)s.%(entity)s with %(row_count)d rows", audit_entry
            )
            audit_df = create_local_df(
                self.spark,
                [audit_entry],
                "layer string, entity string, row_count bigint",
            )
            self.control("dropped").append(audit_df)
            self.table(layer, entity).drop()
            remaining_paths += self.table(layer, entity).purge()
        self.drop_namespace(layer)
        return remaining_paths

    def read(self, layer: str, entity: str) -> DataFrame:
        """Read a table, using its SQL name if the lakehouse is registered in the catalog."""
        return (
            self.spark.table(self.sql_name(layer, entity))
            if self.name
            else self.table(layer, entity).read()
        )

    def row_count(self, layer: str, entity: str) -> int | None:
        """Return a table's row count, or None if the table does not exist."""
        return (
            self.read(layer, entity).count()
            if self.table(layer, entity).exists()
            else None
        )

    def preview(
        self, layer: str, entity: str, order_by: str, num_rows: int = 2
    ) -> DataFrame:
        """Return the first ``num_rows`` rows sorted by ``order_by``, with the total row count in ``table_rows``."""
        df = self.read(layer, entity)
        return (
            df.orderBy(order_by)
            .limit(num_rows)
            .withColumn("table_rows", lit(df.count()).cast("bigint"))
        )

    def _catalog_tables(self, layer: str) -> list[str]:
        namespace = self.namespace(layer)
        if not self.spark.catalog.databaseExists(namespace):
            return []
        tables_df = self.spark.sql(f"SHOW TABLES IN {namespace}").filter(
            "NOT isTemporary"
        )
        return [row.tableName for row in tables_df.collect()]

    def _create_namespace(self, layer: str) -> None:
        # Dropping a namespace deletes its folder, so use a location that contains no table data.
        location = sql_text(f"{self.root}/{CONTROL}/namespaces/{layer}")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.namespace(layer)} LOCATION {location}"
        )

    def _point_view(self, layer: str, entity: str, table: Table) -> None:
        if (layer, entity) not in self._sql_names:
            if not self.name or layer == CONTROL:
                return
            self._create_namespace(layer)
        if table.exists():
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.sql_name(layer, entity)} AS {_select_version(table)}"
            )
        else:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.sql_name(layer, entity)}")


def _select_version(table: Table) -> str:
    """Build a SELECT statement that reads the paths of the table's current version."""
    version = table.version()
    source_clause, file_columns = "WHERE false", []
    # Schema merging opens every file on every query, so enable it only for tables that have gained columns.
    for merge_schemas in (False, True):
        if version.paths and not set(version.schema.names) <= set(file_columns):
            source_clause = _from_paths(table, version, merge_schemas)
            file_columns = table.spark.sql(f"SELECT * {source_clause}").columns
    select_exprs = []
    for column in version.schema:
        value = quoted(column.name) if column.name in file_columns else "NULL"
        select_exprs.append(
            f"CAST({value} AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
        )
    return f"SELECT {', '.join(select_exprs)} {source_clause}"


def _from_paths(table: Table, version: Version, merge_schemas: bool) -> str:
    """Build a version's FROM clause. It accepts only one path, so the rest go in the ``path`` option as a glob."""
    first_path, *other_paths = version.paths
    options = {"mergeSchema": str(merge_schemas)}
    if other_paths:
        parent = os.path.commonprefix(other_paths).rpartition("/")[0] + "/"
        options["path"] = (
            parent
            + "{"
            + ",".join(path.removeprefix(parent) for path in other_paths)
            + "}"
        )
    if version.partition_by:
        options["basePath"] = table.data_path
    options_sql = ", ".join(
        f"'{name}' = {sql_text(value)}" for name, value in options.items()
    )
    return f"FROM parquet.{quoted(first_path)} WITH ({options_sql})"
