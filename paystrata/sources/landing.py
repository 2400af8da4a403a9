"""Landing zone configuration: where a source delivers its files and how to read them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    decode,
    element_at,
    lit,
    size,
    split,
    substr,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from paystrata.functions.text import percent_decode
from paystrata.records import SOURCE_FILE, SOURCE_SYSTEM
from paystrata.sources.archive import archived_name
from paystrata.sources.columnar import ColumnarFiles
from paystrata.sources.csv_files import CsvFiles
from paystrata.sources.json_files import RAW_TEXT, JsonTexts
from paystrata.sources.reading import LANDED_FILE, SourceBatch, load_files
from paystrata.sources.schemas import ANY_NAME, PLAIN_NAME, select_schema_fields
from paystrata.sources.xml_files import XmlFiles
from paystrata.storage.files import Folder

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Options not passed to the JSON parser: its input is already split and decoded, and malformed data is always kept.
_NON_PARSER_OPTIONS = ("mode", "encoding", "charset", "linesep", "multiline")


@dataclass(frozen=True)
class LandingZone:
    """The location, format and schema settings for a source's files.

    Attributes:
        source: The source name, also used as the name of its bronze table.
        folder: The landing root. It is searched recursively, so files may be in daily subfolders, for example.
        file_format: json, csv, xml or any other format that Spark reads (parquet, orc, text).
        schema: The record schema. If None, it is inferred on the first load and stored.
        multi_line: Read each JSON file as a whole document instead of one record per line.
        options: Spark reader options for the format, such as ``sep`` or ``encoding``. Headers are
            matched and nonconforming data is rescued regardless of these options.
        row_tag: The XML element that holds one record.
        evolve: Enable schema evolution: add new keys as columns instead of rescuing them.
        infer_types: Infer column types from their values; otherwise inferred columns are strings.
        nested: Store inferred JSON objects and arrays as struct and array columns instead of strings.
        column_pattern: The regex that a JSON key must match to become a column. Other keys are rescued.
        folder_per_system: Whether the zone is shared, with top-level folders named after the source systems.
        restored: Whether the files were restored from an archive. If so, lineage uses their archived names.
    """

    source: str
    folder: str
    file_format: str = "json"
    schema: StructType | None = None
    multi_line: bool = False
    options: Mapping[str, str] = field(default_factory=dict)
    row_tag: str = "transaction"
    evolve: bool = False
    infer_types: bool = True
    nested: bool = False
    column_pattern: str = PLAIN_NAME
    folder_per_system: bool = False
    restored: bool = False

    def files(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """List landed file URIs in ``_landed_file``, as a batch or a stream, without opening the files."""
        listing_reader = (
            reader.format("binaryFile")
            .schema(_FILE_LISTING_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        return (
            listing_reader.options(**self.options)
            .load(self.folder)
            .select(col("_metadata.file_path").alias(LANDED_FILE))
        )

    def open(self, spark: SparkSession, uris: Sequence[str]) -> SourceBatch:
        """Return the format-specific reader for the given files."""
        if self.file_format == "json":
            return self._json(load_files(self._text_reader(spark.read), uris))
        if self.file_format == "csv":
            return CsvFiles(spark, uris, self.options)
        if self.file_format == "xml":
            return XmlFiles(spark, uris, self.options, self.row_tag)
        return ColumnarFiles(spark, uris, self.options, self.file_format)

    def open_stream(self, reader: DataStreamReader) -> SourceBatch:
        """Return a streaming reader for new JSON files. Other formats require inspecting each file first."""
        if self.file_format != "json":
            raise ValueError(
                f"{self.file_format} files can be streamed into bronze, but not past it"
            )
        text_df = (
            self._text_reader(reader)
            .option("recursiveFileLookup", True)
            .load(self.folder)
        )
        return self._json(text_df.withColumn(LANDED_FILE, col("_metadata.file_path")))

    def columns_of(self, inferred_schema: StructType) -> StructType:
        """Build the table schema from the zone's configured schema and an inferred schema."""
        if self.file_format == "json":
            return select_schema_fields(
                inferred_schema, self.column_pattern, self.nested, self.schema
            )
        return select_schema_fields(
            inferred_schema, ANY_NAME, nested=True, given=self.schema
        )

    def with_origin(self, df: DataFrame) -> DataFrame:
        """Replace ``_landed_file``, if present, with lineage columns for the relative path and source system."""
        if LANDED_FILE not in df.columns:
            return df
        relative_path_start = lit(len(self._root(df.sparkSession)) + 2)
        file = substr(percent_decode(col(LANDED_FILE)), relative_path_start)
        system = lit(self.source)
        if self.folder_per_system:
            parts = split(file, "/", 2)
            file = element_at(parts, -1)
            system = when(size(parts) == 2, parts[0]).otherwise(system)
        if self.restored:
            file = archived_name(file)
            system = archived_name(system)
        return df.withColumns({SOURCE_FILE: file, SOURCE_SYSTEM: system}).drop(
            LANDED_FILE
        )

    def paths_in_lineage(self, bronze_df: DataFrame) -> DataFrame:
        """Return the landing zone ``path`` of each distinct file in the bronze lineage columns."""
        system_cols = [SOURCE_SYSTEM] if self.folder_per_system else []
        path = concat_ws(
            "/", lit(self._root(bronze_df.sparkSession)), *system_cols, SOURCE_FILE
        )
        return bronze_df.select(path.alias("path")).distinct()

    def _root(self, spark: SparkSession) -> str:
        return Folder(spark, self.folder).path.rstrip("/")

    def _option(self, *names: str) -> str | None:
        return next(
            (
                str(value)
                for name, value in self.options.items()
                if name.lower() in names
            ),
            None,
        )

    @property
    def _whole_documents(self) -> bool:
        return self.multi_line or (self._option("multiline") or "").lower() == "true"

    def _text_reader(
        self, reader: DataFrameReader | DataStreamReader
    ) -> DataFrameReader | DataStreamReader:
        return (
            reader.format("text")
            .options(**self.options)
            .option("wholetext", self._whole_documents)
        )

    def _json(self, text_df: DataFrame) -> JsonTexts:
        encoding = self._option("encoding", "charset")
        text = col("value")
        text = (
            decode(text.cast("binary"), encoding)
            if encoding and encoding.upper() != "UTF-8"
            else text
        )
        dialect = {
            name: str(value)
            for name, value in self.options.items()
            if name.lower() not in _NON_PARSER_OPTIONS
        }
        return JsonTexts(
            text_df.select(text.alias(RAW_TEXT), LANDED_FILE),
            self._whole_documents,
            dialect,
        )
