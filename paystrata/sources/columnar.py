"""Read self-describing file formats such as Parquet and ORC, with handling for corrupt files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.types import StructType

from paystrata.functions.text import is_one_of, quoted
from paystrata.records import CORRUPT_RECORD, RESCUED_DATA
from paystrata.session import session_settings
from paystrata.sources.reading import LANDED_FILE, load_files
from paystrata.storage.scratch import create_local_df

# An empty file contains only a footer. A file above this size that yields no records is treated as corrupt.
_MAX_FOOTER_BYTES = 16 * 2**20

# Up to this size, reading the whole file costs little more than reading its footer.
_SMALL_FILE_BYTES = 2**20

_ARROW_FORMATS = ("parquet", "orc")
_IGNORE_CORRUPT_OPTION = "ignoreCorruptFiles"
_IGNORE_CORRUPT_SETTING = "spark.sql.files.ignoreCorruptFiles"


class ColumnarFiles:
    """Reader that matches columns by name and emits one corrupt record for each file it cannot read in full.

    Read errors are ignored only while detecting corrupt files. The rest are then read strictly, so no file
    is partially loaded.

    Every load makes Spark fetch the status of each file in a single process, so the full file list is
    passed to Spark only once for the schema and once for the records.
    """

    def __init__(
        self,
        spark: SparkSession,
        uris: Sequence[str],
        options: Mapping[str, str],
        file_format: str,
    ):
        self._spark = spark
        self._uris = uris
        self._format = file_format
        self._options = {
            name: value
            for name, value in options.items()
            if name.lower() != _IGNORE_CORRUPT_OPTION.lower()
        }

    def infer_schema(self, infer_types: bool) -> StructType:
        sample_uris = self._one_of_each_layout()
        empty_schema_df = load_files(
            self._reader().option(_IGNORE_CORRUPT_OPTION, True).schema(StructType()),
            sample_uris,
        )
        readable_uris = sorted(self._rows_in_footers(empty_schema_df, sample_uris))
        if not readable_uris:
            return StructType()
        merge_schema_reader = (
            self._reader()
            .option(_IGNORE_CORRUPT_OPTION, False)
            .option("mergeSchema", True)
        )
        return load_files(merge_schema_reader, readable_uris).drop(LANDED_FILE).schema

    def records(self, schema: StructType) -> DataFrame:
        df = load_files(self._reader().schema(schema), self._uris)
        force_decode_expr = expr(
            f"hash(0{''.join(f', count({quoted(name)})' for name in schema.names)})"
        )
        with session_settings(self._spark, {_IGNORE_CORRUPT_SETTING: "true"}):
            footer_counts = self._rows_in_footers(df, self._uris)
            decoded_counts = (
                df.groupBy(LANDED_FILE).agg(F.count("*"), force_decode_expr).collect()
            )
        excluded_uris = set(self._uris) - {
            uri for uri, count, _ in decoded_counts if count == footer_counts[uri]
        }
        if self._spark.conf.get(_IGNORE_CORRUPT_SETTING).lower() == "true":
            df = load_files(
                self._reader().option(_IGNORE_CORRUPT_OPTION, False).schema(schema),
                self._uris,
            )

        error_message = f"not a readable {self._format} file"
        corrupt_records = [
            {CORRUPT_RECORD: error_message, LANDED_FILE: uri}
            for uri in excluded_uris
            if footer_counts.get(uri) != 0
        ]
        corrupt_records = create_local_df(
            self._spark,
            corrupt_records,
            f"{CORRUPT_RECORD} string, {LANDED_FILE} string",
        )
        # Spark pushes the path filter down to the file listing, so excluded files are not opened again.
        df = df.filter(~is_one_of(LANDED_FILE, excluded_uris)).unionByName(
            corrupt_records, allowMissingColumns=True
        )
        return df.selectExpr(
            *map(quoted, schema.names),
            CORRUPT_RECORD,
            f"{CORRUPT_RECORD} AS {RESCUED_DATA}",
            LANDED_FILE,
        )

    def _reader(self) -> DataFrameReader:
        return self._spark.read.format(self._format).options(**self._options)

    def _one_of_each_layout(self) -> Sequence[str]:
        """Return one file per distinct schema, plus every file whose schema is unknown."""
        if not self._uris or self._format not in _ARROW_FORMATS:
            return self._uris
        schema_groups = self._layouts(self._uris, _SMALL_FILE_BYTES).groupBy(
            coalesce("layout", LANDED_FILE)
        )
        return [uri for _, uri in schema_groups.agg(F.min(LANDED_FILE)).collect()]

    def _rows_in_footers(
        self, scan_df: DataFrame, uris: Sequence[str]
    ) -> dict[str, int]:
        """Return the footer row count of each file that can be opened, without reading any columns.

        ``scan_df`` must be a scan of ``uris`` that ignores corrupt files.
        """
        row_counts = dict(scan_df.groupBy(LANDED_FILE).count().collect())
        return row_counts | dict.fromkeys(
            self._without_records([uri for uri in uris if uri not in row_counts]), 0
        )

    def _without_records(self, uris: Sequence[str]) -> Sequence[str]:
        """Return the valid empty files among those that yielded no rows. Spark cannot tell them from corrupt files."""
        if not uris or self._format not in _ARROW_FORMATS:
            return uris
        return [
            uri
            for (uri,) in self._layouts(uris, _MAX_FOOTER_BYTES)
            .dropna()
            .select(LANDED_FILE)
            .collect()
        ]

    def _layouts(self, uris: Sequence[str], max_bytes: int) -> DataFrame:
        """Return each file with its schema fingerprint in ``layout``, or null if it is too large or cannot be opened."""
        is_orc = self._format == "orc"

        # Nested and self-contained so that executors do not need this package installed.
        def fingerprint_batches(batches):
            from hashlib import sha256

            import pyarrow as pa
            from pyarrow import orc, parquet

            def serialize_schema(file):
                if is_orc:
                    return file.schema.remove_metadata().serialize()
                spark_schema = (file.metadata.metadata or {}).get(
                    b"org.apache.spark.sql.parquet.row.metadata", b""
                )
                # Skip the first line, which contains the Python object's memory address.
                return str(file.schema).partition("\n")[2].encode() + spark_schema

            def fingerprint_schema(uri, content):
                file = None
                try:
                    file = (orc.ORCFile if is_orc else parquet.ParquetFile)(
                        pa.BufferReader(content.as_buffer())
                    )
                    return sha256(serialize_schema(file)).hexdigest()
                except (pa.ArrowException, OSError, UnicodeError):
                    return file and uri.as_py()

            for batch in batches:
                fingerprints = pa.array(
                    list(map(fingerprint_schema, batch[0], batch[1])), pa.string()
                )
                yield batch.select([0]).append_column("layout", fingerprints)

        files_df = load_files(self._spark.read.format("binaryFile"), uris)
        is_small = col("length") <= max_bytes
        small_files_df = files_df.filter(is_small).select(LANDED_FILE, "content")
        large_files_df = files_df.filter(~is_small)
        fingerprints_df = small_files_df.mapInArrow(
            fingerprint_batches, f"{LANDED_FILE} string, layout string"
        )
        return fingerprints_df.unionByName(
            large_files_df.select(LANDED_FILE), allowMissingColumns=True
        )
