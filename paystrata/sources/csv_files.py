"""Read CSV files with differing headers.

Spark's CSV reader maps values to columns by position, which silently misaligns such files. To avoid
this, files are grouped by header and each group is read with its own columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    from_csv,
    get,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_csv,
    to_json,
)
from pyspark.sql.types import StructType

from paystrata.records import CORRUPT_RECORD
from paystrata.sources.reading import (
    LANDED_FILE,
    string_schema,
    load_files,
    cast_records,
)
from paystrata.sources.schemas import infer_fields, build_schema, infer_text_type

# RFC 4180 with LF or CRLF line endings. Set multiLine=false to let Spark split large files.
_DEFAULTS = {"header": "true", "multiline": "true", "linesep": "\n", "escape": '"'}
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnnameofcorruptrecord": CORRUPT_RECORD,
    "columnpruning": "false",
}
_END_OF_HEADER = "end of the header"


class CsvFiles:
    """CSV reader that accepts any Spark reader ``options``. With ``header=false``, cells map to the schema by position.

    A record is corrupt if its cell count differs from the header's or a cell has the wrong type. Empty
    cells and missing columns become null, and columns not in the schema are ignored.
    """

    def __init__(
        self, spark: SparkSession, uris: Sequence[str], options: Mapping[str, str]
    ):
        self._spark, self._uris = spark, uris
        self._options = (
            _DEFAULTS
            | {name.lower(): str(value) for name, value in options.items()}
            | _PERMISSIVE_OPTIONS
        )
        self._has_header = self._options.pop("header").lower() == "true"

    def infer_schema(self, infer_types: bool) -> StructType:
        if not self._has_header:
            raise ValueError("CSV files without a header need a schema")
        cell_dfs = (
            df.select(
                inline(arrays_zip(lit(header), "_cells")).alias("field_name", "_cell")
            )
            for header, df in self._tables(self._by_header)
        )
        named_cells_df = reduce(DataFrame.union, cell_dfs).filter("field_name != ''")
        return build_schema(
            infer_fields(
                named_cells_df.withColumn("kind", infer_text_type(col("_cell")))
            ),
            infer_types,
        )

    def records(self, schema: StructType) -> DataFrame:
        def align_to_schema(header: list[str]) -> Column:
            column_indexes = {
                name: header.index(name) if name in header else -1
                for name in schema.names
            }
            return struct(
                *(
                    get("_cells", index).alias(name)
                    for name, index in column_indexes.items()
                )
            )

        header_groups = (
            self._by_header if self._has_header else [(schema.names, self._uris)]
        )
        aligned_dfs = (
            df.withColumn("_texts", align_to_schema(header))
            for header, df in self._tables(header_groups)
        )
        return cast_records(
            reduce(DataFrame.union, aligned_dfs),
            schema,
            [LANDED_FILE],
            to_json("_texts"),
            self._options,
        )

    def _read(
        self, uris: Sequence[str], num_columns: int, skip_header: bool
    ) -> DataFrame:
        schema = string_schema([*(f"_{i}" for i in range(num_columns)), CORRUPT_RECORD])
        reader = self._spark.read.format("csv").options(
            **self._options, header=skip_header
        )
        return load_files(reader.schema(schema), uris)

    def _tables(
        self, header_groups: Sequence[tuple[list[str], Sequence[str]]]
    ) -> Iterator[tuple[list[str], DataFrame]]:
        """Yield ``(header, df)`` per group, with values in the ``_cells`` array and raw malformed records in ``_broken``."""
        for header, uris in header_groups or [([""], [])]:
            # CRLF endings leave a trailing CR in the last cell. In a malformed record, any cell can be the last.
            strip_cr = r"nullif(regexp_replace({}, '\\r\\z', ''), '')".format
            cell_exprs = [
                f"IF({CORRUPT_RECORD} IS NULL, _{i}, {strip_cr(f'_{i}')})"
                for i in range(len(header) - 1)
            ]
            cell_exprs.append(strip_cr(f"_{len(cell_exprs)}"))
            df = self._read(uris, len(header), self._has_header)
            df = df.filter(rf"NOT (_0 <=> '\r' AND nvl({CORRUPT_RECORD}, '') = '')")
            yield header, df.selectExpr(
                f"array({', '.join(cell_exprs)}) AS _cells",
                f"{CORRUPT_RECORD} AS _broken",
                LANDED_FILE,
            )

    @cached_property
    def _by_header(self) -> list[tuple[list[str], list[str]]]:
        """The column names and file URIs for each distinct header."""
        # With a single-column schema, Spark treats every wider record as malformed and returns its raw text.
        row_position = struct(
            "_metadata.file_block_start", monotonically_increasing_id()
        )
        records_df = self._read(self._uris, 1, skip_header=False).withColumn(
            "place", row_position
        )
        raw_headers_df = records_df.groupBy(LANDED_FILE).agg(
            min_by(coalesce(CORRUPT_RECORD, "_0", lit("")), "place").alias("text")
        )
        header_groups = (
            raw_headers_df.groupBy("text").agg(collect_list(LANDED_FILE)).collect()
        )

        sentinel_suffix = to_csv(
            struct(lit(None).cast("string"), lit(_END_OF_HEADER)), self._options
        )

        def parse_header(text: str) -> Column:
            padded_schema = string_schema(
                [f"_{i}" for i in range(len(re.findall(r"\W", text)) + 2)]
            )
            return from_csv(
                concat(lit(text.removesuffix("\r")), sentinel_suffix),
                padded_schema.simpleString(),
                dialect,
            )

        dialect = {
            name: value for name, value in self._options.items() if name != "linesep"
        }
        headers = (
            self._spark.sql("SELECT 1")
            .select(*(parse_header(text) for text, _ in header_groups))
            .first()
        )
        column_names = (
            [name or "" for name in header[: header.index(_END_OF_HEADER)]]
            for header in headers
        )
        return list(zip(column_names, (uris for _, uris in header_groups)))
