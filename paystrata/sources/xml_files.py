"""Read XML records with Spark's reader, recovering as many as possible from malformed files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays, to_json
from pyspark.sql.types import StructType

from paystrata.functions.text import is_one_of, quoted
from paystrata.session import CASE_SENSITIVE_SETTINGS, session_settings
from paystrata.sources.reading import (
    LANDED_FILE,
    string_schema,
    load_files,
    cast_records,
)
from paystrata.sources.schemas import infer_fields, build_schema, infer_text_type
from paystrata.storage.scratch import materialize


class XmlFiles:
    """A reader for XML files that accepts any Spark reader ``options``.

    Each well-formed ``row_tag`` element is a record. Child elements map to fields by exact name. Values are
    trimmed, and empty values become null. A type mismatch marks the record as corrupt.
    """

    def __init__(
        self,
        spark: SparkSession,
        uris: Sequence[str],
        options: Mapping[str, str],
        row_tag: str,
    ):
        self._spark, self._uris = spark, uris
        self._options = {"rowTag": row_tag, "excludeAttribute": "true", **options}

    def infer_schema(self, infer_types: bool) -> StructType:
        columns_per_parser = (
            self._read(self._uris, None, by_element).columns
            for by_element in (False, True)
            if self._uris
        )
        field_names = list(
            {
                name.lower(): name
                for columns in columns_per_parser
                for name in columns
                if not name.startswith("_")
            }.values()
        )
        if not (field_names and infer_types):
            return string_schema(field_names)
        values = explode(
            map_from_arrays(lit(field_names), array(*map(quoted, field_names)))
        ).alias("field_name", "_text")
        return build_schema(
            infer_fields(
                self._texts(field_names)
                .select(values)
                .withColumn("kind", infer_text_type(col("_text")))
            )
        )

    def records(self, schema: StructType) -> DataFrame:
        struct_expr = f"struct({', '.join(map(quoted, schema.names))}) AS _texts"
        records_df = self._texts(schema.names).selectExpr(
            struct_expr, "STRING(NULL) AS _broken", LANDED_FILE
        )
        return cast_records(
            records_df, schema, [LANDED_FILE], to_json("_texts"), self._options
        )

    def _texts(self, field_names: Sequence[str]) -> DataFrame:
        """Read fields as strings, falling back to the legacy parser for files in which it finds more records.

        Spark's default parser supports all XML syntax but abandons a file at the first error. The legacy
        parser reads element by element but misses some uncommon syntax.
        """
        with session_settings(self._spark, CASE_SENSITIVE_SETTINGS):
            records_df = materialize(
                self._read(self._uris, field_names, by_element=False)
            )
            count_diff_df = self._read(
                self._uris, field_names, by_element=True
            ).selectExpr(LANDED_FILE, "1 AS more")
            count_diff_df = count_diff_df.union(
                records_df.selectExpr(LANDED_FILE, "-1")
            )
            count_diff_df = count_diff_df.groupBy(LANDED_FILE).agg(
                F.sum("more").alias("more")
            )
            malformed_files = [
                file for file, _ in count_diff_df.filter("more > 0").collect()
            ]
            if malformed_files:
                recovered_df = materialize(
                    self._read(malformed_files, field_names, by_element=True)
                )
                records_df = records_df.filter(
                    ~is_one_of(LANDED_FILE, malformed_files)
                ).union(recovered_df)
        return records_df.selectExpr(
            *(f"nullif({name}, '') AS {name}" for name in map(quoted, field_names)),
            LANDED_FILE,
        )

    def _read(
        self, uris: Sequence[str], field_names: Sequence[str] | None, by_element: bool
    ) -> DataFrame:
        reader = self._spark.read.format("xml").options(**self._options)
        reader = reader.options(
            mode="DROPMALFORMED", inferSchema=False, useLegacyXMLParser=by_element
        )
        return load_files(
            (
                reader
                if field_names is None
                else reader.schema(string_schema(field_names))
            ),
            uris,
        )
