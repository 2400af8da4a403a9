"""Tests for source readers and parsers. The malformed records are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyarrow import orc, parquet
from pyspark.sql.types import StructType

from paystrata.bronze.ingest import BronzeLoader
from paystrata.session import session_settings
from paystrata.sources.archive import restore_lines
from paystrata.sources.json_files import json_line_values, parse_json_documents
from paystrata.sources.json_lines import parse_json_lines
from paystrata.sources.landing import LandingZone
from paystrata.sources.schemas import infer_fields
from tests.support import (
    create_df,
    physical_plan,
    collect_sorted_rows,
    task_metrics,
    write_files,
)

SCHEMA = "id bigint, name string, amount double"


def parse_records(spark, parser, texts, *options):
    """Map each input text to its parsed records as (id, name, amount, is_corrupt) tuples."""
    raw_df = create_df(
        spark, [(text, text) for text in texts], "text string, origin string"
    )
    parsed_df = parser(raw_df, "text", StructType.fromDDL(SCHEMA), *options)
    rows = parsed_df.selectExpr(
        "origin", "id", "name", "amount", "_corrupt_record IS NOT NULL"
    ).collect()
    return {text: [row[1:] for row in rows if row.origin == text] for text in texts}


@pytest.fixture
def landed(lake, tmp_path):
    """Provide a helper like ``parse_records`` that writes each text to a landing zone file and reads it back."""

    def write_and_read(file_format, texts, **zone_kwargs):
        landing_dir = write_files(
            tmp_path / "zone", {str(index): text for index, text in enumerate(texts)}
        )
        zone = LandingZone(
            "things",
            landing_dir,
            file_format,
            StructType.fromDDL(SCHEMA),
            **zone_kwargs,
        )
        parsed_df = BronzeLoader(lake, zone).landed_rows()
        assert "FileScan text" not in physical_plan(parsed_df)
        select_exprs = (
            "_bronze_source_file",
            "id",
            "name",
            "amount",
            "_corrupt_record IS NOT NULL",
        )
        rows = parsed_df.selectExpr(*select_exprs).collect()
        return {
            text: [row[1:] for row in rows if row[0] == str(index)]
            for index, text in enumerate(texts)
        }

    return write_and_read


def test_json_lines(spark):
    expected = {
        '{"amount": 2, "name": " \\u00e9", "id": -9223372036854775808}': [
            (-(2**63), " é", 2.0, False)
        ],
        '{"id": 9223372036854775808, "amount": 1e2}': [(None, None, 100.0, True)],
        '{"id": 7.0, "name": 7}': [(None, "7", None, True)],
        '{"id": "7", "name": true, "amount": 1.5}': [(None, "true", 1.5, True)],
        '{"id": null, "name": {"a":[1]}, "amount": null}': [
            (None, '{"a":[1]}', None, False)
        ],
        '{"amount": "NaN", "id": 1}': [(1, None, None, True)],
        '{"amount": {"a": 1, "a": 2}, "id": 1}': [(1, None, None, True)],
        '{"id": "x", "id": 2, "name": "a", "name": null}': [(2, None, None, False)],
        '{"ID": 1}': [(None, None, None, False)],
        '{"id": 1}{"id": 2}': [(None, None, None, True)],
        "  ": [],
    }
    assert parse_records(spark, parse_json_lines, expected) == expected


def test_json_lines_rescue_only_data_that_does_not_match_schema(spark):
    expected = {
        '{"id": 1, "name": "a"}': None,
        '{"id": "1", "Name": null, "amount": 2, "geo": {"lat": [1]}}': '{"id":"1","Name":null,"geo":{"lat":[1]}}',
        '{"x": 1, "x": 2}': '{"x":2}',
        r'{"id": 7.0, "a\"b": "c\n"}': r'{"id":7.0,"a\"b":"c\n"}',
        '{"id": 1': '{"id": 1',
    }
    lines_df = create_df(
        spark, [(line, line) for line in expected], "text string, origin string"
    )
    parsed_df = parse_json_lines(lines_df, "text", StructType.fromDDL(SCHEMA))
    assert dict(collect_sorted_rows(parsed_df, "origin", "_rescued_data")) == expected


def test_json_documents(spark):
    corrupt_rows = [(None, None, None, True)]
    expected = {
        '\n[{"id": "1"},\n {"id": "x", "amount": "2.5"}]\n': [
            (1, None, None, False),
            (None, None, 2.5, False),
        ],
        '{\n"name": "a"\n}': [(None, "a", None, False)],
        " [ ] ": [],
        "\n": [],
        '[{"id": 1}, null]': corrupt_rows,
        '[{"id": 1}, 2]': corrupt_rows,
        '[[{"id": 1}]]': corrupt_rows,
        '[{"id": 1},': corrupt_rows,
        '{"id": 1}, {"id": 2}': corrupt_rows,
    }
    assert parse_records(spark, parse_json_documents, expected) == expected


def test_csv_files(landed):
    expected = {
        '\ufeffname,"id"\r\n"a,""b""\r\nc",1\r\n\r\n d ,\n': [
            (1, 'a,"b"\r\nc', None, False),
            (None, " d ", None, False),
        ],
        "amount,Name,id\n1.5\n2,x,3,4\nten,x,5": [
            (None, None, 1.5, True),
            (3, None, 2.0, True),
            (5, None, None, True),
        ],
        'name,id\n5" disk,1\n"",2\n': [
            (1, '5" disk', None, False),
            (2, None, None, False),
        ],
        "name,id\n,\n": [(None, None, None, False)],
        "id,name\n": [],
        "name\r\na\r\n\r\nb": [(None, "a", None, False), (None, "b", None, False)],
        ',"x,\ny",id,\r\n1,2,3,\r\n1,2,4\r\n': [
            (3, None, None, False),
            (4, None, None, True),
        ],
    }
    assert landed("csv", expected) == expected


def test_long_csv_fields_are_not_truncated(landed):
    name = 'x"' * 100_000
    text = 'name\n"' + name.replace('"', '""') + '"'
    assert landed("csv", [text]) == {text: [(None, name, None, False)]}


@pytest.mark.parametrize(
    "options",
    [{"sep": ";"}, {"delimiter": ";", "multiLine": "false", "encoding": "UTF-8"}],
)
def test_csv_columns_are_matched_by_header_with_custom_options(landed, options):
    expected = {
        "name;id\na,b;1\n": [(1, "a,b", None, False)],
        "id;name\n2;c\nx;d": [(2, "c", None, False), (None, "d", None, True)],
    }
    assert landed("csv", expected, options=options) == expected


def test_headerless_csv_columns_are_matched_by_position(landed):
    assert landed("csv", ["1,a,2.5"], options={"header": "false"}) == {
        "1,a,2.5": [(1, "a", 2.5, False)]
    }


def test_xml_files(landed):
    expected = {
        '<rows><row n="a>b"><id> 1 </id><name>A &amp; B&#233;</name><x/></row></rows>': [
            (1, "A & Bé", None, False)
        ],
        '<row><amount unit="EUR">2.5</amount><name><![CDATA[</row>]]></name></row>': [
            (None, "</row>", 2.5, False)
        ],
        "<row><id>x</id><name>007</name><amount> </amount></row>": [
            (None, "007", None, True)
        ],
        "<row/><!-- <row><id>1</id></row> -->": [(None, None, None, False)],
        "<row><id>1</row><row><id>2</id></row><row><name>a & b</name></row><row><id>3</id>": [
            (2, None, None, False)
        ],
        "<row><ID>1</ID><name><![CDATA[<ID>]]></name></row>": [
            (None, "<ID>", None, False)
        ],
    }
    assert landed("xml", expected, row_tag="row") == expected


@pytest.mark.parametrize(
    ("values", "data_type"),
    [
        (["1", "-9223372036854775808", "null"], "bigint"),
        (["1", "9223372036854775808"], "double"),
        (["1", "1.0", "1e3"], "double"),
        (["1", '"1"'], "string"),
        (['"x", "value": true', "false"], "boolean"),
        (["{}", '{"a": 1}'], "struct"),
        (["[]", '[1, "a"]'], "array"),
        (["null"], "string"),
    ],
)
def test_inferred_type_is_compatible_with_all_values(spark, values, data_type):
    lines_df = create_df(
        spark, [(f'{{"value": {value}}}',) for value in values], "text string"
    )
    non_null_count = len(values) - values.count("null")
    fields_df = infer_fields(json_line_values(lines_df, "text")).drop("shape")
    assert collect_sorted_rows(fields_df) == [
        ("value", data_type, len(values), non_null_count)
    ]


def test_restore_prevents_path_traversal_and_preserves_source_paths(
    spark, lake, tmp_path
):
    paths = [
        "../../out.json",
        "/a//b/",
        "a",
        "a/b.gz",
        "_c/.d",
        "e._COPYING_",
        "f%2F+ @1",
        "",
    ]
    lines = [
        (path, line_no, f"line {line_no}") for path in paths for line_no in range(1, 6)
    ]
    landing_dir = tmp_path / "deep" / "down" / "zone"
    restore_lines(
        create_df(spark, lines, "file_path string, line_no int, raw_line string"),
        str(landing_dir),
        lines_per_part=3,
    )
    files = [file for file in tmp_path.rglob("*") if file.is_file()]
    assert len(files) == 2 * len(paths) and all(
        file.is_relative_to(landing_dir) for file in files
    )
    restored_df = BronzeLoader(
        lake, LandingZone("things", str(landing_dir), "text", restored=True)
    ).landed_rows()
    assert collect_sorted_rows(restored_df, "value", "_bronze_source_file") == sorted(
        (text, path) for path, _, text in lines
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_columnar_load_bounds_task_result_size_per_file_and_finds_all_columns(
    spark, lake, tmp_path, file_format
):
    def measure_task_result_bytes(file_count):
        landing_dir = tmp_path / str(file_count)
        landing_dir.mkdir()
        for index in range(file_count):
            columns = {"id": [index], **({"rare": ["x"]} if index == 27 else {})}
            {"parquet": parquet, "orc": orc}[file_format].write_table(
                pa.table(columns), landing_dir / f"file {index}"
            )
        (landing_dir / "cut 'off' %").write_bytes(
            (landing_dir / "file 0").read_bytes()[:-20]
        )
        loader = BronzeLoader(
            lake, LandingZone(f"things{file_count}", str(landing_dir), file_format)
        )
        tasks = task_metrics(spark, tmp_path / f"log{file_count}", loader.load_batch)
        bronze_df = loader.table.read()
        assert collect_sorted_rows(bronze_df, "id", "rare") == [
            (None, None),
            *((i, "x" if i == 27 else None) for i in range(file_count)),
        ]
        assert collect_sorted_rows(
            bronze_df.filter("_corrupt_record IS NOT NULL"), "_bronze_source_file"
        ) == [("cut 'off' %",)]
        return sum(task["Result Size"] for task in tasks)

    # Each file status contains the file path twice.
    status_bytes = 2 * len(str(tmp_path)) + 240
    assert (
        measure_task_result_bytes(340) - measure_task_result_bytes(40)
        < 300 * 3 * status_bytes
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_schema_merge_fails_for_different_logical_types_with_same_physical_type(
    spark, lake, tmp_path, file_format
):
    for value in ("1L", "TIMESTAMP_NTZ '2025-01-01'"):
        spark.sql(f"SELECT {value} AS seen").write.mode("append").format(
            file_format
        ).save(str(tmp_path / "in"))
    with pytest.raises(Exception, match="CANNOT_MERGE"):
        BronzeLoader(
            lake, LandingZone("things", str(tmp_path / "in"), file_format)
        ).load_batch()


@pytest.mark.parametrize("session_is_lenient", ["false", "true"])
def test_columnar_file_corrupted_after_validation_is_not_skipped(
    spark, tmp_path, session_is_lenient
):
    parquet.write_table(pa.table({"id": [1]}), file := tmp_path / "file")
    with session_settings(
        spark, {"spark.sql.files.ignoreCorruptFiles": session_is_lenient}
    ):
        batch = LandingZone("things", str(tmp_path), "parquet").open(
            spark, [f"file:{file}"]
        )
        records_df = batch.records(StructType.fromDDL("id bigint"))
        file.write_bytes(bytes(file.stat().st_size))
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            records_df.collect()
