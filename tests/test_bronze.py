"""Tests for bronze ingestion. All malformed records are synthetic."""

from __future__ import annotations

import gzip
import json
import os
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from paystrata.bronze import ingest
from paystrata.bronze.ingest import BronzeLoader
from paystrata.bronze.rescued import repair_rescued, prepare_replay_rows
from paystrata.sources.landing import LandingZone
from tests.support import (
    create_bronze_df,
    create_df,
    payment,
    collect_sorted_rows,
    stopping_at,
    write_files,
)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing zone"


@pytest.fixture
def zone(spark, landing):
    files = {
        "2025-08-01/a.json": '{"id": 1}\n{"id": 2}\n\n',
        "2025-08-02/it's b+c.json": '{"id": 3}',
    }
    return LandingZone(
        "things", write_files(landing, files), schema=StructType.fromDDL("id bigint")
    )


def loaded_ids(loader):
    return [
        record_id for (record_id,) in collect_sorted_rows(loader.table.read(), "id")
    ]


def test_batch_loads_all_date_directories_with_lineage(lake, zone):
    loader = BronzeLoader(lake, zone)
    assert loader.landed_rows().count() == 3 and not loader.table.exists()
    assert loader.load_batch() == 3
    assert collect_sorted_rows(
        loader.table.read(), "id", "_bronze_source_file", "_bronze_source_system"
    ) == [
        (1, "2025-08-01/a.json", "things"),
        (2, "2025-08-01/a.json", "things"),
        (3, "2025-08-02/it's b+c.json", "things"),
    ]


@pytest.mark.parametrize("most_listed_files", [1, 100])
def test_incremental_batch_loads_only_new_files(
    lake, zone, landing, monkeypatch, most_listed_files
):
    monkeypatch.setattr(ingest, "MAX_FILES_PER_BATCH", most_listed_files)
    loader = BronzeLoader(lake, zone)
    assert [loader.load_batch(), loader.load_batch()] == [3, 0]
    write_files(landing, {"2025-08-01/it's late.json": '{"id": 1}'})
    assert loader.load_batch() == 1 and loaded_ids(loader) == [1, 1, 2, 3]
    assert loader.load_batch("overwrite") == 4 and loaded_ids(loader) == [1, 1, 2, 3]


@pytest.mark.parametrize("load", [BronzeLoader.load_batch, BronzeLoader.load_stream])
@pytest.mark.parametrize("most_listed_files", [1, 100])
def test_ingested_files_are_not_reread(
    lake, zone, landing, monkeypatch, load, most_listed_files
):
    monkeypatch.setattr(ingest, "MAX_FILES_PER_BATCH", most_listed_files)
    gzip_path = landing / "packed.json.gz"
    gzip_path.write_bytes(gzip.compress(b'{"id": 4}'))
    loader = BronzeLoader(lake, zone)
    assert loader.load_batch() == 4
    gzip_path.write_bytes(b"reading this would fail")
    write_files(landing, {"new [1].json": '{"id": 5}', "{new}*.json": '{"id": 6}'})
    assert load(loader) == 2
    assert loader.table.read().select("_bronze_ingested_at").distinct().count() == 2


def test_lineage_identifies_ingested_files_in_externally_written_table(
    lake, zone, landing
):
    loader = BronzeLoader(lake, zone)
    loader.table.overwrite(loader.landed_rows())
    write_files(landing, {"d.json": '{"id": 4}'})
    assert [loader.load_batch(), loader.load_batch()] == [1, 0] and loaded_ids(
        loader
    ) == [1, 2, 3, 4]


def test_stream_counts_all_micro_batches_and_loads_files_with_old_mtimes(
    lake, zone, landing
):
    loader = BronzeLoader(lake, zone)
    assert [loader.load_stream(max_files=1), loader.load_stream()] == [3, 0]
    write_files(landing, {"2025-08-01/moved_in.json": '{"id": 4}'})
    os.utime(landing / "2025-08-01/moved_in.json", (1e9, 1e9))
    assert BronzeLoader(lake, zone).load_stream() == 1 and loaded_ids(loader) == [
        1,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize("published", [False, True])
def test_stream_ingests_exactly_once_after_crash(lake, zone, published):
    loader = BronzeLoader(lake, zone)
    with stopping_at(loader.table, published), pytest.raises(StreamingQueryException):
        loader.load_stream(max_files=1)
    loader.load_stream(max_files=1)
    assert loaded_ids(loader) == [1, 2, 3]


def test_alternating_batch_and_stream_loads_create_no_duplicates(
    any_size, lake, zone, landing
):
    loader = BronzeLoader(lake, zone)
    loader.load_batch()
    write_files(landing, {"d.json": '{"id": 4}'})
    assert [loader.load_stream(), loader.load_batch()] == [1, 0]
    write_files(landing, {"e.json": '{"id": 5}'})
    assert [loader.load_batch(), loader.load_stream()] == [1, 0]
    routes = collect_sorted_rows(
        loader.table.read().filter("_bronze_batch_id LIKE 'things%' AND id > 2"),
        "id",
        "_bronze_route",
    )
    assert routes == [(3, "batch"), (4, "stream"), (5, "batch")]


def test_stream_reloads_all_files_after_truncate(lake, zone):
    loader = BronzeLoader(lake, zone)
    loader.load_stream()
    loader.table.truncate()
    assert loader.load_stream() == 3


def test_inferred_schema_is_persisted_and_new_keys_are_rescued(lake, zone, landing):
    zone = replace(zone, schema=None)
    BronzeLoader(lake, zone).load_stream()
    write_files(landing, {"d.json": '{"id": "four", "channel": "web"}'})
    loader = BronzeLoader(lake, zone)
    loader.load_stream()
    assert loader.schemas.load().simpleString() == "struct<id:bigint>"
    assert collect_sorted_rows(loader.table.read(), "id", "_rescued_data")[0] == (
        None,
        '{"id":"four","channel":"web"}',
    )


@pytest.mark.parametrize("load", [BronzeLoader.load_batch, BronzeLoader.load_stream])
def test_schema_evolution_adds_columns(lake, zone, landing, load):
    loader = BronzeLoader(lake, replace(zone, evolve=True))
    load(loader)
    write_files(landing, {"d.json": '{"id": 4, "gift": true, "ID": 5}'})
    load(loader)
    assert collect_sorted_rows(loader.table.read(), "id", "gift", "_rescued_data")[
        2:
    ] == [(3, None, None), (4, True, '{"ID":5}')]


@pytest.mark.parametrize("most_listed_files", [1, 100])
def test_full_inferred_schema_is_persisted_and_columns_are_selected_on_load(
    lake, landing, monkeypatch, most_listed_files
):
    monkeypatch.setattr(ingest, "MAX_FILES_PER_BATCH", most_listed_files)
    files = {
        "a": '{"n": 1, "late": null, "geo": {"x": [1]}, "odd key": 1}',
        "b": '{"n": 2.5, "late": true}',
    }
    loader = BronzeLoader(lake, LandingZone("things", write_files(landing, files)))
    loader.load_batch()
    stored_types = {
        field.name: field.dataType.simpleString() for field in loader.schemas.load()
    }
    assert stored_types == {
        "n": "double",
        "late": "boolean",
        "geo": "struct<x:array<bigint>>",
        "odd key": "bigint",
    }
    rows = collect_sorted_rows(loader.table.read(), "n", "late", "geo", "_rescued_data")
    assert rows == [(1.0, None, '{"x":[1]}', '{"odd key":1}'), (2.5, True, None, None)]


def test_persisted_nested_schema_is_reused_and_mismatches_are_rescued(lake, landing):
    zone = LandingZone(
        "things",
        write_files(landing, {"a": '{"id": 1, "geo": {"at": [1]}}'}),
        nested=True,
    )
    BronzeLoader(lake, zone).load_batch()
    write_files(
        landing,
        {
            "b": '{"id": 2, "geo": {"at": [2], "new": 0}}\n{"id": 3, "geo": {"at": ["x"]}}'
        },
    )
    BronzeLoader(lake, zone).load_batch()
    assert collect_sorted_rows(
        lake.bronze("things").read(), "id", "geo.at", "_rescued_data"
    ) == [
        (1, [1], None),
        (2, [2], '{"geo":{"at":[2],"new":0}}'),
        (3, None, '{"geo":{"at":["x"]}}'),
    ]


@pytest.mark.parametrize("infer_types", [False, True])
def test_single_load_can_add_any_number_of_columns(lake, landing, infer_types):
    record = {f"key_{i}": i for i in range(1005)}
    directory = write_files(landing, {"wide": json.dumps(record)})
    zone = LandingZone("things", directory, evolve=True, infer_types=infer_types)
    BronzeLoader(lake, zone).load_batch()
    row = lake.bronze("things").read().first()
    assert {key: int(row[key]) for key in record} == record and row[
        "_rescued_data"
    ] is None


@pytest.mark.parametrize(
    ("content", "options"),
    [
        ('{"id": 1, "extra": "é"}'.encode(), {"encoding": "UTF-8"}),
        ('{"id": 1, "extra": "é"}'.encode("latin-1"), {"encoding": "ISO-8859-1"}),
        (
            '{id: 1, /* new */ extra: "é"}'.encode(),
            {"allowUnquotedFieldNames": "true", "allowComments": "true"},
        ),
    ],
)
def test_unknown_keys_are_rescued_regardless_of_reader_options(
    spark, lake, landing, content, options
):
    landing.mkdir()
    (landing / "file").write_bytes(content)
    zone = LandingZone(
        "things", str(landing), schema=StructType.fromDDL("id bigint"), options=options
    )
    assert collect_sorted_rows(
        BronzeLoader(lake, zone).landed_rows(), "id", "_rescued_data"
    ) == [(1, '{"extra":"é"}')]


@pytest.mark.parametrize(
    ("file_format", "text"),
    [
        ("json", '{"day": "31.07.2025"}\n{"day": "soon"}'),
        ("csv", "day\n31.07.2025\nsoon"),
        (
            "xml",
            "<a><transaction><day>31.07.2025</day></transaction><transaction><day>soon</day></transaction></a>",
        ),
    ],
)
def test_date_format_is_applied_and_unparseable_dates_are_rescued(
    spark, lake, landing, file_format, text
):
    directory = write_files(landing, {"file": text})
    schema = StructType.fromDDL("day date")
    zone = LandingZone(
        "things", directory, file_format, schema, options={"dateFormat": "dd.MM.yyyy"}
    )
    rows = collect_sorted_rows(
        BronzeLoader(lake, zone).landed_rows(), "day", "_rescued_data"
    )
    assert rows == [(None, '{"day":"soon"}'), (date(2025, 7, 31), None)]


@pytest.mark.parametrize(
    ("text", "settings"),
    [
        ('[{"id": 1,\n "code": "x7"}]', {"multi_line": True}),
        ("code,id\nx7,1\n", {"file_format": "csv"}),
        ("code;id\nx7;1\n", {"file_format": "csv", "options": {"sep": ";"}}),
        (
            "<a><b><id>1</id><code>x7</code></b></a>",
            {"file_format": "xml", "row_tag": "b"},
        ),
        ("{'id': 1, 'code': 'x7'}", {"options": {"allowSingleQuotes": "true"}}),
    ],
)
@pytest.mark.parametrize("load", [BronzeLoader.load_batch, BronzeLoader.load_stream])
def test_text_formats_load_without_a_schema(lake, landing, load, text, settings):
    loader = BronzeLoader(
        lake,
        LandingZone("things", write_files(landing, {"day/file": text}), **settings),
    )
    assert load(loader) == 1
    assert collect_sorted_rows(
        loader.table.read(), "id", "code", "_bronze_source_file"
    ) == [(1, "x7", "day/file")]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_columnar_formats_support_batch_and_stream_loads(
    spark, lake, landing, file_format
):
    loader = BronzeLoader(lake, LandingZone("things", str(landing), file_format))
    for day, load in enumerate(
        (loader.load_batch, loader.load_stream, loader.load_batch)
    ):
        create_df(spark, [(day,)], "id bigint").write.format(file_format).save(
            str(landing / str(day))
        )
        assert load() == 1
    assert loaded_ids(loader) == [0, 1, 2]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_formats_without_rescue_support_preserve_arbitrary_column_names(
    spark, lake, landing, file_format
):
    source_df = create_df(spark, [(1, "x")], "`Order No.` bigint, _id string")
    source_df.write.format(file_format).save(str(landing), header=True)
    loaded_df = BronzeLoader(
        lake, LandingZone("things", str(landing), file_format)
    ).landed_rows()
    assert collect_sorted_rows(loaded_df, "`Order No.`", "_id") == [(1, "x")]


@pytest.mark.parametrize("file_format", ["json", "csv", "xml", "orc"])
def test_empty_landing_zone_without_schema_loads_no_rows(lake, landing, file_format):
    landing.mkdir()
    loader = BronzeLoader(lake, LandingZone("things", str(landing), file_format))
    assert loader.load_batch() == 0 and loader.schemas.load() is None


def test_repair_fills_only_nulls_from_strictly_formatted_values(spark):
    rescued_data = {
        "a": '{"AMOUNT": " -2.50 ", "amount": 9, "Status": "pending"}',
        "b": '{"amount": "2,50"}',
        "c": '{"Amount": 1e2}',
        "d": '{"amount": "2',
    }
    rows = [
        payment(key, amount=None, _rescued_data=text)
        for key, text in rescued_data.items()
    ]
    repairs_df = repair_rescued(create_bronze_df(spark, rows))
    assert collect_sorted_rows(
        repairs_df, "transaction_id", "amount", "status", "outcome"
    ) == [
        ("a", -2.5, "approved", "repaired"),
        ("b", None, "approved", "unchanged"),
        ("c", None, "approved", "unchanged"),
        ("d", None, "approved", "unreadable"),
    ]
    replay_rows = collect_sorted_rows(
        prepare_replay_rows(repairs_df),
        "transaction_id",
        "_rescued_data",
        "_repaired_from",
    )
    assert replay_rows == [("a", None, rescued_data["a"])]
