"""The ingestion plans are compared with Python's own JSON, CSV and XML parsers, and with pyarrow's readers."""

from __future__ import annotations

import csv
import io
import json
import math
import re
from collections import defaultdict
from xml.etree import ElementTree

import pyarrow as pa
from pyarrow import orc, parquet

from paystrata.records import PAYMENT_FIELDS
from tests.support import assert_same_rows, nulls_first, read_rows, collect_sorted_rows

NULL_FIELDS = (None,) * len(PAYMENT_FIELDS)
SOURCE_COLUMNS = ("_bronze_source_file", "_bronze_source_system")


def parse_json_or_text(text):
    """Parse text as strict JSON, returning it unchanged if it is invalid."""
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return text


def parse_line(line):
    """Return a line's payment fields, type mismatches and unknown fields, or None if it is not a JSON object."""
    payload = parse_json_or_text(line)
    if not isinstance(payload, dict):
        return None
    type_checks = {
        "user_id": lambda value: type(value) is int and -(2**63) <= value < 2**63,
        "amount": lambda value: type(value) in (int, float),
    }
    mistyped = {
        name: payload[name]
        for name in type_checks
        if payload.get(name) is not None and not type_checks[name](payload[name])
    }
    fields = {
        name: None if name in mistyped else payload.get(name) for name in PAYMENT_FIELDS
    }
    texts = {
        name: None if value is None else str(value) for name, value in fields.items()
    }
    return (
        typed(texts)[0],
        mistyped,
        {name: value for name, value in payload.items() if name not in fields},
    )


def typed(texts):
    """Cast raw strings to payment fields, returning the fields and whether any numeric cast failed."""
    user_id = texts.get("user_id")
    amount = texts.get("amount")
    is_integer = (
        user_id
        and re.fullmatch(r"[+-]?[0-9]+", user_id)
        and -(2**63) <= int(user_id) < 2**63
    )
    is_decimal = (
        amount
        and re.fullmatch(r"[+-]?[0-9.]+([eE][+-]?[0-9]+)?", amount)
        and math.isfinite(float(amount))
    )
    numbers = {
        "user_id": int(user_id) if is_integer else None,
        "amount": float(amount) if is_decimal else None,
    }
    cast_failed = any(
        number is None and texts.get(name) is not None
        for name, number in numbers.items()
    )
    return tuple({**texts, **numbers}.get(name) for name in PAYMENT_FIELDS), cast_failed


def landed_lines(folder):
    return [
        row for row in read_rows(folder, "landing_lines") if row["raw_line"].strip(" ")
    ]


def assert_files_load_as(result, folder, file_format, parse):
    files = [
        file
        for file in read_rows(folder, "landing_files")
        if file["file_format"] == file_format
    ]
    expected = [
        (*row, file["file_path"], file["source_system"])
        for file in files
        for row in parse(file["body"])
    ]
    assert_same_rows(collect_sorted_rows(result), expected)


def test_batch_ingest_keeps_every_line(plans):
    result = plans["bronze_batch_ingest"]
    expected = []
    for line in landed_lines(plans.folder):
        fields, corrupt, _ = parse_line(line["raw_line"]) or (NULL_FIELDS, True, None)
        expected.append(
            (
                *fields,
                line["raw_line"] if corrupt else None,
                line["file_path"],
                "orders",
            )
        )
    assert_same_rows(
        collect_sorted_rows(
            result, *PAYMENT_FIELDS, "_corrupt_record", *SOURCE_COLUMNS
        ),
        expected,
    )
    [(ingested_at, batch_id)] = set(
        collect_sorted_rows(result, "_bronze_ingested_at", "_bronze_batch_id")
    )
    assert batch_id == f"orders_{ingested_at:%Y%m%d_%H%M%S}"


def test_incremental_ingest_rescues_schema_mismatches(plans):
    def to_canonical_json(rescued):
        return json.dumps(rescued, sort_keys=True)

    result = plans["bronze_incremental_ingest"]
    expected = []
    for line in landed_lines(plans.folder):
        parsed = parse_line(line["raw_line"])
        fields, rescued = (
            (parsed[0], parsed[1] | parsed[2])
            if parsed
            else (NULL_FIELDS, parse_json_or_text(line["raw_line"]))
        )
        is_rescued = not parsed or bool(rescued)
        expected.append(
            (
                *fields,
                line["file_path"],
                "orders",
                is_rescued,
                to_canonical_json(rescued) if is_rescued else None,
            )
        )
    rows = collect_sorted_rows(
        result, *PAYMENT_FIELDS, *SOURCE_COLUMNS, "is_rescued", "_rescued_data"
    )
    assert_same_rows(
        [
            (*row, rescued and to_canonical_json(parse_json_or_text(rescued)))
            for *row, rescued in rows
        ],
        expected,
    )
    assert len(set(collect_sorted_rows(result, "_bronze_ingested_at"))) == 2


def parse_document(body):
    """Parse a JSON document into rows of fields, a malformed-or-mistyped flag, and the raw body if malformed."""
    document = parse_json_or_text(body) if body.strip() else []
    records = document if isinstance(document, list) else [document]
    if not all(isinstance(record, dict) for record in records):
        return [(*NULL_FIELDS, True, body)]
    texts = [
        {name: str(value) for name, value in record.items() if value is not None}
        for record in records
    ]
    return [(*fields, cast_failed, None) for fields, cast_failed in map(typed, texts)]


def parse_csv(body):
    records = filter(None, csv.reader(io.StringIO(body, newline="")))
    header = next(records, [])
    for cells in records:
        fields, cast_failed = typed(
            {name: cell for name, cell in zip(header, cells) if cell}
        )
        yield *fields, cast_failed or len(cells) != len(header)


def parse_xml(body):
    for element in re.findall(r"<transaction[ >].*?</transaction>", body, re.DOTALL):
        children = ElementTree.fromstring(element)
        fields, cast_failed = typed(
            {child.tag: (child.text or "").strip() or None for child in children}
        )
        yield *fields, cast_failed


def test_multiline_json_ingest_matches_python_parser(plans):
    def parse(body):
        return [
            (*fields, corrupt_record)
            for *fields, _, corrupt_record in parse_document(body)
        ]

    assert_files_load_as(
        plans["bronze_multiline_json_ingest"], plans.folder, "json", parse
    )


def test_csv_ingest_matches_python_parser(plans):
    assert_files_load_as(plans["bronze_csv_ingest"], plans.folder, "csv", parse_csv)


def test_xml_ingest_matches_python_parser(plans):
    assert_files_load_as(plans["bronze_xml_ingest"], plans.folder, "xml", parse_xml)


def test_each_source_loads_into_its_own_silver_table(plans):
    parsers = {"json": parse_document, "csv": parse_csv, "xml": parse_xml}
    num_fields = len(PAYMENT_FIELDS)
    latest_by_source = defaultdict(dict)
    expected = []
    amount_index = PAYMENT_FIELDS.index("amount")
    for file in sorted(
        read_rows(plans.folder, "landing_files"), key=lambda file: file["file_path"]
    ):
        valid_records = [
            record[:num_fields]
            for record in parsers[file["file_format"]](file["body"])
            if not record[num_fields]
        ]
        for record in sorted(valid_records, key=nulls_first):
            latest_by_source[file["source_system"]][record[0]] = (
                *record,
                file["file_path"],
                file["source_system"],
            )
    for by_id in (by_id for by_id in latest_by_source.values() if None not in by_id):
        accepted = set(by_id.values())
        for check, threshold in (
            (lambda amount: amount > 0, 0.99),
            (lambda amount: 0 <= amount <= 99999, 0.995),
        ):
            passing = {
                row
                for row in by_id.values()
                if row[amount_index] is not None and check(row[amount_index])
            }
            accepted &= passing if len(passing) / len(by_id) < threshold else accepted
        expected += accepted
    assert_same_rows(collect_sorted_rows(plans["all_sources_to_silver"]), expected)


def test_columnar_ingest_matches_pyarrow(plans):
    result = plans["bronze_columnar_ingest"]
    expected = []
    for file in read_rows(plans.folder, "landing_columnar_files"):
        reader = {"parquet": parquet.ParquetFile, "orc": orc.ORCFile}[
            file["file_format"]
        ]
        try:
            records = reader(pa.BufferReader(file["body"])).read().to_pylist()
        except (pa.ArrowException, OSError):
            records = [{"is_corrupt": True}]
        defaults = {
            "is_corrupt": False,
            **dict(zip(SOURCE_COLUMNS, (file["file_path"], file["source_system"]))),
        }
        expected += [
            tuple(map((defaults | record).get, result.columns)) for record in records
        ]
    assert_same_rows(collect_sorted_rows(result), expected)


def infer_json_type(values):
    """Infer the common type: a type name for scalars, a dict of types for objects, or a one-type list for arrays."""
    values = [value for value in values if value is not None]
    types = {
        float if type(value) is int and not -(2**63) <= value < 2**63 else type(value)
        for value in values
    }
    if types == {dict}:
        keys = {
            key
            for value in values
            for key in value
            if re.fullmatch("[a-z][a-z0-9_]*", key)
        }
        return {
            key: infer_json_type(value.get(key) for value in values) for key in keys
        }
    if types == {list}:
        return [infer_json_type(element for value in values for element in value)]
    scalar_types = [({int}, "bigint"), ({int, float}, "double"), ({bool}, "boolean")]
    return next(
        (name for compatible, name in scalar_types if types and types <= compatible),
        "string",
    )


def flatten_scalars(value, dtype, path):
    if value is None:
        return []
    if isinstance(dtype, dict):
        return [
            scalar
            for key in dtype
            for scalar in flatten_scalars(value.get(key), dtype[key], f"{path}.{key}")
        ]
    if isinstance(dtype, list):
        return [
            scalar
            for i, element in enumerate(value)
            for scalar in flatten_scalars(element, dtype[0], f"{path}[{i}]")
        ]
    if dtype in ("bigint", "double"):
        return [(path, dtype, float(value), None)]
    return [
        (
            path,
            dtype,
            None,
            (
                value
                if isinstance(value, str)
                else json.dumps(value, separators=(",", ":"))
            ),
        )
    ]


def test_nested_ingest_preserves_every_scalar(plans):
    lines = [
        (line["file_path"], parse_json_or_text(line["raw_line"]))
        for line in landed_lines(plans.folder)
    ]
    lines = [(file, payload) for file, payload in lines if isinstance(payload, dict)]
    nested_types = {
        key: dtype
        for key, dtype in infer_json_type(payload for _, payload in lines).items()
        if not isinstance(dtype, str)
    }
    expected = []
    for file, payload in lines:
        scalars = [
            scalar
            for key, dtype in nested_types.items()
            for scalar in flatten_scalars(payload.get(key), dtype, key)
        ]
        expected += [
            (file, payload.get("transaction_id"), *scalar)
            for scalar in scalars or [(None,) * 4]
        ]
    assert nested_types
    assert_same_rows(collect_sorted_rows(plans["bronze_nested_ingest"]), expected)
