from __future__ import annotations

import hashlib
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from paystrata.functions.casts import parse_text
from paystrata.functions.hashing import fingerprint, joined_hash, record_digest
from paystrata.functions.json import is_json_object
from paystrata.functions.numbers import to_cents, rounded_share
from paystrata.functions.text import ascii_lower, is_one_of, sql_text
from paystrata.functions.times import (
    event_time,
    timestamp_literal,
    utc_now,
    whole_seconds_between,
)
from paystrata.session import session_settings
from tests.support import parse_ts, create_df, collect_sorted_rows


def evaluate_expression(spark, expression, values, value_type="string"):
    """Evaluate an expression over a ``value`` column of inputs and return a mapping from input to result."""
    return dict(
        create_df(spark, zip(values), f"value {value_type}")
        .select("value", expression)
        .collect()
    )


@pytest.mark.parametrize(
    ("target", "accepted", "refused"),
    [
        (
            "int",
            {"7": 7, "+7": 7, "-007": -7},
            ["", "1.5", "1e3", "2147483648", "7\n", "٧"],
        ),
        (
            "double",
            {"1": 1.0, "-.5": -0.5, "2.": 2.0, "1E2": 100.0},
            ["", ".", "1,5", "NaN", "1d", "0x1p3", "1e999"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025", "2025-1-1", "2025-01-01 x", "0000-01-01"],
        ),
    ],
)
def test_text_is_parsed_strictly(spark, target, accepted, refused):
    parsed = evaluate_expression(
        spark, parse_text(col("value"), DataType.fromDDL(target)), [*accepted, *refused]
    )
    assert parsed == accepted | dict.fromkeys(refused)


def test_parse_event_time_accepts_only_valid_timestamps_in_expected_format(spark):
    valid = [
        "2025-06-01T12:00:00",
        "2025-06-01T12:00:00.5",
        "0001-01-01T00:00:00.000001",
    ]
    invalid = [
        "2025-06-01T12:00",
        "2025-06-01T12:00:60",
        "2025-06-31T12:00:00",
        "2025-06-01T12:00:00Z",
        None,
    ]
    invalid += [
        "2025-06-01T12:00:00.",
        "2025-06-01T12:00:00.1234567",
        "2025-06-01T12:00:00\n",
    ]
    parsed = evaluate_expression(spark, event_time("value"), valid + invalid)
    assert parsed == {text: parse_ts(text) for text in valid} | dict.fromkeys(invalid)


def test_time_functions_ignore_session_time_zone(spark):
    before_dst = timestamp_literal("2025-03-09T01:00:00.5")
    after_dst = timestamp_literal("2025-03-09T05:00:00+01:00")
    durations = whole_seconds_between(before_dst, after_dst), whole_seconds_between(
        after_dst, before_dst
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        now, *seconds = spark.range(1).select(utc_now(), *durations).first()
    assert abs(now - datetime.now(UTC).replace(tzinfo=None)) < timedelta(minutes=5)
    assert seconds == [10_799, -10_800]


def test_money_and_rates_round_half_up(spark):
    assert evaluate_expression(
        spark, to_cents("value"), [1.005, 2.675, 0.004], "double"
    ) == {1.005: 101, 2.675: 268, 0.004: 0}
    shares = evaluate_expression(
        spark, rounded_share(lit(3), col("value")), [0, 20_000, 9], "bigint"
    )
    assert shares == {0: 1.0, 20_000: 0.0002, 9: 0.3333}


def test_is_json_object_accepts_only_a_single_valid_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\t']
    invalid = [
        "",
        "[]",
        "[{}]",
        "null",
        '"{}"',
        "{}{}",
        "{},{}",
        "{},",
        "{} x",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1',
    ]
    invalid += ["{},null]", "{},{}]", "{},null,null]{}"]
    results = evaluate_expression(spark, is_json_object("value"), valid + invalid)
    assert results == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_sql_text_round_trips_special_characters(spark):
    texts = ["it's", "back\\slash\\", "\\u0041 \\% \\_", "${java.home}", "two\nlines"]
    assert list(spark.range(1).selectExpr(*map(sql_text, texts)).first()) == texts


def test_is_one_of_handles_null_and_empty_list(spark):
    df = create_df(spark, [("a",), ("b",), (None,)], "value string")
    assert collect_sorted_rows(df.filter(is_one_of("value", ["a", None]))) == [
        (None,),
        ("a",),
    ]
    assert df.filter(is_one_of("value", [])).isEmpty()


def test_ascii_lower_preserves_non_ascii_characters(spark):
    assert evaluate_expression(spark, ascii_lower("value"), ["AÉ\N{KELVIN SIGN}"]) == {
        "AÉ\N{KELVIN SIGN}": "aÉ\N{KELVIN SIGN}"
    }


def test_joined_hash_is_backward_compatible(spark):
    serialized_rows = {
        ("a", 12.5, ""): "a||12.5||",
        (None, 1e7, "é"): "1.0E7||é",
        ("a", 5e-4, None): "a||5.0E-4",
        (None, None, None): "",
    }
    df = create_df(
        spark, serialized_rows, "z string, amount double, a string"
    ).withColumn("_note", lit("metadata"))
    hashes = {
        tuple(values): digest
        for *values, digest in df.select("z", "amount", "a", joined_hash(df)).collect()
    }
    assert hashes == {
        values: hashlib.sha256(text.encode()).hexdigest()
        for values, text in serialized_rows.items()
    }


def test_fingerprint_and_digest_are_unique_for_distinct_rows(spark):
    values = [
        None,
        "",
        "a",
        "b",
        "|",
        "||",
        "|!",
        "!",
        "a||b",
        "||b||",
        "a|",
        "|a",
        "null",
    ]
    df = create_df(
        spark, [(a, b) for a in values for b in values], "a string, b string"
    )
    assert df.select(fingerprint(df)).distinct().count() == len(values) ** 2
    assert df.select(record_digest(df.columns)).distinct().count() == len(values) ** 2


def test_fingerprint_ignores_column_order_metadata_null_columns_and_sign_of_zero(spark):
    left_df = create_df(spark, [("x", 0.0, 1)], "a string, b double, _load int")
    right_df = create_df(
        spark, [(-0.0, None, "x", 2)], "b double, added string, a string, _load int"
    )
    assert collect_sorted_rows(
        left_df.select(fingerprint(left_df))
    ) == collect_sorted_rows(right_df.select(fingerprint(right_df)))


def test_fingerprint_preserves_microsecond_precision_in_nested_values(spark):
    timestamps = [
        parse_ts("2025-01-01T00:00:00.000001"),
        parse_ts("2025-01-01T00:00:00.000002"),
    ]
    df = create_df(
        spark,
        [({"seen": ts},) for ts in timestamps],
        "visit struct<seen: timestamp_ntz>",
    )
    assert df.select(fingerprint(df)).distinct().count() == 2
