"""Small input tables that cover common edge cases: nulls, duplicates, ties, unusual strings and a hot key.

All data is synthetic, including the people, cards and deliberately malformed records.
Values are sampled from short lists so that collisions are frequent.
"""

from __future__ import annotations

import csv
import io
import json
import random
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow.parquet as pq
from pyarrow import orc

from paystrata.records import PAYMENT_FIELDS
from tests.support import TABLE_SCHEMAS, arrow_table, parse_ts

_VALUES = {
    "user_id": [1000] * 8 + [None, -(2**63), 2**63 - 1, *range(14)],
    "user_name": [
        "Ann",
        " Ann ",
        "",
        None,
        'Bo "B" O\'Neil',
        "Zo\u00eb",
        "Zoe\u0308",
        "\U0001f600",
        "\uff5e",
    ],
    "email": [None] * 30 + ["a@x.test", " A@X.test ", "b@x.test", "none", ""],
    "amount": [9.99] * 6 + [0.004, 1.005, 2.675, 12.5, 100.0, 2999.95, 99999.0],
    "currency": ["USD"] * 5 + [" eur", None],
    "merchant": ["Shop"] * 4
    + ["shop", "Shop||Rome", "a,b\nc", "${java.home}", "x" * 3000, None],
    "merchant_city": ["Rome", None],
    "merchant_country": ["IT", "de ", None],
    "category": ["retail"] * 3 + ["food", "travel", "Food", " ", "", None],
    "payment_method": ["credit_card", "barter", None],
    "card_last4": [None] * 8 + ["0042", "****", ""],
    "status": [
        "approved",
        "approved",
        "declined",
        "pending",
        "pending",
        " APPROVED",
        None,
    ],
    "ip_address": ["10.0.0.1", "0.0.0.0", "", None],
    "device": ["mobile", "Kiosk", None],
}
_BAD_AMOUNTS = [None, 0.0, -3.5, 99999.01, 5e6]
_BAD_TIMES = [
    None,
    "",
    "2025-02-30T10:00:00",
    "2025-03-09T24:00:00",
    "2025-03-09 10:00:00",
    " 2025-03-09T10:00:00",
]
# The second value falls in a daylight saving time gap in the time zone used to test these tables.
_EDGE_CASE_TIMES = [
    "1969-12-31T23:59:59.5",
    "2025-03-09T02:30:00",
    "0001-01-01T00:00:00",
    "9999-11-30T23:59:59.999999",
]
_BAD_LINES = [
    "",
    "   ",
    "\t",
    "{}",
    "[]",
    "7",
    "null",
    '{"transaction_id": "cut',
    '{"a": 1} x',
    "{'a': 1}",
    "[{}]",
]
_SCHEMA_MISMATCHES = [
    {"amount": "12.50"},
    {"Amount": 7, "AMOUNT": 8},
    {"user_id": " 77 "},
    {"user_id": 1.5},
    {"Transaction_ID": "t1", "STATUS": "pending"},
    {"channel": "web"},
    {"channel": None},
    {"channel": 3},
    {"geo": {"lat": 1.5}, "tags": ["a"], "gift": True},
]
_NESTED_LINES = [
    '{"geo": {"lat": 2, "Lat": 3, "deep": {"on": true}, "none": {}}, "tags": [7.0, null, {"b": 1, "a": 2}]}',
    '{"items": [{"sku": "a", "n": 1, "n": 2}, null, {"grid": [[1], [], [2, 3]]}], "geo": null, "tags": []}',
]
_EDGE_CASE_DOCUMENTS = ["[]", "", " \n", "[1]", "{} {}", "null"]
_EDGE_CASE_PATHS = [
    "_hidden/.file.json",
    "a b/c+d%20e.json",
    "x=1/[y]{z}*.json",
    "/rooted//../up.json.gz",
    "café@2:3",
]


class _DataGenerator(random.Random):
    def time(self, start: str, days: int, step_hours: int = 12):
        return parse_ts(start) + timedelta(
            hours=step_hours * self.randrange(days * 24 // step_hours)
        )

    def payment(self, transaction_id: str | None, bad_amounts: float = 0.08) -> dict:
        offset_seconds = self.choice([0, 0, 60, 120, 120.000001, 300])
        event_time = (
            self.time("2025-04-01", 100, 24 * 5) + timedelta(seconds=offset_seconds)
        ).isoformat()
        values = {name: self.choice(choices) for name, choices in _VALUES.items()}
        timestamp = self.choice([event_time] * 60 + _BAD_TIMES + _EDGE_CASE_TIMES)
        values |= {"transaction_id": transaction_id, "timestamp": timestamp}
        if self.random() < bad_amounts:
            values["amount"] = self.choice(_BAD_AMOUNTS)
        return {name: values[name] for name in PAYMENT_FIELDS}

    def payment_id(self) -> str:
        return self.choice(
            ["t0", f"t{self.randrange(560, 700)}", f"t{self.randrange(900)}"]
        )

    def lineage(self, start: str, days: int) -> dict:
        return {
            "_bronze_ingested_at": self.time(start, days, 36)
            + timedelta(microseconds=self.choice([0, 0, 0, -1])),
            "_bronze_source_file": self.choice(
                [f"orders/{self.randrange(2)}/batch_1_{self.randrange(900)}.json"] * 9
                + ["x"]
            ),
            "_bronze_source_system": self.choice(["orders", "orders", "kiosks"]),
            "_bronze_batch_id": self.choice([None, "orders_20250701_000000"]),
        }

    def order_line(self) -> dict:
        is_hot_key = self.random() < 1 / 3
        return {
            "order_id": 1 if is_hot_key else self.choice([None] * 9 + [*range(150)]),
            "line_no": 1 if is_hot_key else self.choice([None, 1, 1, 2, 3]),
            "product_id": 1 if is_hot_key else self.choice([None, *range(12)]),
            "order_date": self.choice(
                [
                    None,
                    *(
                        date(2025, 5, 25) + timedelta(days)
                        for days in (0, 1, 6, 7, 8, 40)
                    ),
                ]
            ),
            "region": self.choice(["north", "north", "NORTH", None]),
            "quantity": self.choice([None, 1, 2, -1, -(2**31)]),
            "total_amount": self.choice([None, 5.0, 10.0, -5.0, 1234.56]),
        }

    def product(self, product_id: int | None) -> dict:
        return {
            "product_id": product_id,
            "product_name": self.choice(["Lamp", None]),
            "product_category": self.choice(["toys", "Toys", "books", None]),
            "list_price": self.choice([5.0, 10.0, None]),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 10)


def _bronze_orders(gen: _DataGenerator, silver_rows: Sequence[dict]) -> list[dict]:
    rows = []
    for _ in range(700):
        lineage = gen.lineage("2025-06-24", 38)
        is_clean_day = lineage["_bronze_ingested_at"].day % 3 == 0
        record = gen.payment(gen.payment_id(), bad_amounts=0 if is_clean_day else 0.1)
        is_duplicate = gen.random() < 0.15 and not is_clean_day
        rows.append(
            {
                **(gen.choice([*rows, *silver_rows]) if is_duplicate else record),
                **lineage,
            }
        )
    for rescued_data in [*_BAD_LINES, *map(json.dumps, _SCHEMA_MISMATCHES * 3)]:
        null_fields = dict.fromkeys(
            gen.sample(["transaction_id", "user_id", "amount", "status"], 2)
        )
        record = gen.payment(gen.payment_id()) | null_fields
        rows.append(
            {**record, **gen.lineage("2025-06-30", 6), "_rescued_data": rescued_data}
        )
    return gen.with_repeats(rows)


def _landing_lines(gen: _DataGenerator) -> list[dict]:
    lines = [
        json.dumps(gen.payment(gen.payment_id()), ensure_ascii=gen.random() < 0.5)
        for _ in range(300)
    ]
    lines += [
        *_BAD_LINES,
        *(json.dumps(gen.payment("t1") | mismatch) for mismatch in _SCHEMA_MISMATCHES),
        *lines[:20],
    ]
    paths = [
        *_EDGE_CASE_PATHS,
        *(f"orders/2025-08-0{day}/batch_1_{day}.json" for day in range(1, 9)),
    ]
    arrival_times = {path: gen.time("2025-08-01", 9) for path in paths}
    rows = []
    for i, line in enumerate(lines):
        path = gen.choice([paths[-1]] * 6 + paths)
        delay = timedelta(days=gen.choice([0, 0, 0, 2]))
        location = {"file_path": path, "line_no": 1 + 400 * i}
        rows.append(
            {**location, "landed_at": arrival_times[path] + delay, "raw_line": line}
        )
    return rows + [
        rows[0] | {"line_no": 2 + i, "raw_line": line}
        for i, line in enumerate(_NESTED_LINES)
    ]


def _landing_files(gen: _DataGenerator) -> list[dict]:
    def generate_records() -> list[dict]:
        overrides = [
            {},
            {},
            {},
            {"amount": "n/a"},
            {"user_id": "7"},
            {"user_id": 2**70},
            {"amount": "1e999"},
        ]
        return [
            gen.payment(gen.payment_id()) | gen.choice(overrides) for _ in range(12)
        ]

    def generate_csv(line_terminator: str) -> str:
        buffer = io.StringIO()
        header = gen.sample([*PAYMENT_FIELDS, "till"], 14)
        rows = [[record.get(name) for name in header] for record in generate_records()]
        csv.writer(buffer, lineterminator=line_terminator).writerows(
            [header, *rows, [], rows[0][:3], [*rows[1], "surplus"]]
        )
        return buffer.getvalue()

    def generate_xml() -> str:
        def serialize_fields(record: dict) -> str:
            non_null_fields = {
                name: escape(str(value))
                for name, value in record.items()
                if value is not None
            }
            return "".join(
                f"<{name}> {text}</{name}>" for name, text in non_null_fields.items()
            )

        return (
            "<all>"
            + "\n".join(
                f"<transaction>{serialize_fields(record)}</transaction>"
                for record in generate_records()
            )
            + "</all>"
        )

    valid_json = json.dumps(generate_records(), indent=2)
    bodies = {
        "json": [
            valid_json,
            valid_json,
            valid_json[:-40],
            json.dumps(generate_records()[0], indent=2),
            *_EDGE_CASE_DOCUMENTS,
        ],
        "csv": [
            generate_csv("\n"),
            generate_csv("\r\n"),
            generate_csv("\n").rstrip(),
            "amount,user_id\n",
            "",
        ],
        "xml": [generate_xml(), generate_xml()[:-90], "<all/>", "", "no markup"],
    }
    files = [
        (file_format, body)
        for file_format, contents in bodies.items()
        for body in contents
    ]
    return [
        {
            "file_path": f"{gen.choice(_EDGE_CASE_PATHS)}{i}",
            "source_system": gen.choice(["tills", "_web/shop", ""]),
            "file_format": file_format,
            "landed_at": gen.time("2025-08-01", 9),
            "body": body,
        }
        for i, (file_format, body) in enumerate(files)
    ]


def _columnar_files(gen: _DataGenerator) -> list[dict]:
    def generate_file(write: Callable, num_rows: int) -> bytes:
        records = [
            gen.payment(gen.payment_id()) | {"loyalty_points": 7}
            for _ in range(num_rows)
        ]
        table = arrow_table(
            records,
            f"{TABLE_SCHEMAS['silver_orders']}, loyalty_points int, till string",
        )
        write(
            table.select(gen.sample([*PAYMENT_FIELDS, "loyalty_points", "till"], 15)),
            buffer := io.BytesIO(),
        )
        return buffer.getvalue()

    files = []
    for file_format, write in (("parquet", pq.write_table), ("orc", orc.write_table)):
        valid_file = generate_file(write, 9)
        files += [
            (file_format, body)
            for body in (
                valid_file,
                valid_file,
                valid_file[:-30],
                b"",
                b"text",
                generate_file(write, 0),
                generate_file(write, 3),
            )
        ]
    valid_parquet = files[0][1]
    files.append(("parquet", valid_parquet[:4] + bytes(200) + valid_parquet[204:]))
    metadata = {"source_system": "_clearing/house", "landed_at": parse_ts("2025-08-01")}
    return [
        {
            "file_path": f"{gen.choice(_EDGE_CASE_PATHS)}{i}",
            "file_format": file_format,
            "body": content,
            **metadata,
        }
        for i, (file_format, content) in enumerate(files)
    ]


def _exchange_rates(gen: _DataGenerator) -> list[dict]:
    return [
        {
            "rate_date": gen.choice(
                [None, *(gen.time("2025-04-11", 60, 24 * 10).date() for _ in range(9))]
            ),
            "currency": gen.choice(["EUR", "eur ", "USD", "CHF", None]),
            "usd_rate": gen.choice([1.1, 1.2, 1.3, 0.0, -1.0, None]),
            "_bronze_ingested_at": gen.time("2025-07-01", 1),
        }
        for _ in range(120)
    ]


def _bronze_order_lines(gen: _DataGenerator) -> list[dict]:
    raw_values = {
        "order_date": [
            None,
            "",
            "2025-07-03",
            " 2025-07-04 ",
            "2025-05-25",
            "2025-02-30",
            "2025-7-3",
            "2025-07-03T00",
        ],
        "quantity": [None, "", "2", " +3 ", "-1", "1.5", "2147483648", "two"],
        "total_amount": [
            None,
            "",
            "10",
            " 5.0",
            "-.5",
            "1e2",
            "12,50",
            "$5",
            "NaN",
            "1e999",
            "1d",
        ],
    }
    rows = [
        {
            **gen.order_line(),
            **{name: gen.choice(choices) for name, choices in raw_values.items()},
            "_bronze_ingested_at": gen.time("2025-07-02", 2, 24),
        }
        for _ in range(300)
    ]
    return gen.with_repeats(rows)


def _quality_rules() -> list[dict]:
    checks = [
        ("transaction_id", "not_null", None, None, None),
        ("amount", "greater_than", 0.0, None, None),
        ("amount", "between", 0.0, 99999.0, None),
        ("amount", "between", 0.0, None, None),
        ("user_id", "between", 1.0, 1000.0, None),
        ("user_id", "one_of", None, None, ["1000"]),
        ("category", "one_of", None, None, ["food", None, ""]),
        ("category", "one_of", None, None, []),
        ("user_name", "length_between", 1.0, 3.0, None),
        ("email", "greater_than", 1.0, None, None),
        ("Amount", "not_null", None, None, None),
        ("_bronze_source_file", "not_null", None, None, None),
        ("status", "matches", None, None, None),
    ]
    field_names = (
        "column_name",
        "check_kind",
        "low_bound",
        "high_bound",
        "allowed_values",
    )
    return [
        {
            "rule_id": i,
            "rule_name": "it's",
            "threshold": i % 3 / 2,
            "is_critical": i < 2,
        }
        | dict(zip(field_names, check))
        for i, check in enumerate(checks)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    gen = _DataGenerator(seed)
    silver_rows = [
        {
            **gen.payment(f"t{i}"),
            **gen.lineage("2025-06-01", 30),
            "_silver_processed_at": parse_ts("2025-07-01"),
        }
        for i in range(600)
    ]
    order_lines = [
        {**gen.order_line(), "_silver_processed_at": gen.time("2025-05-25", 30)}
        for _ in range(700)
    ]
    late_metadata = {"_silver_processed_at": parse_ts("2025-06-24")}
    late_lines = [
        order_lines[0] | late_metadata,
        order_lines[1] | late_metadata | {"order_date": None},
    ]
    product_updates = [
        {
            **gen.product(gen.choice([None, *range(5, 12)])),
            "_bronze_ingested_at": gen.time("2025-07-02", 3),
        }
        for _ in range(30)
    ]
    return {
        "landing_lines": _landing_lines(gen),
        "landing_files": _landing_files(gen),
        "bronze_orders": _bronze_orders(gen, silver_rows),
        "silver_orders": silver_rows,
        "bronze_order_lines": _bronze_order_lines(gen),
        "silver_order_lines": gen.with_repeats(order_lines) + late_lines,
        "products": [gen.product(product_id) for product_id in range(9)],
        "bronze_products": gen.with_repeats(product_updates),
        "quality_rules": _quality_rules(),
        "landing_columnar_files": _columnar_files(gen),
        "exchange_rates": gen.with_repeats(_exchange_rates(gen)),
        "erasure_requests": [
            {"user_id": user_id} for user_id in (1000, 1000, None, 3, 2**63 - 1, 404)
        ],
    }


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write the tables as Parquet in the layout that plans expect. Tables not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
