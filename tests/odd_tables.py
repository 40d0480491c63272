"""A small edge-case dataset covering ties, exact boundaries, hot keys, nulls and malformed payloads.

All data is synthetic, including the deliberately corrupted records and messages.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.by_hand import avro_bytes, varint
from tests.support import make_arrow_table, timestamp_at
from tillstream.schemas import INVOICE_COLUMNS
from tillstream.sources.csv_exports import HEADER
from tillstream.sources.parquet import TABLE_SCHEMAS, table_path

INF, NAN = float("inf"), float("nan")
EVENT_TYPES = ["view_product", "add_to_cart", "checkout_start", "purchase"] * 4 + [
    None,
    "",
    "Purchase",
    "öl_🛒",
]

JSON_VALUES = (
    "42; -7; 0; -0; 42.9; -42.9; 0.5; 1e2; 2147483647; 2147483647.9; 2147483648; -2147483648.5; -2147483649; "
    '"42"; "+42"; "-007"; "42.9"; "1e2"; " 42"; "42\\n"; "4 2"; "٤٢"; ""; "abc"; "true"; "null"; "NaN"; "1e999"; '
    '"99999999999"; ".5"; "1d"; true; false; null; [1]; []; {"z": 1, "a": [true, null]}; "a \\"b\\" \\\\"; '
    '"\\u00e9\\ud83d\\uded2"; "{\\"a\\": 1}"; "s"'
).split("; ")
ISO_TIMES = (
    "2025-03-09; 2025-03-09T05:30:07; 2025-03-09 05:30:07Z; 2025-03-09T02:30:07.5; 2025-03-09T05:30:07.123999999Z; "
    "2025-03-09T08:30:07.25+03:00; 2025-03-09T00:00:07-05:30; 2025-03-09T05:00:07-00:30; 2025-03-10T04:30:07+23:00; "
    "1969-12-31T23:59:59.9995Z; 2024-02-29; 2025-02-29; 2025-13-01T00:00:00; 2025-03-09T24:00:00; "
    "2025-03-09T05:30:60; 2025-03-09T05:30; 2025-03-09T05:30:07.; 2025-03-09Z; 2025-03-09T05:30:07+0300; "
    "2025-3-9; 20250309T053007Z;  2025-03-09; 2025-03-09\n; ; soon"
).split("; ")
INVALID_JSON_OBJECTS = [
    None,
    b"",
    b" ",
    b"null",
    b"5",
    b'"text"',
    b'[{"blockedUser": 1}]',
    b'{"blockedUser": 1',
    b'{"blockedUser": 1}x',
    b'{"blockedUser": 1}{"blockedUser": 2}',
    b'{"blockedUser": 1},{"blockedUser": 2}',
    b'{"blockedUser": 1}]}',
    b'{"blockedUser": 1,}',
    b"{'blockedUser': 1}",
    b"{blockedUser: 1}",
    b'{"blockedUser": 01}',
    b'{"blockedUser": NaN}',
    b'{"blockedUser": 1, "extra": [-Infinity]}',
    b'{"blockedUser": 1, "extra": "\\q"}',
    b'{"blockedUser": "\\q}',
    b'{"blockedUser": 1, "extra": "line\nbreak"}',
    b'{"blockedUser": 1, "extra": "\xff"}',
    b'\xef\xbb\xbf{"blockedUser": 1}',
]

SAMPLE_LINE = (
    "C0012",
    "007a",
    'Crème "brûlée",\r\n½ 🛒',
    -3,
    "2025-01-31 23:59:59",
    0.1,
    2**31 - 1,
    "Côte",
)
AVRO_LINES = [
    SAMPLE_LINE,
    ("", "", None, 0, "", -0.0, None, ""),
    ("1", "x" * 63, "y" * 64, -(2**31), "z" * 9000, 5e-324, -64, "\0"),
    ("2", "b", "", 8192, "d", INF, 64, "e"),
    ("3", "b", "c", 1, "d", NAN, 0, "e"),
]
MALFORMED_AVRO = [
    *(
        avro_bytes(SAMPLE_LINE)[:length]
        for length in range(len(avro_bytes(SAMPLE_LINE)))
    ),
    varint(-1) + avro_bytes(SAMPLE_LINE),
    varint(2**40) + avro_bytes(SAMPLE_LINE),
    b"\xff" * 40,
    b"\x00\x00\x04" + avro_bytes(AVRO_LINES[1])[3:],
    b"\x00\x00\x01" + avro_bytes(AVRO_LINES[1])[3:],
    b"\x02\xff" + avro_bytes(AVRO_LINES[1])[1:],
    b"\x06\xed\xa0\x80" + avro_bytes(AVRO_LINES[1])[1:],
    avro_bytes((*SAMPLE_LINE[:3], 2**31, *SAMPLE_LINE[4:])),
    avro_bytes((*SAMPLE_LINE[:6], -(2**31) - 1, SAMPLE_LINE[7])),
]


def make_csv_records(seed: int = 1, count: int = 400) -> list[bytes]:
    """Generate CSV records with up to two edge-case fields each, plus header, blank and malformed records."""
    rng = Random(seed)
    edge_values = (
        '|NA|"N/A"|NULL|null|NaN|nan|None| NA|""|""""|" a "|"a,b"|"a""b"|"a"""|"""a"|"a\nb"|"a\r\nb"|"a\rb"|"a\\"|a\\|'
        '"a"",""b"|"\n"|#a| |\t|\xe9\xff|\x85|-0|-0.9|007|1.|.5|+1|1e3|"1,5"| 1|"12"|2147483647.9|2147483648|'
        '-2147483648.9|-2147483649|"1\n"|a"b|"a|"a"b|"a" | "a"|a\nb|a,b'
    ).split("|")
    records = [",".join(HEADER), "", " ", ",,,,,,,", '"a"', "1,2,3", ",".join(HEADER)]
    for _ in range(count):
        invoice_no = str(rng.randint(1, 40))
        stock_code = f"0{rng.randint(1, 9)}"
        fields = [
            invoice_no,
            stock_code,
            "cup",
            "2",
            "2024-01-05 10:00:00",
            "1.5",
            "7.0",
            "A",
        ]
        for _ in range(rng.randint(0, 2)):
            fields[rng.randrange(8)] = rng.choice(edge_values)
        records.append(",".join(fields))
    return [record.encode("latin-1") for record in records]


def make_json_payloads(base_payload: dict) -> list[bytes | None]:
    """Generate payload variants with each field set to every edge-case value, omitted, uppercased or duplicated."""

    def serialize(fields: list[tuple[str, str]]) -> bytes:
        return (
            " {" + ",\n".join(f'"{name}": {value}' for name, value in fields) + "}\t"
        ).encode()

    base_fields = {name: json.dumps(value) for name, value in base_payload.items()}
    payloads = [
        *INVALID_JSON_OBJECTS,
        b"{}",
        serialize(
            [*base_fields.items(), ("", '{"a": 1, "a": 2}'), ("n\\u0061me.x", "1")]
        ),
    ]
    for name in base_fields:
        values = JSON_VALUES + (
            list(map(json.dumps, ISO_TIMES)) if name == "event_time" else []
        )
        other_fields = [field for field in base_fields.items() if field[0] != name]
        payloads += [serialize([*other_fields, (name, value)]) for value in values]
        payloads += [
            serialize(other_fields),
            serialize([*other_fields, (name.upper(), base_fields[name])]),
        ]
        payloads += [
            serialize([(name, "null"), *base_fields.items()]),
            serialize([*base_fields.items(), (name, "null")]),
        ]
    return payloads


def activity_log(seed: int = 2, count: int = 500) -> list[tuple]:
    """Generate events aligned to half seconds, so many fall exactly on a window, watermark or session gap boundary."""
    rng, arrival_seconds, rows = Random(seed), 0.0, []
    for record_id in rng.sample(range(-50, 5000), count):
        arrival_seconds += rng.choice([0, 0, 0, 0.5, 0.5, 1, 1, 2, 3] * 5 + [300, 600])
        event_seconds = arrival_seconds - rng.choice(
            [0, 0, 0, -1, 0.5, 2, 4, 7, 9, 12, 15, 300, 0.0005]
        )
        event_id = rng.choice(
            [None, "same", "SAME", str(record_id), str(record_id), str(record_id % 90)]
        )
        user_id = rng.choice([1, 1, 1, 2, 3, 2**40, -5, rng.randint(6, 30)])
        rows.append(
            (
                record_id,
                timestamp_at(arrival_seconds),
                event_id,
                user_id,
                rng.choice(EVENT_TYPES),
                timestamp_at(event_seconds),
            )
        )
    return sorted(rows, key=lambda row: (row[1], row[0]))


def value_log(seed: int = 3, count: int = 400) -> list[tuple]:
    """Generate events whose gaps often equal a state TTL or are just long enough for timer alignment to matter."""
    rng, arrival_seconds, rows = Random(seed), 0.0, []
    for record_id in rng.sample(range(5000), count):
        arrival_seconds += rng.choice([0, 0, 0, 0, 0.25, 0.5, 1, 2, 5, 5, 10, 12.5])
        amount = rng.choice(
            [0.0, -3.5, 0.1, 0.2, 19.99, 125.0, 125.0, 250.0, 250.00004]
        )
        sent_at = rng.choice(
            [
                None,
                rng.choice(ISO_TIMES),
                *[timestamp_at(arrival_seconds - rng.randint(0, 12)).isoformat()] * 5,
            ]
        )
        user_id = rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 2**40, rng.randint(5, 12)])
        rows.append(
            (
                record_id,
                timestamp_at(arrival_seconds),
                user_id,
                rng.choice(EVENT_TYPES),
                amount,
                sent_at,
            )
        )
    return sorted(rows, key=lambda row: (row[1], row[0]))


def rule_log(events: list[tuple]) -> list[tuple]:
    """Generate rules that share an event's timestamp, precede all events, are duplicated or target an unknown user."""
    second_half = events[len(events) // 2 :]
    last_tenth = events[len(events) * 9 // 10 :]
    tied_rules = [
        next(row[1:3] for row in rows if row[2] == user_id)
        for rows, user_id in ((second_half, 2), (last_tenth, 1), (last_tenth, 2))
    ]
    rules = [
        (timestamp_at(-1), 4),
        (timestamp_at(60), 999),
        (timestamp_at(120), 3),
        (timestamp_at(120), 3),
        *tied_rules,
    ]
    return sorted(
        ((rule_id, *rule) for rule_id, rule in enumerate(rules)), key=lambda row: row[1]
    )


def invoice_lines(seed: int = 4, num_invoices: int = 90) -> list[tuple]:
    rng = Random(seed)
    rows = [(None,) * 8, ("7", "01", "cup", 2, "2024-01-05 10:00:00", 1.5, 7, "A")] * 2
    invalid_dates = ["2024-02-30 10:00:00", "2024-03-10 24:00:00"]
    edge_dates = [
        None,
        *invalid_dates,
        "3/10/2024 9:00",
        "2024-03-10",
        " 2024-03-10 02:30:00",
    ]
    for invoice_no in range(num_invoices):
        date = f"2024-{rng.randint(1, 12):02d}-{rng.choice([1, 10, 28]):02d} 02:30:00"
        customer_id = rng.choice([None, 1, 1, 1, rng.randint(2, 25)])
        code_prefix = rng.choice("aab€😀")
        for _ in range(rng.randint(1, 7)):
            line = [
                str(invoice_no),
                f"{code_prefix}{rng.randint(1, 6)}",
                rng.choice(["cup", "Cup", "", "é😀"]),
            ]
            line += [
                rng.choice([1, 1, 2, 3, 12, -1, 0]),
                date,
                rng.choice([0.5, 1.25, 3.1]),
                customer_id,
                "A",
            ]
            column_index = rng.randrange(24)
            edge_values = {
                3: [2**31 - 1, -(2**31)],
                4: edge_dates,
                5: [0.0, -0.0, -1.0, INF, -INF, NAN],
                7: ["a", "", "B"],
            }
            if column_index < 8:
                line[column_index] = rng.choice(
                    [None, *edge_values.get(column_index, [])]
                )
            rows += [tuple(line)] * rng.choice([1] * 9 + [3])
    return [*rows, ("alone", "lonely", None, 1, "2024-01-01 00:00:00", 1.0, 2**40, "B")]


def make_site_events(seed: int = 5) -> list[tuple]:
    rng = Random(seed)
    start = datetime(2024, 3, 9, 22)
    return [
        (
            i % 70,
            rng.choice(
                [None, *[start + timedelta(minutes=30 * rng.randint(0, 12))] * 9]
            ),
            rng.choice([None, 1, 2, 3]),
            rng.choice([None, "", "click"]),
            rng.choice([None, NAN, INF, 1.5, -2.25]),
            "{}",
        )
        for i in range(100)
    ]


def make_messages(payloads: list[bytes | None], seed: int = 6) -> list[tuple]:
    """Generate topic rows with tied timestamps, offset gaps, and null, empty, zero-padded and invalid keys."""
    rng = Random(seed)
    arrival_seconds = 0.0
    offsets = [0, 5, 2**33]
    rows = []
    for payload in payloads:
        arrival_seconds += rng.choice([0, 0, 0.5, 1, 4])
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1, 1, 1, 2, 9])
        key = rng.choice([b"42", b"42", b"42", b"1", b"042", b"", b"\xff", None])
        rows.append(
            (
                offsets[partition],
                partition,
                "odd",
                timestamp_at(arrival_seconds),
                1,
                key,
                payload,
            )
        )
    return rows


def write_edge_case_tables(folder: Path) -> str:
    activity_rows = activity_log()
    value_rows = value_log()
    csv_records = make_csv_records()
    base_activity = {
        "event_id": "e",
        "user_id": 42,
        "event_type": "login",
        "event_time": "2025-03-09T05:00:07Z",
    }
    base_value = {
        "userId": 42,
        "eventType": "login",
        "value": 1.25,
        "timestamp": "then",
    }
    activity_payloads = [
        json.dumps({**base_activity, "event_time": row[5].isoformat()}).encode()
        for row in activity_rows[:150]
    ]
    value_payloads = [
        json.dumps({**base_value, "userId": row[2], "value": row[4]}).encode()
        for row in value_rows[:150]
    ]
    tables = {
        "invoice_csv": [
            (["a b+c%.csv", "001", "é/=.csv"][n % 3], n + 1, record)
            for n, record in enumerate(csv_records)
        ],
        "invoice_avro_topic": make_messages(
            [
                *map(avro_bytes, AVRO_LINES),
                avro_bytes(SAMPLE_LINE) + b"x",
                None,
                *MALFORMED_AVRO,
            ]
        ),
        "invoice_json_topic": make_messages(
            make_json_payloads(dict(zip(INVOICE_COLUMNS, SAMPLE_LINE)))
        ),
        "activity_topic": make_messages(
            activity_payloads + make_json_payloads(base_activity)
        ),
        "value_topic": make_messages(
            make_json_payloads(base_value) + value_payloads + [None, b""]
        ),
        "rule_topic": make_messages(make_json_payloads({"blockedUser": 3})),
        "invoice_lines": invoice_lines(),
        "activity_log": Random(7).sample(activity_rows, len(activity_rows)),
        "value_log": Random(8).sample(value_rows, len(value_rows)),
        "rule_log": rule_log(value_rows),
        "events": make_site_events(),
    }
    return _write(folder, tables)


def write_empty_tables(folder: Path) -> str:
    return _write(folder, dict.fromkeys(TABLE_SCHEMAS, ()))


def _write(folder: Path, tables: dict) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), table_path(str(folder), name)
        )
    return str(folder)
