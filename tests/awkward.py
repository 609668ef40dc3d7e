"""Generators for small input tables with many edge cases.

All names, addresses and corrupted messages are synthetic. Values are sampled from short lists
so that nulls, ties, boundary values and duplicate keys often occur together.
"""

from __future__ import annotations

import json
import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

from wardlake.hospital import APPOINTMENTS, TABLES
from wardlake.plans.inputs import INPUT_SCHEMAS
from wardlake.spec import TableSpec

EPOCH = datetime(1970, 1, 1)
IDS = [-3, 0, *range(1, 40), 5_000_000_001]

TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 11, 2, 1, 30),
    datetime(2026, 3, 7, 2, 30),
    datetime(2026, 3, 8, 1, 30),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 9, 2, 30),
    datetime(2026, 3, 9, 2, 30, 0, 1),
    datetime(2026, 6, 1),
]
COMMIT_TIMES = [
    datetime(2026, 3, 8, 2, 15),
    datetime(2026, 3, 15, 23, 30),
    datetime(2026, 4, 1),
    datetime(2026, 4, 1, 0, 0, 0, 1000),
    datetime(2026, 4, 30, 23, 59, 59, 999000),
    datetime(2026, 5, 1),
]
DELAYS = [
    *(
        timedelta(minutes=minutes)
        for minutes in (-30, 0, 30, 60, 48 * 60, 12 * 24 * 60)
    ),
    timedelta(minutes=60, microseconds=1),
    timedelta(hours=48, microseconds=1),
]
TEXTS = [
    *("", " ", "null", "NaN", " Ünal ", "ÅSA", "x" * 40_000),
    *('a "b", c\\', "x|y", "one\ntwo", "cr\r\nlf\r", "#1\t🚕", '"'),
]
VALUES = {
    "date_of_birth": [
        date(1900, 1, 1),
        date(2008, 4, 5),
        date(2008, 4, 6),
        date(2008, 6, 5),
        date(2008, 6, 6),
    ],
    "gender": ["F", "M", "f", ""],
    "email": [
        "",
        "  ",
        *(f"p{n}@mail.example" for n in range(20)),
        " P1@MAIL.EXAMPLE ",
        "\tp2@mail.example",
    ],
    "phone": ["", "000 000 000", "555 010 001", "555 010 002", "555 010 002 "],
    "department": ["cardiology", "Cardiology", "oncology", ""],
    "status": [
        "completed",
        "completed",
        "scheduled",
        "scheduled",
        "no_show",
        "cancelled",
        "Completed",
        "completed ",
    ],
    "test_name": ["glucose", "glucose", "Glucose", "TSH", "zinc"],
    "unit": ["mg/dL", "mg/dL", "mIU/L"],
    "result_value": [
        70.0,
        100.0,
        100.004,
        100.005,
        2.675,
        -1.005,
        0.7,
        85295.49,
        math.nan,
        math.inf,
    ],
    "reference_min": [70.0, 70.0, 0.7, 100.0, math.nan, -math.inf],
    "reference_max": [100.0, 100.0, 4.0, math.nan],
    "target": [*(table.name for table in TABLES), "Patients"],
    "mail_domain": ["mail.example", "MAIL.example"],
}
CATALOG = [
    {
        "test_name": "glucose",
        "unit": "mg/dL",
        "reference_min": 70.0,
        "reference_max": 100.0,
    },
    {"test_name": "TSH", "unit": "mIU/L", "reference_min": 0.7, "reference_max": 4.0},
]
EDGE_CASE_CELLS = [
    *("", "007", "7 ", "7\n", "+7", "12.0", "5,4", "1e3", "٧", "9" * 19),
    *("1991-02-29", "2026-03-08 24:00:00", "yes"),
]
MISTYPED_FIELDS = ["12", "true", 1.5, True, {"a": [1]}, [], ""]
MALFORMED_PAYLOADS = [
    None,
    "",
    "{oops",
    "[]",
    "42",
    "null",
    "{}",
    '{"op":"c"} {}',
    '{"op":null}',
    '{"op":"c","after":5}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {"lab_tests": CATALOG, "change_log": _random_change_log(rng)}
    for table in TABLES:
        tables[table.name] = [
            _random_row(rng, table.columns) | {table.key: key}
            for key in rng.sample(IDS, 34)
        ]
        tables[f"{table.name}_csv"] = _random_csv_records(rng, table)
    tables["appointments_backup"] = [{"appointment_id": 99}]
    for row in tables["appointments"][4:]:
        changed_columns = rng.sample(APPOINTMENTS.value_columns, rng.randrange(3))
        tables["appointments_backup"].append(row | _random_row(rng, changed_columns))
    inserts = [
        _random_row(rng, INPUT_SCHEMAS["insert_requests"].names)
        | {"request_id": 7 * n - 20}
        for n in range(120)
    ]
    tables["insert_requests"] = inserts + rng.sample(inserts, 20)
    tables["update_requests"] = [
        _random_row(rng, [table.key for table in TABLES])
        | {"request_id": rng.randrange(4)}
        for _ in range(60)
    ]
    return tables


def _random_row(rng: random.Random, columns: list[str]) -> dict:
    def random_value(name: str):
        if rng.random() < 0.12:
            return None
        if name.endswith("_id"):
            return 1 if rng.random() < 1 / 3 else rng.choice(IDS)
        if name.startswith("is_"):
            return rng.random() < 0.6
        return rng.choice(TIMES if name.endswith("_at") else VALUES.get(name, TEXTS))

    return {name: random_value(name) for name in columns}


def _random_csv_records(rng: random.Random, table: TableSpec) -> list[dict]:
    def to_csv_cell(value) -> str | None:
        if rng.random() < 0.03:
            return rng.choice(EDGE_CASE_CELLS)
        if value is None or isinstance(value, float) and not math.isfinite(value):
            return None
        return str(
            value.replace(microsecond=0) if isinstance(value, datetime) else value
        )

    rows = [
        _random_row(rng, table.columns) | {table.key: key}
        for key in [*IDS, None, None, 20, 21]
    ]
    records = [
        {name: to_csv_cell(value) for name, value in row.items()} for row in rows
    ]
    zero_padded_records = [
        record | {table.key: "007"} for record in records if record[table.key] == "7"
    ]
    return records + rng.choices(records, k=10) + zero_padded_records + [{}]


def _random_row_image(rng: random.Random, table: TableSpec) -> dict:
    def to_json_value(value):
        if rng.random() < 0.04:
            return rng.choice(MISTYPED_FIELDS)
        if isinstance(value, datetime):
            return (
                2**62
                if rng.random() < 0.05
                else (value - EPOCH) // timedelta(microseconds=1)
            )
        if isinstance(value, date):
            return (
                rng.choice([-800_000, 2**40])
                if rng.random() < 0.05
                else (value - EPOCH.date()).days
            )
        return 70 if isinstance(value, float) and not math.isfinite(value) else value

    image = {
        name: to_json_value(value)
        for name, value in _random_row(rng, table.columns).items()
        if rng.random() < 0.97
    }
    if rng.random() < 0.1:
        image[rng.choice(["room", "Room", "op", "STATUS", "größe"])] = rng.choice(
            [None, *MISTYPED_FIELDS]
        )
    return image


def _random_change_log(rng: random.Random) -> list[dict]:
    messages, offsets = [], Counter()

    def append_message(
        table: TableSpec, key, value: str | None, commit_time: datetime
    ) -> None:
        topic = table.topic if rng.random() < 0.95 else f"hospital.archive.{table.name}"
        partition = rng.randrange(3)
        offsets[topic, partition] += rng.choice([1] * 12 + [2, 70])
        messages.append(
            {
                "msg_key": (
                    None if key is None else json.dumps({table.key: key}).encode()
                ),
                "msg_value": None if value is None else value.encode(),
                "topic": topic,
                "partition_no": partition,
                "offset_no": offsets[topic, partition],
                "msg_time": commit_time + rng.choice(DELAYS),
            }
        )

    for table in TABLES:
        image = _random_row_image(rng, table)
        for lsn in range(-5, 220):
            image = image if rng.random() < 0.3 else _random_row_image(rng, table)
            key, commit_time, op = (
                image.get(table.key),
                rng.choice(COMMIT_TIMES),
                rng.choice("rccuuuud"),
            )
            source = {
                "lsn": lsn,
                "ts_ms": (commit_time - EPOCH) // timedelta(milliseconds=1),
            }
            source["txId"] = rng.choice([lsn // 5] * 8 + [None, "7"])
            image_field = "before" if op == "d" else "after"
            event = {
                "op": op,
                "before": None,
                "after": None,
                image_field: image,
                "source": source,
            }
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                append_message(
                    table, key, _serialize_or_corrupt(rng, event), commit_time
                )
                event = event | {
                    rng.choice([image_field, "after"]): _random_row_image(rng, table)
                    | {table.key: key}
                }
    rng.shuffle(messages)
    return messages


def _serialize_or_corrupt(rng: random.Random, event: dict) -> str | None:
    payload = json.dumps(
        event, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    malformed_events = [
        event | {"op": "U"},
        event | {"source": None},
        event | {"after": {}},
        {name: value for name, value in event.items() if name != "op"},
        {"schema": {}, "payload": event},
    ]
    return (
        payload
        if rng.random() < 0.85
        else rng.choice(
            [payload[:-1], *map(json.dumps, malformed_events * 2), *MALFORMED_PAYLOADS]
        )
    )
