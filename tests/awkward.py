"""Generate edge-case hospital data that satisfies the table constraints but is otherwise arbitrary.

Values are drawn from very small domains, so ties, nulls, orphaned foreign keys, boundary values and hot keys are
common. All names and corrupt payloads are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.building import build_change_row
from wardbook.sources.schemas import FEED_TABLES, TABLES

_TABLE_SIZES = {
    "codes": 24,
    "staff": 30,
    "patients": 60,
    "patient_visits": 300,
    "beds": 12,
    "admissions": 250,
    "patient_statement": 120,
    "bill_services": 1500,
    "statement_transactions": 600,
    "cashier_funds": 500,
    "appointments": 300,
}
_FOREIGN_KEY_TABLES = {
    "patient_id": "patients",
    "statement_id": "patient_statement",
    "patient_statement_id": "patient_statement",
    "encounter_id": "patients",
    "admission_id": "admissions",
    "bed_id": "beds",
    "cashier_id": "cashier_funds",
    "receipt_id": "statement_transactions",
}
_SAMPLE_IDS = [-1, 0, 1, 2, 3, 4, 5, 999]
# Day offsets on and around the 30/60/90-day boundaries, the leap day, year end and the reporting date.
_DAYS_BACK = [
    -25,
    -1,
    0,
    0,
    1,
    2,
    10,
    11,
    30,
    31,
    32,
    60,
    61,
    62,
    69,
    70,
    71,
    90,
    91,
    161,
    162,
    366,
    376,
    377,
    800,
]
# Times five minutes apart, around midnight and in the hour skipped when daylight saving time starts.
_SECONDS_OF_DAY = [
    0,
    120,
    6900,
    7200,
    9000,
    10800,
    10800.000001,
    11100,
    43200,
    86220,
    86399.999999,
]
_COLUMN_CHOICES = {
    "group_code": [
        "SECTION",
        "COUNTRY",
        "HEAR_US",
        "PAYER",
        "FUND",
        "CLASS",
        "hear_us ",
    ],
    "staff_type": ["Doctor"] * 9 + ["doctor ", "Cashier"],
    "full_name": [
        "René Oak",
        "RENÉ  oak ",
        "René Ash Oak",
        "Rene Oak",
        "Elm",
        "elm Elm",
        " ",
        "",
    ],
    "birth_date": [
        "2006-12-31",
        "2006-01-01",
        "2006-06-01",
        "1989-03-10",
        "1974-02-28",
        "1959-07-01",
        "2031-01-01",
    ],
    "is_active": [True, True, False],
    "patient_type_id": [1, 2, 2, 3],
    "dealing_type": [1, 1, 2],
    "payment_code": [1, 1, 1, 2, 3, 4],
    "payment_type": [1, 1, 1, 2, 3, 4, 9],
    "gender_id": [1, 2, 3],
    "room_id": [1, 22, 4444],
    "payer_id": [None] * 8 + _SAMPLE_IDS,
    "action_id": [1] * 12 + list(range(2, 16)),
}
_STATUSES = {
    "patient_visits": [1, 2, 2, 7],
    "beds": [1, 1, 2, 3],
    "admissions": [1, 2, 3, 4, 6, 9] + [5] * 12,
    "patient_statement": [1, 2, 3, 3, 3, 4],
    "appointments": [1, 2, 3, 4, 5, 6, 7],
}
_AMOUNTS = ["0.00", "0.01", "10.00", "10.00", "10.00", "20.00", "-10.00", "33.33"]
_INVALID_VALUES = [
    None,
    "7",
    2.5,
    True,
    [],
    "2023-02-29 10:00:00",
    "2024-03-11",
    "12345678901.00",
    "1,50",
    2**31,
    2**63,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        name: [{**_random_row(rng, name), "id": row_id} for row_id in _ids(name)]
        for name in _TABLE_SIZES
    }
    for code_row, group_code in zip(tables["codes"], _COLUMN_CHOICES["group_code"]):
        code_row["group_code"] = group_code
    tables["bill_services"][0]["net_amount"] = "9999999999.99"
    changes = [_random_change(rng, 5000 * i) for i in range(-5, 700)]
    tables["change_feed"] = changes + rng.choices(changes, k=100)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _ids(table: str) -> list[int]:
    """Return small ids, then sparse ids beyond 32 bits. Only admissions need positive ids, for bill numbering."""
    half = _TABLE_SIZES[table] // 2
    first_id = 1 if table == "admissions" else -1
    return [*range(first_id, first_id + half), *(2**33 + 9000 * i for i in range(half))]


def _random_foreign_key(rng: random.Random, table: str) -> int:
    return rng.choices([2, 987654, rng.choice(_ids(table))], [6, 1, 11])[0]


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, 3, 10) + timedelta(
        days=-rng.choice(_DAYS_BACK), seconds=rng.choice(_SECONDS_OF_DAY)
    )


def _random_row(rng: random.Random, table: str) -> dict:
    choices_by_type = {
        "bigint": _SAMPLE_IDS,
        "int": _STATUSES.get(table, [1] * 8 + [0, 2]),
        "string": ["a", "B", "ä", "\U0001f3e5", "Ａ"],
        "decimal(12,2)": _AMOUNTS,
    }

    def random_value(field):
        if field.nullable and rng.random() < 0.1:
            return None
        if field.name in _FOREIGN_KEY_TABLES:
            return _random_foreign_key(rng, _FOREIGN_KEY_TABLES[field.name])
        choices = _COLUMN_CHOICES.get(field.name) or choices_by_type.get(
            field.dataType.simpleString()
        )
        return rng.choice(choices) if choices else _random_timestamp(rng)

    return {field.name: random_value(field) for field in TABLES[table].fields[1:]}


def _random_change(rng: random.Random, change_id: int) -> dict:
    table = rng.choice(FEED_TABLES).name
    extract_date = date(2024, 3, 11) + timedelta(days=rng.randrange(20))
    op = rng.choice("IIIUUUUDXu")
    row = build_change_row(
        change_id,
        table,
        op,
        _random_foreign_key(rng, table),
        str(extract_date),
        **_random_row(rng, table),
    )
    row["changed_at"] = datetime(2024, 3, 10 + rng.randrange(3)) + timedelta(
        seconds=rng.choice(_SECONDS_OF_DAY)
    )
    if rng.random() < 0.15:
        row["row_id"] = 2**34 + rng.randrange(8)
    if rng.random() < 0.03:
        row["source_table"] = rng.choice(["", "Admissions", "a/b=c", "other"])
    if row["payload"] and rng.random() < 0.35:
        row["payload"] = _corrupt_payload(rng, row["payload"])
    return row


def _corrupt_payload(rng: random.Random, payload: str) -> str | None:
    fields = json.loads(payload)
    field_name = rng.choice(list(fields))
    malformed_payloads = [
        None,
        "",
        f"[{payload}]",
        f"{payload} and more",
        payload[: rng.randrange(len(payload))],
    ]
    return rng.choice(
        [
            json.dumps({**fields, field_name: rng.choice(_INVALID_VALUES)}),
            json.dumps(
                {key: value for key, value in fields.items() if key != field_name}
            ),
            json.dumps({**fields, "id": "ignored", "note": {"text": '}"]'}}),
            rng.choice(malformed_payloads),
        ]
    )
