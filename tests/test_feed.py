"""Tests for validation of individual change records. The corrupt payloads are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

from tests.building import build_hospital
from wardbook.sources.feed import validate_changes
from wardbook.sources.schemas import FEED_TABLES

VALID_LINE = {
    "statement_id": 2**40,
    "encounter_id": 1,
    "patient_id": -3,
    "net_amount": "-12.50",
    "created_date": "2024-03-10 02:30:00",
}
VALID_PAYLOAD = json.dumps(VALID_LINE)


def build_line_payload(**overrides) -> str:
    return json.dumps(VALID_LINE | overrides)


def validate_payloads(spark, payloads, table="bill_services", op="I"):
    feed = [
        {"change_id": change_id, "source_table": table, "op": op, "payload": payload}
        for change_id, payload in enumerate(payloads)
    ]
    return (
        validate_changes(
            build_hospital(spark, change_feed=feed).change_feed, FEED_TABLES
        )
        .orderBy("change_id")
        .collect()
    )


def assert_verdict(spark, expected_verdict, payloads, **kwargs):
    assert {
        row.payload: row.verdict for row in validate_payloads(spark, payloads, **kwargs)
    } == dict.fromkeys(payloads, expected_verdict)


def test_values_are_cast_and_missing_fields_use_defaults(spark):
    (row,) = validate_payloads(spark, [VALID_PAYLOAD])
    assert (row.verdict, row.statement_id, row.net_amount) == (
        "ok",
        2**40,
        Decimal("-12.50"),
    )
    assert (row.discount_amt, row.status, row.payer_id) == (0, 1, None)
    assert row.created_date == datetime(2024, 3, 10, 2, 30)


def test_unknown_keys_and_null_optional_fields_are_accepted(spark):
    payloads = [
        build_line_payload(note="x" * 50_000),
        build_line_payload(id="n/a", gender_id="n/a", STATUS=[]),
        build_line_payload(payer_id=None),
    ]
    assert_verdict(
        spark,
        "ok",
        [
            *payloads,
            f" \n{VALID_PAYLOAD}\t",
            build_line_payload(net_amount="9999999999.99", status=2**31 - 1),
        ],
    )


def test_unknown_key_accepts_any_json_value(spark):
    json_values = ['{"a":1,"a":2}', "9" * 1200, "[" * 1500 + "]" * 1500]
    unknown_keys = ("note", "gender_id", "_damage")
    assert_verdict(
        spark,
        "ok",
        [
            f'{VALID_PAYLOAD[:-1]}, "{key}": {value}}}'
            for key in unknown_keys
            for value in json_values
        ],
    )


def test_known_column_rejects_duplicate_key_object_and_oversized_number(spark):
    json_values = ['{"a":1,"a":2}', "9" * 1200]
    assert_verdict(
        spark,
        "bad_value",
        [f'{{"payer_id": {value}, {VALID_PAYLOAD[1:]}' for value in json_values],
    )


def test_payload_must_be_one_complete_json_object(spark):
    truncated = [VALID_PAYLOAD[:length] for length in range(len(VALID_PAYLOAD))]
    with_trailing_text = [
        VALID_PAYLOAD + suffix
        for suffix in (" x", "}", "]", ",", VALID_PAYLOAD, f",{VALID_PAYLOAD}", ",null")
    ]
    with_trailing_text += [
        VALID_PAYLOAD + suffix
        for suffix in (
            ",null]",
            ",{}] junk",
            ',{"_mark":""}]}',
            f'],"listed":[{{}},{VALID_PAYLOAD}',
        )
    ]
    other_malformed = [
        None,
        "null",
        "7",
        f"[{VALID_PAYLOAD}]",
        json.dumps(VALID_PAYLOAD),
        VALID_PAYLOAD.replace('"', "'"),
        build_line_payload(note=float("nan")),
    ]
    assert_verdict(spark, "malformed", truncated + with_trailing_text + other_malformed)


def test_values_with_invalid_type_format_or_range_are_rejected(spark):
    invalid_values = {
        "status": ["1", 1.5, True, 2**31, [1], {"a": 1}],
        "payer_id": [2**63, "", 1e3],
        "net_amount": [
            12.55,
            "12,50",
            "12.505",
            "1e2",
            " 12.50",
            "12.50\n",
            "10000000000.00",
            "n/a",
        ],
        "created_date": [
            "2023-02-29 08:00:00",
            "2024-03-11",
            "2024-03-11T08:00:00",
            "2024-03-11 24:00:00",
            20240311,
        ],
    }
    payloads = [
        build_line_payload(**{column: value})
        for column, values in invalid_values.items()
        for value in values
    ]
    assert_verdict(spark, "bad_value", payloads)


def test_bad_value_takes_precedence_over_missing_required(spark):
    assert_verdict(spark, "bad_value", ['{"payer_id": "none"}'])


def test_explicit_null_does_not_use_default(spark):
    assert_verdict(
        spark,
        "missing_required",
        ["{}", build_line_payload(status=None), build_line_payload(discount_amt=None)],
    )


def test_defaults_are_table_specific(spark):
    booking_payload = json.dumps(
        {"resource_id": 1, "appointment_date": "2024-03-11 08:00:00"}
    )
    assert_verdict(spark, "missing_required", [booking_payload], table="appointments")


def test_table_and_op_are_validated_before_payload(spark):
    assert_verdict(
        spark, "unknown_table", [VALID_PAYLOAD], table="Bill_Services", op="X"
    )
    assert_verdict(spark, "unknown_op", [VALID_PAYLOAD, None], op="i")
    assert_verdict(spark, "ok", [None, "{"], op="D")
