"""Tests for decoding, validating, repairing and encoding payloads."""

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertide.functions.payloads import encode_event
from ordertide.model import EVENT_FIELDS, EVENT_SCHEMA
from ordertide.operators.decoding import decode, decode_and_validate
from ordertide.plans.intake import (
    payload_field_profile,
    repair_rejected_messages,
    validate_messages,
)
from tests.builders import at, event, make_messages_df, payload, make_dataframe
from tests.compare import assert_rows, records, to_sorted_tuples

VALID_PAYLOAD = payload(event())
ALL_NULL_FIELDS = dict.fromkeys(EVENT_FIELDS)
NULL_EVENT_TIME = {"event_time": None}


def make_event_without(field_name: str) -> dict:
    return {field: value for field, value in event().items() if field != field_name}


# Synthetic payloads, most of them deliberately corrupted. Each case is a tuple of
# (payload, decoded fields that differ from the default event, expected rejection reason).
CASES = {
    "good": (VALID_PAYLOAD, {}, None),
    "surrounding space": (b" \n" + VALID_PAYLOAD + b"\r\n", {}, None),
    "extra members": (event(note={"order_id": "inner"}, blob="x" * 60_000), {}, None),
    "member named like the seal": (event(_seal=[1]), {}, None),
    "number as id": (event(7), {"order_id": "7"}, None),
    "padded id": (event(" Ö "), {"order_id": " Ö "}, None),
    "empty id": (event(""), {"order_id": ""}, None),
    "whole price": (event(price=12), {"price": 12.0}, None),
    "negative amounts": (
        event(quantity=-1, price=-2.5),
        {"quantity": -1, "price": -2.5},
        None,
    ),
    "zone letter": (event(event_time="2024-01-01T10:00:00Z"), {}, None),
    "zone offset": (event(event_time="2024-01-01T12:00:00+02:00"), {}, None),
    "no seconds": (event(event_time="2024-01-01T05:30-04:30"), {}, None),
    "nanoseconds": (
        event(event_time="2024-01-01T10:00:00.123456789"),
        {"event_time": at("10:00:00.123456")},
        None,
    ),
    "null payload": (None, ALL_NULL_FIELDS, "malformed"),
    "empty payload": (b"", ALL_NULL_FIELDS, "malformed"),
    "plain text": (b"hello", ALL_NULL_FIELDS, "malformed"),
    "json null": (b"null", ALL_NULL_FIELDS, "malformed"),
    "cut short": (VALID_PAYLOAD[:-1], ALL_NULL_FIELDS, "malformed"),
    "in an array": (b"[" + VALID_PAYLOAD + b"]", ALL_NULL_FIELDS, "malformed"),
    "trailing bytes": (VALID_PAYLOAD + b"x", ALL_NULL_FIELDS, "malformed"),
    "trailing bracket": (VALID_PAYLOAD + b"]", ALL_NULL_FIELDS, "malformed"),
    "rest of an array": (VALID_PAYLOAD + b",null]", ALL_NULL_FIELDS, "malformed"),
    "guessed seal": (VALID_PAYLOAD + b',{"_seal":"0"}]', ALL_NULL_FIELDS, "malformed"),
    "two objects": (VALID_PAYLOAD + b"," + VALID_PAYLOAD, ALL_NULL_FIELDS, "malformed"),
    "single quotes": (VALID_PAYLOAD.replace(b'"', b"'"), ALL_NULL_FIELDS, "malformed"),
    "invalid utf-8": (
        VALID_PAYLOAD.replace(b"cust_1", b"cust\xff"),
        ALL_NULL_FIELDS,
        "malformed",
    ),
    "bare word": (VALID_PAYLOAD.replace(b"10.0", b"ten"), ALL_NULL_FIELDS, "malformed"),
    "bad escape": (
        VALID_PAYLOAD.replace(b"cust_1", b"cust\\q"),
        ALL_NULL_FIELDS,
        "malformed",
    ),
    "raw line feed": (
        VALID_PAYLOAD.replace(b"cust_1", b"cust\n"),
        ALL_NULL_FIELDS,
        "malformed",
    ),
    "quoted quantity": (event(quantity="2"), {"quantity": None}, "malformed"),
    "fractional quantity": (event(quantity=2.5), {"quantity": None}, "malformed"),
    "huge quantity": (event(quantity=2**31), {"quantity": None}, "malformed"),
    "object as quantity": (
        event(quantity={"price": 1}),
        {"quantity": None},
        "malformed",
    ),
    "quoted price": (event(price="9.90"), {"price": None}, "malformed"),
    "word as price": (event(price="NaN"), {"price": None}, "malformed"),
    "empty price": (event(price=""), {"price": None}, "malformed"),
    "absent price": (make_event_without("price"), {"price": None}, "missing_field"),
    "null customer": (event(customer_id=None), {"customer_id": None}, "missing_field"),
    "mis-cased name": (
        VALID_PAYLOAD.replace(b"order_id", b"Order_Id"),
        {"order_id": None},
        "missing_field",
    ),
    "absent time": (make_event_without("event_time"), NULL_EVENT_TIME, "missing_field"),
    "word as time": (event(event_time="now"), NULL_EVENT_TIME, "bad_timestamp"),
    "empty time": (event(event_time=""), NULL_EVENT_TIME, "bad_timestamp"),
    "date alone": (event(event_time="2024-01-01"), NULL_EVENT_TIME, "bad_timestamp"),
    "day first": (
        event(event_time="01/02/2024 10:00:00"),
        NULL_EVENT_TIME,
        "bad_timestamp",
    ),
    "impossible date": (
        event(event_time="2024-02-30T10:00:00"),
        NULL_EVENT_TIME,
        "bad_timestamp",
    ),
    "epoch number": (event(event_time=1704103200), NULL_EVENT_TIME, "bad_timestamp"),
    "mis-cased type": (
        event(event_type="created"),
        {"event_type": "created"},
        "unknown_type",
    ),
}


@pytest.fixture(scope="module")
def log(spark):
    return make_messages_df(spark, [content for content, _, _ in CASES.values()])


@pytest.fixture(scope="module")
def decoded(log):
    return dict(
        zip(CASES, records(decode(log).orderBy("msg_offset").select(*EVENT_FIELDS)))
    )


@pytest.fixture(scope="module")
def inspected(log):
    validated_df = (
        decode_and_validate(log).orderBy("msg_offset").select(*EVENT_FIELDS, "reason")
    )
    return dict(zip(CASES, records(validated_df)))


@pytest.mark.parametrize("case", CASES)
def test_payload_is_decoded_and_validated(decoded, inspected, case):
    _, overrides, reason = CASES[case]
    assert decoded[case] == event() | overrides
    assert inspected[case] == event() | overrides | {"reason": reason}


def test_decoding_field_subset_matches_full_decode(log, decoded):
    actual = records(
        decode(log, ["event_type"]).orderBy("msg_offset").select("event_type")
    )
    assert [row["event_type"] for row in actual] == [
        row["event_type"] for row in decoded.values()
    ]


def test_each_message_is_accepted_or_quarantined_with_raw_payload(log, tmp_path):
    validate_messages(log, str(tmp_path))
    tables = validate_messages(log, str(tmp_path))
    cases = list(enumerate(CASES.values()))
    assert_rows(
        tables.events.read().select("msg_offset"),
        [(offset,) for offset, (_, _, reason) in cases if not reason],
    )
    assert_rows(
        tables.quarantine.read().select("msg_offset", "msg_value", "reason"),
        [
            (offset, payload(content), reason)
            for offset, (content, _, reason) in cases
            if reason
        ],
    )


def test_repair_recovers_only_event_types_and_quoted_numbers(spark, tmp_path):
    contents = [
        event(),
        event(event_type=" updated ", quantity="-3", price="9.90"),
        event(quantity="1.5"),
        event(quantity="1234567890"),
        event(price="1e3"),
        event(event_type="\tCREATED"),
        event(event_type="created", customer_id=None),
    ]
    tables = repair_rejected_messages(make_messages_df(spark, contents), str(tmp_path))
    assert_rows(
        tables.events.read().select("msg_offset", "event_type", "quantity", "price"),
        [(1, "UPDATED", -3, 9.9)],
    )
    assert_rows(
        tables.quarantine.read().select("msg_value"),
        [(payload(c),) for c in contents[2:]],
    )


def test_profile_uses_last_value_of_duplicate_json_key(spark):
    contents = [
        '{"a": 1, "a": "1", "q\\"": {"b": []}}',
        '{"a": "{", "price": null}',
        "[1]",
        "{}",
    ]
    profile_df = payload_field_profile(make_messages_df(spark, contents))
    assert_rows(
        profile_df.select("field_name", "json_type", "message_count", "in_schema"),
        [
            ("a", "string", 2, False),
            ('q"', "object", 1, False),
            ("price", "null", 1, True),
        ],
    )


_TEXT_STRATEGY = st.none() | st.text()
_EVENT_STRATEGY = st.tuples(
    _TEXT_STRATEGY,
    _TEXT_STRATEGY,
    _TEXT_STRATEGY,
    _TEXT_STRATEGY,
    st.none() | st.integers(-(2**31), 2**31 - 1),
    st.none() | st.floats(allow_nan=False, allow_infinity=False),
    st.none() | st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(_EVENT_STRATEGY, min_size=10, max_size=30))
def test_encode_decode_round_trip(spark, rows):
    events_df = make_dataframe(spark, rows, EVENT_SCHEMA)
    decoded_df = decode(events_df.select(encode_event().alias("msg_value"))).select(
        *EVENT_FIELDS
    )
    assert to_sorted_tuples(decoded_df) == to_sorted_tuples(events_df)


def test_timestamps_are_encoded_in_utc_with_microseconds_and_no_offset(spark):
    encoded = (
        make_dataframe(spark, [event()], EVENT_SCHEMA).select(encode_event()).first()[0]
    )
    assert json.loads(encoded) == event(event_time="2024-01-01T10:00:00.000000")


def test_numeric_literal_in_string_field_is_preserved_verbatim(spark):
    numbers = [
        "1.50",
        "1e3",
        "-0",
        "0",
        "1E400",
        "12345678901234567890.5",
        "12345678901234567891.5",
    ]
    other_fields = r'"note": "\" 7, \"order_id\": 8.0", "list": [1.0, {"order_id": 9.0}], "price": 1.50'
    payloads = [
        f'{{{other_fields}, "order_id": {number}, "product_id": "2.0"}}'
        for number in numbers
    ]
    decoded_df = decode(make_messages_df(spark, payloads)).select(
        "order_id", "product_id", "price"
    )
    assert_rows(decoded_df, [(number, "2.0", 1.5) for number in numbers])
