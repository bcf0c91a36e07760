"""Fuzz tests comparing the decoder with Python's JSON parser on randomly corrupted payloads."""

import json
from collections import Counter
from random import Random

import pytest

from ordertide.operators.decoding import decode
from ordertide.plans.intake import payload_field_profile
from tests.builders import event, make_messages_df, payload
from tests.compare import assert_rows, records

MUTATION_TOKENS = [
    *(bytes([byte]) for byte in b"{}[]\",:\\ \t\n-+.0e'/x\x00\xff"),
    *(
        b"null",
        b"true",
        b"NaN",
        b"{}",
        b"[]",
        b'"a":',
        b"},{",
        b"\\u00e9",
        b"99999999999",
    ),
]
SEED_PAYLOADS = [
    payload(event()),
    payload(event(quantity="2", price="9.90")),
    payload(event(quantity=[1, {"price": 3}], note={"quantity": 4})),
]
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def corrupted(rng: Random) -> bytes:
    raw = rng.choice(SEED_PAYLOADS)
    for _ in range(rng.randint(1, 2)):
        position = rng.randrange(len(raw) + 1)
        token = rng.choice(MUTATION_TOKENS) if rng.random() < 0.8 else b""
        raw = raw[:position] + token + raw[position + rng.choice([0, 0, 1, 2, 4]) :]
    return raw


def refuse(word: str):
    raise ValueError(f"{word} is no JSON")


def parse_json_object(raw: bytes) -> dict:
    try:
        parsed = json.loads(raw.decode(), parse_constant=refuse)
    except ValueError:
        return {}
    return parsed if isinstance(parsed, dict) else {}


def reference_decode(raw: bytes) -> dict:
    fields = parse_json_object(raw)
    quantity = fields.get("quantity")
    price = fields.get("price")
    return {
        "order_id": fields.get("order_id"),
        "event_type": fields.get("event_type"),
        "quantity": (
            quantity if type(quantity) is int and -(2**31) <= quantity < 2**31 else None
        ),
        "price": float(price) if type(price) in (int, float) else None,
    }


@pytest.fixture(scope="module")
def texts():
    rng = Random(0)
    return [corrupted(rng) for _ in range(40_000)]


def test_decoder_matches_strict_parser_on_corrupted_payloads(spark, texts):
    expected = [reference_decode(raw) for raw in texts]
    actual = records(
        decode(make_messages_df(spark, texts))
        .orderBy("msg_offset")
        .select(*expected[0])
    )
    comparisons = zip(texts, actual, expected, strict=True)
    assert [
        (raw, row) for raw, row, expected_row in comparisons if row != expected_row
    ] == []


def test_profile_field_counts_match_strict_parser(spark, texts):
    fields = (field for raw in texts for field in parse_json_object(raw).items())
    counts = Counter((name, JSON_TYPES[type(value)]) for name, value in fields)
    profile_df = payload_field_profile(make_messages_df(spark, texts))
    assert_rows(
        profile_df.select("field_name", "json_type", "message_count"),
        [(*name_and_type, count) for name_and_type, count in counts.items()],
    )
