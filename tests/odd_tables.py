"""Hostile input tables, made up for the tests; some payloads are corrupted on purpose.

Values come from small domains, so ties and rival copies are common. One order holds a third of
the rows, and the copies of one single event another third.
"""

from datetime import datetime, timedelta
from random import Random

from tests.builders import at, make_message, payload

_ROW_COUNT = 6000
_EDGE_CASE_IDS = [
    None,
    "",
    " padded ",
    "UPPER",
    "é",
    "é",
    "Ａ",
    "\U0001f600",
    "x" * 1200,
]
_EDGE_CASE_EVENT_TYPES = [None, "", "cancelled", " Created ", "REFUNDED"]
_EDGE_CASE_QUANTITIES = [None, 0, -3, 2**31 - 1]
_EDGE_CASE_PRICES = [None, 0.0, -12.5, 0.125, 99999.99]
_DELAY_SECONDS = [-1500, -30, 0, 0, 5, 60, 60, 120, 120, 600, 601, 4000]


def _maybe_inject_edge_case(rng: Random, usual, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < 0.08 else usual


def _generate_event(rng: Random, sent_at: datetime) -> dict:
    event_time = sent_at - timedelta(seconds=rng.choice(_DELAY_SECONDS))
    window_start = event_time.replace(minute=event_time.minute // 5 * 5, second=0)
    edge_case_times = [
        None,
        window_start,
        window_start - timedelta(microseconds=1),
        event_time.replace(year=2010),
    ]
    event_type = rng.choice(["CREATED", "CREATED", "UPDATED", "CANCELLED"])
    return {
        "order_id": _maybe_inject_edge_case(
            rng, f"order_{rng.randrange(600)}", _EDGE_CASE_IDS
        ),
        "customer_id": _maybe_inject_edge_case(
            rng, f"cust_{int(rng.paretovariate(0.5)) % 60}", _EDGE_CASE_IDS
        ),
        "product_id": _maybe_inject_edge_case(
            rng, f"prod_{int(rng.paretovariate(0.5)) % 20}", _EDGE_CASE_IDS
        ),
        "event_type": _maybe_inject_edge_case(rng, event_type, _EDGE_CASE_EVENT_TYPES),
        "quantity": _maybe_inject_edge_case(
            rng, rng.randint(1, 3), _EDGE_CASE_QUANTITIES
        ),
        "price": _maybe_inject_edge_case(
            rng, rng.choice([10.0, 19.99, 25.5, 200.0]), _EDGE_CASE_PRICES
        ),
        "event_time": _maybe_inject_edge_case(rng, event_time, edge_case_times),
    }


def _generate_traffic(
    rng: Random, start: str, duration: timedelta
) -> list[tuple[datetime, dict]]:
    """Generate (send time, event) pairs."""
    traffic = []
    hot_key = {"order_id": "order_7", "event_time": at(start) + duration / 2}
    for index in range(_ROW_COUNT):
        sent_at = (at(start) + duration * index / _ROW_COUNT).replace(microsecond=0)
        event = _generate_event(rng, sent_at)
        draw = rng.random()
        prior_event = rng.choice(traffic)[1] if traffic else event
        if draw < 1 / 3:
            event["order_id"] = "order_busy"
        elif draw < 2 / 3:
            event |= hot_key
        elif draw < 0.70:
            event = prior_event
        elif draw < 0.73:
            event |= {field: prior_event[field] for field in hot_key}
        traffic.append((sent_at, event))
    return traffic


def _maybe_corrupt_payload(rng: Random, event: dict) -> bytes:
    valid_payload = payload(event)
    event_time = event["event_time"] or at("10:00")
    edge_case_payloads = [
        b"",
        b"plain text",
        valid_payload[:40],
        valid_payload + b" trailing",
        b"[" + valid_payload + b"]",
        payload(event | {"quantity": "2", "price": "9.90"}),
        payload(event | {"quantity": 1.5}),
        payload(event | {"order_id": 7}),
        payload(event | {"event_time": "31/12/2024 10:00"}),
        payload(
            event
            | {"event_time": f"{(event_time + timedelta(hours=2)).isoformat()}+02:00"}
        ),
        payload(
            event | {"Price": [1, {"a": None}], "note": {"gift": True}, "rush": False}
        ),
        payload({field: value for field, value in event.items() if field != "price"}),
    ]
    return _maybe_inject_edge_case(rng, valid_payload, edge_case_payloads)


def _generate_archive_rows(rng: Random, traffic: list) -> list[dict]:
    rows = [
        {"arrival_id": 3 * index, "received_at": sent_at, **event}
        for index, (sent_at, event) in enumerate(traffic)
    ]
    return rows + rng.sample(rows, 50)


def _generate_messages(
    rng: Random, traffic: list, archived_events: list[dict]
) -> list[dict]:
    offsets, rows = [0, 4000, 2**33], []
    for sent_at, event in traffic:
        partition = rng.choice([0, 0, 0, 1, 2])
        offsets[partition] += _maybe_inject_edge_case(rng, 1, [2, 3, 9000])
        value = _maybe_corrupt_payload(
            rng, _maybe_inject_edge_case(rng, event, archived_events)
        )
        value = _maybe_inject_edge_case(
            rng, value, [value, value, value, None, b"\xff\xfe" + value]
        )
        sent_at += timedelta(seconds=rng.randint(-5, 5))
        rows.append(make_message(value, offsets[partition], str(sent_at), partition))
    return rows


def _generate_spool_rows(rng: Random, archived_events: list[dict]) -> list[dict]:
    file_names = [
        "plain.jsonl",
        "with space+plus.jsonl",
        "50%=half.jsonl",
        "ü/deep.jsonl",
    ]
    rows = []
    for line_no in range(1, 401):
        file_name = rng.choice(file_names)
        event = _generate_event(
            rng, at("2025-03-04 23:00") + timedelta(minutes=rng.randrange(120))
        )
        text = _maybe_corrupt_payload(
            rng, _maybe_inject_edge_case(rng, event, archived_events)
        ).decode(errors="ignore")
        landed_at = at("2025-03-06") + timedelta(hours=len(file_name) % 2)
        rows.append(
            {
                "file_name": file_name,
                "line_no": line_no,
                "landed_at": landed_at,
                "line_text": text,
            }
        )
    return rows


def _generate_acks(rng: Random, messages: list[dict], traffic: list) -> list[dict]:
    rows = []
    for message, (sent_at, event) in zip(messages, traffic):
        log_entry = {"publisher": rng.choice(["a", "b", ""]), "logged_at": sent_at}
        ack = {
            **message,
            **event,
            **log_entry,
            "log_level": _maybe_inject_edge_case(rng, "INFO", ["info", "WARN"]),
        }
        error = rng.choice([None, "", "timed out\n  at send", "timed out", "no leader"])
        edge_cases = [
            [],
            [ack, ack],
            [ack, ack | {"order_id": "order_0"}],
            [ack | {"msg_offset": message["msg_offset"] + 1}],
            [log_entry | {"log_level": "ERROR", "error_text": error}] * 2,
        ]
        rows += _maybe_inject_edge_case(rng, [ack], edge_cases)
    return rows


def _generate_commits(rng: Random, messages: list[dict]) -> list[dict]:
    return [
        {
            **message,
            "group_id": (
                rng.choice(["billing", "audit"])
                if message["msg_partition"]
                else "billing"
            ),
            "next_offset": message["msg_offset"] + rng.choice([1, 1, 0, -50, 50]),
            "committed_at": message["msg_timestamp"].replace(second=0),
        }
        for message in rng.choices(messages[:-300], k=400)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return shuffled rows for each of the five input tables, keyed by table name."""
    rng = Random(seed)
    archive_traffic = _generate_traffic(rng, "2025-03-02 12:00", timedelta(days=8))
    stream_traffic = _generate_traffic(rng, "2025-03-10 22:30", timedelta(minutes=145))
    archived_events = [event for _, event in archive_traffic]
    messages = _generate_messages(rng, stream_traffic, archived_events)
    tables = {
        "order_archive": _generate_archive_rows(rng, archive_traffic),
        "order_messages": messages,
        "spool_lines": _generate_spool_rows(rng, archived_events),
        "send_acks": _generate_acks(rng, messages, stream_traffic),
        "consumer_commits": _generate_commits(rng, messages),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
