"""Tests for detecting message log gaps, clock skew and stale states from out-of-order events."""

from ordertide.model import MESSAGE_SCHEMA
from ordertide.plans.incidents import detect_clock_skew, log_silences
from ordertide.plans.quality import out_of_order_states
from ordertide.sources.inputs import ACK_SCHEMA
from tests.builders import make_archive_df, at, event, make_message, make_dataframe
from tests.compare import assert_rows


def make_log_entry(
    publisher: str, time: str, level: str = "ERROR", offset: int | None = None
) -> dict:
    position = {} if offset is None else {"msg_partition": 0, "msg_offset": offset}
    return {
        "publisher": publisher,
        "logged_at": at(time),
        "log_level": level,
        **position,
    }


def test_failed_sends_are_counted_per_log_gap(spark):
    times = ["10:00:59", "10:05", "10:11", "10:11:30", "2024-01-03 00:00"]
    messages = [
        make_message(None, 0, time, partition) for partition, time in enumerate(times)
    ]
    errors = [
        make_log_entry("a", time)
        for time in ("10:02", "10:05:59", "10:06", "10:06", "10:11")
    ]
    acks = [
        *errors,
        make_log_entry("b", "10:10:59"),
        make_log_entry("b", "10:08", "INFO"),
        make_log_entry("b", "2024-01-02"),
    ]
    assert_rows(
        log_silences(
            make_dataframe(spark, messages, MESSAGE_SCHEMA),
            make_dataframe(spark, acks, ACK_SCHEMA),
        ),
        [(at("10:06"), at("10:11"), 2, 1, 2), (at("10:12"), at("2024-01-03"), 1, 2, 1)],
    )


def test_clock_skew_is_attributed_to_publisher_via_acks(spark):
    times = ["10:01", "10:02", "10:25", "10:30", None]
    messages = [
        make_message(event(time=time), offset, sent="10:00")
        for offset, time in enumerate(times)
    ]
    acks = [
        make_log_entry("shop", "10:00", "INFO", offset) for offset in (0, 1, 2, 2, 4)
    ]
    assert_rows(
        detect_clock_skew(
            make_dataframe(spark, messages, MESSAGE_SCHEMA),
            make_dataframe(spark, acks, ACK_SCHEMA),
        ),
        [
            ("shop", at("10:00"), 2, 120_000_000, 1_500_000_000),
            (None, at("10:00"), 1, 1_800_000_000, 1_800_000_000),
        ],
    )


def test_state_is_stale_only_when_last_arrival_has_older_event_time(spark):
    arrivals = [
        *(event(order_id) for order_id in ("in order", "resent", "rival", None)),
        *(
            event(order_id, "10:05", event_type="CANCELLED")
            for order_id in ("in order", "resent", None)
        ),
        event("resent"),
        event("rival", event_type="UPDATED"),
        event("in order", None),
        event(None),
    ]
    assert_rows(
        out_of_order_states(make_archive_df(spark, arrivals)),
        [("resent", at("10:05"), "CANCELLED", at("10:00"), "CREATED")],
    )
