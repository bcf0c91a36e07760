"""Tests for publishing to and reading from topics. No live Kafka broker is used or tested."""

from functools import partial

from ordertide.model import EVENT_FIELDS, EVENT_SCHEMA, MESSAGE_SCHEMA, POSITION_COLUMNS
from ordertide.operators.decoding import decode
from ordertide.plans.intake import publish_events, run_publish_order_events
from ordertide.plans.outputs import CUSTOMER_VALUE
from ordertide.sources.inputs import read_archive
from ordertide.sources.topics import FileTopic, KafkaTopic, from_kafka_columns
from ordertide.streaming.feeds import publish
from ordertide.streaming.order_job import start_order_job
from ordertide.streaming.runner import start_job
from tests.builders import at, event, make_message, make_dataframe
from tests.compare import assert_rows, records, to_sorted_tuples


def test_kafka_reader_defaults_to_earliest_offsets_and_tolerates_data_loss():
    assert KafkaTopic("broker:9092").reader_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "order_events",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    limited_topic = KafkaTopic(
        "broker:9092", max_offsets_per_trigger=100, fail_on_data_loss=True
    )
    assert limited_topic.reader_options()["maxOffsetsPerTrigger"] == "100"
    assert limited_topic.reader_options()["failOnDataLoss"] == "true"


def test_kafka_writer_defaults_to_acks_all_with_retries():
    assert KafkaTopic("broker:9092").writer_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "order_events",
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.linger.ms": "10",
    }


def test_client_settings_apply_to_reader_and_writer_but_are_omitted_from_repr():
    topic = KafkaTopic("broker:9092", client_settings={"security.protocol": "SSL"})
    for options in (topic.reader_options(), topic.writer_options()):
        assert options["kafka.security.protocol"] == "SSL"
    assert "SSL" not in repr(topic)


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    record = (None, b"{}", "order_events", 3, 2**40, at("10:00"), 0)
    actual = from_kafka_columns(make_dataframe(spark, [record], schema))
    expected = make_dataframe(
        spark, [make_message("{}", 2**40, partition=3)], MESSAGE_SCHEMA
    )
    assert actual.dtypes == expected.dtypes
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_every_archive_row_is_published_unchanged(spark, odd_data):
    published = run_publish_order_events(spark, odd_data).filter(
        "topic = 'order_events'"
    )
    rows = records(read_archive(spark, odd_data).drop("received_at"))
    for row in rows:
        row["event_time"] = row["event_time"] and row["event_time"].isoformat(
            "T", "microseconds"
        )
    assert_rows(
        published.drop("topic", "payload"), [tuple(row.values()) for row in rows]
    )


def test_repeated_publishes_get_unique_positions_and_null_keys(spark, tmp_path):
    topic = FileTopic(str(tmp_path / "topic"))
    events = make_dataframe(spark, [event(), event(), event(None, None)], EVENT_SCHEMA)
    publish_events(events, topic)
    publish_events(events, topic)
    messages = topic.read(spark).filter("msg_key IS NULL")
    assert messages.select(*POSITION_COLUMNS).distinct().count() == 6
    assert_rows(decode(messages).select(*EVENT_FIELDS), 2 * to_sorted_tuples(events))


def test_order_job_consumes_published_stream(spark, feed, tmp_path):
    events = make_dataframe(
        spark, [event(), event(), event("order_2", "10:15")], EVENT_SCHEMA
    )
    events.write.parquet(str(tmp_path / "events"))
    stream = spark.readStream.schema(EVENT_SCHEMA).parquet(str(tmp_path / "events"))
    topic = FileTopic(feed.topic.path)
    start_job(partial(publish, topic=topic), stream, feed.settings).wait()
    start_order_job(spark, topic, feed.settings).wait()
    totals = CUSTOMER_VALUE.under(spark, feed.root).read()
    assert_rows(
        totals.select("window_start", "total_order_value"), [(at("10:00"), 20.0)]
    )
