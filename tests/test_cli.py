"""Tests for the CLI, from publishing events to verifying the output tables."""

import os
import signal
from datetime import date, timedelta

import pytest

from ordertide import cli
from ordertide.cli.options import settings_from_args, topic_from_args
from ordertide.model import EVENT_SCHEMA
from ordertide.plans.loads import history_table, order_state_table
from ordertide.plans.outputs import summarize_windows
from ordertide.sources.topics import KafkaTopic
from ordertide.streaming.settings import StreamSettings
from ordertide.streaming.sinks import for_each_batch
from tests.builders import at, event, payload, make_dataframe
from tests.compare import assert_rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, options: spark)
    return lambda *argv: cli.main([str(arg) for arg in argv])


def test_stream_uses_default_topic_and_30_second_trigger():
    args = cli.build_parser().parse_args(["stream", "out", "--brokers", "broker:9092"])
    assert topic_from_args(args) == KafkaTopic("broker:9092", "order_events")
    assert settings_from_args(args) == StreamSettings(
        "out", timedelta(minutes=5), timedelta(minutes=10), timedelta(seconds=30)
    )


def test_kafka_settings_are_passed_to_the_client():
    argv = ["rebuild", "out", "--brokers", "broker:9092", "--kafka", "client.id=a=b"]
    topic = topic_from_args(cli.build_parser().parse_args(argv))
    assert topic.client_settings == {"client.id": "a=b"}


def test_invalid_duration_is_rejected(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["stream", "out", "--files", "in", "--delay", "soon"]
        )
    assert "no span like" in capsys.readouterr().err


def test_publish_stream_verify_compact_rebuild_reset_and_expire(
    spark, run, tmp_path, capsys
):
    events_path, topic_path, root = (
        tmp_path / name for name in ("events", "topic", "out")
    )
    make_dataframe(
        spark, [event(), event("order_2", "10:15")], EVENT_SCHEMA
    ).write.parquet(str(events_path))
    closed_window = (at("10:00"), 1, 1, 20.0, 0)
    open_window = (at("10:15"), 1, 1, 20.0, 0)

    assert run("verify", root) == 1
    assert run("publish", events_path, "--files", topic_path) == 0
    assert (
        run("stream", root, "--files", topic_path, "--once", "--state-partitions", 1)
        == 0
    )
    assert run("verify", root) == 0
    assert "order_1" in capsys.readouterr().out
    assert run("unwritten", root) == 0
    assert "order_2" in capsys.readouterr().out
    assert run("compact", root) == 0
    assert_rows(summarize_windows(spark, str(root)), [closed_window])
    assert run("rebuild", root, "--files", topic_path) == 0
    assert_rows(summarize_windows(spark, str(root)), [closed_window, open_window])
    assert run("reset", root) == 0
    assert (
        run("stream", root, "--files", topic_path, "--once", "--files-per-batch", 1)
        == 0
    )
    assert_rows(summarize_windows(spark, str(root)), [closed_window])
    assert run("expire", root, "2024-01-02") == 0
    assert_rows(summarize_windows(spark, str(root)), [])


def test_append_and_merge_preserve_tables_across_runs(spark, run, feed):
    for order_ids in ("ab", "bc"):
        feed.send(*map(event, order_ids))
        assert run("append", feed.root, "--files", feed.topic.path) == 0
        assert run("merge", feed.root, "--files", feed.topic.path) == 0
    history = history_table(spark, f"{feed.root}/event_history")
    states = order_state_table(spark, f"{feed.root}/merged_order_state")
    for table in (history, states):
        assert_rows(table.read().select("order_id"), [("a",), ("b",), ("c",)])


def test_validate_also_repairs_quarantined_messages(spark, run, feed):
    feed.send(
        event("valid"), event("mendable", quantity="2"), event("lost", price=None)
    )
    assert run("validate", feed.root, "--files", feed.topic.path) == 0
    for table, offset in (("validated/events", 0), ("repaired/events", 1)):
        assert_rows(
            spark.read.parquet(f"{feed.root}/{table}").select("msg_offset"), [(offset,)]
        )


def test_backfill_prints_rewritten_dates(run, shop_data, tmp_path, capsys):
    assert run("backfill", shop_data, tmp_path) == 0
    partition_dirs = sorted(tmp_path.glob("aggregations/customer_value/date=*"))
    expected = [path.name.replace("date=", "rewrote ") for path in partition_dirs]
    assert expected and capsys.readouterr().out.splitlines() == expected


def test_report_uses_date_options(spark, run, shop_data, tmp_path):
    date_args = ["--date", "first=2025-03-08", "--date", "last=2025-03-08"]
    assert (
        run(
            "report",
            "read_date_range",
            shop_data,
            "--output",
            tmp_path / "out",
            *date_args,
        )
        == 0
    )
    report_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows(report_df.select("date").distinct(), [(date(2025, 3, 8),)])


def test_sigterm_stops_queries_and_exits_cleanly(spark, run, feed, monkeypatch):
    def sigterm_job(messages, settings):
        def send_sigterm(batch_df, batch_id):
            os.kill(os.getpid(), signal.SIGTERM)

        return [for_each_batch(messages, settings, "terminated", send_sigterm)]

    monkeypatch.setitem(cli.STREAM_JOBS, "terminated", sigterm_job)
    feed.send(event())
    assert (
        run("stream", feed.root, "--files", feed.topic.path, "--job", "terminated") == 0
    )
    assert not spark.streams.active


def test_ingest_prints_per_file_summary(run, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "upload.jsonl").write_bytes(payload(event()))
    assert run("ingest", tmp_path / "out", "--landing", tmp_path / "landing") == 0
    assert "upload.jsonl" in capsys.readouterr().out


def test_reports_are_listed_and_can_be_written(spark, run, shop_data, tmp_path, capsys):
    assert run("list") == 0
    assert "watermark_delay_tradeoff" in capsys.readouterr().out
    assert (
        run(
            "report",
            "watermark_delay_tradeoff",
            shop_data,
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6
