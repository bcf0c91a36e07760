"""Shared CLI options, and helpers that build topics and settings from parsed arguments."""

import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from datetime import date, timedelta

from ordertide.functions.times import DAY, HOUR, MINUTE, SECOND
from ordertide.model import TOPIC, WINDOW
from ordertide.sources.topics import FileTopic, KafkaTopic, Topic
from ordertide.streaming.settings import StreamSettings

_DURATION_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def duration(text: str) -> timedelta:
    """Parse a duration such as 30s, 5m, 2h or 1d."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ArgumentTypeError(f"{text!r} is no span like 30s, 5m, 2h or 1d")
    return int(match[1]) * _DURATION_UNITS[match[2]]


def setting(text: str) -> tuple[str, str]:
    """Parse a NAME=VALUE setting."""
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise ArgumentTypeError("a setting is written as NAME=VALUE")
    return name, value


def named_date(text: str) -> tuple[str, date]:
    """Parse a NAME=YYYY-MM-DD argument."""
    name, value = setting(text)
    return name, date.fromisoformat(value)


def add_root(parser: ArgumentParser) -> None:
    """Add the argument for the root directory of the output tables."""
    parser.add_argument("root", help="the folder of the output tables")


def add_data(parser: ArgumentParser) -> None:
    """Add the argument for the input data directory."""
    parser.add_argument("data", help="the folder of the input tables")


def add_window(parser: ArgumentParser) -> None:
    """Add the option for the tumbling window duration."""
    parser.add_argument("--window", type=duration, default=WINDOW, help="by default 5m")


def add_checkpoints(parser: ArgumentParser) -> None:
    """Add the option for a streaming job's checkpoint location."""
    parser.add_argument(
        "--checkpoints", metavar="PATH", help="by default ROOT/checkpoint"
    )


def add_topic(parser: ArgumentParser) -> None:
    """Add the topic location and read options used by `topic_from_args`."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--brokers", metavar="HOST:PORT", help="the Kafka servers"
    )
    source_group.add_argument(
        "--files", metavar="PATH", help="Parquet messages in place of a broker"
    )
    parser.add_argument("--topic", default=TOPIC)
    parser.add_argument(
        "--batch-limit", type=int, help="most offsets, or files, in one batch"
    )
    parser.add_argument(
        "--read-tasks", type=int, help="split Kafka partitions over this many"
    )
    parser.add_argument(
        "--fail-on-data-loss", action="store_true", help="stop at lost offsets"
    )
    parser.add_argument(
        "--kafka",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the Kafka client, such as security.protocol=SSL",
    )


def topic_from_args(args: Namespace) -> Topic:
    """Build a file-backed or Kafka topic from the parsed arguments."""
    if args.files:
        return FileTopic(args.files, args.topic, max_files_per_trigger=args.batch_limit)
    return KafkaTopic(
        args.brokers,
        args.topic,
        fail_on_data_loss=args.fail_on_data_loss,
        max_offsets_per_trigger=args.batch_limit,
        min_partitions=args.read_tasks,
        client_settings=dict(args.kafka),
    )


def settings_from_args(args: Namespace) -> StreamSettings:
    """Build stream settings from the `stream` command's parsed arguments."""
    return StreamSettings(
        output_root=args.root,
        window=args.window,
        delay=args.delay,
        trigger=None if args.once else args.trigger,
        checkpoint_root=args.checkpoints,
        state_partitions=args.state_partitions,
        files_per_batch=args.files_per_batch,
    )
