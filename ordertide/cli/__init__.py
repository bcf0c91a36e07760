"""Stream order events into tables, look after those tables and report on stored history."""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date

from ordertide.catalog import STREAM_JOBS, discover_reports
from ordertide.cli import commands
from ordertide.cli.options import (
    add_checkpoints,
    add_data,
    add_root,
    add_topic,
    add_window,
    duration,
    named_date,
)
from ordertide.model import ALLOWED_DELAY, TRIGGER
from ordertide.plans.compaction import TARGET_FILE_BYTES
from ordertide.session import LOCAL_DISK_CHECKPOINTS, build_session


def _get_description(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def build_parser() -> ArgumentParser:
    """The commands and their options."""
    parser = ArgumentParser(prog="ordertide", description=__doc__)
    parser.add_argument("--master", help="where to run, unless spark-submit decides")
    parser.add_argument(
        "--local-disk", action="store_true", help="tune checkpoints for one"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )
    choices = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    choices.add_parser("list", help="Name all streaming jobs and reports.")

    def command(
        action: Callable, *shared: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        options = choices.add_parser(action.__name__, help=_get_description(action))
        options.set_defaults(action=action)
        for add in shared:
            add(options)
        return options

    options = command(commands.stream, add_topic, add_root, add_window, add_checkpoints)
    options.add_argument(
        "--job", choices=STREAM_JOBS, default="order_tables", metavar="NAME"
    )
    options.add_argument(
        "--delay", type=duration, default=ALLOWED_DELAY, help="by default 10m"
    )
    options.add_argument(
        "--trigger", type=duration, default=TRIGGER, help="by default 30s"
    )
    options.add_argument(
        "--once", action="store_true", help="process what is there, then stop"
    )
    options.add_argument(
        "--state-partitions", type=int, help="fixed by the first start"
    )
    options.add_argument(
        "--files-per-batch", type=int, help="most files per table and date"
    )

    command(commands.publish, add_topic).add_argument(
        "events", help="a Parquet table of events"
    )
    command(commands.rebuild, add_topic, add_root, add_window)
    command(commands.verify, add_root)
    command(commands.unwritten, add_root, add_window, add_checkpoints)
    command(commands.validate, add_topic, add_root)
    command(commands.merge, add_topic, add_root)
    command(commands.append, add_topic, add_root)
    command(commands.ingest, add_root).add_argument(
        "--landing", required=True, metavar="PATH"
    )
    command(commands.backfill, add_data, add_root, add_window)

    options = command(commands.compact, add_root)
    options.add_argument("--file-megabytes", type=int, default=TARGET_FILE_BYTES >> 20)
    options = command(commands.expire, add_root)
    options.add_argument(
        "first_kept", type=date.fromisoformat, help="the first date to keep"
    )
    command(commands.reset, add_root, add_checkpoints)
    command(commands.export, add_root).add_argument(
        "target", help="the folder of the exports"
    )

    options = command(commands.report)
    options.add_argument("name", choices=discover_reports(), metavar="NAME")
    add_data(options)
    options.add_argument(
        "--output", metavar="PATH", help="write Parquet here instead of printing"
    )
    options.add_argument(
        "--date",
        type=named_date,
        action="append",
        default=[],
        metavar="NAME=YYYY-MM-DD",
        help="a date that the report takes, such as learn_before",
    )
    return parser


def list_jobs() -> None:
    """Print the name and purpose of every streaming job and report."""
    for heading, jobs in (
        ("stream --job NAME", STREAM_JOBS),
        ("report NAME", discover_reports()),
    ):
        print(heading)
        for name, job in jobs.items():
            print(f"  {name:<31}{_get_description(job)}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        list_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ordertide").setLevel(logging.INFO)
    spark = build_session(
        args.master, LOCAL_DISK_CHECKPOINTS if args.local_disk else None
    )
    return args.action(spark, args) or 0
