"""Builders for small test tables and message streams. All datetimes are naive UTC."""

import json
import os
from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ordertide.model import MESSAGE_SCHEMA, TOPIC
from ordertide.sources.inputs import ARCHIVE_SCHEMA, INPUT_SCHEMAS, input_path
from ordertide.sources.topics import FileTopic
from ordertide.streaming.runner import Job, RunningJob, start_job
from ordertide.streaming.settings import StreamSettings

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to 2024-01-01 if only a time of day is given."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-01 {text}")


def event(order: str | None = "order_1", time: str | None = "10:00", **fields) -> dict:
    """Build a CREATED event for two units at 10.00, with `fields` overriding the defaults."""
    return {
        "order_id": order,
        "customer_id": "cust_1",
        "product_id": "prod_1",
        "event_type": "CREATED",
        "quantity": 2,
        "price": 10.0,
        "event_time": time and at(time),
        **fields,
    }


def payload(content: dict | str | bytes | None) -> bytes | None:
    """Encode a dict as JSON and a string as UTF-8. Bytes and None pass through unchanged."""
    if isinstance(content, dict):
        content = json.dumps(content, default=datetime.isoformat, ensure_ascii=False)
    return content.encode() if isinstance(content, str) else content


def make_message(content, offset: int, sent: str = "10:00", partition: int = 0) -> dict:
    """Build a message log row."""
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": TOPIC,
        "msg_timestamp": at(sent),
        "timestamp_type": 0,
        "msg_value": payload(content),
    }


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a flat Spark DDL schema. Missing dict keys become null."""
    types = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(types, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, pa.schema(types))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Build a DataFrame from rows and a flat DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_archive_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    """Build an archive DataFrame with arrival IDs assigned in input order."""
    rows = (
        {
            "arrival_id": arrival_id,
            "received_at": row["event_time"] or at("10:00"),
            **row,
        }
        for arrival_id, row in enumerate(events)
    )
    return make_dataframe(spark, rows, ARCHIVE_SCHEMA)


def make_messages_df(spark: SparkSession, payloads: Iterable) -> DataFrame:
    """Build a single-partition message log from the payloads, with offsets starting at 0."""
    rows = (make_message(content, offset) for offset, content in enumerate(payloads))
    return make_dataframe(spark, rows, MESSAGE_SCHEMA)


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write the five input tables; those not given are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            input_path(str(folder), name),
        )
    return str(folder)


def get_data_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Return the modification time of each Parquet file in a table's date partitions."""
    files = Path(str(folder)).glob("date=*/*.parquet")
    return {
        f"{file.parent.name}/{file.name}": file.stat().st_mtime_ns for file in files
    }


class StreamHarness:
    """Test harness that publishes batches to a file-backed topic and runs streaming jobs on it."""

    def __init__(self, spark: SparkSession, folder: Path):
        (folder / "topic").mkdir()
        self.spark = spark
        self.root = str(folder / "output")
        self.topic = FileTopic(str(folder / "topic"), max_files_per_trigger=1)
        self.settings = StreamSettings(
            self.root, trigger=None, state_partitions=2, state_on_disk=False
        )
        self._next_offset = 0

    def send(self, *payloads, sent: str = "10:00") -> None:
        """Publish one batch of payloads."""
        start_offset = self._next_offset
        self.send_rows(
            [
                make_message(item, start_offset + n, sent)
                for n, item in enumerate(payloads)
            ]
        )

    def send_rows(self, rows: list[dict]) -> None:
        """Publish one batch of complete message rows."""
        self._next_offset += len(rows)
        temp_file = Path(self.topic.path, "_draft")
        pq.write_table(make_arrow_table(rows, MESSAGE_SCHEMA), temp_file)
        # The file stream source reads files in modification time order.
        os.utime(temp_file, (self._next_offset, self._next_offset))
        temp_file.rename(temp_file.with_name(f"{self._next_offset}.parquet"))

    def start(self, job: Job, **overrides) -> RunningJob:
        """Start `job` from its checkpoints, applying `overrides` to the stream settings."""
        return start_job(
            job, self.topic.read_stream(self.spark), replace(self.settings, **overrides)
        )

    def run(self, job: Job, **overrides) -> RunningJob:
        """Run `job` on all unprocessed batches and wait for it to finish."""
        running_job = self.start(job, **overrides)
        running_job.wait()
        return running_job

    def crash_before_commit(self) -> None:
        """Delete each checkpoint's last commit to simulate a crash between write and commit."""
        for commits_dir in Path(self.root).glob("checkpoint/**/commits"):
            last_batch_id = max(
                int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
