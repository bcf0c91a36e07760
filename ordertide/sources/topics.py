"""The order topic, backed by Kafka or Parquet files. Both expose the same message schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    timestamp_millis,
    unix_millis,
)

from ordertide.model import MESSAGE_SCHEMA, TOPIC
from ordertide.sources.paths import StoragePath


class Topic(Protocol):
    """Interface for reading from and writing to a message log."""

    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the log."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset, unless resuming from a checkpoint."""

    def send(self, records: DataFrame) -> None:
        """Append one message with a null key for each `msg_value` in `records`."""


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename and cast the columns of Spark's Kafka source to match the message schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("msg_partition"),
        "topic",
        col("timestamp").alias("msg_timestamp"),
        col("timestampType").alias("timestamp_type"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector on the classpath.

    By default, reads skip offsets that are no longer available, and writes wait for
    acknowledgement from all replicas. `client_settings` are passed to the Kafka client unchanged,
    mainly to configure encryption and authentication.
    """

    servers: str
    name: str = TOPIC
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = False
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None
    acks: str = "all"
    retries: int = 3
    linger_ms: int = 10
    client_settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _connection(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.servers, **self.client_settings}
        return {f"kafka.{name}": value for name, value in settings.items()}

    def reader_options(self) -> dict[str, str]:
        """Return the Kafka source options. `min_partitions` splits hot partitions across tasks."""
        options = {
            **self._connection(),
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "maxOffsetsPerTrigger": self.max_offsets_per_trigger,
            "minPartitions": self.min_partitions,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "topic": self.name,
            "kafka.acks": self.acks,
            "kafka.retries": str(self.retries),
            "kafka.linger.ms": str(self.linger_ms),
            **self._connection(),
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained by the broker."""
        return from_kafka_columns(
            spark.read.load(format="kafka", **self.reader_options())
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream."""
        return from_kafka_columns(
            spark.readStream.load(format="kafka", **self.reader_options())
        )

    def send(self, records: DataFrame) -> None:
        """Publish each `msg_value` with at-least-once delivery."""
        values = records.select(col("msg_value").alias("value"))
        values.write.save(format="kafka", **self.writer_options())


@dataclass(frozen=True)
class FileTopic:
    """A Parquet-backed topic: either a stored log or a directory that receives new files."""

    path: str
    name: str = TOPIC
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages from the Parquet files."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the files. Each micro-batch reads all new files, up to `max_files_per_trigger`."""
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        log_path = StoragePath(spark, self.path)
        # The file source requires a directory or a glob, so pass a single file as a glob.
        return reader.parquet(
            str(
                log_path.parent / f"{{{log_path.name}}}"
                if log_path.is_file()
                else log_path
            )
        )

    def send(self, records: DataFrame) -> None:
        """Append messages, with each task writing a new topic partition starting at offset 0.

        Extra columns in `records` are stored alongside the messages for producers to query, but
        are not visible to consumers of the topic.
        """
        spark = records.sparkSession
        next_partition = 0
        if StoragePath(spark, self.path).exists():
            next_partition = (
                self.read(spark).agg(F.max("msg_partition") + 1).first()[0] or 0
            )
        # The lower 33 bits of this ID hold the row index within the task.
        row_index = monotonically_increasing_id() % (1 << 33)
        envelope = {
            "msg_offset": row_index,
            "msg_partition": spark_partition_id().cast("bigint") + next_partition,
            "topic": lit(self.name),
            "msg_timestamp": timestamp_millis(unix_millis(current_timestamp())),
            "timestamp_type": lit(0),
            "msg_key": lit(None).cast("binary"),
        }
        records.withColumns(envelope).write.mode("append").parquet(self.path)
