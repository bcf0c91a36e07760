"""Message ingestion: publish, decode, validate, repair and profile order events."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    from_json,
    get,
    json_object_keys,
    lit,
    map_values,
    posexplode,
    size,
    transform,
    translate,
    trim,
    when,
)

from ordertide.functions.events import has_known_type, all_not_null
from ordertide.functions.payloads import (
    encode_event,
    json_type,
    parse_with_sentinel,
    payload_text,
    extract_single_object,
    tag_strings,
)
from ordertide.functions.times import utc_date
from ordertide.model import (
    EVENT_FIELDS,
    EVENT_SCHEMA,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
)
from ordertide.operators.decoding import (
    with_pushdown_barrier,
    decode,
    decode_and_validate,
)
from ordertide.operators.windows import with_date
from ordertide.sources.dated import DatePartitionedTable, rebalance_by_date
from ordertide.sources.inputs import read_archive, read_messages
from ordertide.sources.paths import ManagedDirectory, StoragePath
from ordertide.sources.topics import FileTopic, Topic
from ordertide.sources.workspace import new_workspace

ACCEPTED_SCHEMA = f"{POSITION_SCHEMA}, {EVENT_SCHEMA}, date date"
QUARANTINE_SCHEMA = f"{POSITION_SCHEMA}, msg_timestamp timestamp, msg_value binary, reason string, date date"


def publish_events(
    events: DataFrame, topic: Topic, receipts: Sequence[str] = ()
) -> None:
    """Publish each row as a JSON message, including duplicates and rows with nulls.

    `receipts` are metadata columns that a file topic stores alongside the payload; they are not
    sent. `streaming.feeds.publish` is the streaming equivalent.
    """
    topic.send(events.select(encode_event().alias("msg_value"), *receipts))


def run_publish_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a file topic and return each message with its parsed fields."""
    topic = FileTopic(new_workspace(spark, "topic"))
    publish_events(read_archive(spark, data_dir), topic, receipts=["arrival_id"])
    payload = col("msg_value").cast("string")
    fields = from_json(payload, EVENT_SCHEMA.replace("timestamp", "string")).alias(
        "fields"
    )
    published = spark.read.parquet(topic.path).withColumn("payload", payload)
    return published.select("*", fields).select(
        "arrival_id", "topic", "payload", "fields.*"
    )


def run_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into its seven typed event fields, with null for unparseable values."""
    return decode(read_messages(spark, data_dir)).select(
        *POSITION_COLUMNS, *EVENT_FIELDS
    )


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return invalid messages with their raw payload, rejection reason and send date."""
    rejected = validated.filter(all_not_null("reason"))
    return with_date(
        rejected.select(*POSITION_COLUMNS, "msg_timestamp", "msg_value", "reason"),
        "msg_timestamp",
    )


class ValidationTables:
    """Accepted-event and quarantine tables that together store each message exactly once."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = StoragePath(spark, root)
        self.events = DatePartitionedTable(spark, f"{root}/events", ACCEPTED_SCHEMA)
        self.quarantine = DatePartitionedTable(
            spark, f"{root}/quarantine", QUARANTINE_SCHEMA
        )

    def replace(self, validated: DataFrame) -> None:
        """Overwrite both tables with a single write partitioned by validity and date."""
        is_valid = col("reason").isNull()
        partition_time = when(is_valid, col("event_time")).otherwise(
            col("msg_timestamp")
        )
        rows = validated.select(
            *POSITION_COLUMNS,
            *(when(is_valid, col(name)).alias(name) for name in EVENT_FIELDS),
            *(
                when(~is_valid, col(name)).alias(name)
                for name in ("msg_timestamp", "msg_value")
            ),
            "reason",
            is_valid.alias("valid"),
            utc_date(partition_time).alias("date"),
        )
        staging_dir = ManagedDirectory(self._root, "_sorting-")
        with staging_dir.discarded_on_failure():
            rebalance_by_date(rows, "valid").write.partitionBy("valid", "date").parquet(
                str(staging_dir)
            )
            self.events.adopt(staging_dir.glob("valid=true/date=*"))
            self.quarantine.adopt(staging_dir.glob("valid=false/date=*"))
        staging_dir.discard()

    def outcomes(self) -> DataFrame:
        """Return each stored message's outcome: "valid" or its rejection reason."""
        valid = self.events.read().select(
            *POSITION_COLUMNS, lit("valid").alias("outcome")
        )
        return valid.union(self.quarantine.read().select(*POSITION_COLUMNS, "reason"))


def validate_messages(messages: DataFrame, root: str) -> ValidationTables:
    """Apply strict validation, storing valid events and quarantining the rest with a reason."""
    tables = ValidationTables(messages.sparkSession, root)
    tables.replace(decode_and_validate(messages))
    return tables


def run_validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the message log and return each message's stored outcome."""
    root = new_workspace(spark, "validated")
    return validate_messages(read_messages(spark, data_dir), root).outcomes()


def repair_payloads(rejected: DataFrame) -> DataFrame:
    """Undo a padded or mis-cased type and quoted numbers; clear `reason` if that suffices."""
    quantity = col("written.quantity")
    price = col("written.price")
    parsed_quantity = when(quantity.rlike(r"\A-?[0-9]{1,9}\z"), quantity).cast("int")
    parsed_price = when(price.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), price).cast("double")
    repaired = rejected.withColumns(
        {
            "event_type": translate(
                trim("event_type"), ascii_lowercase, ascii_uppercase
            ),
            "quantity": coalesce("quantity", parsed_quantity),
            "price": coalesce("price", parsed_price),
        }
    )
    is_valid = all_not_null(*EVENT_FIELDS) & has_known_type()
    return repaired.withColumn("reason", when(~is_valid, col("reason")))


def repair_rejected_messages(messages: DataFrame, root: str) -> ValidationTables:
    """Repair invalid messages from a log or quarantine table, quarantining any that still fail."""
    tables = ValidationTables(messages.sparkSession, root)
    tables.replace(
        repair_payloads(decode_and_validate(messages).filter(all_not_null("reason")))
    )
    return tables


def run_repair_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the log's invalid messages and return the recovered events as stored."""
    root = new_workspace(spark, "repaired")
    return (
        repair_rejected_messages(read_messages(spark, data_dir), root)
        .events.read()
        .drop("date")
    )


def payload_field_profile(messages: DataFrame) -> DataFrame:
    """Profile top-level payload fields and their JSON types to detect schema drift.

    Messages are pre-aggregated by schema (field names and types). There are few distinct schemas,
    so exploding them is cheap. A duplicate key is counted once, using its last value.
    """
    text = payload_text(col("msg_value"))
    parsed = messages.withColumn("members", parse_with_sentinel(tag_strings(text)))
    message_schemas = with_pushdown_barrier(
        parsed.withColumn("members", extract_single_object(col("members"))),
        names=when(all_not_null("members"), json_object_keys(text)),
        types=transform(map_values("members"), json_type),
    )
    schema_stats = message_schemas.groupBy("names", "types").agg(
        count("*").alias("message_count"),
        F.min("msg_timestamp").alias("first_seen"),
        F.max("msg_timestamp").alias("last_seen"),
    )
    schema_stats = schema_stats.withColumn(
        "repeats", size(array_distinct("names")) < size("names")
    )
    fields = schema_stats.select("*", posexplode("names").alias("index", "field_name"))
    later_names = F.slice("names", col("index") + 2, size("names"))
    return (
        fields.filter(
            ~(col("repeats") & array_contains(later_names, col("field_name")))
        )
        .groupBy("field_name", get("types", "index").alias("json_type"))
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("in_schema", col("field_name").isin(*EVENT_FIELDS))
    )


def run_payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload fields in the message log."""
    return payload_field_profile(read_messages(spark, data_dir))
