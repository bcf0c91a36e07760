"""Schemas, keys and deduplication sort orders for order events and their messages."""

from datetime import timedelta

CREATED = "CREATED"
UPDATED = "UPDATED"
CANCELLED = "CANCELLED"
EVENT_TYPES = (CREATED, UPDATED, CANCELLED)

# The seven payload fields and their decoded types.
EVENT_FIELD_TYPES = {
    "order_id": "string",
    "customer_id": "string",
    "product_id": "string",
    "event_type": "string",
    "quantity": "int",
    "price": "double",
    "event_time": "timestamp",
}
EVENT_FIELDS = tuple(EVENT_FIELD_TYPES)
EVENT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in EVENT_FIELD_TYPES.items())

# The unique key of an event. event_time comes first because Spark sorts on a prefix of the first
# key, and timestamps differ within that prefix while order ids all share a common one.
EVENT_KEY = ("event_time", "order_id")
EVENT_DETAILS = ("customer_id", "product_id", "event_type", "quantity", "price")
DETAILS_SCHEMA = ", ".join(
    f"{name} {EVENT_FIELD_TYPES[name]}" for name in EVENT_DETAILS
)

# The columns needed to compute spend per customer.
VALUE_DETAILS = ("customer_id", "event_type", "quantity", "price")

# Expected ranges for producer data: quantity, price, and the delay in seconds between event time
# and arrival time.
TYPICAL_QUANTITY_RANGE = (1, 5)
TYPICAL_PRICE_RANGE = (10, 200)
TYPICAL_DELAY_RANGE_SECONDS = (-30, 120)

MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_partition bigint, topic string, msg_timestamp timestamp, "
    "timestamp_type int, msg_key binary, msg_value binary"
)
POSITION_COLUMNS = ("msg_partition", "msg_offset")
POSITION_SCHEMA = "msg_partition bigint, msg_offset bigint"

# Log levels that producers use for the outcome of a send.
ACKNOWLEDGED = "INFO"
FAILED = "ERROR"

# Sort orders for deduplication: the first copy of each event is kept.
ARCHIVE_ORDER = ("arrival_id",)
LOG_ORDER = ("msg_timestamp", "msg_partition", "msg_offset")
SPOOL_ORDER = ("landed_at", "file_name", "line_no")

# Defaults for the order application.
TOPIC = "order_events"
WINDOW = timedelta(minutes=5)
ALLOWED_DELAY = timedelta(minutes=10)
TRIGGER = timedelta(seconds=30)

# An event time more than this far ahead of its message timestamp indicates clock skew.
MAX_LEAD = timedelta(minutes=1)
