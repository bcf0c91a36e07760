"""Shared DuckDB SQL fragments for decoded messages and deduplicated events.

All timestamps are timezone-naive UTC, so no query depends on the connection's time zone.
"""

DETAIL_COLUMNS = "customer_id, product_id, event_type, quantity, price"
CENTS = "CAST(round(price * 100) AS BIGINT) * quantity"
LIVE_VALUE = "sum(price * quantity) FILTER (event_type <> 'CANCELLED')"
CANCELLATIONS = "count(*) FILTER (event_type = 'CANCELLED')"
WINDOW_START = "time_bucket(INTERVAL 5 MINUTE, event_time)"
WINDOW_BOUNDS = "window_start, window_start + INTERVAL 5 MINUTE AS window_end"
LOG_ORDER = "msg_timestamp, msg_partition, msg_offset"
IS_VALID = """coalesce(
    order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND quantity IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL
    AND event_type IN ('CREATED', 'UPDATED', 'CANCELLED'), false)"""


def select_as_utc(column: str) -> str:
    """Build a SELECT expression that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({column})) AS {column}"


def _build_decode_sql(source: str, payload_expr: str) -> str:
    return rf"""
    SELECT *, {WINDOW_START} AS window_start FROM (
        SELECT *, body ->> 'order_id' AS order_id, body ->> 'customer_id' AS customer_id,
            body ->> 'product_id' AS product_id, body ->> 'event_type' AS event_type,
            CASE WHEN json_type(body, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(body ->> 'quantity' AS INT) END AS quantity,
            CASE WHEN json_type(body, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(body ->> 'price' AS DOUBLE) END AS price,
            CASE WHEN regexp_full_match(sent_time, '\d{{4}}-\d\d-\d\d[T ][\d:.]+')
                    THEN TRY_CAST(sent_time AS TIMESTAMP)
                WHEN regexp_full_match(sent_time, '\d{{4}}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                    THEN make_timestamp(epoch_us(TRY_CAST(sent_time AS TIMESTAMPTZ)))
                END AS event_time
        FROM (
            SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body,
                body ->> 'event_time' AS sent_time
            FROM (SELECT *, {payload_expr} AS text FROM {source})))"""


_MESSAGES = f"(SELECT * REPLACE ({select_as_utc('msg_timestamp')}) FROM order_messages)"

# `archive` is every stored row; `archived` keeps the first arrival of each event with an event time.
ARCHIVED = f"""
archive AS (SELECT * REPLACE ({select_as_utc("event_time")}, {select_as_utc("received_at")}) FROM order_archive),
archived AS (
    SELECT *, {WINDOW_START} AS window_start FROM archive WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, event_time ORDER BY arrival_id) = 1)"""

# `tracked` holds the archived events with a non-null order ID and event type.
TRACKED = f"""{ARCHIVED},
tracked AS (SELECT * FROM archived WHERE order_id IS NOT NULL AND event_type IS NOT NULL)"""

# `decoded` is every message with its parsed event fields.
DECODED = f"decoded AS MATERIALIZED ({_build_decode_sql(_MESSAGES, 'try(decode(msg_value))')})"

# `logged` keeps the first message of each event with an event time.
LOGGED = f"""{DECODED},
logged AS (
    SELECT * FROM decoded WHERE event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, event_time ORDER BY {LOG_ORDER}) = 1)"""

# `spooled` is every uploaded line with its parsed event fields.
SPOOLED = f"spooled AS MATERIALIZED ({_build_decode_sql('spool_lines', 'line_text')})"


def build_latest_orders_sql(events: str) -> str:
    """Build SQL that selects the latest event per window and order from deduplicated `events`."""
    return f"""
    SELECT {WINDOW_BOUNDS}, order_id, event_time, {DETAIL_COLUMNS}, event_time::DATE AS date
    FROM {events}
    QUALIFY row_number() OVER (PARTITION BY window_start, order_id ORDER BY event_time DESC) = 1"""


def build_customer_value_sql(events: str) -> str:
    """Build SQL that sums order value per window and customer from deduplicated `events`."""
    return f"""
    SELECT {WINDOW_BOUNDS}, customer_id, sum(price * quantity) AS total_order_value,
        window_start::DATE AS date
    FROM {events} WHERE event_type <> 'CANCELLED' GROUP BY window_start, customer_id"""


def build_cancelled_orders_sql(events: str) -> str:
    """Build SQL that counts cancellations per window from deduplicated `events`."""
    return f"""
    SELECT {WINDOW_BOUNDS}, count(*) AS cancelled_count, window_start::DATE AS date
    FROM {events} WHERE event_type = 'CANCELLED' GROUP BY window_start"""


def build_order_states_sql(events: str) -> str:
    """Build SQL that selects the latest event per order from deduplicated `events`."""
    return f"""
    SELECT order_id, event_time, {DETAIL_COLUMNS} FROM {events}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC) = 1"""


def build_window_summary_sql(events: str) -> str:
    """Build SQL that summarizes the three output tables per window from deduplicated `events`."""
    return f"""
    SELECT window_start, count(DISTINCT [order_id]) AS order_rows,
        count(DISTINCT [customer_id]) FILTER (event_type <> 'CANCELLED') AS customer_rows,
        {LIVE_VALUE} AS total_order_value, {CANCELLATIONS} AS cancelled_count
    FROM {events} GROUP BY window_start"""
