"""DuckDB SQL for decoding, validating, repairing and profiling messages."""

from ordertide.plans.events_sql import DECODED, DETAIL_COLUMNS, IS_VALID

DECODE_MESSAGES = f"""
WITH {DECODED}
SELECT msg_partition, msg_offset, order_id, {DETAIL_COLUMNS}, event_time FROM decoded"""

VALIDATE_MESSAGES = f"""
WITH {DECODED}
SELECT msg_partition, msg_offset, CASE
    WHEN body IS NULL OR (quantity IS NULL AND (body ->> 'quantity') IS NOT NULL)
        OR (price IS NULL AND (body ->> 'price') IS NOT NULL) THEN 'malformed'
    WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR event_type IS NULL
        OR quantity IS NULL OR price IS NULL OR sent_time IS NULL THEN 'missing_field'
    WHEN event_time IS NULL THEN 'bad_timestamp'
    WHEN event_type NOT IN ('CREATED', 'UPDATED', 'CANCELLED') THEN 'unknown_type'
    ELSE 'valid' END AS outcome
FROM decoded"""

REPAIR_REJECTED_MESSAGES = rf"""
WITH {DECODED},
mended AS (
    SELECT msg_partition, msg_offset, order_id, customer_id, product_id,
        upper(trim(event_type, ' ')) AS event_type,
        coalesce(quantity, CASE WHEN regexp_full_match(body ->> 'quantity', '-?[0-9]{{1,9}}')
            THEN TRY_CAST(body ->> 'quantity' AS INT) END) AS quantity,
        coalesce(price, CASE WHEN regexp_full_match(body ->> 'price', '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(body ->> 'price' AS DOUBLE) END) AS price,
        event_time
    FROM (SELECT * FROM decoded WHERE NOT {IS_VALID}))
SELECT * FROM mended WHERE {IS_VALID}"""

PAYLOAD_FIELD_PROFILE = f"""
WITH {DECODED},
members AS (
    SELECT msg_timestamp, member.key AS field_name, CASE member.type
        WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number' ELSE lower(member.type) END AS json_type
    FROM decoded, json_each(body) AS member
    QUALIFY row_number() OVER (
        PARTITION BY msg_partition, msg_offset, member.key ORDER BY member.id DESC) = 1)
SELECT field_name, json_type, count(*) AS message_count, min(msg_timestamp) AS first_seen,
    max(msg_timestamp) AS last_seen,
    field_name IN ('order_id', 'customer_id', 'product_id', 'event_type', 'quantity', 'price',
        'event_time') AS in_schema
FROM members GROUP BY field_name, json_type"""
