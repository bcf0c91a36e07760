"""DuckDB SQL for detecting message log gaps and publisher clock skew."""

from ordertide.plans.events_sql import DECODED, select_as_utc

LOG_SILENCES = f"""
WITH minutes AS (
    SELECT date_trunc('minute', msg_timestamp) AS minute_start, count(*) AS messages
    FROM (SELECT {select_as_utc("msg_timestamp")} FROM order_messages) GROUP BY ALL),
silences AS (
    SELECT lag(minute_start) OVER clock + INTERVAL 1 MINUTE AS silence_start,
        minute_start AS silence_end, lag(messages) OVER clock AS messages_before,
        messages AS messages_after
    FROM minutes WINDOW clock AS (ORDER BY minute_start)
    QUALIFY silence_end >= silence_start + INTERVAL 5 MINUTE),
errors AS (SELECT DISTINCT * REPLACE ({select_as_utc("logged_at")}) FROM send_acks WHERE log_level = 'ERROR')
SELECT silence_start, silence_end, count(logged_at) AS failed_sends, messages_before, messages_after
FROM silences LEFT JOIN errors ON logged_at >= silence_start AND logged_at < silence_end
GROUP BY ALL"""

FAST_CLOCKS = f"""
WITH {DECODED},
ahead AS (
    SELECT msg_timestamp, epoch_us(event_time) - epoch_us(msg_timestamp) AS lead_us,
        (SELECT min(publisher) FROM send_acks AS a WHERE log_level = 'INFO'
            AND a.msg_partition = d.msg_partition AND a.msg_offset = d.msg_offset) AS publisher
    FROM decoded AS d WHERE event_time > msg_timestamp + INTERVAL 1 MINUTE)
SELECT publisher, time_bucket(INTERVAL 5 MINUTE, msg_timestamp) AS window_start,
    count(*) AS message_count, min(lead_us) AS min_lead_us, max(lead_us) AS max_lead_us
FROM ahead GROUP BY ALL"""
