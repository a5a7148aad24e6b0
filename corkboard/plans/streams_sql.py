"""DuckDB SQL reference queries for the final output of the streaming jobs."""

from corkboard.plans import common_sql as sql

STREAM_VALIDATE_REQUESTS = f"""
SELECT request_id, 'topic' AS destination, 0 AS error_count, unique_id FROM {sql.ACCEPTED_REQUESTS}
UNION ALL
SELECT request_id, 'quarantine', count(*)::INT, NULL FROM {sql.REQUEST_ERRORS} GROUP BY request_id
"""

STREAM_CLEAN_APPEND = (
    f"SELECT * FROM {sql.cleaned(sql.TOPIC_RECORDS, sql.APPENDED_COLUMNS)}"
)

_NEWER_RECORDS = f"""(
    SELECT * FROM {sql.TOPIC_RECORDS} JOIN (
        SELECT msg_partition, min(msg_offset) AS first_offset FROM pin_topic
        WHERE msg_ts >= TIMESTAMPTZ '2024-03-11 00:00:00+00' GROUP BY ALL) USING (msg_partition)
    WHERE msg_offset >= first_offset)"""

STREAM_START_AT_LATEST = f"""
SELECT * FROM {sql.APPENDED_ROWS}
UNION ALL SELECT * FROM {sql.cleaned(_NEWER_RECORDS, sql.APPENDED_COLUMNS)}
"""

STREAM_LATEST_PIN_UPSERT = f"""
SELECT {sql.APPENDED_COLUMNS}, msg_ts AS updated_at, count(*) OVER (PARTITION BY unique_id) AS record_count
FROM {sql.PINS_WITH_ID}
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY {sql.LATEST_FIRST}) = 1
"""

STREAM_HOURLY_CATEGORY_COUNTS = f"""
SELECT make_timestamptz(epoch_us(msg_ts) // 3600000000 * 3600000000) AS hour_start, category,
    count(*) AS record_count, count(*) FILTER (is_image_or_video = 'video') AS video_records,
    max(follower_count) AS max_followers
FROM {sql.TOPIC_PINS} GROUP BY ALL
"""

STREAM_SLIDING_DEAD_LETTER_RATE = f"""
SELECT make_timestamptz((epoch_us(msg_ts) // 900000000 - back) * 900000000) AS window_start,
    count(*) AS messages, count(*) FILTER (NOT decodes) AS dead_letters,
    dead_letters / messages AS dead_share
FROM (SELECT msg_ts, decodes, unnest(range(4)) AS back FROM {sql.MESSAGES}) GROUP BY window_start
"""

STREAM_RESEND_BURSTS = f"""
WITH paused AS (
    SELECT unique_id, msg_ts,
        epoch_us(msg_ts) - epoch_us(lag(msg_ts) OVER timeline) > 600000000 AS starts
    FROM {sql.PINS_WITH_ID} WINDOW timeline AS (PARTITION BY unique_id ORDER BY msg_ts)),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY unique_id ORDER BY msg_ts) AS burst
    FROM paused)
SELECT unique_id, min(msg_ts) AS burst_start, max(msg_ts) AS burst_end, count(*) AS record_count
FROM numbered GROUP BY unique_id, burst HAVING count(*) >= 2
"""

STREAM_DAILY_TOP_TAGS = f"""
SELECT post_date,
    (row_number() OVER (PARTITION BY post_date ORDER BY pin_count DESC, tag))::INT AS place,
    tag, pin_count
FROM (
    SELECT {sql.utc_date("msg_ts")} AS post_date, tag, count(DISTINCT unique_id) AS pin_count
    FROM {sql.explode_tags(sql.TOPIC_PINS)} GROUP BY ALL)
QUALIFY place <= 10
"""

STREAM_MATCH_SERVING = f"""
SELECT msg_partition, msg_offset, element, t.unique_id,
    CASE WHEN t.unique_id IS NULL THEN 'no_id'
        WHEN count(s.unique_id) = 0 THEN 'new'
        WHEN bool_or({sql.each("t.@ IS NOT DISTINCT FROM s.@", separator=" AND ")}) THEN 'same'
        ELSE 'changed' END AS status,
    max(t.follower_count)::BIGINT - max(s.follower_count) AS follower_change
FROM {sql.TOPIC_PINS} t LEFT JOIN {sql.SERVING_ROWS} s ON t.unique_id = s.unique_id
GROUP BY msg_partition, msg_offset, element, t.unique_id
"""

STREAM_UNPUBLISHED_REQUESTS = f"""
SELECT request_id, received_at, unique_id FROM {sql.REQUEST_LATENCIES} WHERE latency IS NULL
"""
