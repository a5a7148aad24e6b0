"""DuckDB reference SQL for the monitoring queries."""

from corkboard.plans import common_sql as sql

CONSUMER_GROUP_LAG = """
WITH saved AS (
    SELECT DISTINCT ON (group_id, msg_partition) group_id, msg_partition, next_offset
    FROM offset_commits ORDER BY committed_at DESC, next_offset DESC),
offered AS (
    SELECT unnest((SELECT list(DISTINCT group_id) FROM offset_commits)) AS group_id,
        msg_partition, msg_offset, msg_ts
    FROM pin_topic)
SELECT group_id, msg_partition, next_offset AS saved_offset, max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS unread,
    min(msg_ts) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_unread
FROM offered LEFT JOIN saved USING (group_id, msg_partition) GROUP BY ALL
"""

CONSUMER_REWINDS = """
SELECT *, (
    SELECT count(*) FROM pin_topic t
    WHERE t.msg_partition = c.msg_partition AND msg_offset >= to_offset AND msg_offset < from_offset
    ) AS replayed
FROM (
    SELECT group_id, msg_partition, committed_at,
        lag(next_offset) OVER (
            PARTITION BY group_id, msg_partition ORDER BY committed_at, next_offset) AS from_offset,
        next_offset AS to_offset
    FROM (SELECT DISTINCT * FROM offset_commits)) c
WHERE to_offset < from_offset
"""

TOPIC_PARTITION_HEALTH = """
SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, count(*) FILTER (step > 1) AS gaps,
    coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS total_bytes,
    count(*) FILTER (lateness > 600000000) AS late_messages,
    greatest(max(lateness), 0) AS max_lateness_us
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER so_far AS step,
        max(epoch_us(msg_ts)) OVER so_far - epoch_us(msg_ts) AS lateness
    FROM pin_topic WINDOW so_far AS (PARTITION BY msg_partition ORDER BY msg_offset))
GROUP BY msg_partition
"""

HOURLY_VOLUME_ANOMALIES = """
WITH sent AS (SELECT epoch_us(msg_ts) // 3600000000 AS hour_no, msg_ts FROM pin_topic),
hours AS (
    SELECT day_no * 24 + unnest(range(24)) AS hour_no
    FROM (SELECT DISTINCT hour_no // 24 AS day_no FROM sent)),
counts AS (
    SELECT hour_no, count(msg_ts) AS messages
    FROM hours LEFT JOIN sent USING (hour_no) GROUP BY hour_no)
SELECT make_timestamptz(hour_no * 3600000000) AS hour_start, messages,
    median(messages) OVER (PARTITION BY hour_no % 24) AS usual,
    CASE WHEN messages > 2 * usual THEN 'high' WHEN 2 * messages < usual THEN 'low'
        ELSE 'normal' END AS verdict
FROM counts
"""

PUBLISH_LATENCY = f"""
SELECT request_date, requests, n AS matched, sorted[(n + 1) // 2] AS median_us,
    sorted[(99 * n + 99) // 100] AS p99_us, sorted[n] AS max_us
FROM (
    SELECT {sql.utc_date("received_at")} AS request_date, count(*) AS requests,
        count(latency) AS n, list(latency ORDER BY latency NULLS LAST) AS sorted
    FROM {sql.REQUEST_LATENCIES} GROUP BY ALL)
"""

ARCHIVE_COMPLETENESS = f"""
SELECT unique_id, coalesce(t.n, 0) AS topic_records, coalesce(a.n, 0) AS archive_records,
    CASE WHEN a.n IS NULL THEN 'not_archived' WHEN t.n IS NULL THEN 'archive_only'
        WHEN a.n < t.n THEN 'partly_archived' ELSE 'extra_copies' END AS status
FROM (SELECT unique_id, count(*) AS n FROM {sql.TOPIC_RECORDS} GROUP BY ALL) t
FULL JOIN (SELECT unique_id, count(*) AS n FROM {sql.ARCHIVE_RECORDS} GROUP BY ALL) a
USING (unique_id)
WHERE unique_id <> '' AND t.n IS DISTINCT FROM a.n
"""

_MEASURES = "serving_rows, appended_rows, matched_rows, only_serving, only_appended"

STORE_RECONCILIATION = f"""
WITH s AS (SELECT {sql.WIRE_COLUMNS} FROM {sql.SERVING_ROWS}),
a AS (SELECT {sql.WIRE_COLUMNS} FROM {sql.APPENDED_ROWS})
SELECT category, {sql.each("count(*) FILTER (measure = '@') AS @", _MEASURES)},
    matched_rows = serving_rows AND matched_rows = appended_rows AS in_step
FROM (
    SELECT category, 'serving_rows' AS measure FROM s
    UNION ALL SELECT category, 'appended_rows' FROM a
    UNION ALL SELECT category, 'matched_rows' FROM (FROM s INTERSECT ALL FROM a)
    UNION ALL SELECT category, 'only_serving' FROM (FROM s EXCEPT FROM a)
    UNION ALL SELECT category, 'only_appended' FROM (FROM a EXCEPT FROM s))
GROUP BY category
"""

_VALUE_SETS = sql.each("list_sort(list(DISTINCT @)) AS @", sql.ATTRIBUTE_COLUMNS)
_ROW_SET = (
    f"list_sort(list(DISTINCT to_json([{sql.each('@::VARCHAR')}])::VARCHAR)) AS whole"
)
_CHANGED_FIELDS = sql.each(
    "CASE WHEN o.@ IS DISTINCT FROM n.@ THEN '@' END", sql.ATTRIBUTE_COLUMNS
)


def _sets_per_pin(relation: str) -> str:
    return f"""(
        SELECT unique_id, count(*) AS copies, {_ROW_SET}, {_VALUE_SETS} FROM {relation}
        WHERE unique_id IS NOT NULL GROUP BY unique_id)"""


SERVING_RELOAD_DIFF = f"""
SELECT unique_id,
    CASE WHEN o.copies IS NULL THEN 'added' WHEN n.copies IS NULL THEN 'removed'
        WHEN o.whole = n.whole THEN 'unchanged' ELSE 'changed' END AS change_kind,
    coalesce(o.copies, 0) AS old_rows, coalesce(n.copies, 0) AS new_rows,
    CASE WHEN change_kind = 'changed'
        THEN coalesce(array_to_string(list_sort([{_CHANGED_FIELDS}]), ','), '') END AS changed_fields
FROM {_sets_per_pin(sql.SERVING_ROWS)} o
FULL JOIN {_sets_per_pin(sql.cleaned(sql.ARCHIVE_RECORDS))} n USING (unique_id)
"""

_STAGES = "on_topic, archived, served, appended"

PIN_DELIVERY_FUNNEL = f"""
SELECT category, count(*) AS source_pins, {sql.each("count(*) FILTER (pins.@) AS @", _STAGES)},
    count(*) FILTER ({sql.each("pins.@ IS NOT TRUE", _STAGES, " AND ")}) AS nowhere
FROM (
    SELECT category,
        unique_id IN (SELECT unique_id FROM {sql.TOPIC_RECORDS}) AS on_topic,
        unique_id IN (SELECT unique_id FROM {sql.ARCHIVE_RECORDS}) AS archived,
        unique_id IN (SELECT unique_id FROM pin_serving) AS served,
        unique_id IN (SELECT unique_id FROM pin_appended) AS appended
    FROM (
        SELECT DISTINCT nullif(category, '') AS category, unique_id FROM pin_source
        WHERE unique_id <> '')) pins
GROUP BY category
"""
