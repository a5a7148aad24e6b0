"""DuckDB reference SQL for the ingest queries. The raw message payload is excluded."""

from corkboard.plans import common_sql as sql

_IS_COMPLETE = sql.each("@ IS NOT NULL", separator=" AND ")

_NUMBERED_SOURCE = f"""(
    SELECT row_number() OVER (
        ORDER BY {sql.each("@ NULLS FIRST", "index, unique_id, " + sql.WIRE_COLUMNS)}) - 1 AS row_position,
        * RENAME (index AS pin_index)
    FROM {sql.SOURCE_ROWS})"""

PUBLISHED_SOURCE_ROWS = f"SELECT * FROM {sql.SOURCE_ROWS} WHERE {_IS_COMPLETE}"

PUBLISHED_REQUESTS = (
    f"SELECT request_id, {sql.WIRE_COLUMNS} FROM {sql.ACCEPTED_REQUESTS}"
)

REQUEST_VALIDATION_ERRORS = f"SELECT * FROM {sql.REQUEST_ERRORS}"

SOURCE_ROWS_AT_POSITIONS = f"""
SELECT * FROM {_NUMBERED_SOURCE}
WHERE row_position IN (
    SELECT unnest([0, 11000, count(*) // 2, count(*) - 1, count(*)]) FROM pin_source)
"""

SOURCE_SAMPLE_WITH_REPLACEMENT = f"""
SELECT * FROM (
    SELECT draw_no, ('0x' || md5('100:' || draw_no)[:15])::BIGINT % n AS row_position
    FROM (SELECT count(*) AS n, unnest(range(count(*))) AS draw_no FROM pin_source))
JOIN {_NUMBERED_SOURCE} USING (row_position)
"""

INGEST_SAMPLE_TO_TOPIC = f"""
SELECT {sql.WIRE_COLUMNS}
FROM (SELECT * RENAME (pin_index AS index) FROM ({SOURCE_SAMPLE_WITH_REPLACEMENT}))
WHERE {_IS_COMPLETE}
"""

TOPIC_DECODE_RECORDS = f"SELECT * FROM {sql.TOPIC_RECORDS}"

TOPIC_DEAD_LETTERS = rf"""
SELECT msg_partition, msg_offset,
    CASE WHEN msg_value IS NULL THEN 'missing'
        WHEN regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
        WHEN doc IS NULL THEN 'not_json'
        WHEN elements IS NULL THEN 'scalar'
        WHEN len(elements) = 0 THEN 'empty_array'
        ELSE 'bad_element' END AS reason,
    octet_length(msg_value) AS size_bytes
FROM {sql.MESSAGES} WHERE NOT decodes
"""
