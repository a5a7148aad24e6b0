"""DuckDB reference SQL for the archive queries. JSON whitespace in documents is unspecified."""

from corkboard.plans import common_sql as sql

_ARCHIVABLE_MESSAGES = f"""(
    SELECT * FROM {sql.MESSAGES} WHERE doc IS NOT NULL AND try(decode(msg_value)) IS NOT NULL)"""

ARCHIVED_TOPIC = f"""
SELECT row_number() OVER (ORDER BY msg_partition, msg_offset) - 1 AS seq,
    'api_data/' || seq || '.json' AS object_key, msg_partition, msg_offset,
    CASE WHEN json_type(doc, '$.unique_id') = 'VARCHAR' THEN doc ->> '$.unique_id' END AS unique_id,
    body
FROM {_ARCHIVABLE_MESSAGES}
"""

ARCHIVED_INCREMENT = rf"""
WITH saved AS (
    SELECT DISTINCT ON (msg_partition) msg_partition, next_offset
    FROM offset_commits WHERE group_id = 'archiver' ORDER BY committed_at DESC, next_offset DESC),
numbers AS (
    SELECT TRY_CAST(regexp_extract(object_key, '^api_data/(\d{{1,18}})\.json$', 1) AS BIGINT) AS n
    FROM pin_archive)
SELECT row_number() OVER (ORDER BY msg_partition, msg_offset) + last_used AS seq,
    'api_data/' || seq || '.json' AS object_key, msg_partition, msg_offset, body
FROM (SELECT *, (SELECT coalesce(max(n), -1) FROM numbers) AS last_used FROM {_ARCHIVABLE_MESSAGES})
LEFT JOIN saved USING (msg_partition)
WHERE next_offset IS NULL OR msg_offset >= next_offset
"""

ARCHIVE_BOUNDED_DRAIN = """
SELECT row_number() OVER (ORDER BY msg_partition, msg_offset) - 1 AS seq,
    (seq // 202 + 1)::INT AS run_no, msg_partition, msg_offset,
    octet_length(msg_value) AS size_bytes
FROM pin_topic QUALIFY seq < 3 * 202
"""

ARCHIVE_ENTRIES = f"""(
    SELECT item, entry.key AS field_name, entry.value, CASE
        WHEN entry.type LIKE '%BIGINT' AND TRY_CAST(entry.value::VARCHAR AS BIGINT) IS NOT NULL
            THEN 'bigint'
        WHEN entry.type IN ('UBIGINT', 'DOUBLE') THEN 'double'
        WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type = 'OBJECT' THEN 'struct'
        WHEN entry.type <> 'NULL' THEN lower(entry.type) END AS kind
    FROM {sql.ARCHIVE_RECORDS}, LATERAL json_each(item) entry)"""

ARCHIVE_SCHEMA_INFERENCE = f"""
SELECT field_name,
    CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(*) AS present, count(*) - count(kind) AS null_values,
    field_name IN ({sql.each("'@'")}) AS expected,
    CASE WHEN expected THEN count(*) FILTER (
        kind <> if(field_name IN ('index', 'downloaded'), 'bigint', 'string')) END AS off_type
FROM {ARCHIVE_ENTRIES} GROUP BY field_name
"""

ARCHIVE_COMPACTION = f"""
SELECT object_key, {sql.utc_date("written_at")} AS archive_date, strlen(body) AS size_bytes,
    md5(body) AS body_md5
FROM pin_archive
"""
