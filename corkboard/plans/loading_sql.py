"""DuckDB reference SQL for the loading queries."""

from corkboard.plans import common_sql as sql
from corkboard.plans.archiving_sql import ARCHIVE_ENTRIES, ARCHIVE_SCHEMA_INFERENCE

BATCH_CLEAN_LOAD = f"SELECT * FROM {sql.cleaned(sql.ARCHIVE_RECORDS)}"

BATCH_KEYED_LOAD = f"""
SELECT DISTINCT ON (unique_id) * FROM ({BATCH_CLEAN_LOAD}) WHERE unique_id IS NOT NULL
ORDER BY {sql.each("@ DESC NULLS LAST", sql.SERVING_COLUMNS)}
"""

_WITH_UNKNOWN_KEYS = f"""(
    SELECT * FROM {sql.ARCHIVE_RECORDS} LEFT JOIN (
        SELECT item, list_sort(list(DISTINCT [field_name, CASE
            WHEN inferred_type = 'double' THEN TRY_CAST(value::VARCHAR AS DOUBLE)::VARCHAR
            ELSE value ->> '$' END])) AS unknown
        FROM {ARCHIVE_ENTRIES} JOIN ({ARCHIVE_SCHEMA_INFERENCE}) USING (field_name)
        WHERE NOT expected AND kind IS NOT NULL GROUP BY item) USING (item))"""

BATCH_CLEAN_INFERRED_SCHEMA = rf"""
SELECT {sql.SERVING_COLUMNS} FROM {sql.cleaned(_WITH_UNKNOWN_KEYS, sql.SERVING_COLUMNS + ", unknown")}
UNION ALL
SELECT {sql.each("NULL")} FROM {sql.DOCUMENTS}
WHERE NOT readable AND NOT regexp_full_match(body, '[ \t\r\n]*') GROUP BY body
"""

SOURCE_CLEAN_BACKFILL = f"SELECT * FROM {sql.cleaned(sql.SOURCE_ROWS)}"

_WITH_CORRECTED_COUNT = f"(SELECT *, {sql.corrected_follower_count('follower_count')} AS meant FROM {sql.SOURCE_ROWS})"

SOURCE_CLEAN_CORRECTED = f"""
SELECT DISTINCT {sql.SERVING_COLUMNS} FROM (
    SELECT * REPLACE (meant AS follower_count)
    FROM {sql.blanks_to_null(sql.standardized(_WITH_CORRECTED_COUNT))})
"""

_WITH_LOAD_DATE = (
    f"(SELECT *, {sql.utc_date('written_at')} AS load_date FROM {sql.ARCHIVE_RECORDS})"
)

DAILY_PARTITION_RELOAD = (
    f"SELECT * FROM {sql.cleaned(_WITH_LOAD_DATE, 'load_date, ' + sql.SERVING_COLUMNS)}"
)

SERVING_UPSERT_LATEST = f"""
WITH winners AS (
    SELECT DISTINCT ON (unique_id) {sql.SERVING_COLUMNS} FROM {sql.PINS_WITH_ID}
    ORDER BY {sql.LATEST_FIRST})
SELECT *, 'kept' AS action FROM {sql.SERVING_ROWS} ANTI JOIN winners USING (unique_id)
UNION ALL
SELECT *, if(unique_id IN (SELECT unique_id FROM pin_serving), 'updated', 'inserted') FROM winners
"""

APPENDED_TABLE_DEDUPE = "SELECT *, count(*) AS copies FROM pin_appended GROUP BY ALL"

APPEND_MISSING_ROWS = f"""
SELECT * REPLACE (index::INT AS index) FROM (
    SELECT * FROM {sql.cleaned(sql.TOPIC_RECORDS, sql.APPENDED_COLUMNS)}
    EXCEPT SELECT * FROM {sql.APPENDED_ROWS})
"""

PIN_VERSION_HISTORY = f"""
WITH marked AS (
    SELECT *, to_json([{sql.each("@::VARCHAR")}])::VARCHAR AS state,
        state IS DISTINCT FROM lag(state) OVER timeline AS starts
    FROM {sql.PINS_WITH_ID}
    WINDOW timeline AS (PARTITION BY unique_id ORDER BY {sql.OLDEST_FIRST})),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER timeline AS version_no FROM marked
    WINDOW timeline AS (PARTITION BY unique_id ORDER BY {sql.OLDEST_FIRST}))
SELECT unique_id, version_no, min(msg_ts) AS valid_from,
    lead(min(msg_ts)) OVER (PARTITION BY unique_id ORDER BY version_no) AS valid_to,
    count(*) AS record_count, {sql.ATTRIBUTE_COLUMNS}
FROM numbered GROUP BY unique_id, version_no, {sql.ATTRIBUTE_COLUMNS}
"""

_LATEST_NON_NULL = f"first(@ ORDER BY {sql.LATEST_FIRST}) FILTER (@ IS NOT NULL) AS @"

PIN_BEST_KNOWN_RECORD = f"""
SELECT {sql.each(_LATEST_NON_NULL, sql.ATTRIBUTE_COLUMNS)}, unique_id,
    min(msg_ts) AS first_seen, max(msg_ts) AS last_seen, count(*) AS record_count
FROM {sql.PINS_WITH_ID} GROUP BY unique_id
"""

BATCH_THEN_STREAM_RUN = f"""
SELECT store, category, count(*) AS row_count, count(DISTINCT unique_id) AS pin_count,
    sum(follower_count)::BIGINT AS follower_sum
FROM (
    SELECT 'batch' AS store, * FROM {sql.cleaned(sql.ARCHIVE_RECORDS)}
    UNION ALL SELECT 'stream', * FROM {sql.cleaned(sql.TOPIC_RECORDS)})
GROUP BY ALL
"""

END_TO_END_BOTH_PATHS = f"""
SELECT *, count(*) AS batch_copies, count(*) AS stream_copies
FROM {sql.cleaned(sql.ACCEPTED_REQUESTS)} GROUP BY ALL
"""

PURGE_DELETED_PINS = f"""
    SELECT store, id AS unique_id, count(*) AS records_before,
        count(*) FILTER (id IS NULL OR id IN (
            SELECT unique_id FROM pin_source UNION SELECT unique_id FROM {sql.TOPIC_RECORDS})
        ) AS records_after
    FROM (
        SELECT store, nullif(unique_id, '') AS id FROM (
            SELECT 'serving' AS store, unique_id FROM pin_serving
            UNION ALL SELECT 'appended', unique_id FROM pin_appended
            UNION ALL SELECT 'archive', unique_id FROM {sql.ARCHIVE_RECORDS}))
    GROUP BY store, id"""
