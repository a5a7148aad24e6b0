"""DuckDB SQL reference queries for the data quality reports."""

from corkboard.plans import common_sql as sql

_PLACEHOLDERS = """(VALUES
    ('title', 'No Title Data Available'),
    ('description', 'No description available Story format'),
    ('follower_count', 'User Info Error'),
    ('tag_list', 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e'),
    ('image_src', 'Image src error')) placeholders(placeholder_of, phrase)"""


def _unpivot(relation: str, columns: str, keep: str = "NULL") -> str:
    names = sql.each("'@'", columns)
    values = sql.each("@::VARCHAR", columns)
    return f"(SELECT {keep}, unnest([{names}]) AS field_name, unnest([{values}]) AS v FROM {relation})"


_WITH_RAW = f"(SELECT *, [{sql.each('@::VARCHAR')}] AS raws FROM {sql.SOURCE_ROWS})"
_BEFORE_AND_AFTER = _unpivot(
    sql.blanks_to_null(sql.standardized(_WITH_RAW)),
    sql.WIRE_COLUMNS,
    "unnest(raws) AS raw",
)
_OUTCOMES = "already_null, placeholder, blank, bad_number, kept"

CLEANING_RULE_IMPACT = f"""
SELECT if(field_name = 'index', 'pin_index', field_name) AS field_name,
    {sql.each("count(*) FILTER (outcome = '@') AS @", _OUTCOMES)}
FROM (SELECT unnest([{sql.each("'@'")}]) AS field_name) LEFT JOIN (
    SELECT field_name, CASE
        WHEN raw IS NULL THEN 'already_null'
        WHEN raw = phrase THEN 'placeholder'
        WHEN raw = '' OR field_name = 'save_location' AND replace(raw, 'Local save in ', '') = ''
            THEN 'blank'
        WHEN v IS NULL THEN 'bad_number'
        ELSE 'kept' END AS outcome
    FROM {_BEFORE_AND_AFTER} LEFT JOIN {_PLACEHOLDERS} ON field_name = placeholder_of)
USING (field_name) GROUP BY ALL
"""

_DEDUPED = f"(SELECT DISTINCT {sql.WIRE_COLUMNS} FROM {sql.standardized('records')})"
_STAGES = "record_count, distinct_raw, after_dedupe, distinct_clean"

DEDUPE_STAGE_COUNTS = f"""
WITH records AS (SELECT {sql.WIRE_COLUMNS} FROM {sql.TOPIC_RECORDS})
SELECT nullif(category, '') AS category, {sql.each("count(*) FILTER (stage = '@') AS @", _STAGES)}
FROM (
    SELECT category, 'record_count' AS stage FROM records
    UNION ALL SELECT category, 'distinct_raw' FROM (SELECT DISTINCT * FROM records)
    UNION ALL SELECT category, 'after_dedupe' FROM {_DEDUPED}
    UNION ALL SELECT category, 'distinct_clean'
        FROM (SELECT DISTINCT * FROM {sql.blanks_to_null(_DEDUPED)}))
GROUP BY 1
"""

FOLLOWER_COUNT_AUDIT = f"""
SELECT *, {sql.stored_follower_count("raw_text")} AS stored_value,
    {sql.corrected_follower_count("raw_text")} AS meant_value,
    stored_value IS NOT DISTINCT FROM meant_value AS agrees
FROM (
    SELECT follower_count AS raw_text, count(*) AS row_count FROM pin_source
    WHERE follower_count IS NOT NULL GROUP BY ALL)
"""

_NORMALIZED_TEXT = "translate(trim(@, ' .'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

MISSED_PLACEHOLDERS = f"""
SELECT field_name, v AS raw_value, placeholder_of, count(*) AS row_count
FROM {_unpivot(sql.SOURCE_ROWS, sql.WIRE_COLUMNS)}
JOIN {_PLACEHOLDERS} ON {sql.each(_NORMALIZED_TEXT, "v, phrase", " = ")}
WHERE NOT (field_name = placeholder_of AND v = phrase) GROUP BY ALL
"""

_SERVING_COLUMNS = "pin_" + sql.SERVING_COLUMNS

SERVING_COLUMN_PROFILE = f"""
SELECT field_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count, count(v) AS distinct_count,
    min(length(v))::INT AS min_length, max(length(v))::INT AS max_length,
    first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM (SELECT unnest([{sql.each("'@'", _SERVING_COLUMNS)}]) AS field_name) LEFT JOIN (
    SELECT field_name, v, count(*) AS n FROM {_unpivot("pin_serving", _SERVING_COLUMNS)} GROUP BY ALL)
USING (field_name) GROUP BY field_name
"""


def _key_check(columns: str) -> str:
    return f"""
        SELECT '{columns.replace(" ", "")}' AS candidate,
            coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS null_key_rows,
            count(*) FILTER (whole) AS key_count,
            count(*) FILTER (whole AND n > 1) AS conflicting_keys,
            coalesce(sum(n - 1) FILTER (whole), 0)::BIGINT AS rows_lost,
            coalesce(max(n) FILTER (whole), 0) AS largest_group
        FROM (
            SELECT {sql.each("@ IS NOT NULL", columns, " AND ")} AS whole, count(*) AS n
            FROM (SELECT DISTINCT * FROM pin_serving) GROUP BY {columns})"""


KEY_CANDIDATE_CHECK = " UNION ALL ".join(
    map(_key_check, ("unique_id", "pin_index", "image_src", "category, pin_index"))
)

PIN_FIELD_CONFLICTS = f"""
SELECT unique_id, field_name, count(*) AS distinct_values, sum(n)::BIGINT AS value_records,
    first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_records
FROM (
    SELECT *, count(*) AS n FROM {_unpivot(sql.PINS_WITH_ID, sql.ATTRIBUTE_COLUMNS, "unique_id")}
    WHERE v IS NOT NULL GROUP BY ALL)
GROUP BY unique_id, field_name HAVING count(*) > 1
"""

_CHECKS = "missing_id, bad_flag, no_picture, negative_followers, wrong_folder"

SERVING_CONSISTENCY_CHECKS = f"""
SELECT category, count(*) AS row_count, {sql.each("count(*) FILTER (checks.@) AS @", _CHECKS)},
    count(*) FILTER ({sql.each("checks.@", _CHECKS, " OR ")}) AS failing_rows
FROM (
    SELECT category, coalesce(unique_id, '') = '' AS missing_id,
        coalesce(downloaded, 2) NOT IN (0, 1) AS bad_flag,
        downloaded = 1 AND coalesce(image_src, '') NOT LIKE 'http%' AS no_picture,
        follower_count < 0 AS negative_followers,
        save_location <> '/data/' || category AS wrong_folder
    FROM pin_serving) checks
GROUP BY category
"""
