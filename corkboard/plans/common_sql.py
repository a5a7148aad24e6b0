"""DuckDB SQL for decoding, validation and cleaning, shared by the other ``*_sql`` modules.

These statements are an independent reference implementation for the tests. They share no code or
constants with the library and favour readability over speed. DuckDB's JSON parser accepts trailing
commas and ``NaN`` and keeps the first occurrence of a duplicate key, so those cases are tested
against Python instead.
"""

WIRE_COLUMNS = (
    "category, index, unique_id, title, description, follower_count, tag_list,"
    " is_image_or_video, image_src, downloaded, save_location"
)
SERVING_COLUMNS = (
    "index, category, description, downloaded, follower_count, image_src, is_image_or_video,"
    " save_location, tag_list, title, unique_id"
)
APPENDED_COLUMNS = (
    "index, unique_id, category, title, description, tag_list, downloaded, follower_count,"
    " is_image_or_video, image_src, save_location"
)
ATTRIBUTE_COLUMNS = SERVING_COLUMNS.removesuffix(", unique_id")
OLDEST_FIRST = "msg_ts, msg_partition, msg_offset, element"
LATEST_FIRST = "msg_ts DESC, msg_partition DESC, msg_offset DESC, element DESC"


def each(template: str, columns: str = WIRE_COLUMNS, separator: str = ", ") -> str:
    """Render ``template`` for each column, replacing ``@`` with its name, and join the results."""
    return separator.join(template.replace("@", name) for name in columns.split(", "))


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def to_int(expr: str) -> str:
    """Return SQL for the 32-bit integer cast used in cleaning."""
    return rf"""
        CASE WHEN regexp_full_match({expr}, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*')
        THEN TRY_CAST(regexp_replace({expr}, '^\s*([+-]?)(\d*)\.?\d*\s*$', '\10\2') AS INT) END"""


def stored_follower_count(expr: str) -> str:
    """Return SQL that parses a follower count as cleaning does, replacing k and M with zeros."""
    return to_int(f"replace(replace({expr}, 'M', '000000'), 'k', '000')")


def corrected_follower_count(expr: str) -> str:
    """Return SQL that parses a follower count, treating k and M suffixes as multipliers."""
    return rf"""
        CASE WHEN regexp_full_match({expr}, ' *\d+(\.\d+)?[kKmM]? *') THEN TRY_CAST(floor(
            TRY_CAST(regexp_extract({expr}, '\d+(\.\d{{1,6}})?') AS DECIMAL(30, 6))
            * CASE lower(right(trim({expr}), 1)) WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END
        ) AS BIGINT) END"""


def standardized(relation: str) -> str:
    """Return SQL for cleaning steps 1 to 3: null placeholders, normalize values, cast integers."""
    return f"""(
        SELECT * REPLACE (
            nullif(title, 'No Title Data Available') AS title,
            nullif(description, 'No description available Story format') AS description,
            nullif(tag_list, 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e') AS tag_list,
            nullif(image_src, 'Image src error') AS image_src,
            replace(save_location, 'Local save in ', '') AS save_location,
            {stored_follower_count("follower_count")} AS follower_count,
            {to_int("index::VARCHAR")} AS index,
            {to_int("downloaded::VARCHAR")} AS downloaded)
        FROM {relation})"""


def blanks_to_null(relation: str) -> str:
    """Return SQL for cleaning step 5: convert empty strings to null."""
    string_columns = (
        "category, unique_id, title, description, tag_list, is_image_or_video, image_src,"
        " save_location"
    )
    nullif_exprs = each("nullif(@, '') AS @", string_columns)
    return f"(SELECT * REPLACE ({nullif_exprs}) FROM {relation})"


def cleaned(relation: str, columns: str = SERVING_COLUMNS) -> str:
    """Return SQL for all cleaning steps, selecting and deduplicating on ``columns``."""
    return blanks_to_null(f"(SELECT DISTINCT {columns} FROM {standardized(relation)})")


def explode_tags(relation: str) -> str:
    """Return SQL that explodes ``tag_list`` into one row per non-empty tag, dropping null ids."""
    return f"""(
        SELECT * FROM (
            SELECT *, lower(trim(unnest(string_split(tag_list, ',')), ' ')) AS tag FROM {relation})
        WHERE tag <> '' AND unique_id IS NOT NULL)"""


SOURCE_ROWS = "(SELECT * RENAME (pin_index AS index) FROM pin_source)"
SERVING_ROWS = "(SELECT * RENAME (pin_index AS index) FROM pin_serving)"
APPENDED_ROWS = "(SELECT * RENAME (pin_index AS index) FROM pin_appended)"


def _with_elements(relation: str) -> str:
    return f"""(
        SELECT *, CASE json_type(doc) WHEN 'OBJECT' THEN [doc]
                  WHEN 'ARRAY' THEN json_extract(doc, '$[*]') END AS elements
        FROM (SELECT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS doc FROM {relation}))"""


_FIELDS_AS_TEXT = each("item ->> '$.@' AS @")

MESSAGES = f"""(
    SELECT *, coalesce(list_bool_and(
        [json_type(item) IN ('OBJECT', 'NULL') FOR item IN elements]), false) AS decodes
    FROM {_with_elements("(SELECT *, decode(msg_value, 'replace') AS body FROM pin_topic)")})"""

TOPIC_RECORDS = f"""(
    SELECT * EXCLUDE (is_integer) REPLACE (
        CASE WHEN is_integer THEN TRY_CAST(index AS INT) END AS index)
    FROM (
        SELECT msg_partition, msg_offset, element, msg_ts, {_FIELDS_AS_TEXT},
            json_type(item, '$.index') IN ('BIGINT', 'UBIGINT') AS is_integer
        FROM (
            SELECT *, unnest(elements) AS item, unnest(range(len(elements)))::INT AS element
            FROM {MESSAGES} WHERE decodes)))"""

TOPIC_PINS = blanks_to_null(standardized(TOPIC_RECORDS))
PINS_WITH_ID = f"(SELECT * FROM {TOPIC_PINS} WHERE unique_id IS NOT NULL)"

DOCUMENTS = f"""(
    SELECT *, coalesce(
        len([item FOR item IN elements IF json_type(item) <> 'OBJECT']) = 0, false) AS readable
    FROM {_with_elements("pin_archive")})"""

ARCHIVE_RECORDS = f"""(
    SELECT written_at, item, {_FIELDS_AS_TEXT}
    FROM (SELECT written_at, unnest(elements) AS item FROM {DOCUMENTS} WHERE readable))"""

REQUEST_ERRORS = rf"""(
    WITH posts AS {_with_elements("pin_requests")},
    checked AS (
        SELECT request_id, field_name, json_type(doc, '$.' || field_name) AS kind,
            json_extract_string(doc, '$.' || field_name) AS text
        FROM (SELECT *, unnest([{each("'@'")}]) AS field_name FROM posts)
        WHERE json_type(doc) = 'OBJECT')
    SELECT request_id, field_name, CASE
        WHEN kind IS NULL THEN 'missing'
        WHEN kind = 'NULL' THEN 'null_value'
        WHEN kind IN ('ARRAY', 'OBJECT') THEN 'nested'
        WHEN field_name IN ('index', 'downloaded')
            AND NOT (regexp_full_match(text, '[+-]?\d+') AND TRY_CAST(text AS BIGINT) IS NOT NULL)
        THEN 'not_integer' END AS reason
    FROM checked WHERE reason IS NOT NULL
    UNION ALL
    SELECT request_id, '$', CASE WHEN doc IS NULL THEN 'not_json' ELSE 'not_object' END
    FROM posts WHERE json_type(doc) IS DISTINCT FROM 'OBJECT')"""

ACCEPTED_REQUESTS = f"""(
    SELECT * REPLACE (
        TRY_CAST(index AS BIGINT) AS index, TRY_CAST(downloaded AS BIGINT) AS downloaded)
    FROM (
        SELECT request_id, received_at, {_FIELDS_AS_TEXT}
        FROM (SELECT *, doc AS item FROM {_with_elements("pin_requests")})
        WHERE request_id NOT IN (SELECT request_id FROM {REQUEST_ERRORS})))"""

REQUEST_LATENCIES = f"""(
    SELECT request_id, received_at, r.unique_id,
        CASE WHEN epoch_us(msg_ts) - epoch_us(received_at) <= 60000000
        THEN epoch_us(msg_ts) - epoch_us(received_at) END AS latency
    FROM (SELECT * FROM {ACCEPTED_REQUESTS} WHERE unique_id <> '') r
    ASOF LEFT JOIN {TOPIC_RECORDS} t ON r.unique_id = t.unique_id AND received_at <= msg_ts)"""
