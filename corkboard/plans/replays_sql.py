"""DuckDB SQL reference queries for the streaming jobs replayed over multiple runs."""

from corkboard.plans import common_sql as sql


def _first_seen(relation: str, columns: str, run_column: str) -> str:
    deduplicated = f"(SELECT {columns}, min({run_column}) AS {run_column} FROM {relation} GROUP BY ALL)"
    return f"SELECT * FROM {sql.blanks_to_null(deduplicated)}"


_WITH_ATTEMPT_NO = f"""(
    SELECT * FROM {sql.standardized(sql.TOPIC_RECORDS)} JOIN (
        SELECT msg_partition, msg_offset,
            (ntile(2) OVER (PARTITION BY msg_partition ORDER BY msg_offset))::INT AS sitting
        FROM pin_topic) USING (msg_partition, msg_offset))"""

STREAM_RESTART_RECOVERY = _first_seen(_WITH_ATTEMPT_NO, sql.APPENDED_COLUMNS, "sitting")

_WITH_RUN_NO = f"""(
    SELECT *, if(written_at < TIMESTAMPTZ '2024-03-10 00:00:00+00', 1, 2) AS run_no
    FROM {sql.standardized(sql.ARCHIVE_RECORDS)})"""

STREAM_ARCHIVE_FILES_CLEAN = _first_seen(_WITH_RUN_NO, sql.SERVING_COLUMNS, "run_no")

MAX_COPIES_WITH_EXPIRY = f"""
SELECT {sql.APPENDED_COLUMNS},
    1 + (epoch_us(max(msg_ts)) - epoch_us(min(msg_ts))) // 86400000000 AS most_copies
FROM {sql.TOPIC_PINS} GROUP BY ALL
"""
