"""DuckDB reference SQL for the exact values used to validate the approximate queries."""

from corkboard.plans import common_sql as sql

DISTINCT_PINS = f"""
SELECT CASE grouping(post_date, category)
        WHEN 0 THEN 'both' WHEN 1 THEN 'date' WHEN 2 THEN 'category' ELSE 'total' END AS grouped_by,
    post_date, category, count(*) AS record_count, count(DISTINCT unique_id) AS pins
FROM (SELECT *, {sql.utc_date("msg_ts")} AS post_date FROM {sql.PINS_WITH_ID})
GROUP BY CUBE (post_date, category) HAVING count(*) > 0
"""

SORTED_FOLLOWER_COUNTS = f"""
SELECT category, list(follower_count ORDER BY follower_count) AS followers
FROM {sql.TOPIC_PINS} WHERE follower_count IS NOT NULL GROUP BY category
"""

RECORDS_PER_PIN = f"""
SELECT unique_id, count(*) AS record_count,
    unique_id IN (SELECT unique_id FROM pin_serving WHERE unique_id IS NOT NULL) AS served
FROM {sql.PINS_WITH_ID} GROUP BY unique_id
"""
