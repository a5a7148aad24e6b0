"""DuckDB SQL reference queries for the serving table reports."""

from corkboard.plans import common_sql as sql

_STRINGS = "category, description, image_src, is_image_or_video, save_location, tag_list, title, unique_id"

SERVING_TABLE_QUERY = "SELECT * FROM pin_serving"

SERVING_PREVIEW = f"""
SELECT * REPLACE ({sql.each("if(length(@) > 20, substr(@, 1, 17) || '...', @) AS @", _STRINGS)})
FROM (
    SELECT (row_number() OVER (
        ORDER BY {sql.each("@ NULLS LAST", "pin_" + sql.SERVING_COLUMNS)}))::INT AS row_no, *
    FROM pin_serving)
WHERE row_no <= 20
"""

CATEGORY_MEDIA_TOTALS = """
SELECT CASE grouping(category, is_image_or_video)
        WHEN 0 THEN 'both' WHEN 1 THEN 'category' WHEN 2 THEN 'media' ELSE 'total'
    END AS grouped_by,
    category, is_image_or_video, count(*) AS row_count, count(DISTINCT unique_id) AS pin_count,
    count(*) FILTER (downloaded = 1) AS downloaded_rows,
    sum(follower_count)::BIGINT AS follower_sum, avg(follower_count) AS follower_mean
FROM pin_serving GROUP BY CUBE (category, is_image_or_video) HAVING count(*) > 0
"""

TOP_PINS_PER_CATEGORY = """
SELECT category,
    (row_number() OVER (
        PARTITION BY category ORDER BY follower_count DESC, unique_id))::INT AS place,
    unique_id, follower_count, title
FROM (
    SELECT DISTINCT ON (category, unique_id) * FROM pin_serving
    WHERE unique_id IS NOT NULL AND follower_count IS NOT NULL
    ORDER BY follower_count DESC, title DESC NULLS LAST)
QUALIFY place <= 10
"""

FOLLOWER_PERCENTILES = f"""
SELECT category, n AS known_rows, unknown_rows, sorted[1] AS min_followers,
    {sql.each("sorted[(@ * n + 99) // 100] AS p@", "25, 50, 75, 99")}, sorted[n] AS max_followers
FROM (
    SELECT category, count(follower_count) AS n, count(*) - n AS unknown_rows,
        list(follower_count ORDER BY follower_count NULLS LAST) AS sorted
    FROM pin_serving GROUP BY category)
"""

IMAGE_HOST_DOWNLOADS = """
SELECT nullif(lower(regexp_extract(image_src, '^https?://([^/:?#]*)', 1)), '') AS host,
    count(*) AS row_count, count(*) FILTER (downloaded = 1) AS fetched_rows,
    count(*) FILTER (downloaded = 0) AS failed_rows,
    failed_rows / nullif(fetched_rows + failed_rows, 0) AS failure_rate,
    count(DISTINCT image_src) AS pictures,
    pictures - count(DISTINCT image_src) FILTER (downloaded = 1) AS pending_pictures
FROM pin_serving GROUP BY host
"""

SERVING_KEYWORD_SEARCH = r"""
SELECT unique_id, count(*) AS matching_rows, max(len(hits)) AS best_hits
FROM (
    SELECT unique_id, [
        lower(word)
        FOR word IN regexp_extract_all(concat_ws(' ', title, description), '[\p{L}\p{Nd}]+')
        IF lower(word) IN ('easy', 'handmade', 'weekend')] AS hits
    FROM pin_serving WHERE unique_id IS NOT NULL)
WHERE list_unique(hits) = 3 GROUP BY unique_id
"""
