"""Brute-force DuckDB reference SQL for the tag and repost queries."""

from corkboard.plans import common_sql as sql

_PIN_TAGS_CTE = (
    f"uses AS (SELECT DISTINCT unique_id, tag FROM {sql.explode_tags('pin_serving')})"
)
_TAGGED_PIN_COUNT = "(SELECT count(DISTINCT unique_id) FROM uses)"

TOP_TAGS_PER_CATEGORY = f"""
SELECT t.category,
    (row_number() OVER (PARTITION BY t.category ORDER BY pin_count DESC, tag))::INT AS place,
    tag, pin_count, pin_count / pins AS pin_share
FROM (
    SELECT category, tag, count(DISTINCT unique_id) AS pin_count
    FROM {sql.explode_tags("pin_serving")} GROUP BY ALL) t
JOIN (SELECT category, count(DISTINCT unique_id) AS pins FROM pin_serving GROUP BY ALL) c
ON t.category IS NOT DISTINCT FROM c.category
QUALIFY place <= 20
"""

TAG_PAIR_AFFINITY = f"""
WITH {_PIN_TAGS_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS pins FROM uses)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS both_pins, a.pins AS pins_a, b.pins AS pins_b,
    count(*) * {_TAGGED_PIN_COUNT} / (a.pins * b.pins) AS lift
FROM counted a JOIN counted b ON a.unique_id = b.unique_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.pins, b.pins HAVING count(*) >= 3
"""


def _extend_itemsets(itemsets_cte: str) -> str:
    return f"""(
        SELECT unique_id, list_append(items, tag) AS items
        FROM {itemsets_cte} JOIN uses USING (unique_id) WHERE tag > {itemsets_cte}.items[-1]
        QUALIFY count(*) OVER (PARTITION BY {itemsets_cte}.items, tag)
            >= greatest(3, ceil({_TAGGED_PIN_COUNT} / 1000)))"""


FREQUENT_TAG_SETS = f"""
WITH {_PIN_TAGS_CTE}, ones AS (SELECT unique_id, [tag] AS items FROM uses),
twos AS {_extend_itemsets("ones")}, threes AS {_extend_itemsets("twos")}, fours AS {_extend_itemsets("threes")}
SELECT array_to_string(items, ',') AS tag_set, len(items)::INT AS set_size, count(*) AS pin_count,
    count(*) / {_TAGGED_PIN_COUNT} AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY items
"""

_PAGERANK_STEPS = ", ".join(
    f"""scores_{step + 1} AS MATERIALIZED (
        SELECT partner AS tag,
            0.15 / (SELECT count(*) FROM tags) + 0.85 * sum(score * share) AS score
        FROM links JOIN scores_{step} USING (tag) GROUP BY partner)"""
    for step in range(20)
)

TAG_RANK = f"""
WITH {_PIN_TAGS_CTE},
links AS MATERIALIZED (
    SELECT a.tag, b.tag AS partner, count(*) / sum(count(*)) OVER (PARTITION BY a.tag) AS share
    FROM uses a JOIN uses b ON a.unique_id = b.unique_id AND a.tag <> b.tag GROUP BY a.tag, b.tag),
tags AS MATERIALIZED (SELECT tag, count(*) AS partners FROM links GROUP BY tag),
scores_0 AS (SELECT tag, 1 / count(*) OVER () AS score FROM tags),
{_PAGERANK_STEPS}
SELECT tag, partners, score FROM tags JOIN scores_20 USING (tag)
"""

REPOST_CLUSTERS = """
WITH RECURSIVE stars AS (
    SELECT DISTINCT unique_id AS a, min(unique_id) OVER (PARTITION BY image_src) AS b
    FROM pin_source WHERE unique_id <> '' AND image_src LIKE 'http%'),
links AS (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
reached AS (
    SELECT DISTINCT unique_id, unique_id AS origin FROM pin_source WHERE unique_id <> ''
    UNION SELECT b, origin FROM reached JOIN links ON unique_id = a WHERE origin < b)
SELECT unique_id, min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY unique_id
"""
