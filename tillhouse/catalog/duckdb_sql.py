"""DuckDB SQL reference implementations of the catalog queries, used in tests to verify the Spark jobs."""

from tillhouse.sources.duckdb_sql import READABLE_ITEMS

_MEMBERS = "unnest(map_entries(try_cast({} AS MAP(VARCHAR, JSON))))"

_ATTRIBUTES = f"""
WITH RECURSIVE members AS (
    SELECT ticket_id, export_date, '' AS parent, {_MEMBERS.format("item::JSON")} AS member FROM ({READABLE_ITEMS})
    UNION ALL
    SELECT ticket_id, export_date, parent || member.key || '.', {_MEMBERS.format("member.value -> '$.M'")}
    FROM members WHERE json_keys(member.value) = ['M']
), attributes AS (
    SELECT DISTINCT ticket_id, export_date, parent, parent || member.key AS path, json_keys(member.value)[1] AS tag
    FROM members WHERE len(json_keys(member.value)) = 1
)"""

ATTRIBUTE_USAGE = f"""{_ATTRIBUTES}
SELECT path AS attribute_path, tag AS type_tag, count(DISTINCT (ticket_id, export_date)) AS item_count,
       min(export_date) AS first_export, max(export_date) AS last_export
FROM attributes GROUP BY path, tag"""

MONTHLY_DRIFT = f"""{_ATTRIBUTES}, months AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS before
    FROM (SELECT DISTINCT date_trunc('month', export_date)::DATE AS month FROM ({READABLE_ITEMS}))
), schemas AS (
    SELECT date_trunc('month', export_date)::DATE AS seen, path, string_agg(DISTINCT tag, ',' ORDER BY tag) AS tags
    FROM attributes WHERE parent = '' AND tag <> 'NULL' GROUP BY 1, 2
), compared AS (
    SELECT month, path, max(tags) FILTER (seen = before) AS old_tags, max(tags) FILTER (seen = month) AS new_tags
    FROM months JOIN schemas ON seen IN (month, before) WHERE before IS NOT NULL GROUP BY month, path
)
SELECT month, path AS attribute,
       CASE WHEN old_tags IS NULL THEN 'added' WHEN new_tags IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       old_tags, new_tags
FROM compared WHERE old_tags IS DISTINCT FROM new_tags"""

_NON_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, *
    FROM (SELECT count(COLUMNS(*)) FROM {table}) UNPIVOT (non_null_count FOR column_name IN (COLUMNS(*)))"""
    for table in ("shop_customers", "shop_orders", "products")
)

PERMITTED_COLUMNS = f"""
SELECT role_name, c.table_name, c.column_name,
       (row_number() OVER (PARTITION BY role_name, c.table_name ORDER BY ordinal_position))::INT AS position,
       non_null_count
FROM ({_NON_NULL_COUNTS}) AS c
JOIN information_schema.columns USING (table_name, column_name)
JOIN access_grants AS g ON lower(g.table_name) = c.table_name AND lower(g.column_name) IN (c.column_name, '*')
GROUP BY role_name, c.table_name, c.column_name, ordinal_position, non_null_count
HAVING bool_or(effect = 'allow') AND NOT bool_or(effect = 'deny')"""
