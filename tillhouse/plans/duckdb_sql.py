"""DuckDB reference queries for ingestion and the daily report, used by tests to validate the Spark jobs."""

from tillhouse.marts.duckdb_sql import PUBLISHED_TABLES
from tillhouse.reporting.duckdb_sql import CUSTOMER_HEADER, CUSTOMER_ROWS
from tillhouse.sources.duckdb_sql import READABLE_ITEMS

_RELATIONAL_SOURCES = [
    ("UserService", "shop_customers", "customer_id"),
    ("UserService", "logins", "login_id"),
    ("OrderService", "shop_orders", "order_id"),
    ("OrderService", "order_lines", "line_id"),
    ("ProductService", "products", "product_id"),
    ("ProductService", "price_changes", "change_id"),
]
_KEYVALUE_SOURCES = [
    ("CustomerSupport", "support_items", "ticket_id"),
    ("EnterpriseCampaigns", "campaign_touches", "touch_id"),
]
_STRING_ATTRIBUTES = [
    "opened_at",
    "resolved_at",
    "status",
    "issue_type",
    "description",
    "rating",
]

RELATIONAL_COLUMN_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{service}' AS service, table_name, column_name, ordinal_position::INT AS position,
           (SELECT count(*) FROM {table}) AS row_count, (SELECT count(*) FROM {table}) - filled AS null_count
    FROM (SELECT count(COLUMNS(*)) FROM {table}) UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    JOIN information_schema.columns USING (column_name) WHERE table_name = '{table}'"""
    for service, table, _ in _RELATIONAL_SOURCES
)

UNWRAPPED_ITEMS = f"""
SELECT ticket_id, customer_id, export_date,
       {", ".join(f"coalesce(item ->> '$.{name}.S', item ->> '$.{name}.N') AS {name}" for name in _STRING_ATTRIBUTES)},
       (item -> '$.escalated.BOOL')::BOOLEAN AS escalated, (item -> '$.tags.SS')::VARCHAR[] AS tags,
       item ->> '$.contact.M.channel.S' AS contact_channel
FROM ({READABLE_ITEMS})"""

BRONZE_TABLE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{service}' AS service, '{table}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS key_count
    FROM {f"({READABLE_ITEMS})" if table == "support_items" else table}"""
    for service, table, key in _RELATIONAL_SOURCES + _KEYVALUE_SOURCES
)

REPORT_TABLE_ROWS = f"""
SELECT 0 AS position, {CUSTOMER_HEADER} AS row_html
UNION ALL SELECT position::INT, row_html FROM ({CUSTOMER_ROWS}) WHERE position <= 10"""

_GOLD_FIGURES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, ({key})::VARCHAR AS row_key, {metric}::DECIMAL(38,2) AS figure
    FROM ({PUBLISHED_TABLES[table]})"""
    for table, key, metric in [
        ("purchase_behavior", "customer_id", "total_spend"),
        ("churn_prediction", "customer_id", "days_since_last"),
        ("omni_channel_engagement", "customer_id", "order_touches"),
        ("fraud_detection", "order_id", "total_amount"),
        ("pricing_trends", "concat(month, '|', category)", "revenue"),
    ]
)

REVISED_FIGURES = f"""
SELECT table_name, row_key, earlier.figure AS old_value, later.figure AS new_value
FROM ({_GOLD_FIGURES}) AS earlier FULL JOIN (
    WITH shop_customers AS (FROM shop_customers_later), shop_orders AS (FROM shop_orders_later) {_GOLD_FIGURES}
) AS later USING (table_name, row_key)
WHERE old_value IS DISTINCT FROM new_value"""

_unpivot_sql = """
SELECT * FROM (SELECT {1} AS row_key, COLUMNS(*)::VARCHAR FROM (SELECT * {2} FROM {0}))
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))""".format
_FORMATTED_TIMESTAMPS = ", ".join(
    f"strftime({ts_col}, '%Y-%m-%d %H:%M:%S.%f') AS {ts_col}"
    for ts_col in ("order_ts", "recorded_ts")
)

CHANGED_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, row_key, column_name,
           CASE WHEN a.row_key IS NULL THEN 'insert' WHEN b.row_key IS NULL THEN 'delete' ELSE 'update' END AS change,
           a.value AS old_value, b.value AS new_value
    FROM ({_unpivot_sql(table, key, replace_clause)}) AS a
    FULL JOIN ({_unpivot_sql(f"{table}_later", key, replace_clause)}) AS b USING (row_key, column_name)
    WHERE change <> 'update' OR old_value IS DISTINCT FROM new_value"""
    for table, key, replace_clause in [
        ("shop_customers", "customer_id", ""),
        ("shop_orders", "order_id", f"REPLACE ({_FORMATTED_TIMESTAMPS})"),
    ]
)
