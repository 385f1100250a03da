"""DuckDB reference queries for the silver tables and gold marts, used in tests to validate the Spark jobs."""

from tillhouse.sources.duckdb_sql import READABLE_ITEMS

normalize_label_sql = "nullif(lower(trim({}, ' ')), '')".format
_time = (
    r"CASE WHEN regexp_full_match(item ->> '$.{0}.S', '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ') "
    "THEN try_cast(item ->> '$.{0}.S' AS TIMESTAMP) END"
).format

CLEAN_CUSTOMERS = f"""
SELECT customer_id, nullif(trim(full_name, ' '), '') AS full_name, {normalize_label_sql("email")} AS email,
       nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone,
       nullif(trim(postal_code, ' '), '') AS postal_code, {normalize_label_sql("country")} AS country,
       {normalize_label_sql("segment")} AS segment, signup_date
FROM shop_customers"""

CLEAN_ORDERS = f"""
SELECT order_id, customer_id, order_ts, order_ts::DATE AS order_date, {normalize_label_sql("channel")} AS channel,
       {normalize_label_sql("status")} AS status, total_amount, chargeback, segment, country
FROM shop_orders JOIN ({CLEAN_CUSTOMERS}) USING (customer_id)
WHERE order_ts IS NOT NULL AND total_amount IS NOT NULL"""

CLEAN_LINES = f"""
SELECT DISTINCT line_id, order_id, customer_id, product_id, order_date, channel, status, segment, country,
       {normalize_label_sql("category")} AS category, quantity, unit_price, quantity * unit_price::DECIMAL(38,2) AS amount
FROM order_lines JOIN ({CLEAN_ORDERS}) USING (order_id) JOIN products USING (product_id)
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL"""

CURRENT_TICKETS = f"""
SELECT ticket_id, customer_id, export_date, item ->> '$.status.S' AS status, item ->> '$.issue_type.S' AS issue_type,
       {_time("opened_at")} AS opened_ts, {_time("resolved_at")} AS resolved_ts,
       list_position(['1', '2', '3', '4', '5'], coalesce(item ->> '$.rating.N', item ->> '$.rating.S')) AS rating
FROM ({READABLE_ITEMS})
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY export_date DESC) = 1"""

FLAT_TOUCHES = f"""
SELECT DISTINCT touch_id, customer_id, campaign, channel, touch_type, touch_ts,
       context.device AS device, context.variant AS variant, context.url AS url,
       coalesce(list_sort(list_distinct(list_transform(tags, lambda tag: {normalize_label_sql("tag")}))), []) AS tags
FROM campaign_touches WHERE touch_ts IS NOT NULL"""

PURCHASES_PER_CUSTOMER = f"""
SELECT customer_id, count(*) AS order_count, sum(total_amount) AS total_spend,
       sum(total_amount)::DOUBLE / count(*) AS avg_spend, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, any_value(category) AS top_category
FROM ({CLEAN_ORDERS}) LEFT JOIN (
    SELECT customer_id, category FROM ({CLEAN_LINES}) WHERE category IS NOT NULL GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(amount) DESC, category) = 1
) USING (customer_id) GROUP BY customer_id"""

CHURN_RISK = f"""
SELECT customer_id, max(max(order_date)) OVER () AS as_of, count(*) AS order_count,
       (as_of - max(order_date))::INT AS days_since_last,
       (max(order_date) - min(order_date)) / nullif(count(*) - 1, 0) AS mean_gap_days,
       CASE WHEN days_since_last > 365 THEN 'high' WHEN days_since_last > 180 THEN 'medium' ELSE 'low' END AS risk
FROM ({CLEAN_ORDERS}) GROUP BY customer_id"""

_contact_summary_sql = "(SELECT customer_id, count(*) AS n, max({}) AS last FROM ({}) GROUP BY customer_id)".format

CHANNEL_ENGAGEMENT = f"""
SELECT customer_id, coalesce(o.n, 0) AS order_touches, coalesce(s.n, 0) AS support_touches,
       coalesce(c.n, 0) AS campaign_touches, list_count([o.n, s.n, c.n])::INT AS channels_used,
       greatest(o.last, s.last, c.last) AS last_touch_ts
FROM shop_customers
LEFT JOIN {_contact_summary_sql("order_ts", CLEAN_ORDERS)} AS o USING (customer_id)
LEFT JOIN {_contact_summary_sql("opened_ts", CURRENT_TICKETS)} AS s USING (customer_id)
LEFT JOIN {_contact_summary_sql("touch_ts", FLAT_TOUCHES)} AS c USING (customer_id)"""

SUSPICIOUS_ORDERS = f"""
SELECT order_id, customer_id, order_ts, total_amount, count(*) OVER earlier AS earlier_orders,
       count(*) OVER last_day AS orders_24h,
       earlier_orders >= 5 AND total_amount * earlier_orders - sum(total_amount) OVER earlier
           > 3 * earlier_orders * stddev_samp(total_amount) OVER earlier AS amount_flag,
       orders_24h >= 3 AS burst_flag
FROM ({CLEAN_ORDERS})
WINDOW earlier AS (
           PARTITION BY customer_id ORDER BY order_ts, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       last_day AS (PARTITION BY customer_id ORDER BY order_ts RANGE INTERVAL 24 HOUR PRECEDING)
QUALIFY amount_flag OR burst_flag"""

price_trends_sql = """
SELECT category, date_trunc('month', order_date)::DATE AS month, sum(quantity)::BIGINT AS units,
       sum(amount) AS revenue, revenue::DOUBLE / units AS avg_price,
       avg_price - lag(avg_price) OVER (PARTITION BY category ORDER BY month) AS price_change,
       avg(avg_price) OVER (PARTITION BY category ORDER BY month ROWS 2 PRECEDING) AS avg_price_3m
FROM ({}) WHERE quantity > 0 GROUP BY category, month""".format

PRICE_TRENDS = price_trends_sql(CLEAN_LINES)

COMBINED_PROFILE = f"""
SELECT customer_id, segment, country, coalesce(p.order_count, 0) AS order_count,
       coalesce(total_spend, 0) AS total_spend, top_category, risk AS churn_risk, support_touches, campaign_touches,
       last_touch_ts, coalesce(flagged, 0) AS flagged_orders
FROM ({CLEAN_CUSTOMERS})
LEFT JOIN ({PURCHASES_PER_CUSTOMER}) AS p USING (customer_id)
LEFT JOIN ({CHURN_RISK}) USING (customer_id)
LEFT JOIN ({CHANNEL_ENGAGEMENT}) USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS flagged FROM ({SUSPICIOUS_ORDERS}) GROUP BY 1) USING (customer_id)"""

PUBLISHED_TABLES = {
    "silver_customers": CLEAN_CUSTOMERS,
    "silver_orders": CLEAN_ORDERS,
    "silver_lines": CLEAN_LINES,
    "silver_tickets": CURRENT_TICKETS,
    "silver_touches": FLAT_TOUCHES,
    "purchase_behavior": PURCHASES_PER_CUSTOMER,
    "churn_prediction": CHURN_RISK,
    "omni_channel_engagement": CHANNEL_ENGAGEMENT,
    "fraud_detection": SUSPICIOUS_ORDERS,
    "pricing_trends": PRICE_TRENDS,
}

PUBLISHED_TABLE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{"silver" if table.startswith("silver") else "gold"}' AS layer, '{table}' AS table_name,
           count(*) AS row_count,
           {"NULL" if table == "pricing_trends" else "count(DISTINCT customer_id)"} AS customer_count
    FROM ({sql})""" for table, sql in PUBLISHED_TABLES.items())
