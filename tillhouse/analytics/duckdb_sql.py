"""Simple, often brute-force DuckDB reference queries that the tests use to validate the Spark analytics jobs."""

from tillhouse.marts.duckdb_sql import (
    CLEAN_CUSTOMERS,
    CLEAN_LINES,
    CLEAN_ORDERS,
    CURRENT_TICKETS,
    normalize_label_sql,
)

FOREIGN_KEY_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{key}' AS child_column, '{parent}' AS parent_table, count(*) AS row_count,
           count(*) - count(c.{key}) AS null_rows, count(c.{key}) FILTER (p.{key} IS NULL) AS orphan_rows,
           count(DISTINCT c.{key}) FILTER (p.{key} IS NULL) AS orphan_keys
    FROM {child} AS c LEFT JOIN {parent} AS p ON p.{key} = c.{key}"""
    for parent, key, children in [
        (
            "shop_customers",
            "customer_id",
            ["logins", "shop_orders", "support_items", "campaign_touches"],
        ),
        ("shop_orders", "order_id", ["order_lines"]),
        ("products", "product_id", ["order_lines", "price_changes"]),
    ]
    for child in children
)

ORDER_FINDINGS = """
SELECT * FROM (
    SELECT order_id,
           CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN l.order_id IS NULL THEN 'no_lines'
                WHEN total_amount IS NULL OR gaps THEN 'incomplete'
                WHEN total_amount <> line_total THEN 'mismatch' END AS finding,
           coalesce(lines, 0) AS line_count, total_amount, line_total, total_amount - line_total AS difference
    FROM shop_orders AS o FULL JOIN (
        SELECT order_id, count(*) AS lines, sum(quantity * unit_price::DECIMAL(38,2)) AS line_total,
               bool_or(quantity IS NULL OR unit_price IS NULL) AS gaps
        FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id
    ) AS l USING (order_id)
) WHERE finding IS NOT NULL"""

_quintile_score_sql = (
    "(1 + 5 * (rank() OVER (ORDER BY {}) - 1) // count(*) OVER ())::INT".format
)

QUINTILE_SCORES = f"""
SELECT *, {_quintile_score_sql("recency_days DESC")} AS r_score, {_quintile_score_sql("frequency")} AS f_score, {_quintile_score_sql("monetary")} AS m_score
FROM (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
           count(*) AS frequency, sum(total_amount) AS monetary
    FROM ({CLEAN_ORDERS}) GROUP BY customer_id
)"""

COHORTS = f"""
WITH placed AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM ({CLEAN_ORDERS})
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS month_offset, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(total_amount) AS revenue,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset) AS cumulative_revenue
FROM placed JOIN sizes USING (cohort_month) GROUP BY cohort_month, month_offset, cohort_size"""

ACTIVE_BUYERS = f"""
WITH placed AS ({CLEAN_ORDERS}), days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM placed
)
SELECT day, count(DISTINCT customer_id) FILTER (order_date = day) AS active_1d,
       count(DISTINCT customer_id) FILTER (order_date >= day - 6) AS active_7d,
       count(DISTINCT customer_id) AS active_30d
FROM days LEFT JOIN placed ON order_date BETWEEN day - 29 AND day GROUP BY day"""

SESSIONS = """
WITH activities AS (
    SELECT customer_id, login_ts AS ts, 'login' AS kind, NULL AS amount FROM logins WHERE succeeded
    UNION ALL SELECT customer_id, touch_ts, 'touch', NULL
    FROM (SELECT DISTINCT * FROM campaign_touches) WHERE touch_type IN ('opened', 'clicked')
    UNION ALL SELECT customer_id, order_ts, 'order', total_amount FROM shop_orders
), marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY customer_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM activities WHERE customer_id IS NOT NULL AND ts IS NOT NULL
)
SELECT customer_id, session_no, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) FILTER (kind = 'login') AS login_count, count(*) FILTER (kind = 'touch') AS touch_count,
       count(*) FILTER (kind = 'order') AS order_count, coalesce(sum(amount), 0) AS revenue
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY ts) AS session_no FROM marked)
GROUP BY customer_id, session_no"""

_MONTHLY_LINES = (
    f"SELECT *, date_trunc('month', order_date)::DATE AS month FROM ({CLEAN_LINES})"
)

SALES_CUBE = f"""
SELECT grouping(month, category, channel, country)::INT AS rolled_up, month, category, channel, country,
       sum(quantity)::BIGINT AS units, sum(amount) AS revenue, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count
FROM ({_MONTHLY_LINES}) GROUP BY CUBE (month, category, channel, country) HAVING count(*) > 0"""

BEST_SELLERS = f"""
SELECT category, month,
       (row_number() OVER (PARTITION BY category, month ORDER BY sum(amount) DESC, product_id))::INT AS position,
       product_id, sum(quantity)::BIGINT AS units, sum(amount) AS revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category, month), 0)::DOUBLE AS revenue_share
FROM ({_MONTHLY_LINES}) GROUP BY category, month, product_id QUALIFY position <= 10"""

_BASKETS = """
WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_id FROM order_lines WHERE quantity > 0 AND product_id IS NOT NULL
), total AS (
    SELECT count(DISTINCT order_id) AS n FROM contents
)"""

PAIR_AFFINITIES = f"""{_BASKETS}, counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM contents
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets, a.baskets AS baskets_a,
       b.baskets AS baskets_b, count(*) / a.baskets AS confidence,
       count(*) * (SELECT n FROM total) / (a.baskets * b.baskets) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 3"""

BUNDLE_CANDIDATES = f"""{_BASKETS}, grown AS (
    SELECT order_id, [product_id] AS items FROM contents
    UNION ALL
    SELECT g.order_id, list_append(items, product_id)
    FROM grown AS g JOIN contents AS c ON c.order_id = g.order_id AND product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_id) >= greatest(5, (SELECT n FROM total) / 5000)
)
SELECT array_to_string(items, ',') AS itemset, len(items)::INT AS item_count, count(*) AS baskets,
       count(*) / (SELECT n FROM total) AS support
FROM grown WHERE len(items) > 1 GROUP BY items"""

DISCOUNTS = """
SELECT line_id, l.product_id, order_ts, unit_price, list_price,
       quantity * (list_price - unit_price)::DECIMAL(38,2) AS discount_amount,
       (list_price - unit_price)::DOUBLE / nullif(list_price, 0)::DOUBLE AS discount_rate
FROM order_lines AS l JOIN shop_orders USING (order_id)
LEFT JOIN price_changes AS p ON p.product_id = l.product_id AND valid_from <= order_ts AND list_price IS NOT NULL
WHERE l.product_id IS NOT NULL AND unit_price IS NOT NULL AND quantity > 0 AND order_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY valid_from DESC, change_id DESC) = 1"""

CHAINED_PRICE_INDEX = f"""
WITH prices AS (
    SELECT category, month, product_id, sum(quantity) AS units, sum(amount)::DOUBLE / sum(quantity) AS price,
           dense_rank() OVER (PARTITION BY category ORDER BY month) AS step
    FROM ({_MONTHLY_LINES}) WHERE quantity > 0 AND unit_price > 0 GROUP BY category, month, product_id
)
SELECT n.category, n.month, count(o.product_id) AS matched_products,
       coalesce(sum(o.units * n.price) / sum(o.units * o.price), 1) AS link,
       100 * product(link) OVER (PARTITION BY n.category ORDER BY n.month) AS price_index
FROM prices AS n LEFT JOIN prices AS o ON o.product_id = n.product_id AND o.step = n.step - 1
GROUP BY n.category, n.month"""

PRICE_OUTLIERS = """
SELECT line_id, product_id, unit_price, middle::DOUBLE AS median_price, product_lines,
       CASE WHEN unit_price > middle THEN 'high' ELSE 'low' END AS direction
FROM (
    SELECT *, median(unit_price::DECIMAL(18,3)) OVER (PARTITION BY product_id) AS middle,
           count(*) OVER (PARTITION BY product_id) AS product_lines
    FROM (SELECT DISTINCT * FROM order_lines WHERE product_id IS NOT NULL AND unit_price IS NOT NULL)
) WHERE product_lines >= 5 AND middle > 0 AND (unit_price > 3 * middle OR 3 * unit_price < middle)"""

ELASTICITIES = f"""
SELECT category, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
       CASE WHEN count(DISTINCT (product_id, unit_price)) > product_count THEN sum(x * y) / sum(x * x) END AS elasticity
FROM (
    SELECT *, ln(unit_price) - avg(ln(unit_price)) OVER (PARTITION BY product_id) AS x,
           ln(quantity) - avg(ln(quantity)) OVER (PARTITION BY product_id) AS y
    FROM ({CLEAN_LINES}) WHERE quantity > 0 AND unit_price > 0
) GROUP BY category"""

_first_touch_sql = """(
    SELECT min(touch_ts) FROM campaign_touches AS t WHERE touch_type = '{}' AND touch_ts >= r.{}
    AND t.campaign = r.campaign AND t.channel = r.channel AND t.customer_id = r.customer_id)""".format

FUNNEL = f"""
WITH sends AS (
    SELECT campaign, channel, customer_id, min(touch_ts) AS sent_ts FROM campaign_touches
    WHERE touch_type = 'sent' AND COLUMNS(['campaign', 'channel', 'customer_id', 'touch_ts']) IS NOT NULL
    GROUP BY campaign, channel, customer_id
), opens AS (
    SELECT *, {_first_touch_sql("opened", "sent_ts")} AS opened_ts FROM sends AS r
), clicks AS (
    SELECT *, {_first_touch_sql("clicked", "opened_ts")} AS clicked_ts FROM opens AS r
), sales AS (
    SELECT *, EXISTS (
        SELECT 1 FROM shop_orders AS o
        WHERE o.customer_id = r.customer_id AND order_ts BETWEEN clicked_ts AND clicked_ts + INTERVAL 168 HOUR
    ) AS bought FROM clicks AS r
)
SELECT campaign, channel, count(*) AS sent, count(opened_ts) AS opened, count(clicked_ts) AS clicked,
       count(*) FILTER (bought) AS ordered, ordered / sent AS conversion
FROM sales GROUP BY campaign, channel"""

LAST_CLICKS = f"""
SELECT order_id, o.customer_id, total_amount, touch_id, campaign, t.channel,
       (epoch_us(order_ts) - epoch_us(touch_ts)) // 1000000 AS lag_seconds
FROM ({CLEAN_ORDERS}) AS o LEFT JOIN campaign_touches AS t
  ON t.customer_id = o.customer_id AND touch_type = 'clicked'
 AND touch_ts BETWEEN order_ts - INTERVAL 168 HOUR AND order_ts
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY touch_ts DESC, touch_id DESC) = 1"""

RESOLUTION_METRICS = f"""
SELECT date_trunc('month', opened_ts)::DATE AS month, issue_type, count(*) AS tickets, count(seconds) AS resolved,
       list(seconds ORDER BY seconds NULLS LAST)[ceil(0.5 * resolved)::INT] AS median_seconds,
       list(seconds ORDER BY seconds NULLS LAST)[ceil(0.9 * resolved)::INT] AS p90_seconds,
       avg(rating) AS avg_rating
FROM (
    SELECT *, CASE WHEN resolved_ts >= opened_ts THEN date_diff('second', opened_ts, resolved_ts) END AS seconds
    FROM ({CURRENT_TICKETS}) WHERE opened_ts IS NOT NULL
) GROUP BY 1, 2"""

SUSPECTED_TAKEOVERS = """
WITH suspects AS (
    SELECT l.login_id, l.customer_id, l.login_ts, l.device_id, count(*) AS failures
    FROM logins AS l JOIN logins AS f
      ON f.customer_id = l.customer_id AND f.login_ts BETWEEN l.login_ts - INTERVAL 30 MINUTE AND l.login_ts
    WHERE l.succeeded AND NOT f.succeeded AND l.device_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM logins AS e
        WHERE e.succeeded AND e.customer_id = l.customer_id AND e.device_id = l.device_id AND e.login_ts < l.login_ts)
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT s.*, count(order_id) AS order_count, coalesce(sum(total_amount), 0) AS order_amount
FROM suspects AS s LEFT JOIN shop_orders AS o
  ON o.customer_id = s.customer_id AND order_ts BETWEEN login_ts AND login_ts + INTERVAL 60 MINUTE
GROUP BY ALL"""

_PAYMENT_LINKS = """
WITH RECURSIVE tokens AS (
    SELECT customer_id, 'device' AS kind, device_id AS token FROM shop_orders WHERE device_id <> ''
    UNION SELECT customer_id, 'card', card_token FROM shop_orders WHERE card_token <> ''
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM tokens AS a JOIN tokens AS b USING (kind, token) WHERE one <> other
)"""

_REACHABILITY_CTE = """, reach AS (
    SELECT one AS customer_id, one AS origin FROM links
    UNION SELECT other, origin FROM reach JOIN links ON one = customer_id
), connected AS (
    SELECT customer_id, min(origin) AS lowest, count(*) AS size FROM reach GROUP BY customer_id
)"""

RINGS = f"""{_PAYMENT_LINKS}{_REACHABILITY_CTE}
SELECT customer_id, lowest AS ring_id, size AS ring_size,
       (sum(count(*)) OVER (PARTITION BY lowest))::BIGINT AS ring_orders,
       (sum(count(*) FILTER (chargeback)) OVER (PARTITION BY lowest))::BIGINT AS ring_chargebacks
FROM connected JOIN shop_orders USING (customer_id) GROUP BY customer_id, lowest, size"""

CHARGEBACK_DISTANCE = f"""{_PAYMENT_LINKS}, nearest (customer_id, hops, source_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id FROM shop_orders WHERE chargeback AND customer_id IS NOT NULL
    UNION ALL
    SELECT other, hops + 1, min(source_id) FROM nearest JOIN links ON one = customer_id
    WHERE other NOT IN (SELECT customer_id FROM recurring.nearest) GROUP BY other, hops
)
SELECT * FROM nearest"""

RESOLVED_IDENTITIES = f"""
WITH RECURSIVE tokens AS (
    SELECT customer_id, kind, token FROM ({CLEAN_CUSTOMERS}) UNPIVOT (token FOR kind IN (email, phone))
    QUALIFY count(*) OVER (PARTITION BY kind, token) <= 20
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM tokens AS a JOIN tokens AS b USING (kind, token)
){_REACHABILITY_CTE}
SELECT customer_id, coalesce(lowest, customer_id) AS person_id, coalesce(size, 1) AS account_count
FROM shop_customers LEFT JOIN connected USING (customer_id)"""

# DuckDB computes Levenshtein distance on bytes, so first map each character in a name pair to a single byte.
_single_byte_name_sql = (
    "array_to_string(list_transform(string_split({}.name, ''), "
    "lambda letter: chr(list_position(alphabet, letter))), '')"
).format

SIMILAR_NAMES = f"""
WITH names AS (
    SELECT customer_id, {normalize_label_sql("full_name")} AS name, {normalize_label_sql("postal_code")} AS postal_code FROM shop_customers
), pairs AS (
    SELECT a, b, list_distinct(string_split(a.name || b.name, '')) AS alphabet
    FROM names AS a JOIN names AS b ON a.postal_code = b.postal_code AND a.customer_id < b.customer_id
    WHERE abs(length(a.name) - length(b.name)) <= 2
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, a.postal_code AS postal_code,
       levenshtein({_single_byte_name_sql("a")}, {_single_byte_name_sql("b")})::INT AS distance
FROM pairs WHERE distance <= 2"""

_delay_percentile_sql = (
    "list(seconds ORDER BY seconds NULLS LAST)[ceil({} * count(seconds))::INT]".format
)

DELAY_PERCENTILES = f"""
SELECT source, date_trunc('month', arrived)::DATE AS month, count(*) AS row_count,
       count(*) - count(seconds) AS undated, count(*) FILTER (happened > arrived) AS early,
       {_delay_percentile_sql("0.5")} AS p50_seconds, {_delay_percentile_sql("0.99")} AS p99_seconds, max(seconds) AS max_seconds
FROM (
    SELECT *, (epoch_us(arrived) - epoch_us(happened)) // 1000000 AS seconds
    FROM (
        SELECT 'shop_orders' AS source, order_ts AS happened, recorded_ts AS arrived FROM shop_orders
        UNION ALL SELECT 'campaign_touches', touch_ts, received_ts FROM campaign_touches
        UNION ALL SELECT 'landing_files', modified_ts, run_ts FROM landing_files
    )
) GROUP BY 1, 2"""
